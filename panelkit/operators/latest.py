"""One row per key out of several deliveries: which row counts, and how a history went."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import preset


def reading_order() -> list[Column]:
    """What makes a reading of a household-month count: usage before none, then the latest delivery, then the greatest id."""
    return [F.col(preset.TARGET).isNotNull(), F.col("received_at"), F.col("reading_id")]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Of the rows with equal ``keys`` (NULL equals NULL), the whole row that is last by ``order``.

    An aggregate rather than a window: each task keeps one row per key before anything is
    shuffled, so a key with very many rows is no hot spot. Rows that tie in ``order`` are told
    apart by their columns, so the result never depends on the order of the rows.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)], F.struct(*rest).alias("row"))
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.row.{c}").alias(c) for c in df.columns])


def delivery_monitor(readings: DataFrame, keys: Sequence[str] = preset.KEY_COLUMNS, target: str = preset.TARGET) -> DataFrame:
    """Per delivery: how many readings were new, sent again with equal usage, or corrected.

    The readings of one household-month form a history by arrival; each is compared with the one
    before it (NULL equals NULL). A reading without a full key is in no history.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    rows = readings.select("delivery_id", "received_at", "reading_id", *keys, target)
    history = Window.partitionBy(*keys).orderBy("received_at", "reading_id")
    before, first = F.lag(target).over(history), F.row_number().over(history) == 1
    kind = F.when(first, "new").when(F.col(target).eqNullSafe(before), "repeated").otherwise("corrected")
    # Rows without a key stay out of the window: together they would be one large group.
    kinds = rows.where(keyed).withColumn("kind", kind).unionByName(rows.where(~keyed).withColumn("kind", F.lit("unkeyed")))
    return kinds.groupBy("delivery_id").agg(
        F.max("received_at").alias("received_at"),
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("new", "repeated", "corrected", "unkeyed")],
        F.count_if(F.col(target).isNull()).alias("n_missing"),
    )


def arrival_day() -> Column:
    """The day (UTC) on which a reading was received, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))


def usage_revisions(readings: DataFrame, keys: Sequence[str] = preset.KEY_COLUMNS, target: str = preset.TARGET) -> DataFrame:
    """Average usage of every billing month as it was known at the end of each month of arrival.

    A household's reading is followed from one month of arrival to the next, and only its changes are
    added up: the work grows with the readings, not with the readings times the months.
    """
    period = ["year", "month"]
    as_of = F.add_months(F.trunc(arrival_day(), "month"), 1)
    best = F.max(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(reading_order())], F.col(target).alias("value")))
    history = Window.partitionBy(*keys).orderBy("as_of")
    known = readings.groupBy(*keys, as_of.alias("as_of")).agg(best.alias("best"))
    known = known.withColumn("value", F.max("best").over(history)["value"])
    known = known.withColumn("before", F.lag("value").over(history)).withColumn("first", F.row_number().over(history) == 1)
    changes = known.groupBy(*period, "as_of").agg(
        F.count_if("first").alias("households"),
        (F.count("value") - F.count("before")).alias("observed"),
        F.sum(F.coalesce("value", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("total"),
        F.count_if(~F.col("first") & ~F.col("value").eqNullSafe(F.col("before"))).alias("n_revised"),
    )
    # Billing months by months of arrival: a few hundred rows.
    dates = F.broadcast(changes.select("as_of").distinct())
    since = changes.groupBy(*period).agg(F.min("as_of").alias("since"))
    so_far = Window.partitionBy(*period).orderBy("as_of")
    sums = since.join(dates, F.col("as_of") >= F.col("since")).join(changes, [*period, "as_of"], "left").select(
        *period, "as_of", *[F.sum(c).over(so_far).alias(c) for c in ("households", "observed", "total")],
        F.coalesce("n_revised", F.lit(0)).alias("n_revised"),
    )
    return sums.select(
        *period,
        "as_of",
        F.col("households").alias("n_households"),
        (F.col("households") - F.col("observed")).alias("n_missing"),
        F.when(F.col("observed") > 0, F.col("total") / F.col("observed")).alias("avg_lusage"),
        "n_revised",
    )
