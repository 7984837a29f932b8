"""Jobs over typed readings that arrive in deliveries, some of them again and corrected."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import period_date
from panelkit.operators import latest
from panelkit.operators.impute import impute_median_cascade
from panelkit.operators.staging import in_window, run_stamp
from panelkit.plans.inputs import read_table
from panelkit.plans.publish import default_store, publish_curated
from panelkit.sources.batches import BatchTable
from panelkit.sources.tables import PanelStore

# Appends and compactions that run at the same time, and appends between two compactions.
WRITERS = 4
COMPACT_EVERY = 10


def merge_readings(store: PanelStore, readings: DataFrame) -> DataFrame:
    """Merges delivered readings into ``latest_readings``: one row per household and billing month.

    Takes the readings in the study window with zip code and cell. Those without a household id go to
    ``readings_quarantine``, which keeps one copy of each. A reading with usage beats one without, then
    the latest delivery wins; deliveries can be merged in any order and more than once.
    """
    staged = readings.where(in_window())
    unnamed = F.col("hh_id").isNull()
    store.merge("readings_quarantine", staged.where(unnamed), ["reading_id"], [F.col("received_at")])
    return store.merge("latest_readings", staged.where(~unnamed), preset.KEY_COLUMNS, latest.reading_order())


def curate_readings(store: PanelStore, run_ts: datetime) -> DataFrame:
    """Publishes ``curated_usage`` from the latest readings, missing usage filled by the median cascade."""
    rows = store.read("latest_readings").select(
        *preset.RAW_COLUMNS, period_date().alias("period_date"), run_stamp(run_ts).alias("ingestion_ts")
    )
    return publish_curated(store, impute_median_cascade(rows))


def curated_dedup(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Curated usage from delivered readings: each household counts once a month, corrections win."""
    store = default_store(spark, data_dir, "readings", fresh=True)
    merge_readings(store, read_table(spark, data_dir, "usage_readings"))
    return curate_readings(store, run_ts)


def zip_month_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity in kWh per zip code and billing month, and how much of it rests on filled readings."""
    energy = F.exp(preset.TARGET)
    filled = F.when(F.col("was_imputed"), energy).when(F.col(preset.TARGET).isNotNull(), 0.0)
    return curated_dedup(spark, data_dir).groupBy("zipcode", "year", "month").agg(
        F.count("*").alias("n_households"),
        F.sum(energy).alias("total_kwh"),
        (F.sum(energy) / F.count("*")).alias("avg_kwh"),
        F.sum(filled).alias("imputed_kwh"),
    )


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: new, repeated and corrected readings, so that a supplier's resends stand out."""
    return latest.delivery_monitor(read_table(spark, data_dir, "usage_readings"))


def append_daily(table: BatchTable, received: DataFrame) -> None:
    """Appends each day's rows of ``received`` (by its column ``day``) to ``table``, which is compacted meanwhile.

    Every day is sent twice, as a sender does that had no reply; the second time changes nothing.
    """
    days = [r["day"] for r in received.select("day").distinct().orderBy("day").collect()]
    with ThreadPoolExecutor(WRITERS) as pool:
        jobs = []
        for i, day in enumerate([*days, *days], start=1):
            jobs.append(pool.submit(table.append, f"day {day}", received.where(F.col("day").eqNullSafe(day))))
            if i % COMPACT_EVERY == 0 or i == 2 * len(days):
                jobs.append(pool.submit(table.compact))
        for job in jobs:
            job.result()


def compact_while_appending(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered readings, stored by one append per day (UTC) of arrival into a table that stays compact."""
    store = default_store(spark, data_dir, "daily", fresh=True)
    readings = read_table(spark, data_dir, "usage_readings")
    # Laid out by day once, so that each append reads its own rows only.
    store.overwrite("received", readings.withColumn("day", latest.arrival_day()), ["day"], ["reading_id"])
    table = BatchTable(spark, store.path("readings"), readings.schema)
    append_daily(table, store.read("received"))
    return table.read()


def usage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each billing month's average usage changed as later deliveries filled gaps and corrected readings."""
    return latest.usage_revisions(read_table(spark, data_dir, "usage_readings").where(in_window() & F.col("hh_id").isNotNull()))
