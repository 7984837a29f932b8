"""Data-quality checks on the panel.

Checks report; they never fail the run or remove data. The six standard
checks are global aggregates, so the suite evaluates all of them in one
``agg`` over one scan instead of six separate queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import count_where, flags_set
from panelkit.operators.joins import lookup_join


def dq_suite(
    df: DataFrame,
    target: str = preset.TARGET,
    years: Sequence[int] = preset.VALID_YEARS,
    months: tuple[int, int] = preset.MONTH_RANGE,
) -> DataFrame:
    """One row with all six checks: row count, missingness, range, allowed values,
    one-hot clashes and value statistics.

    NULL is never a range or allowed-value violation; a NULL flag counts as
    false and no flag set is valid.
    """
    lo, hi = months
    return df.agg(
        F.count("*").alias("n"),
        count_where(F.col(target).isNull()).alias("miss_lusage"),
        count_where(F.col("children").isNull()).alias("miss_children"),
        count_where(F.col("size_sqft").isNull()).alias("miss_size"),
        count_where((F.col("month") < lo) | (F.col("month") > hi)).alias("bad_month"),
        count_where(~F.col("year").isin(*years)).alias("bad_year"),
        count_where(flags_set(preset.HHSIZE_FLAGS) > 1).alias("bad_hhsize"),
        count_where(flags_set(preset.INCOME_FLAGS) > 1).alias("bad_income"),
        F.min(target).alias("min_lusage"),
        F.max(target).alias("max_lusage"),
        F.avg(target).alias("avg_lusage"),
    )


def eda_summary(staged: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Row count and missing usage, floor area and children in one row."""
    return staged.agg(
        F.count("*").alias("n_rows"),
        count_where(F.col(target).isNull()).alias("miss_lusage"),
        count_where(F.col("size_sqft").isNull()).alias("miss_size"),
        count_where(F.col("children").isNull()).alias("miss_children"),
    )


def missingness_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: the table's row count and that column's NULL count.

    One aggregate computes every count; the single result row is then
    unpivoted. Empty strings are values, not NULL.
    """
    columns = list(columns or df.columns)
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[count_where(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(columns)]
    )
    return wide.select(F.col("_rows").alias("n_rows"), F.inline(entries)).select("column_name", "n_rows", "n_null")


def duplicate_keys(
    df: DataFrame, keys: Sequence[str] = preset.KEY_COLUMNS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keys held by two or more rows: row count and distinct rows among them.

    Rows with a NULL key part are ignored; NULLs are equal when rows are
    compared. Plan: rows per key first, which shuffles only the key columns
    (partially aggregated); then only the rows of repeated keys, found by a
    size-checked semi join, are grouped as whole rows (exact repeats collapse
    map-side, however hot one row is) and counted per key. The full table is
    never shuffled row by row.
    """
    keys = list(keys)
    columns = list(columns or df.columns)
    keyed = df.na.drop(subset=keys)
    repeated = keyed.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(*keys).persist()
    rows = lookup_join(keyed, repeated, on=keys, how="left_semi")
    distinct_rows = rows.groupBy(*columns).agg(F.count("*").alias("_c"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_c").alias("n"), F.count("*").alias("n_distinct"))
        .where(F.col("n") > 1)
        .select(*keys, "n", "n_distinct")
    )


def one_hot_violations(staged: DataFrame) -> DataFrame:
    """Rows whose household-size or income dummies have more than one flag set."""
    n_hh = flags_set(preset.HHSIZE_FLAGS)
    n_inc = flags_set(preset.INCOME_FLAGS)
    return (
        staged.select("hh_id", "year", "month", "zipcode", n_hh.alias("n_hhsize"), n_inc.alias("n_income"))
        .withColumn("bad_hhsize", F.col("n_hhsize") > 1)
        .withColumn("bad_income", F.col("n_income") > 1)
        .where(F.col("bad_hhsize") | F.col("bad_income"))
    )


def required_field_violations(df: DataFrame, required: Sequence[str] = preset.REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: its NULL count, and whether the write is refused.

    One aggregate over one scan; ``refuse`` is true on every row when any
    count is above zero.
    """
    required = list(required)
    wide = df.agg(*[count_where(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)])
    refuse = F.greatest(*[F.col(f"_null_{i}") for i in range(len(required))], F.lit(0).cast("long")) > 0
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(required)]
    )
    return wide.select(refuse.alias("refuse"), F.inline(entries)).select("column_name", "n_null", "refuse")


def household_coverage(
    staged: DataFrame,
    years: Sequence[int] = preset.VALID_YEARS,
    months: tuple[int, int] = preset.MONTH_RANGE,
) -> DataFrame:
    """Per household: billing months observed in the study window and how many are missing.

    Repeated readings of one month count once. ``n_missing`` counts the study
    months (years x months) without any reading; ``first_period`` and
    ``last_period`` bound the observed ones. Rows without a household id are
    left out.
    """
    lo, hi = months
    window = len(years) * (hi - lo + 1)
    return (
        staged.where(F.col("hh_id").isNotNull())
        .groupBy("hh_id")
        .agg(
            F.count_distinct("period_date").alias("n_months"),
            F.min("period_date").alias("first_period"),
            F.max("period_date").alias("last_period"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("n_missing", F.lit(window) - F.col("n_months"))
        .select("hh_id", "n_months", "n_missing", "first_period", "last_period", "n_rows")
    )


def mozip_kind() -> Column:
    """How a row's ``mozip`` relates to its zip code and period.

    'ok' when it equals ``zipcode-YYYY-MM``; otherwise the first of 'whitespace'
    (equal after trimming), 'case' (equal ignoring case), 'period' (zip part
    right, period part different) and 'other'. NULL when a part is missing.
    """
    expected = F.concat_ws(
        "-", F.col("zipcode"), F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0")
    )
    m = F.col("mozip")
    complete = m.isNotNull() & F.col("zipcode").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    kind = (
        F.when(m == expected, "ok")
        .when(F.trim(m) == expected, "whitespace")
        .when(F.lower(m) == F.lower(expected), "case")
        .when(F.substring_index(m, "-", 1) == F.col("zipcode"), "period")
        .otherwise("other")
    )
    return F.when(complete, kind)


def mozip_consistency(staged: DataFrame) -> DataFrame:
    """Rows per kind of ``mozip`` agreement (see :func:`mozip_kind`), with their share."""
    counted = staged.select(mozip_kind().alias("kind")).groupBy("kind").agg(F.count("*").alias("n"))
    total = staged.agg(F.count("*").alias("_total")).withColumn("_one", F.lit(0))
    return (
        counted.withColumn("_one", F.lit(0))
        .join(F.broadcast(total), on="_one")
        .select("kind", "n", (F.col("n") / F.col("_total")).alias("share"))
        .orderBy(F.col("kind").asc_nulls_last())
    )
