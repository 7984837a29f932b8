"""Raw panel to staging: the strict and permissive staging tables and their rejects.

All three are narrow transformations (filter and projection) on the raw scan:
no shuffle, and the window filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import period_date


def run_stamp(ts: datetime | None) -> Column:
    """The ingestion timestamp of one run, the same on every row.

    ``current_timestamp()`` is fixed per query, not per DataFrame, so a job
    that runs several actions takes the time once and passes it in.
    """
    if ts is None:
        return F.current_timestamp()
    return F.lit(ts).cast("timestamp")


def in_window(
    years: list[int] = preset.VALID_YEARS,
    months: tuple[int, int] = preset.MONTH_RANGE,
) -> Column:
    """Strict staging predicate: study years and months, zip code and cell present."""
    return (
        F.col("year").isin(*years)
        & F.col("month").between(*months)
        & F.col("zipcode").isNotNull()
        & F.col("mozip").isNotNull()
    )


def standardize_types(df: DataFrame, fields=preset.RAW_FIELDS) -> DataFrame:
    """Casts every raw column to its declared type; a no-op on an already typed panel."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def stage_strict(raw: DataFrame, ingestion_ts: datetime | None = None) -> DataFrame:
    """In-window rows with zip code and cell, typed, plus ``period_date`` and ``ingestion_ts``.

    A NULL year or month fails the predicate, so such rows are dropped; repeated
    rows all stay.
    """
    typed = standardize_types(raw.filter(in_window()))
    return typed.select(
        *preset.RAW_COLUMNS,
        period_date().alias("period_date"),
        run_stamp(ingestion_ts).alias("ingestion_ts"),
    )


def stage_permissive(raw: DataFrame) -> DataFrame:
    """Every raw row unchanged plus ``period_date`` (NULL for an invalid period)."""
    return standardize_types(raw).select(*preset.RAW_COLUMNS, period_date().alias("period_date"))


def reject_reason(
    years: list[int] = preset.VALID_YEARS,
    months: tuple[int, int] = preset.MONTH_RANGE,
) -> Column:
    """First strict-staging rule a row fails, or NULL when it passes all of them."""
    good_year = F.coalesce(F.col("year").isin(*years), F.lit(False))
    good_month = F.coalesce(F.col("month").between(*months), F.lit(False))
    return (
        F.when(~good_year, F.lit("bad_year"))
        .when(~good_month, F.lit("bad_month"))
        .when(F.col("zipcode").isNull(), F.lit("no_zipcode"))
        .when(F.col("mozip").isNull(), F.lit("no_mozip"))
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that strict staging drops, each with the first rule it fails."""
    return (
        standardize_types(raw)
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
    )


def labelled_rows(staged: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Staged rows with the label, a known-label flag and the 24 model features."""
    return staged.select(
        "hh_id",
        "year",
        F.col(target).alias("label"),
        F.col(target).isNotNull().alias("is_labelled"),
        "mozip",
        "zipcode",
        "month",
        "size_sqft",
        "children",
        "owner",
        *preset.HHSIZE_FLAGS,
        *preset.INCOME_FLAGS,
        *preset.LAG_COLUMNS,
    )


def complete_pairs(staged: DataFrame, y: str = preset.TARGET, x: str = "lusage1") -> DataFrame:
    """Staged rows where both ``y`` and ``x`` are present (the scatter input)."""
    return staged.select("hh_id", "year", "month", y, x).na.drop(subset=[y, x])
