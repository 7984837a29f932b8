"""Column layout, types and rules of the household-usage panel.

These are the values the jobs use by default; every operator also accepts its
columns and thresholds as arguments.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The 27 raw columns, in CSV order, with their declared Spark types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("hh_id", T.StringType()),
    ("year", T.LongType()),
    ("month", T.LongType()),
    ("zipcode", T.StringType()),
    ("mozip", T.StringType()),
    ("lusage", T.DoubleType()),
    ("lusage1", T.DoubleType()),
    ("lusage2", T.DoubleType()),
    ("lusage3", T.DoubleType()),
    ("lusage4", T.DoubleType()),
    ("lusage5", T.DoubleType()),
    ("lusage6", T.DoubleType()),
    ("children", T.BooleanType()),
    ("hhsize2", T.BooleanType()),
    ("hhsize3", T.BooleanType()),
    ("hhsize4", T.BooleanType()),
    ("hhsize5plus", T.BooleanType()),
    ("income2", T.BooleanType()),
    ("income3", T.BooleanType()),
    ("income4", T.BooleanType()),
    ("income5", T.BooleanType()),
    ("income6", T.BooleanType()),
    ("income7", T.BooleanType()),
    ("income8", T.BooleanType()),
    ("income9", T.BooleanType()),
    ("owner", T.BooleanType()),
    ("size_sqft", T.LongType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Logical key of the panel: one reading per household and billing month.
KEY_COLUMNS = ["hh_id", "year", "month"]

TARGET = "lusage"
LAG_COLUMNS = ["lusage1", "lusage2", "lusage3", "lusage4", "lusage5", "lusage6"]
HHSIZE_FLAGS = ["hhsize2", "hhsize3", "hhsize4", "hhsize5plus"]
INCOME_FLAGS = ["income2", "income3", "income4", "income5", "income6", "income7", "income8", "income9"]

# Study window kept by strict staging.
VALID_YEARS = [2010, 2011]
MONTH_RANGE = (4, 8)

# Staging adds these two columns; curated adds the provenance pair.
STAGING_COLUMNS = RAW_COLUMNS + ["period_date", "ingestion_ts"]
PROVENANCE_COLUMNS = ["was_imputed", "impute_strategy"]
CURATED_COLUMNS = STAGING_COLUMNS + PROVENANCE_COLUMNS
# Columns the curated table declares NOT NULL.
REQUIRED_COLUMNS = ["hh_id", "year", "month", "zipcode", "mozip", "period_date", "ingestion_ts"]

# What each curated column holds; stored with the table.
DESCRIPTIONS = {
    "hh_id": "Pseudonymous household id",
    "year": "Billing year",
    "month": "Billing month, 1 to 12",
    "zipcode": "Anonymised zip code of the household",
    "mozip": "Cell of zip code, year and month, as delivered",
    "lusage": "Natural log of the month's electricity use in kWh; filled where was_imputed is true",
    **{f"lusage{i}": f"Natural log of the household's kWh in {m} 2009" for i, m in enumerate(("April", "May", "June", "July", "August", "September"), 1)},
    "children": "Whether children live in the household",
    **{f"hhsize{n}": f"Whether {n} people live in the household" for n in (2, 3, 4)},
    "hhsize5plus": "Whether five or more people live in the household",
    **{f"income{n}": f"Whether the household's income lies in band {n}" for n in range(2, 10)},
    "owner": "Whether the household owns its home",
    "size_sqft": "Floor area in square feet",
    "period_date": "First day of the billing month",
    "ingestion_ts": "When the run that staged the row started",
    "was_imputed": "Whether lusage was missing and has been filled",
    "impute_strategy": "How lusage was filled; NULL where it was observed",
}
CURATED_SCHEMA = T.StructType([
    T.StructField(name, kind, True, {"comment": DESCRIPTIONS[name], "required": name in REQUIRED_COLUMNS})
    for name, kind in [
        *RAW_FIELDS,
        ("period_date", T.DateType()), ("ingestion_ts", T.TimestampType()),
        ("was_imputed", T.BooleanType()), ("impute_strategy", T.StringType()),
    ]
])

# Imputation strategy labels written to impute_strategy.
MEDIAN_STRATEGY = "median_by_mozip_zipcode_month"
RIDGE_STRATEGY = "ridge_linear_model"

# Median cascade tiers, most specific first; a NULL key skips its tier.
CASCADE_TIERS: list[list[str]] = [["year", "month", "mozip"], ["zipcode", "month"]]

# The 24 model features.
NUMERIC_FEATURES = ["month", "size_sqft"] + LAG_COLUMNS
CATEGORICAL_FEATURES = ["mozip", "zipcode", "children", "owner"] + HHSIZE_FLAGS + INCOME_FLAGS
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

RIDGE_ALPHA = 1.0
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
LINEAR_MODEL_NAME = "lusage_linreg"

# Report settings.
HISTOGRAM_BINS = 50
APPROX_QUANTILE_COUNT = 100
EXTRACT_ROWS = 100_000
SAMPLE_ROWS = 20_000
USAGE_SAMPLE_SEED = 42
PREDICTION_SAMPLE_SEED = 1

# Default row-policy audience.
ANALYSTS = "group:analysts@example.org"
FIELD_OPS = "group:field-ops@example.org"

# Default ingestion stamp: reruns over the same input then publish identical
# tables. Production runs pass their own run time.
DEFAULT_RUN_TS = datetime(2012, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
