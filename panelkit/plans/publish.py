"""Jobs that write tables: ingest, staging, median imputation and publishing.

Each job writes into a :class:`~panelkit.sources.tables.PanelStore` and returns
what it wrote, read back. Called as ``job(spark, data_dir)``, a job uses a
store under the session's shared checkpoint folder, keyed by the input folder,
so that calling it again is a rerun against the same tables.

Every intermediate layer is written and read back before the next step, which
cuts the lineage (a lost executor recomputes from the last written table, not
from the CSV) and keeps the cascade from being recomputed per consumer.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import period_date
from panelkit.operators.impute import impute_median_cascade
from panelkit.operators.partitioning import spread
from panelkit.operators.staging import stage_permissive, stage_strict
from panelkit.plans.inputs import raw_usage, read_table, strict_staging
from panelkit.session import shared_root
from panelkit.sources import csv_blocks, csv_files, csv_records
from panelkit.sources.tables import PanelStore, WriteReport, described, new_version, split_required

log = logging.getLogger(__name__)

RAW_PARTITION = "period"
CLUSTER_KEYS = ["zipcode", "mozip", "hh_id"]


def default_store(spark: SparkSession, data_dir: str, purpose: str, fresh: bool = False) -> PanelStore:
    """A store under the shared folder for jobs over ``data_dir``.

    ``fresh`` gives a new empty store (for jobs whose result depends on the
    target starting empty); otherwise reruns reuse the same tables.
    """
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    root = f"{shared_root(spark).rstrip('/')}/panelkit/{purpose}-{key}"
    if fresh:
        root = f"{root}/{new_version()}"
    return PanelStore(spark, root)


@dataclass
class JobResult:
    """What a job wrote and what it refused."""

    output: DataFrame
    writes: list[WriteReport] = field(default_factory=list)
    rejected_uploads: DataFrame | None = None


# Median imputation ---------------------------------------------------------------


def run_median_job(
    store: PanelStore, staged: DataFrame, append_to_curated: bool = True
) -> JobResult:
    """Fills staged usage by the median cascade, replaces ``imputed_baseline`` and
    appends it to ``curated_usage`` (refused, curated unchanged, if a required
    column holds NULL)."""
    imputed = impute_median_cascade(staged)
    store.overwrite("imputed_baseline", imputed)
    written = store.read("imputed_baseline")
    writes = []
    if append_to_curated:
        store.create("curated_usage", preset.CURATED_SCHEMA, partition_by=["period_date"])
        writes.append(store.append_checked("curated_usage", written, partition_by=["period_date"], cluster_by=CLUSTER_KEYS))
    return JobResult(written, writes)


def median_impute_publish(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """The baseline job: median-cascade fill, ``imputed_baseline`` replaced, curated appended."""
    store = default_store(spark, data_dir, "median-job")
    return run_median_job(store, strict_staging(spark, data_dir, run_ts)).output


def append_curated(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Appends one imputed batch twice to an empty curated table, by the target's
    column names and order (an extra batch column is dropped)."""
    store = default_store(spark, data_dir, "append", fresh=True)
    batch = impute_median_cascade(strict_staging(spark, data_dir, run_ts)).where(F.col("hh_id").isNotNull())
    batch = batch.withColumn("lusage_pred_model", F.lit(None).cast("double"))
    # Laid out like curated once, so that neither append shuffles the rows again.
    store.overwrite("batch", batch, ["period_date"], CLUSTER_KEYS)
    batch = store.read("batch")
    store.create("curated_usage", preset.CURATED_SCHEMA, partition_by=["period_date"])
    for _ in range(2):
        store.append("curated_usage", batch, ["period_date"], CLUSTER_KEYS, laid_out=True)
    return store.read("curated_usage")


def publish_curated(store: PanelStore, curated: DataFrame, version: str | None = None) -> DataFrame:
    """Quarantines rows with a NULL required column and publishes the rest by replacement."""
    good, bad = split_required(curated)
    store.overwrite("curated_quarantine", bad)
    store.publish("curated_usage", described(good), ["period_date"], CLUSTER_KEYS, version)
    return store.read_published("curated_usage")


def publish_curated_restart(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Publishes median-imputed rows to curated by replacement; any number of reruns
    or interrupted runs leaves one copy of each row."""
    store = default_store(spark, data_dir, "publish")
    result = run_median_job(store, strict_staging(spark, data_dir, run_ts), append_to_curated=False)
    return publish_curated(store, result.output)


# CSV deliveries --------------------------------------------------------------------


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "usage_uploads"), ["upload_id", "line_no"])


def load_raw(store: PanelStore, uploads_df: DataFrame) -> JobResult:
    """Replaces ``raw_usage`` with the rows of every accepted upload.

    The table is partitioned by billing month (a derived ``period`` column,
    NULL for an invalid period) and clustered by zip code, cell and household.
    Rejected files are written to ``upload_load_report`` and logged.
    """
    # Each record is parsed once; the report, the layout and the write below read the result.
    store.overwrite("upload_records", csv_records.parse_records(uploads_df))
    parsed = store.read("upload_records")
    store.overwrite("upload_load_report", csv_records.load_report(uploads_df, parsed))
    report = store.read("upload_load_report")
    rejected = report.where(F.col("status") == "rejected")
    rows = csv_records.accepted_rows(parsed).withColumn(RAW_PARTITION, period_date())
    store.create("raw_usage", rows.schema, partition_by=[RAW_PARTITION])
    store.overwrite("raw_usage", rows, partition_by=[RAW_PARTITION], cluster_by=CLUSTER_KEYS)
    raw = store.read("raw_usage").select(*preset.RAW_COLUMNS)
    summary = report.agg(
        F.sum("n_loaded").alias("rows"), F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected")
    ).first()
    log.info("loaded %s rows; %s uploads rejected", summary["rows"], summary["rejected"])
    return JobResult(raw, [WriteReport("raw_usage", int(summary["rows"] or 0))], rejected)


def ingest_usage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the CSV deliveries into the typed raw panel, replacing it."""
    store = default_store(spark, data_dir, "ingest")
    return load_raw(store, uploads(spark, data_dir)).output


def load_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """Replaces the raw panel with the records of every good CSV file below ``location``.

    The report of all files is stored as ``file_load_report``; rejected ones are logged.
    """
    store = default_store(spark, location, "csv-files")
    parsed = csv_files.read_csv_files(spark, location)
    store.overwrite("file_load_report", csv_files.file_report(parsed))
    report = store.read("file_load_report")
    rows = csv_files.accepted_records(parsed, report).withColumn(RAW_PARTITION, period_date())
    store.overwrite("raw_usage", rows, partition_by=[RAW_PARTITION], cluster_by=CLUSTER_KEYS)
    rejected = F.col("reason").isNotNull()
    counts = report.agg(F.sum(F.when(~rejected, F.col("n_records"))).alias("rows"), F.count_if(rejected).alias("rejected")).first()
    log.info("loaded %s rows; %s files rejected (see file_load_report)", counts["rows"] or 0, counts["rejected"])
    return store.read("raw_usage").select(*preset.RAW_COLUMNS)


def load_large_csv(spark: SparkSession, location: str) -> DataFrame:
    """Replaces the raw panel with the records of a large CSV file that many tasks read together.

    A file with a bad record is refused: the raw panel stays as it is, or empty if there was none.
    The report of the load is stored as ``file_load_report``.
    """
    store = default_store(spark, location, "large-csv")
    # Every step reads what the one before stored, so the file is divided and parsed once.
    store.overwrite("record_parts", csv_blocks.record_parts(spark, location))
    store.overwrite("file_records", csv_records.parse_records(csv_blocks.records(store.read("record_parts"))))
    parsed = store.read("file_records")
    store.overwrite("file_load_report", csv_files.file_report(parsed))
    refused = store.read("file_load_report").where(F.col("reason").isNotNull()).first()
    rows = parsed.select(*preset.RAW_COLUMNS).withColumn(RAW_PARTITION, period_date())
    store.create("raw_usage", rows.schema, partition_by=[RAW_PARTITION])
    if refused:
        log.warning("refused %s: %s", refused["file"], refused["reason"])
    else:
        store.overwrite("raw_usage", rows, partition_by=[RAW_PARTITION], cluster_by=CLUSTER_KEYS)
        log.info("loaded %s rows from %s", store.read("raw_usage").count(), location)
    return store.read("raw_usage").select(*preset.RAW_COLUMNS)


def upload_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: records, loaded or rejected, and why."""
    return csv_records.load_report(uploads(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with delivery times and whether they are identical."""
    return csv_records.duplicate_uploads(uploads(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """CSV deliveries to published curated rows: load, stage, impute, publish.

    Raw, staging and ``imputed_baseline`` are replaced; curated is published by
    replacement, with rows missing a required column quarantined.
    """
    store = default_store(spark, data_dir, "refresh")
    loaded = load_raw(store, uploads(spark, data_dir))
    store.overwrite("stg_usage", stage_strict(loaded.output, run_ts))
    staged = store.read("stg_usage")
    imputed = run_median_job(store, staged, append_to_curated=False).output
    return publish_curated(store, imputed)


# Layout ----------------------------------------------------------------------------


def partitioned_write(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Writes strict staging partitioned by billing month, clustered by zip code, cell
    and household, and reports the rows of each partition as read back."""
    store = default_store(spark, data_dir, "layout")
    staged = strict_staging(spark, data_dir, run_ts)
    store.overwrite("stg_usage", staged, partition_by=["period_date"], cluster_by=CLUSTER_KEYS)
    back = store.read("stg_usage")
    return back.groupBy("period_date").agg(F.count("*").alias("n")).orderBy("period_date")


def stage_and_store(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Replaces ``stg_usage`` with strict staging of the raw panel and returns it."""
    store = default_store(spark, data_dir, "staging")
    store.overwrite("stg_usage", stage_strict(raw_usage(spark, data_dir), run_ts))
    return store.read("stg_usage")


def stage_permissive_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces ``stg_usage`` with permissive staging (every raw row) and returns it."""
    store = default_store(spark, data_dir, "staging-permissive")
    store.overwrite("stg_usage", stage_permissive(raw_usage(spark, data_dir)))
    return store.read("stg_usage")
