"""Streaming ingest of CSV deliveries into the raw panel, exactly once.

Delivered records arrive as Parquet files of delivery rows (``upload_id``,
``file_name``, ``received_at``, ``line_no``, ``record``); an upload
may span several files. A file-source stream picks new files up in arrival order, and
each micro-batch goes through the same parser and per-file acceptance as the
batch loader: accepted uploads are appended to the raw panel, rejected ones to
a reject report.

Exactly once: the stream's checkpoint records which files each batch read.
The sink writes a batch's rows to a fresh attempt folder under its batch id
and then appends a commit record (batch id, attempt); readers take, per batch,
only the latest committed attempt. A stop at any point followed by a restart
re-runs at most the unfinished batch over the same files, and whatever an
earlier attempt left behind is simply not read: no loss and no repeats, and
nothing is deleted. A file delivered again under a new upload id is new input
and is loaded again.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from panelkit import preset
from panelkit.sources import csv_records
from panelkit.sources.tables import COMMITS, new_version

log = logging.getLogger(__name__)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


# Size of the files that one batch takes; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20


def upload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivery records from the Parquet files at ``source`` (a folder or a glob).

    A batch takes files of up to ``BATCH_BYTES``, so many small files don't make many batches;
    ``max_files_per_trigger`` limits their number instead.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(UPLOAD_SCHEMA).options(**limit).parquet(source)


class RawPanelSink:
    """``foreachBatch`` sink: accepted uploads to ``raw_path``, rejects to ``reject_path``.

    Each attempt at a batch writes ``batch_id=<id>/attempt=<new id>`` folders and
    then commits them, which makes a replayed batch idempotent for readers.
    """

    def __init__(self, raw_path: str, reject_path: str):
        self.raw_path = raw_path.rstrip("/")
        self.reject_path = reject_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        attempt = new_version()
        parsed = csv_records.parse_records(batch).persist()
        rows = csv_records.accepted_rows(parsed, keep_upload_id=True)
        rows.write.mode("errorifexists").parquet(f"{self.raw_path}/batch_id={batch_id}/attempt={attempt}")
        report = csv_records.load_report(batch, parsed).where(F.col("status") == "rejected")
        report.write.mode("errorifexists").parquet(f"{self.reject_path}/batch_id={batch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame(
            [(batch_id, attempt, datetime.now(timezone.utc))], "batch_id long, attempt string, committed_at timestamp"
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.raw_path}/{COMMITS}")
        log.info("batch %s: %s uploads rejected (see %s)", batch_id, report.count(), self.reject_path)
        parsed.unpersist()
        batch.unpersist()


def start_ingest(
    records: DataFrame,
    raw_path: str,
    reject_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the ingest query; with ``available_now`` it drains what is there and stops."""
    writer = (
        records.writeStream.foreachBatch(RawPanelSink(raw_path, reject_path))
        .option("checkpointLocation", checkpoint)
        .queryName("panel_upload_ingest")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, raw_path: str, reject_path: str) -> DataFrame:
    """The raw rows ingested so far, each tagged with its ``upload_id``.

    An upload can reach the stream in several batches; if any of them found a bad record,
    none of its rows are returned. Batches are read as one partitioned table and joined to
    the commit log, so the number of batches never reaches the driver.
    """
    schema = T.StructType([*preset.RAW_SCHEMA.fields, T.StructField("upload_id", T.LongType())])
    try:
        commits = spark.read.parquet(f"{raw_path}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    batch = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]

    def committed(path: str, columns: list[T.StructField]) -> DataFrame:
        rows = spark.read.schema(T.StructType([*columns, *batch])).parquet(path)
        return rows.join(latest, ["batch_id", "attempt"], "left_semi")

    rejected = committed(reject_path, [schema["upload_id"]]).select("upload_id").distinct()
    return committed(raw_path, schema.fields).join(rejected, "upload_id", "left_anti").select(*schema.fieldNames())
