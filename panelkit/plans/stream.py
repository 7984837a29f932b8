"""The streaming ingest job over a data folder's delivery table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.publish import default_store
from panelkit.streaming.uploads import read_ingested, start_ingest, upload_stream


def upload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the delivery records of ``data_dir`` into the raw panel and returns what
    has been ingested. Progress is kept, so calling it again resumes: files already
    ingested are not read again and no row appears twice."""
    store = default_store(spark, data_dir, "stream")
    raw_path = store.path("raw_usage")
    query = start_ingest(
        upload_stream(spark, os.path.join(data_dir, "usage_uploads*.parquet")),
        raw_path,
        store.path("upload_rejects"),
        store.path("_checkpoints/upload_ingest"),
    )
    query.awaitTermination()
    return read_ingested(spark, raw_path, store.path("upload_rejects"))
