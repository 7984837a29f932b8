"""Panel tables stored as Parquet under one dataset folder.

A :class:`PanelStore` is a namespace: one folder per table under ``root``.
It offers the writes the jobs need:

* ``create`` makes an empty typed table if it does not exist yet;
* ``overwrite`` (also ``publish``) replaces a table, optionally partitioned by
  period and clustered on keys, such that readers keep seeing the previous
  version until the new one is complete and a rerun or a restart after a
  crash leaves exactly one copy of each row;
* ``append`` adds rows by the target's column names and order.

``root`` should be on storage every executor and the driver share (the
cluster's checkpoint or warehouse folder), never a machine-local directory.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from panelkit import preset
from panelkit.operators.latest import latest_per_key
from panelkit.operators.quality import required_field_violations

log = logging.getLogger(__name__)

COMMITS = "_commits"
VERSION = "version"
# Clustered rows take about a quarter less space than with Spark's default.
COMPRESSION = "zstd"


class RequiredFieldError(ValueError):
    """A write was refused because a required column holds NULL."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        bad = ", ".join(f"{c}={n}" for c, n in counts.items() if n)
        super().__init__(f"refused to write {table}: NULL in required columns ({bad})")


@dataclass
class WriteReport:
    table: str
    rows: int
    refused: bool = False
    reason: str | None = None


class PanelStore:
    """Tables of one dataset (a namespace) under ``root``.

    Every table is a sequence of versions: ``<root>/<table>/version=<id>/``
    folders plus an append-only commit log ``<root>/<table>/_commits``. A
    replacement writes a new version folder and then commits it; readers
    follow the latest commit, so they see either the previous or the new
    table, never a partial one. Nothing is ever deleted: superseded versions
    stay on storage until an operator removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Paths and reads -------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.path(name)}/{VERSION}={version}"

    def exists(self, name: str) -> bool:
        """Whether the table has a committed version."""
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The latest committed version of ``name``, in its declared column order."""
        current = self.current_version(name)
        if current is None:
            raise FileNotFoundError(f"{name} has no committed version under {self.root}")
        version, schema = current
        df = self.spark.read.schema(schema).parquet(self.version_path(name, version))
        return df.select(*schema.fieldNames())

    def schema(self, name: str) -> T.StructType:
        current = self.current_version(name)
        if current is None:
            raise FileNotFoundError(f"{name} has no committed version under {self.root}")
        return current[1]

    # Writes --------------------------------------------------------------------

    def create(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> bool:
        """Creates an empty table with ``schema`` unless one exists; True if created."""
        if self.exists(name):
            return False
        version = new_version()
        self.write_version(name, self.spark.createDataFrame([], schema), version, partition_by)
        self.commit(name, version, schema)
        return True

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        version: str | None = None,
    ) -> str:
        """Replaces table ``name`` with ``df`` as a new committed version; returns its id.

        With ``partition_by`` the rows are range-partitioned on the partition
        and cluster keys (so a hot period is split over many tasks, each
        writing one sorted key range) and sorted within each task. A run that
        stops before the commit leaves an unreferenced folder; a rerun writes a
        fresh version, so no row is ever published twice.
        """
        version = version or new_version()
        out = df
        keys = [*partition_by, *cluster_by]
        if keys:
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        self.write_version(name, out, version, partition_by)
        self.commit(name, version, df.schema)
        return version

    publish = overwrite

    def merge(self, name: str, df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        """Adds ``df`` to table ``name``, keeping one row per ``keys``: the last by ``order``.

        Returns the merged table. Batches may come in any order and more than once; the result is
        the same as from all of them together. The merged rows replace the table as a new version,
        so readers see it before or after the merge. Creates the table if there is none.
        """
        rows = latest_per_key(df, keys, order)
        if self.exists(name):
            rows = latest_per_key(self.read(name).unionByName(rows), keys, order)
        self.overwrite(name, rows)
        return self.read(name)

    def register(self, *names: str) -> None:
        """Makes the current versions of the tables queryable by name in SQL."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def sql(self, statement: str, *names: str) -> DataFrame:
        """The result of a SQL statement that reads the named tables of this store."""
        self.register(*names)
        return self.spark.sql(statement)

    def describe(self, name: str) -> DataFrame:
        """One row per column of ``name``, in order, as stored with the table: type, required flag, description."""
        rows = [
            (i, f.name, f.dataType.simpleString(), bool(f.metadata.get("required", False)), f.metadata.get("comment"))
            for i, f in enumerate(self.schema(name).fields, start=1)
        ]
        return self.spark.createDataFrame(
            rows, "position long, column_name string, data_type string, required boolean, description string"
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        laid_out: bool = False,
    ) -> None:
        """Appends ``df`` to the current version by the target's column names, in its order.

        Partition and cluster keys lay the new rows out as in :meth:`overwrite`. With ``laid_out``,
        ``df`` is read from a table with that layout: its rows are only sorted within each task.

        Extra columns are dropped; a target column missing from ``df`` is an error.
        """
        current = self.current_version(name)
        if current is None:
            raise FileNotFoundError(f"cannot append to {name}: it does not exist under {self.root}")
        version, target = current
        missing = [f.name for f in target.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"cannot append to {name}: missing columns {missing}")
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        if keys := [*partition_by, *cluster_by]:
            rows = (rows if laid_out else rows.repartitionByRange(*keys)).sortWithinPartitions(*keys)
        rows.write.mode("append").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(self.version_path(name, version))

    def append_checked(
        self,
        name: str,
        df: DataFrame,
        required: Sequence[str] = preset.REQUIRED_COLUMNS,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> WriteReport:
        """Appends unless a required column holds NULL; then refuses and leaves the table unchanged."""
        counts = null_counts(df, required)
        if any(counts.values()):
            err = RequiredFieldError(name, counts)
            log.warning("%s", err)
            return WriteReport(name, 0, refused=True, reason=str(err))
        self.append(name, df, partition_by, cluster_by)
        return WriteReport(name, -1)

    # Versions ------------------------------------------------------------------

    def write_version(self, name: str, df: DataFrame, version: str, partition_by: Sequence[str] = ()) -> None:
        """Writes one version's rows into a new folder (not visible to readers until committed)."""
        df.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(self.version_path(name, version))

    def commit(self, name: str, version: str, schema: T.StructType) -> None:
        """Makes ``version`` the current one with an append-only commit record.

        The record carries the table schema, so an empty version (which has no
        data files to infer it from) reads back with its columns.
        """
        record = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc), schema.json())],
            "version string, committed_at timestamp, schema string",
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/{COMMITS}")

    def current_version(self, name: str) -> tuple[str, T.StructType] | None:
        """The latest committed version of ``name`` and its schema, or None.

        The log is read every time, since another store may have replaced the table.
        """
        try:
            commits = self.spark.read.parquet(f"{self.path(name)}/{COMMITS}")
        except AnalysisException:
            return None
        row = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
        if row is None:
            return None
        return row["version"], T.StructType.fromJson(json.loads(row["schema"]))

    read_published = read


def described(df: DataFrame, schema: T.StructType = preset.CURATED_SCHEMA) -> DataFrame:
    """``df`` with the descriptions and required flags that ``schema`` has for its columns."""
    known = {f.name: f.metadata for f in schema.fields}
    return df.select(*[F.col(c).alias(c, metadata=known[c]) if c in known else F.col(c) for c in df.columns])


def new_version() -> str:
    """A unique, time-ordered version id."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def null_counts(df: DataFrame, required: Sequence[str] = preset.REQUIRED_COLUMNS) -> dict[str, int]:
    """NULL count per required column, in one aggregate over one scan."""
    rows = required_field_violations(df, required).collect()
    return {r["column_name"]: r["n_null"] for r in rows}


def split_required(
    df: DataFrame, required: Sequence[str] = preset.REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column present, rows with a NULL required column)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)
