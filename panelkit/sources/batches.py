"""A stored table that grows by many small appends and is kept compact meanwhile.

Every append has a name. Its rows are written to a folder of their own, a *part*; a record in
the table's log then makes them visible, all at once. Compaction writes the rows of several
small parts into one new part, whose record lists all their names.

Nothing is locked, changed or deleted. Readers choose parts from the log such that each name is
covered exactly once. That holds for any set of records, so writers and compactions may
overlap, stop midway or be repeated in any order.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_COLUMNS = "part string, names array<string>, n_rows long"
# Compaction aims at files of so many rows, and leaves parts alone that have at least as many.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Part:
    """One folder of rows and the names of the appends that they came with."""

    part: str
    names: tuple[str, ...]
    n_rows: int


def covering(parts: Iterable[Part]) -> list[Part]:
    """Parts that hold every appended name exactly once, those with the most names first.

    Every name has a part of its own, so what a skipped part holds is found in smaller ones.
    """
    chosen, covered = [], set()
    for p in sorted(parts, key=lambda p: (-len(p.names), p.part)):
        if covered.isdisjoint(p.names):
            chosen.append(p)
            covered.update(p.names)
    return chosen


def log_folder(names: list[str]) -> str:
    """Where the log keeps the records of one append, or of all compactions."""
    return f"append-{hashlib.sha256(names[0].encode()).hexdigest()}" if len(names) == 1 else "compactions"


class BatchTable:
    """Rows of ``schema`` under ``root``, a folder that all executors share; a new folder is an empty table."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def log(self, folder: str = "") -> list[Part]:
        """All records so far, one per append and compaction, or those in one ``folder`` of the log."""
        reader = self.spark.read.schema(LOG_COLUMNS).option("recursiveFileLookup", True)
        try:
            rows = reader.parquet(f"{self.root}/log/{folder}").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [Part(r["part"], tuple(r["names"]), r["n_rows"]) for r in rows]

    def rows(self, parts: Iterable[Part]) -> DataFrame:
        paths = [f"{self.root}/parts/{p.part}" for p in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The rows of all appends that have ended by now."""
        return self.rows(covering(self.log()))

    def append(self, name: str, df: DataFrame) -> bool:
        """Adds the rows of ``df`` under ``name``; False, and no change, if that name was added before.

        An append that failed or whose outcome is unknown is simply sent again under its name.
        Columns are taken by name; further ones are left out.
        """
        # Only the name's own records are read, so an append takes as long however many came before.
        if self.log(log_folder([name])):
            return False
        self.add(df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]), [name])
        return True

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> bool:
        """Writes the rows of all small parts into fewer files; False if there are not two such parts."""
        small = [p for p in covering(self.log()) if p.n_rows < rows_per_file]
        if len(small) < 2:
            return False
        files = max(1, math.ceil(sum(p.n_rows for p in small) / rows_per_file))
        self.add(self.rows(small).coalesce(files), sorted(n for p in small for n in p.names))
        return True

    def add(self, df: DataFrame, names: list[str]) -> None:
        """Writes a part, then the record that makes it visible."""
        part = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/parts/{part}")
        written = Part(part, tuple(names), 0)
        record = self.spark.createDataFrame([(part, names, self.rows([written]).count())], LOG_COLUMNS)
        # A folder for each record: Spark writes that share a folder disturb each other.
        record.coalesce(1).write.parquet(f"{self.root}/log/{log_folder(names)}/{part}")
