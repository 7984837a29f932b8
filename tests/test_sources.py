"""CSV delivery parsing, the table store and the streaming ingest, on rows built here."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.classic.dataframe import DataFrame

from panelkit import preset
from panelkit.operators.features import FeatureFills
from panelkit.operators.linear import LinearModel
from panelkit.plans import publish
from panelkit.sources.models import ModelRegistry
from panelkit.sources.tables import PanelStore, split_required
from panelkit.streaming.uploads import UPLOAD_SCHEMA, read_ingested, start_ingest, upload_stream

HEADER = ",".join(preset.RAW_COLUMNS)
GOOD = "h1,2010,4,Z001,Z001-2010-04,6.5,6.1,6.2,6.3,6.4,6.5,6.6,true,0,FALSE,1,false,0,0,0,0,0,0,0,0,TRUE,1500"


def uploads_df(spark, files):
    """Delivery rows: files maps upload_id -> (file_name, [records without header])."""
    rows = []
    for uid, (name, records) in files.items():
        ts = datetime(2011, 1, 1, 0, 0, uid % 60)
        rows.append((uid, name, ts, 1, HEADER.upper()))
        rows.extend((uid, name, ts, i + 2, r) for i, r in enumerate(records))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


class TestStore:
    def curated_batch(self, spark, hh_ids):
        rows = [tuple([h] + [None] * (len(preset.CURATED_COLUMNS) - 1)) for h in hh_ids]
        df = spark.createDataFrame(rows, preset.CURATED_SCHEMA)
        return (
            df.withColumn("year", F.lit(2010).cast("long"))
            .withColumn("month", F.lit(4).cast("long"))
            .withColumn("zipcode", F.lit("Z001"))
            .withColumn("mozip", F.lit("Z001-2010-04"))
            .withColumn("period_date", F.to_date(F.lit("2010-04-01")))
            .withColumn("ingestion_ts", F.lit(preset.DEFAULT_RUN_TS))
        )

    def test_create_append_by_name(self, spark, scratch):
        store = PanelStore(spark, scratch)
        assert store.create("curated_usage", preset.CURATED_SCHEMA, ["period_date"]) is True
        assert store.create("curated_usage", preset.CURATED_SCHEMA, ["period_date"]) is False
        batch = self.curated_batch(spark, ["a", "b"]).withColumn("extra", F.lit(1))
        batch = batch.select("extra", *reversed(batch.columns[:-1]))
        store.append("curated_usage", batch, ["period_date"])
        store.append("curated_usage", batch, ["period_date"])
        out = store.read("curated_usage")
        assert out.columns == preset.CURATED_COLUMNS and out.count() == 4
        with pytest.raises(ValueError):
            store.append("curated_usage", batch.drop("owner"))

    def test_required_columns_refuse(self, spark, scratch):
        store = PanelStore(spark, scratch)
        store.create("curated_usage", preset.CURATED_SCHEMA, ["period_date"])
        report = store.append_checked("curated_usage", self.curated_batch(spark, ["a", None]), partition_by=["period_date"])
        assert report.refused and "hh_id=1" in report.reason
        assert store.read("curated_usage").count() == 0
        good, bad = split_required(self.curated_batch(spark, ["a", None]))
        assert (good.count(), bad.count()) == (1, 1)

    def test_publish_survives_interruption_and_reruns(self, spark, scratch):
        store = PanelStore(spark, scratch)
        first = self.curated_batch(spark, ["a", "b", "c"])
        store.publish("curated_usage", first, partition_by=["period_date"], version="v1")
        # a run that stopped after writing its rows but before committing
        store.write_version("curated_usage", self.curated_batch(spark, ["x"]), "v2")
        assert sorted(r.hh_id for r in store.read_published("curated_usage").collect()) == ["a", "b", "c"]
        # then one complete run, twice (a rerun)
        for _ in range(2):
            store.publish("curated_usage", self.curated_batch(spark, ["a", "b"]), partition_by=["period_date"])
        assert sorted(r.hh_id for r in store.read_published("curated_usage").collect()) == ["a", "b"]

    def test_partitioned_write_keeps_order(self, spark, scratch):
        store = PanelStore(spark, scratch)
        df = self.curated_batch(spark, ["b", "a", "c"])
        v = store.overwrite("t", df, partition_by=["period_date"], cluster_by=["zipcode", "mozip", "hh_id"])
        back = store.read("t")
        assert back.columns == df.columns and sorted(back.collect()) == sorted(df.collect())
        assert os.path.isdir(os.path.join(scratch, "t", f"version={v}", "period_date=2010-04-01"))


class TestStreamIngest:
    def land(self, spark, folder, uid, name, records):
        uploads_df(spark, {uid: (name, records)}).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"upload_{uid}")
        )

    def run(self, spark, landing, out):
        q = start_ingest(
            upload_stream(spark, os.path.join(landing, "upload_*")),
            os.path.join(out, "raw"),
            os.path.join(out, "rejects"),
            os.path.join(out, "ckpt"),
        )
        q.awaitTermination()
        return sorted((r.hh_id, r.upload_id) for r in read_ingested(spark, os.path.join(out, "raw"), os.path.join(out, "rejects")).collect())

    def test_exactly_once_across_restarts(self, spark):
        landing = tempfile.mkdtemp(prefix="landing-")
        out = tempfile.mkdtemp(prefix="ingest-")
        self.land(spark, landing, 1, "a.csv", [GOOD, GOOD.replace("h1,", "h2,")])
        assert self.run(spark, landing, out) == [("h1", 1), ("h2", 1)]
        # more deliveries: a rejected file and a re-delivery under a new id
        self.land(spark, landing, 2, "b.csv", [GOOD + ",extra"])
        self.land(spark, landing, 3, "a.csv", [GOOD, GOOD.replace("h1,", "h2,")])
        assert self.run(spark, landing, out) == [("h1", 1), ("h1", 3), ("h2", 1), ("h2", 3)]
        # a stop after the last batch's rows were written but before it committed:
        # the restart replays that batch over the same files and overwrites it
        commits = os.path.join(out, "ckpt", "commits")
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
        assert self.run(spark, landing, out) == [("h1", 1), ("h1", 3), ("h2", 1), ("h2", 3)]
        # nothing new: nothing changes
        assert self.run(spark, landing, out) == [("h1", 1), ("h1", 3), ("h2", 1), ("h2", 3)]

    def test_small_files_share_a_batch(self, spark):
        landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
        for uid in (1, 2, 3):
            self.land(spark, landing, uid, "a.csv", [GOOD])
        assert self.run(spark, landing, out) == [("h1", 1), ("h1", 2), ("h1", 3)]
        assert [f for f in os.listdir(os.path.join(out, "raw")) if f.startswith("batch_id=")] == ["batch_id=0"]


def test_empty_publish_reads_back(spark, scratch):
    store = PanelStore(spark, scratch)
    empty = spark.createDataFrame([], preset.CURATED_SCHEMA)
    store.publish("curated_usage", empty, partition_by=["period_date"])
    back = PanelStore(spark, scratch).read_published("curated_usage")
    assert back.columns == preset.CURATED_COLUMNS and back.count() == 0


def test_batch_appended_twice_is_laid_out_once(spark, scratch, monkeypatch):
    schema = T.StructType([T.StructField(name, kind) for name, kind in preset.RAW_FIELDS])
    known = [{"hh_id": f"h{i}", "year": 2010, "month": 4 + i % 5, "zipcode": "Z1", "mozip": "Z1-a", "lusage": float(i)} for i in range(20)]
    rows = [tuple(r.get(name) for name in preset.RAW_COLUMNS) for r in known]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/raw_usage.parquet")
    shuffled, apply = [], DataFrame.repartitionByRange
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda df, *keys: shuffled.append(keys) or apply(df, *keys))
    found = publish.append_curated(spark, scratch).collect()
    assert sorted(r["hh_id"] for r in found) == sorted(2 * [r["hh_id"] for r in known])
    assert len(shuffled) == 1


def test_stored_evaluation_is_computed_by_several_tasks(spark, scratch):
    model = LinearModel(FeatureFills({"month": 6.0}, {}), 1.0, {"month": 2.0}, {}, 4)
    registry = ModelRegistry(spark, scratch)
    registry.save_linear("usage", model, spark.range(0, 4, 1, 4).select(F.spark_partition_id().alias("task")))
    assert sorted(r["task"] for r in registry.evaluation("usage").collect()) == [0, 1, 2, 3]
