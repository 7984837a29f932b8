"""Deliveries compared with Python's csv module, loading by location, and tables shared by two stores."""

import csv
import io
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.linear import fit_linear
from panelkit.operators.quantiles import exact_median
from panelkit.plans.publish import load_csv_files
from panelkit.sources.tables import PanelStore
from panelkit.streaming.uploads import UPLOAD_SCHEMA, read_ingested, start_ingest, upload_stream
from tests.compare import assert_same_rows

WIDTH = len(preset.RAW_FIELDS)


def parsed_by_python(texts):
    """Rows of the files (one text each) whose records all parse, as Python reads them."""
    out = []
    for text in texts:
        rows = []
        try:
            for record in list(csv.reader(io.StringIO(text, newline="")))[1:]:
                if len(record) > WIDTH:
                    raise ValueError("too many fields")
                record += [""] * (WIDTH - len(record))
                row = []
                for value, (_, kind) in zip(record, preset.RAW_FIELDS):
                    if value == "":
                        row.append(None)
                    elif kind.typeName() == "boolean":
                        row.append({"true": True, "1": True, "false": False, "0": False}[value.lower()])
                    else:
                        row.append({"long": int, "double": float, "string": str}[kind.typeName()](value))
                rows.append(tuple(row))
        except (ValueError, KeyError):
            continue
        out += rows
    return out


def delivered_files(folder):
    table = pq.read_table(os.path.join(folder, "usage_uploads.parquet")).to_pandas().sort_values(["upload_id", "line_no"])
    return ["".join(r + "\n" for r in rows) for _, rows in table.groupby("upload_id")["record"]]


def test_files_load_by_location(spark, data_root, scratch):
    # Made up for the test: an empty first field, a quoted newline and comma, a short record.
    header = ",".join(n.upper() for n, _ in preset.RAW_FIELDS)
    made_up = [
        f'{header}\n,2010,4,Z001\n"a ""b"",\nc",2010,5,Z002,Z002-2010-05,6.5\n',
        f"{header}\nh1,2010,4\nh2,n/a,4\n",
        f"{header}\nh3,2010,4{',' * WIDTH}\n",
    ]
    texts = made_up + delivered_files(os.path.join(data_root, "sf0.01"))
    for i, text in enumerate(texts):
        os.makedirs(os.path.join(scratch, str(i % 2)), exist_ok=True)
        with open(os.path.join(scratch, str(i % 2), f"{i}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = load_csv_files(spark, scratch)
    assert got.columns == preset.RAW_COLUMNS
    assert_same_rows(got.collect(), parsed_by_python(texts))


def test_two_stores_keep_every_row(spark, scratch):
    a, b = PanelStore(spark, scratch), PanelStore(spark, scratch)
    a.overwrite("t", spark.range(3))
    b.overwrite("t", spark.range(5))
    a.append("t", spark.range(10, 12))
    assert PanelStore(spark, scratch).read("t").count() == 7
    b.register("t")
    assert spark.sql("SELECT count(*) FROM t").first()[0] == 7


def test_one_month_is_written_by_several_tasks(spark, scratch):
    store = PanelStore(spark, scratch)
    rows = spark.range(4000).select(F.lit("2010-04-01").cast("date").alias("period_date"), F.col("id").cast("string").alias("zipcode"))
    version = store.overwrite("t", rows, ["period_date"], ["zipcode"])
    month = os.path.join(scratch, "t", f"version={version}", "period_date=2010-04-01")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        store.append("t", rows, ["period_date"], ["zipcode"])
    finally:
        spark.conf.set(conf, before)
    assert sum(f.endswith(".parquet") for f in os.listdir(month)) > 4
    assert store.read("t").count() == 8000


def test_upload_split_over_batches_is_rejected_whole(spark, scratch):
    good = "h1,2010,4"
    parts = [[(1, "a.csv", None, 1, "hh_id"), (1, "a.csv", None, 2, good)], [(1, "a.csv", None, 3, "h2,n/a,4"), (2, "b.csv", None, 2, good)]]
    out = [os.path.join(scratch, x) for x in ("raw", "rejects", "ckpt")]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, f"in_{i}"))
        start_ingest(upload_stream(spark, os.path.join(scratch, "in_*")), *out).awaitTermination()
    assert [r.upload_id for r in read_ingested(spark, *out[:2]).collect()] == [2]


def test_medians_of_one_large_and_many_small_groups(spark):
    large = [("big", float(x)) for x in [-1.7e308, 1.7e308, *range(999)]]
    small = [(f"g{i}", float(i + j)) for i in range(50) for j in range(4)] + [(None, 5.0), (None, None)]
    df = spark.createDataFrame(large + small, "k string, v double")
    got = {r.k: r["median"] for r in exact_median(df, "v", ["k"], max_group_values=100, buckets=8).collect()}
    assert got == {"big": 499.0, None: 5.0} | {f"g{i}": i + 1.5 for i in range(50)}


def test_least_squares_takes_the_smallest_weights(spark):
    rng = np.random.default_rng(3)
    zips = rng.integers(0, 40, 600)
    cell = zips * 3 + rng.integers(0, 3, 600)
    size = rng.integers(500, 4000, 600)
    y = 0.001 * size + zips * 0.1 + rng.normal(0, 0.1, 600)
    rows = [(float(a), int(s), f"z{z:02}", f"m{c:03}") for a, s, z, c in zip(y, size, zips, cell)]
    df = spark.createDataFrame(rows, "y double, size long, zip string, cell string")
    model = fit_linear(df, "y", 0.0, ["size"], ["zip", "cell"])
    names = [sorted({r[i] for r in rows}) for i in (2, 3)]
    x = np.column_stack([size, *[[r[i] == v for r in rows] for i, vs in zip((2, 3), names) for v in vs]]).astype(float)
    centred = x - x.mean(axis=0)
    want = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
    got = [model.numeric["size"], *[model.categorical[c][v] for c, vs in zip(("zip", "cell"), names) for v in vs]]
    assert np.allclose(got, want, atol=1e-7)
