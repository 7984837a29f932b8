"""Merging deliveries, left-out medians, stored descriptions and validation over time."""

import os
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.latest import latest_per_key, reading_order
from panelkit.operators.left_out import median_backtest
from panelkit.operators.regression import errors_by
from panelkit.plans import layers, models, readings
from panelkit.plans.inputs import read_table
from panelkit.sources.tables import PanelStore
from tests.compare import assert_same_rows


def test_merge_does_not_depend_on_order_or_batches(spark, data_root, scratch):
    all_readings = read_table(spark, os.path.join(data_root, "odd"), "usage_readings").persist()
    once = PanelStore(spark, f"{scratch}/once")
    want = readings.merge_readings(once, all_readings).collect()
    parts = PanelStore(spark, f"{scratch}/parts")
    batches = [all_readings.where(F.col("reading_id") % 3 == i) for i in (2, 0, 1, 0)]
    for batch in batches:
        merged = readings.merge_readings(parts, batch)
    assert_same_rows(merged.collect(), want)
    assert_same_rows(parts.read("readings_quarantine").collect(), once.read("readings_quarantine").collect())
    assert merged.groupBy(*preset.KEY_COLUMNS).count().where("count > 1").isEmpty()


def test_usage_beats_none_then_the_latest_wins(spark):
    day = datetime(2010, 5, 1)
    rows = [
        ("a", 2010, 5, 1.0, day, 4), ("a", 2010, 5, 2.0, day + timedelta(1), 2), ("a", 2010, 5, 3.0, day + timedelta(1), 3),
        ("a", 2010, 5, None, day + timedelta(9), 9), ("b", 2010, 5, None, day, 5), ("b", 2010, 5, None, day + timedelta(1), 6),
        (None, 2010, 5, 7.0, day, 7), (None, 2010, 5, 8.0, day, 8),
    ]
    df = spark.createDataFrame(rows, "hh_id string, year long, month long, lusage double, received_at timestamp, reading_id long")
    got = {r["hh_id"]: r["reading_id"] for r in latest_per_key(df, preset.KEY_COLUMNS, reading_order()).collect()}
    assert got == {"a": 3, "b": 6, None: 8}


@pytest.mark.parametrize("seed", range(3))
def test_left_out_medians_equal_a_median_per_row(spark, seed):
    rng = random.Random(seed)
    # Few distinct values, so that ties meet the middle; some groups have one or two rows.
    rows = [
        (2010, rng.choice([4, 5]), f"Z{int(rng.expovariate(0.4))}", f"m{int(rng.expovariate(0.2))}", rng.choice([None, *range(5), 2.5]))
        for _ in range(150)
    ]
    rows = [(y, m, z, c, None if v is None else float(v)) for y, m, z, c, v in rows]
    known = [r for r in rows if r[4] is not None]
    errors = {}
    for i, r in enumerate(known):
        others = known[:i] + known[i + 1 :]
        groups = [
            [o[4] for o in others if o[:2] == r[:2] and o[3] == r[3]], [o[4] for o in others if o[1:3] == r[1:3]], [o[4] for o in others],
        ]
        tier = next(t for t, g in enumerate(groups, 1) if g)
        errors.setdefault(tier, []).append(statistics.median(groups[tier - 1]) - r[4])
    want = [(t, len(e), np.mean(np.abs(e)), np.sqrt(np.mean(np.square(e))), np.mean(e)) for t, e in sorted(errors.items())]
    df = spark.createDataFrame(rows, "year long, month long, zipcode string, mozip string, lusage double")
    for options in ({}, {"max_group_values": 4, "buckets": 3, "max_group_hint": 1000}):
        assert_same_rows([tuple(r) for r in median_backtest(df, **options).collect()], want, ordered=True)


def test_a_single_value_has_no_fill(spark):
    df = spark.createDataFrame([(2010, 4, "Z1", "m", 1.0), (2010, 4, "Z1", "m", None)], "year long, month long, zipcode string, mozip string, lusage double")
    assert median_backtest(df).collect() == [] and median_backtest(df.limit(0)).collect() == []


def test_dictionary_comes_from_the_stored_table(spark, data_root):
    rows = layers.curated_data_dictionary(spark, os.path.join(data_root, "odd")).collect()
    assert [r["column_name"] for r in rows] == preset.CURATED_COLUMNS and [r["position"] for r in rows] == list(range(1, 32))
    assert {r["column_name"] for r in rows if r["required"]} == set(preset.REQUIRED_COLUMNS)
    assert all(r["description"] for r in rows) and all(r["n_null"] == 0 for r in rows if r["required"])
    kinds = {r["column_name"]: r["data_type"] for r in rows}
    assert (kinds["year"], kinds["owner"], kinds["period_date"], kinds["ingestion_ts"]) == ("bigint", "boolean", "date", "timestamp")
    tags = {r["column_name"]: r["policy_tag"] for r in rows}
    assert tags["hh_id"] == "pseudonymous_id" and tags["income2"] == "pii_low" and tags["lusage"] is None


def test_errors_by_month(spark):
    df = spark.createDataFrame([(4, 1.0, 2.0), (4, 3.0, 3.0), (5, 2.0, 1.0), (5, 2.0, 2.0)], "month long, lusage double, prediction double")
    got = {r["month"]: tuple(r)[1:] for r in errors_by(df, ["month"], prediction="prediction").collect()}
    assert got == {4: (2, 0.5, -0.5, 0.5), 5: (2, 0.5, 0.5, None)}


def test_validation_covers_every_later_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = models.out_of_time_validation(spark, folder).collect()
    tested = models.labelled(spark, folder).where("year = 2011").groupBy("month").count().collect()
    assert {r["month"]: r["n_test"] for r in got} == {r["month"]: r["count"] for r in tested}
    assert all(r["mae"] >= abs(r["bias"]) for r in got)
