"""Operator edge cases on small tables built here, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import pearson
from panelkit.operators import impute, insights, quality, quantiles, sampling, staging
from panelkit.operators.quantiles import exact_percentiles
from tests.compare import assert_same_rows

CASCADE_SCHEMA = "hh_id string, year bigint, month bigint, zipcode string, mozip string, lusage double"


def brute_percentile(values, p):
    xs = sorted(values)
    if not xs:
        return None
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


class TestExactPercentiles:
    def test_small_case(self, spark):
        df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
        row = exact_percentiles(df, "x", [0.25, 0.5, 0.75], names=["q1", "q2", "q3"]).first()
        assert (row.q1, row.q2, row.q3, row.n_observed) == (1.75, 2.5, 3.25, 4)

    @pytest.mark.parametrize("limit", [1, 7, 50, 10_000])
    def test_refined_equals_brute_force(self, spark, limit):
        rng = random.Random(7)
        rows = []
        for g in ["hot", "warm", "cold", "empty", None]:
            n = {"hot": 900, "warm": 60, "cold": 3, "empty": 0, None: 25}[g]
            for _ in range(n):
                # repeated values, a far outlier and ties
                v = rng.choice([rng.gauss(6.5, 0.4), 6.5, 0.0, 10.7, round(rng.random(), 2)])
                rows.append((g, v))
            if g == "empty":
                rows.append((g, None))
        df = spark.createDataFrame(rows, "g string, x double").repartition(5)
        probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
        names = [f"p{i}" for i in range(len(probs))]
        got = {
            r.g: r for r in exact_percentiles(df, "x", probs, ["g"], names, max_group_values=limit, buckets=4).collect()
        }
        assert set(got) == {"hot", "warm", "cold", "empty", None}
        for g in got:
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g].n_observed == len(vals)
            for p, nm in zip(probs, names):
                want = brute_percentile(vals, p)
                if want is None:
                    assert got[g][nm] is None
                else:
                    assert got[g][nm] == pytest.approx(want, abs=1e-12)

    def test_global_refined(self, spark):
        vals = [float(v % 97) / 3 for v in range(2001)]
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        row = exact_percentiles(df, "x", [0.5], names=["m"], max_group_values=10, buckets=3).first()
        assert row.m == pytest.approx(brute_percentile(vals, 0.5))

    def test_constant_and_empty(self, spark):
        df = spark.createDataFrame([(5.0,)] * 30, "x double")
        assert exact_percentiles(df, "x", [0.5], names=["m"], max_group_values=2).first().m == 5.0
        empty = spark.createDataFrame([], "x double")
        row = exact_percentiles(empty, "x", [0.5], names=["m"]).first()
        assert row.m is None and row.n_observed == 0

    def test_values_of_a_large_group_stay_in_their_tasks(self, spark, monkeypatch):
        tasks = []

        def refined(vals, *args, narrow=quantiles._refined):
            tasks.append(vals.select(F.spark_partition_id()).distinct().count())
            return narrow(vals, *args)

        monkeypatch.setattr(quantiles, "_refined", refined)
        df = spark.range(0, 4000, 1, 4).select((F.col("id") % 1).alias("g"), F.col("id").cast("double").alias("x"))
        # The size of a large table's groups is not known beforehand, so Spark would not broadcast them by itself.
        conf = "spark.sql.autoBroadcastJoinThreshold"
        before = spark.conf.get(conf)
        spark.conf.set(conf, -1)
        try:
            assert exact_percentiles(df, "x", [0.5], ["g"], ["m"], max_group_values=100).first().m == 1999.5
        finally:
            spark.conf.set(conf, before)
        assert tasks == [4]

    def test_values_of_a_large_group_are_not_stored(self, spark, monkeypatch):
        df = spark.range(0, 4000, 1, 4).select((F.col("id") % 1).alias("g"), F.col("id").cast("double").alias("x"))
        kept, persist = [], type(df).persist
        monkeypatch.setattr(type(df), "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
        assert exact_percentiles(df, "x", [0.5], ["g"], ["m"], max_group_values=100).first().m == 1999.5
        assert kept and not any("_v" in columns for columns in kept)


class TestCascade:
    ROWS = [
        ("a", 2010, 4, "Z1", "M1", 6.0),
        ("b", 2010, 4, "Z1", "M1", 7.0),
        ("c", 2010, 4, "Z1", "M1", None),
        ("d", 2011, 4, "Z1", "M2", None),
        ("e", 2010, 4, "Z1", None, 9.0),
        ("f", 2010, 4, "Z1", None, None),
        ("g", 2010, 5, "Z2", "M3", None),
        ("h", 2010, 6, "Z3", "M4", 10.0),
    ]

    def test_tiers_and_values(self, spark):
        df = spark.createDataFrame(self.ROWS, CASCADE_SCHEMA)
        got = {r.hh_id: (r.lusage, r.tier) for r in impute.cascade_fill_report(df).collect()}
        assert got["c"] == (6.5, 1)
        assert got["d"] == (7.0, 2)
        # a NULL cell skips tier 1; a window over NULL keys would give 9.0
        assert got["f"] == (7.0, 2)
        assert got["g"] == (8.0, 3)
        assert got["a"] == (6.0, 0) and got["h"] == (10.0, 0)

    def test_provenance_and_counts(self, spark):
        df = spark.createDataFrame(self.ROWS, CASCADE_SCHEMA)
        out = impute.impute_median_cascade(df).collect()
        assert len(out) == len(self.ROWS)
        for r in out:
            orig = dict((x[0], x[5]) for x in self.ROWS)[r.hh_id]
            assert r.was_imputed == (orig is None)
            assert r.impute_strategy == (preset.MEDIAN_STRATEGY if orig is None else None)
            if orig is not None:
                assert r.lusage == orig
        counts = {r.tier: r.n for r in impute.tier_counts(df).collect()}
        assert counts == {0: 4, 1: 1, 2: 2, 3: 1}

    def test_no_observed_values(self, spark):
        df = spark.createDataFrame([("a", 2010, 4, "Z1", "M1", None)], CASCADE_SCHEMA)
        r = impute.impute_median_cascade(df).first()
        assert r.lusage is None and r.was_imputed is True
        assert impute.cascade_fill_report(df).first().tier is None

    def test_large_group_path_gives_the_same_fill(self, spark, data_root):
        from panelkit.plans.inputs import strict_staging

        staged = strict_staging(spark, f"{data_root}/sf0.001")
        small = impute.cascade_fill_report(staged).collect()
        forced = impute.cascade_fill_report(staged, max_group_values=5, buckets=4).collect()
        assert_same_rows(forced, small, rel=0.0, digits=12)

    def test_unchanged_by_partitioning(self, spark):
        df = spark.createDataFrame(self.ROWS * 3, CASCADE_SCHEMA)
        a = sorted(impute.impute_median_cascade(df).collect())
        b = sorted(impute.impute_median_cascade(df.repartition(7)).collect())
        assert a == b


def test_staging_filter_and_rejects(spark):
    schema = "year bigint, month bigint, zipcode string, mozip string"
    rows = [(2010, 4, "Z", "M"), (2011, 8, "Z", "M"), (2010, 3, "Z", "M"), (2012, 9, "Z", "M"),
            (2010, 13, "Z", "M"), (None, None, "Z", "M"), (2010, 5, None, "M"), (2011, 5, "Z", None)]
    raw = spark.createDataFrame(rows, schema)
    for name, dtype in preset.RAW_FIELDS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast(dtype))
    kept = staging.stage_strict(raw)
    assert kept.count() == 2
    reasons = sorted(r.reason for r in staging.staging_rejects(raw).collect())
    assert reasons == ["bad_month", "bad_month", "bad_year", "bad_year", "no_mozip", "no_zipcode"]
    checks = quality.dq_suite(staging.stage_permissive(raw)).first()
    assert (checks.bad_month, checks.bad_year) == (3, 1)
    dates = {(r.year, r.month): r.period_date for r in staging.stage_permissive(raw).collect()}
    assert dates[(2010, 13)] is None and str(dates[(2010, 4)]) == "2010-04-01"


def test_one_hot_clashes(spark):
    rows = [(False, False), (True, False), (True, None), (None, None), (True, True)]
    df = spark.createDataFrame(rows, "hhsize2 boolean, hhsize3 boolean")
    for f in ["hhsize4", "hhsize5plus", *preset.INCOME_FLAGS, "lusage", "children", "size_sqft", "month", "year"]:
        df = df.withColumn(f, F.lit(None).cast("boolean" if "size" in f or "income" in f else "double"))
    df = df.withColumn("children", F.lit(None).cast("boolean")).withColumn("size_sqft", F.lit(None).cast("long"))
    assert quality.dq_suite(df).first().bad_hhsize == 1


def test_correlation_guards(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (10.0, None)], "y double, x double")
    assert df.agg(pearson("y", "x")).first()[0] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "y double, x double")
    assert const.agg(pearson("y", "x")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    assert one.agg(pearson("y", "x")).first()[0] is None


class TestHistogram:
    def test_edges(self, spark):
        df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
        rows = insights.histogram(df, "v", 3).collect()
        assert [r.n for r in rows] == [1, 1, 2]
        assert rows[0].lo == 1.0 and rows[-1].hi == 4.0

    def test_matches_numpy(self, spark):
        rng = np.random.default_rng(3)
        vals = list(np.round(rng.normal(6.5, 0.5, 3000), 6)) + [0.0, 10.9, 10.9]
        df = spark.createDataFrame([(float(v),) for v in vals], "v double")
        counts, edges = np.histogram(vals, bins=50)
        rows = insights.histogram(df, "v", 50).collect()
        assert [r.n for r in rows] == list(counts)
        assert [r.lo for r in rows] == pytest.approx(list(edges[:-1]), abs=0)

    def test_single_value_and_empty(self, spark):
        df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
        rows = insights.histogram(df, "v", 4).collect()
        assert rows[0].lo == 1.5 and rows[-1].hi == 2.5 and sum(r.n for r in rows) == 2
        empty = spark.createDataFrame([(None,)], "v double")
        assert insights.histogram(empty, "v", 4).count() == 0


def test_approx_median_rank(spark):
    vals = [float(i % 1000) for i in range(20_000)]
    df = spark.createDataFrame([(v,) for v in vals], "lusage double")
    row = insights.approx_median(df).first()
    assert row.n_values == len(vals)
    below = sum(v < row.approx_median for v in vals)
    assert abs(below - len(vals) / 2) <= 0.01 * len(vals)
    q = insights.approx_percentiles(df).first().quantiles
    assert len(q) == 101 and q[0] == 0.0 and q[-1] == 999.0 and q == sorted(q)


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=101)
    df = spark.createDataFrame([(float(x), None) for x in a], "a double, b double")
    rows = {r.column_name: r for r in insights.describe(df, ["a", "b"]).collect()}
    r = rows["a"]
    assert r["count"] == 101
    assert r["std"] == pytest.approx(np.std(a, ddof=1))
    assert [r.q25, r.q50, r.q75] == pytest.approx(list(np.percentile(a, [25, 50, 75])))
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["q50"] is None


def test_duplicate_keys(spark):
    rows = [("h1", 2010, 4, 1.0), ("h1", 2010, 4, 1.0), ("h1", 2010, 4, 2.0), ("h2", 2010, 4, None),
            ("h2", 2010, 4, None), (None, 2010, 4, 1.0), (None, 2010, 4, 1.0), ("h3", 2010, 5, 1.0)]
    df = spark.createDataFrame(rows, "hh_id string, year bigint, month bigint, lusage double")
    got = {r.hh_id: (r.n, r.n_distinct) for r in quality.duplicate_keys(df).collect()}
    assert got == {"h1": (3, 2), "h2": (2, 1)}


def test_missingness_counts_only_null(spark):
    df = spark.createDataFrame([("", None), (" ", 1.0), (None, 2.0)], "s string, x double")
    got = {r.column_name: (r.n_rows, r.n_null) for r in quality.missingness_by_column(df).collect()}
    assert got == {"s": (3, 1), "x": (3, 1)}


class TestSampling:
    def test_size_and_determinism(self, spark):
        df = spark.createDataFrame([(i % 37, float(i)) for i in range(500)], "k long, v double")
        a = sampling.seeded_sample(df, 100, 42).collect()
        b = sampling.seeded_sample(df.repartition(9), 100, 42).collect()
        assert len(a) == 100 and sorted(a) == sorted(b)
        c = sampling.seeded_sample(df, 100, 1).collect()
        assert sorted(a) != sorted(c)
        assert len(sampling.seeded_sample(df, 10_000, 42).collect()) == 500

    def test_threshold_retry_gives_the_same_rows(self, spark):
        df = spark.createDataFrame([(i, float(i % 13)) for i in range(400)], "k long, v double")
        wide = sampling.seeded_sample(df, 50, 7).collect()
        tight = sampling.seeded_sample(df, 50, 7, oversample=0.05).collect()
        assert len(tight) == 50 and sorted(wide) == sorted(tight)

    def test_repeats_are_distinct_occurrences(self, spark):
        df = spark.createDataFrame([(1, 1.0)] * 5 + [(2, 2.0)], "k long, v double")
        got = sampling.seeded_sample(df, 4, 42).collect()
        assert len(got) == 4

    def test_capped_extract(self, spark):
        df = spark.range(50)
        assert sampling.capped_extract(df, 20).count() == 20
        assert sampling.capped_extract(df, 100).count() == 50


def test_household_coverage_counts_months_once(spark):
    import datetime as dt

    rows = [
        ("h1", dt.date(2010, 4, 1)), ("h1", dt.date(2010, 4, 1)), ("h1", dt.date(2011, 8, 1)),
        ("h2", dt.date(2010, 5, 1)), (None, dt.date(2010, 5, 1)),
    ]
    df = spark.createDataFrame(rows, "hh_id string, period_date date")
    got = {r.hh_id: (r.n_months, r.n_missing, r.n_rows) for r in quality.household_coverage(df).collect()}
    assert got == {"h1": (2, 8, 3), "h2": (1, 9, 1)}


def test_mozip_kinds(spark):
    rows = [
        ("Z001", 2010, 4, "Z001-2010-04"), ("Z001", 2010, 4, "Z001-2010-04 "), ("Z001", 2010, 4, "z001-2010-04"),
        ("Z001", 2010, 4, "Z001-2010-05"), ("Z001", 2010, 4, "Q9"), ("Z001", 2010, 4, None),
    ]
    df = spark.createDataFrame(rows, "zipcode string, year bigint, month bigint, mozip string")
    kinds = [r.kind for r in df.select(quality.mozip_kind().alias("kind")).collect()]
    assert kinds == ["ok", "whitespace", "case", "period", "other", None]
