"""Plan shape: one scan for the quality suite, pushdown and pruning, no Python in the hot path."""

import os

from panelkit.plans import reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_suite_scans_once(spark, data_root):
    plan = plan_text(reports.dq_suite_staging(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_staging_filter_and_columns_reach_the_scan(spark, data_root):
    df = reports.column_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<hh_id:string,year:bigint,month:bigint,zipcode:string,lusage:double>" in plan
    staged = reports.monthly_usage(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(staged)
    assert "PushedFilters: [IsNotNull(month), In(year, [2010,2011])" in text


def test_cascade_has_no_python_and_no_wide_shuffle(spark, data_root):
    text = plan_text(reports.median_cascade_fill(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_lookup_join_order_and_size_check(spark):
    from panelkit.operators.joins import lookup_join

    big = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0)], "x long, k string, y double")
    small = spark.createDataFrame([("a", 10)], "k string, w long")
    joined = lookup_join(big, small, on="k", how="left")
    assert joined.columns == ["x", "k", "y", "w"]
    assert "BroadcastHashJoin" in plan_text(joined)
    semi = lookup_join(big, small, on="k", how="left_semi")
    assert semi.columns == big.columns and semi.count() == 1
    unbounded = lookup_join(big, small, on="k", how="left", limit=0)
    assert "broadcast" not in unbounded._jdf.queryExecution().logical().toString().lower()
