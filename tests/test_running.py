"""Running percentiles from stored monthly summaries, against sorted values."""

import os

import numpy as np
from pyspark.sql import functions as F

from panelkit.plans.inputs import strict_staging
from panelkit.plans.summaries import add_months
from panelkit.sources.tables import PanelStore


def assert_ranks(rows, values):
    """Every boundary is a value whose rank is within 1 % of the wanted one."""
    for r in rows:
        known = np.sort([v for y, m, v in values if (y, m) <= (r["year"], r["month"]) and v is not None])
        assert r["n"] == len(known)
        if not len(known):
            assert r["quantiles"] is None
            continue
        q = np.array(r["quantiles"])
        low, high = np.searchsorted(known, q), np.searchsorted(known, q, side="right")
        want = np.arange(101) * len(known) / 100
        assert len(q) == 101 and (high > low).all() and q[0] == known[0] and q[-1] == known[-1]
        assert (low - want <= 0.01 * len(known) + 1).all() and (want - high <= 0.01 * len(known) + 1).all()


def test_months_added_one_by_one(spark, data_root, scratch):
    staged = strict_staging(spark, os.path.join(data_root, "sf0.01")).select("year", "month", "lusage").persist()
    values = [tuple(r) for r in staged.collect()]
    months = sorted({v[:2] for v in values})
    store = PanelStore(spark, scratch)
    # The first month comes last and one month comes twice.
    for year, month in [*months[1:4], months[2], months[0]]:
        got = add_months(store, staged.where((F.col("year") == year) & (F.col("month") == month)))
    assert [(r["year"], r["month"]) for r in got.orderBy("year", "month").collect()] == months[:4]
    assert_ranks(got.collect(), [v for v in values if v[:2] in months[:4]])
    assert_ranks(add_months(store, staged).collect(), values)


def test_months_without_values(spark, scratch):
    rows = [(2010, 4, None), (2010, 5, 2.0), (2010, 6, None), (2010, 5, float("nan"))]
    df = spark.createDataFrame(rows, "year long, month long, lusage double")
    got = {r["month"]: (r["n"], r["quantiles"]) for r in add_months(PanelStore(spark, scratch), df).collect()}
    assert got == {4: (0, None), 5: (1, [2.0] * 101), 6: (1, [2.0] * 101)}
    assert add_months(PanelStore(spark, f"{scratch}/none"), df.limit(0)).count() == 0
