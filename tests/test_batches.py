"""Named appends to a table that is compacted at the same time."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.plans import readings
from panelkit.plans.inputs import read_table
from panelkit.sources.batches import BatchTable, Part, covering
from tests.compare import assert_same_rows

NAMES = "abcdefgh"


@given(st.lists(st.sets(st.sampled_from(NAMES), min_size=2)), st.sets(st.sampled_from(NAMES)))
def test_every_name_is_read_once(merged, repeated):
    parts = [Part(f"own {n}", (n,), 1) for n in NAMES] + [Part(f"again {n}", (n,), 1) for n in repeated]
    parts += [Part(f"merged {i}", tuple(names), 1) for i, names in enumerate(merged)]
    assert sorted(n for p in covering(parts) for n in p.names) == list(NAMES)


@pytest.fixture()
def table(spark, scratch):
    return BatchTable(spark, scratch, spark.createDataFrame([], "x long, y string").schema)


def numbers(table):
    return sorted(r["x"] for r in table.read().collect())


def test_appends_by_name(spark, table):
    assert numbers(table) == [] and not table.compact()
    batch = spark.createDataFrame([("u", 1, 0.5), (None, None, 0.5)], "y string, x int, z double")
    assert table.append("first", batch) and not table.append("first", batch)
    assert table.append("none", batch.limit(0))
    assert_same_rows(table.read().collect(), [(1, "u"), (None, None)])
    assert table.compact() and not table.append("none", batch) and not table.append("first", batch)
    assert_same_rows(table.read().collect(), [(1, "u"), (None, None)])


def test_an_append_reads_no_records_of_others(spark, table, monkeypatch):
    batch = spark.range(2).selectExpr("id AS x", "'' AS y")
    read = []
    monkeypatch.setattr(table, "log", lambda *a, log=table.log: read.append(log(*a)) or read[-1])
    assert all(table.append(name, batch) for name in "abc") and not table.append("b", batch)
    assert [[p.names for p in parts] for parts in read] == [[], [], [], [("b",)]]


def test_a_writer_that_stops_midway_shows_nothing(spark, table, monkeypatch):
    batch = spark.range(5).selectExpr("id AS x", "'' AS y")
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.append("day", batch)
    assert numbers(table) == []
    assert table.append("day", batch) and numbers(table) == list(range(5))


def test_compactions_that_overlap_lose_and_repeat_nothing(spark, table):
    for i in range(3):
        table.append(str(i), spark.range(i, i + 1).selectExpr("id AS x", "'' AS y"))
    old = table.log()
    with ThreadPoolExecutor(3) as pool:
        jobs = [pool.submit(table.compact), pool.submit(table.compact)]
        jobs.append(pool.submit(table.append, "3", spark.range(3, 4).selectExpr("id AS x", "'' AS y")))
        assert all(j.result() for j in jobs)
    # One more that began before the others ended and saw only two of the parts.
    table.add(table.rows(old[:2]), [n for p in old[:2] for n in p.names])
    assert numbers(table) == [0, 1, 2, 3]


def test_large_parts_stay_as_they_are(spark, table):
    for name, n in [("large", 50), ("small", 3), ("tiny", 2)]:
        table.append(name, spark.range(n).selectExpr("id AS x", "'' AS y"))
    assert table.compact(rows_per_file=10) and not table.compact(rows_per_file=10)
    assert sorted(p.names for p in covering(table.log())) == [("large",), ("small", "tiny")]


def test_daily_readings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = readings.compact_while_appending(spark, folder)
    want = read_table(spark, folder, "usage_readings")
    assert got.schema == want.schema
    assert_same_rows(got.collect(), want.collect())
    assert len(got.inputFiles()) < want.selectExpr("date(received_at)").distinct().count()
