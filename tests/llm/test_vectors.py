"""Whitening and near-duplicate vectors against NumPy over all pairs."""

import math

import numpy as np
import pytest

from panelkit.llm import vectors, whitening

DIMS = 24
SCHEMA = "vec_id long, embedding array<float>, n_links string, component int, vector string, hash_a long"
ODD = [
    None, [], [0.0] * DIMS, [math.nan] + [1.0] * (DIMS - 1), [math.inf] * DIMS, [None] + [1.0] * (DIMS - 1), [1.0, 2.0],
]


def table(spark, entries):
    """Rows whose other columns clash with names of results and steps."""
    return spark.createDataFrame([(k, v, "x", 1, "y", 2) for k, v in entries], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, DIMS))
    # One large tight group, one chain whose ends are not linked, exact copies, a scaled copy.
    tight = base[0] + 0.12 * rng.normal(size=(700, DIMS))
    turn = np.linspace(0, 1.2, 30)[:, None]
    chain = np.cos(turn) * base[1] / np.linalg.norm(base[1]) + np.sin(turn) * np.linalg.qr(np.stack([base[1], base[2]]).T)[0][:, 1]
    x = np.vstack([base, tight, chain, np.repeat(base[5:6], 400, axis=0), 7 * base[6:7]]).astype(np.float32)
    x = x[rng.permutation(len(x))]
    return [(i * 3 + 1, v) for i, v in enumerate(x.tolist())]


def test_links_equal_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "FRINGE_BLOCK", 16)
    monkeypatch.setattr(vectors, "MEMBER_BLOCK", 100)
    odd = list(enumerate(ODD, 100_000))
    got = {r["vec_id"]: r for r in vectors.near_vectors(table(spark, rows + odd)).collect()}
    ids, x = np.array([k for k, _ in rows]), vectors.units(np.array([v for _, v in rows], float))
    linked = x @ x.T >= 0.95
    component = ids.copy()
    while True:
        lower = np.where(linked, component, ids.max()).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    assert [got[k]["n_links"] for k in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in ids] == component.tolist()
    for k, _ in odd:
        assert (got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True)
    assert len(got) == len(rows) + len(odd)


def test_neighbours_meet_across_partitions(spark, rows):
    distinct = spark.createDataFrame([(k, v) for k, v in rows[:600]], "node long, vector array<float>").repartition(7).cache()
    edges = vectors.sorted_pass(distinct, DIMS, 0, 0.95, window=600).collect()
    x = vectors.units(np.array([v for _, v in rows[:600]], float))
    root = {k: k for k, _ in rows[:600]}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for r in edges:
        root[find(r["a"])] = find(r["b"])
    # The window spans all rows, so one pass must join every linked pair.
    for i, j in zip(*np.nonzero(x @ x.T >= 0.95)):
        assert find(rows[i][0]) == find(rows[j][0])


def test_more_rows_take_more_passes():
    needed = [vectors.passes_needed(n, 64, 0.95) for n in (0, 500, 50_000, 10**9)]
    assert needed[:2] == [1, 1] and needed[1] < needed[2] < needed[3]


def test_whitened_components_equal_the_eigenvectors(spark, rows):
    got = whitening.whiten(table(spark, rows + [(9, v) for v in ODD if not v or len(v) < DIMS or v[0] != 0])).toPandas()
    x = np.floor(1024 * np.array([np.float32(v) for _, v in rows], float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    want = centred @ axes[:, :8] / np.sqrt(variance[:8])
    got = got.sort_values(["vec_id", "component"])
    assert got["component"].tolist() == list(range(1, 9)) * n
    white = got["whitened"].to_numpy().reshape(n, 8)
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-8
    assert got["deviation"].tolist()[::8] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"][:8], variance[:8] / variance.sum(), rtol=1e-10)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {n}


def test_exact_deviation_of_many_rows():
    rest = np.array([5, 0, 999_999_999])
    mean = whitening.Centre(10**9, np.array([3, -4, 0]), rest)
    x = np.array([[4, -4, 1], [1 << 40, 0, 0]])
    want = [sum((10**9 * (int(v) - int(w)) - int(r)) ** 2 for v, w, r in zip(row, mean.whole, rest)) for row in x]
    assert want[0] < 1 << 63 < want[1]
    assert whitening.deviations(x, mean).to_pylist() == [want[0], None]


@pytest.mark.parametrize("entries", [[], [(1, [1.0, 2.0])], [(i, [2.0 * i, float(i), 1.0]) for i in range(9)], [(None, None)]])
def test_small_and_flat_tables(spark, entries):
    df = table(spark, entries)
    got = whitening.whiten(df).collect()
    usable = [v for _, v in entries if v]
    assert len(got) == sum(map(len, usable))
    assert all(math.isfinite(r["whitened"]) and r["identity_error"] < 1e-9 for r in got)
    assert vectors.near_vectors(df).count() == len(entries)
