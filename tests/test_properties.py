"""Property checks: exact percentiles against NumPy on random grouped data."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.operators.quantiles import exact_percentiles

values = st.one_of(
    st.none(),
    st.sampled_from([0.0, 1.0, 6.5, -2.25]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, limit=st.sampled_from([1, 3, 1_000_000]), probs=st.lists(st.floats(0, 1), min_size=1, max_size=3))
def test_percentiles_match_numpy(spark, data, limit, probs):
    df = spark.createDataFrame(data, "g string, x double")
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in exact_percentiles(df, "x", probs, ["g"], names, max_group_values=limit, buckets=3).collect()}
    for g in {k for k, _ in data}:
        xs = np.array([v for k, v in data if k == g and v is not None])
        assert got[g].n_observed == len(xs)
        for p, nm in zip(probs, names):
            if len(xs) == 0:
                assert got[g][nm] is None
            else:
                assert got[g][nm] == pytest.approx(float(np.percentile(xs, p * 100)), rel=1e-9, abs=1e-6)
