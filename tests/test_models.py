"""Feature fitting, ridge and plain regression against NumPy; access policies."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelkit.operators import features, linear, policy, regression
from panelkit.operators.normal_equations import Groups, fit_weights

NUMERIC = ["x1", "x2"]
CATEGORICAL = ["c", "flag"]


def panel(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x1 = float(rng.normal(5, 2)) if i % 17 else None
        x2 = float(rng.integers(0, 4))
        c = ["a", "b", "c"][i % 3] if i % 23 else None
        flag = bool(i % 2) if i % 29 else None
        y = 1.0 + 0.5 * (x1 or 5.0) - 0.3 * x2 + {"a": 0.0, "b": 1.0, "c": -1.0, None: 0.0}[c] + rng.normal(0, 0.1)
        rows.append((f"h{i}", 2010, 4 + i % 5, x1, x2, c, flag, None if i % 31 == 0 else float(y)))
    return spark.createDataFrame(
        rows, "hh_id string, year bigint, month bigint, x1 double, x2 double, c string, flag boolean, lusage double"
    )


def design(rows, fills, vocab):
    """Dense design matrix of filled numerics and one indicator per vocabulary value."""
    X = []
    for r in rows:
        v = [r[c] if r[c] is not None else fills.medians[c] for c in NUMERIC]
        for c in CATEGORICAL:
            raw = r[c]
            val = (str(raw).lower() if isinstance(raw, bool) else raw) if raw is not None else fills.modes[c]
            v.extend(1.0 if val == u else 0.0 for u in vocab[c])
        X.append(v)
    return np.array(X)


class TestFeatures:
    def test_mode_ties_to_smallest(self, spark):
        df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
        row = features.categorical_modes(df, ["c"]).first()
        assert (row["mode"], row["n"]) == ("a", 2)
        empty = spark.createDataFrame([(None,)], "c string")
        row = features.categorical_modes(empty, ["c"]).first()
        assert row["mode"] is None and row["n"] == 0

    def test_unseen_category_encodes_as_zeros(self, spark):
        train = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "c string, x1 double")
        fills, model = features.fit_features(train, ["x1"], ["c"])
        test = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("z", 1.0)], "c string, x1 double")
        vecs = [r.features.toArray().tolist() for r in model.transform(test).orderBy("c").collect()]
        assert vecs == [[1.0, 1.0, 0.0], [1.0, 0.0, 1.0], [1.0, 0.0, 0.0]]
        assert features.feature_names(model) == ["x1", "c=a", "c=b"]

    def test_holdout_split(self, spark):
        df = spark.createDataFrame(
            [(f"h{i % 500}", 2010, 4 + i % 5, 1.0) for i in range(5000)] + [("hx", 2010, 4, None)],
            "hh_id string, year bigint, month bigint, lusage double",
        )
        a = features.holdout_split(df)
        share = a.where("split = 'test'").count() / a.where("split IS NOT NULL").count()
        assert 0.18 <= share <= 0.22
        assert a.where("lusage IS NULL").first().split is None
        sides = a.groupBy("hh_id", "year", "month").agg(F.countDistinct("split").alias("k"))
        assert sides.where("k > 1").count() == 0
        b = features.holdout_split(df.repartition(7))
        assert sorted(a.collect()) == sorted(b.collect())


class TestRegression:
    def closed_form(self, spark, alpha):
        df = panel(spark)
        fit = regression.fit_regression(df, alpha=alpha, numeric=NUMERIC, categorical=CATEGORICAL, tol=1e-12)
        lab = [r for r in df.collect() if r.lusage is not None]
        vocab = {}
        for name in fit.names[len(NUMERIC):]:
            col, val = name.split("=", 1)
            vocab.setdefault(col, []).append(val)
        X = design(lab, fit.fills, vocab)
        y = np.array([r.lusage for r in lab])
        Xc, yc = X - X.mean(0), y - y.mean()
        w = np.linalg.lstsq(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc, rcond=None)[0]
        b = y.mean() - X.mean(0) @ w
        return df, fit, X, w, b

    def test_ridge_matches_closed_form(self, spark):
        df, fit, X, w, b = self.closed_form(spark, alpha=1.0)
        coef = {r.feature: r.coefficient for r in fit.coefficients(spark).collect()}
        got = np.array([coef[n] for n in fit.names])
        assert np.abs(got - w).max() < 1e-8 and abs(coef["intercept"] - b) < 1e-8
        preds = fit.predict(df.where("lusage IS NOT NULL")).orderBy("hh_id").collect()
        lab = sorted([r for r in df.collect() if r.lusage is not None], key=lambda r: r.hh_id)
        assert [p.hh_id for p in preds] == [r.hh_id for r in lab]

    def test_ridge_lbfgs_matches_closed_form(self, spark, monkeypatch):
        monkeypatch.setattr(regression, "NORMAL_SOLVER_MAX_FEATURES", 0)
        _, fit, _, w, b = self.closed_form(spark, alpha=1.0)
        assert fit.solver == "l-bfgs"
        coef = fit.model.stages[-1].coefficients.toArray()
        assert np.abs(coef - w).max() < 1e-6

    def test_plain_least_squares_fitted_values(self, spark):
        df, fit, X, _, _ = self.closed_form(spark, alpha=0.0)
        lab = [r for r in df.collect() if r.lusage is not None]
        y = np.array([r.lusage for r in lab])
        A = np.hstack([np.ones((len(X), 1)), X])
        want = A @ np.linalg.lstsq(A, y, rcond=None)[0]
        scored = {r.hh_id: r.lusage_pred_model for r in fit.predict(df).collect()}
        got = np.array([scored[r.hh_id] for r in lab])
        assert np.abs(got - want).max() < 1e-6

    def test_no_labels_is_an_error(self, spark):
        df = panel(spark).withColumn("lusage", F.lit(None).cast("double"))
        with pytest.raises(regression.NoLabelledRowsError):
            regression.fit_regression(df, numeric=NUMERIC, categorical=CATEGORICAL)

    def test_error_metrics(self, spark):
        rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.0), (4.0, 4.5)]
        df = spark.createDataFrame(rows, "label double, prediction double")
        m = regression.error_metrics(df).first()
        y, p = np.array(rows).T
        e = y - p
        assert m.mean_absolute_error == pytest.approx(np.abs(e).mean())
        assert m.mean_squared_error == pytest.approx((e**2).mean())
        assert m.mean_squared_log_error == pytest.approx(((np.log1p(y) - np.log1p(p)) ** 2).mean())
        assert m.median_absolute_error == pytest.approx(np.median(np.abs(e)))
        assert m.r2_score == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum())
        assert m.explained_variance == pytest.approx(1 - e.var() / y.var())
        bad = spark.createDataFrame([(1.0, -2.0)], "label double, prediction double")
        assert regression.error_metrics(bad).first().mean_squared_log_error is None


class TestPolicy:
    def tables(self, spark):
        curated = spark.createDataFrame(
            [("h1", "Z001", True), ("h2", "Z002", False), ("h3", " Z004", None), ("h4", "z005", True)],
            "hh_id string, zipcode string, income2 boolean",
        )
        # made-up principals for the test
        grants = spark.createDataFrame(
            [(1, "p", "g1", "Z001"), (2, "p", "g1", "Z001"), (3, "q", "g1", " Z004"), (4, "p", "g2", None),
             (5, "p", "g3", "Z005")],
            "grant_id long, policy_name string, grantee string, zipcode string",
        )
        tags = spark.createDataFrame(
            [("income2", "pii_low"), ("hh_id", "pseudonymous_id"), ("zipcode", None)],
            "column_name string, policy_tag string",
        )
        tag_grants = spark.createDataFrame(
            [(1, "pseudonymous_id", "g1"), (2, "PII_LOW", "g1"), (3, "pii_low", "g4")],
            "grant_id long, policy_tag string, grantee string",
        )
        return curated, grants, tags, tag_grants

    def test_row_policy_exact_match(self, spark):
        curated, grants, _, _ = self.tables(spark)
        assert sorted(r.hh_id for r in policy.row_policy(curated, grants, "g1").collect()) == ["h1", "h3"]
        assert policy.row_policy(curated, grants, "g2").count() == 0
        assert policy.row_policy(curated, grants, "g3").count() == 0
        assert policy.row_policy(curated, grants, "nobody").count() == 0

    def test_column_policy_hides_and_tags(self, spark):
        curated, _, tags, tag_grants = self.tables(spark)
        out = policy.column_policy(curated, tags, tag_grants, "g1")
        assert out.columns == ["hh_id", "zipcode"]
        assert out.schema["hh_id"].metadata == {"policy_tag": "pseudonymous_id"}
        with pytest.raises(AnalysisException):
            out.select("income2").collect()
        assert policy.column_policy(curated, tags, tag_grants, "g4").columns == ["zipcode", "income2"]

    def test_access_summary(self, spark):
        curated, grants, tags, tag_grants = self.tables(spark)
        got = {r.grantee: tuple(r)[1:] for r in policy.access_summary(curated, grants, tags, tag_grants).collect()}
        assert got == {"g1": (2, 2, 1), "g2": (0, 0, 2), "g3": (1, 0, 2), "g4": (0, 0, 1)}


class TestExactSolver:
    def numpy_inputs(self, spark, alpha, many_values=False):
        df = panel(spark)
        if many_values:
            # a category with more values than the dense block takes, and one wider still
            df = df.withColumn("c", F.concat(F.lit("v"), (F.abs(F.hash("hh_id")) % 40).cast("string")))
            df = df.withColumn("flag", (F.abs(F.hash("hh_id", F.lit(1))) % 90).cast("string"))
        fit = linear.fit_linear(df, alpha=alpha, numeric=NUMERIC, categorical=CATEGORICAL)
        lab = [r for r in df.collect() if r.lusage is not None]
        vocab = {c: sorted(fit.categorical[c]) for c in CATEGORICAL}
        X = design(lab, fit.fills, vocab)
        y = np.array([r.lusage for r in lab])
        return df, fit, lab, X, y

    @pytest.mark.parametrize("many_values", [False, True])
    def test_ridge_matches_closed_form(self, spark, many_values):
        df, fit, lab, X, y = self.numpy_inputs(spark, 1.0, many_values)
        Xc, yc = X - X.mean(0), y - y.mean()
        w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
        b = y.mean() - X.mean(0) @ w
        coef = {r.feature: r.coefficient for r in fit.coefficients(spark).collect()}
        names = [*NUMERIC, *[f"{c}={v}" for c in CATEGORICAL for v in sorted(fit.categorical[c])]]
        assert np.abs(np.array([coef[n] for n in names]) - w).max() < 1e-9
        assert abs(coef["intercept"] - b) < 1e-9
        pred = {r.hh_id: r.prediction for r in fit.predict(df).collect()}
        assert np.abs(np.array([pred[r.hh_id] for r in lab]) - (b + X @ w)).max() < 1e-9

    def test_least_squares_on_singular_design(self, spark):
        # c determines flag here, so the design is singular; fitted values are unique
        df = panel(spark).withColumn("flag", F.col("c") == F.lit("a"))
        fit = linear.fit_linear(df, alpha=0.0, numeric=NUMERIC, categorical=CATEGORICAL)
        lab = [r for r in df.collect() if r.lusage is not None]
        X = design(lab, fit.fills, {c: sorted(fit.categorical[c]) for c in CATEGORICAL})
        y = np.array([r.lusage for r in lab])
        A = np.hstack([np.ones((len(X), 1)), X])
        want = A @ np.linalg.lstsq(A, y, rcond=None)[0]
        pred = {r.hh_id: r.prediction for r in fit.predict(df).collect()}
        assert np.abs(np.array([pred[r.hh_id] for r in lab]) - want).max() < 1e-8

    def test_agrees_with_mllib(self, spark):
        df = panel(spark)
        exact = linear.fit_linear(df, alpha=1.0, numeric=NUMERIC, categorical=CATEGORICAL)
        ml = regression.fit_regression(df, alpha=1.0, numeric=NUMERIC, categorical=CATEGORICAL)
        a = {r.feature: r.coefficient for r in exact.coefficients(spark).collect()}
        b = {r.feature: r.coefficient for r in ml.coefficients(spark).collect()}
        assert set(a) == set(b) and max(abs(a[k] - b[k]) for k in a) < 1e-8

    def test_save_load_and_unseen_values(self, spark, scratch):
        df = panel(spark)
        fit = linear.fit_linear(df, alpha=1.0, numeric=NUMERIC, categorical=CATEGORICAL)
        linear.save_model(fit, scratch, spark)
        back = linear.load_model(scratch, spark)
        assert back.names == fit.names and back.intercept == fit.intercept
        new = spark.createDataFrame(
            [("n1", 2010, 4, None, 1.0, "zz", None, None)],
            "hh_id string, year bigint, month bigint, x1 double, x2 double, c string, flag boolean, lusage double",
        )
        got = back.predict(new).first().prediction
        mode_flag = fit.fills.modes["flag"]
        want = (
            fit.intercept
            + fit.numeric["x1"] * fit.fills.medians["x1"]
            + fit.numeric["x2"] * 1.0
            + fit.categorical["flag"][mode_flag]
        )
        assert got == pytest.approx(want, abs=1e-12)


def test_policy_view_is_published(spark):
    # made-up principal for the test
    df = spark.createDataFrame([("h1", "Z001")], "hh_id string, zipcode string")
    name = policy.view_name("curated_usage", "group:Test-Team@example.org")
    assert name == "curated_usage__group_test_team_example_org"
    policy.publish_view(df, name)
    assert spark.table(name).count() == 1


def test_ridge_with_twenty_thousand_zip_codes(spark):
    """Every derivative of the penalised error is zero at the weights found."""
    zips, alpha = 20_000, 1.0
    rows = (
        spark.range(150_000)
        .withColumn("z", F.when(F.col("id") % 10 == 0, 7).otherwise(F.pmod(F.hash("id"), F.lit(zips))))
        .select(
            F.format_string("z%05d", "z").alias("zip"),
            # a few cells belong to two zip codes
            F.format_string("m%05d-%d", F.when(F.col("id") % 97 == 0, 3).otherwise(F.col("z")), F.col("id") % 3).alias("cell"),
            (F.pmod(F.hash("id", F.lit(1)), F.lit(3000)) + 500).alias("size"),
            (F.col("z") / zips + F.pmod(F.hash("id", F.lit(2)), F.lit(1000)) / 500).alias("y"),
        )
    )
    fit = linear.fit_linear(rows, "y", alpha, ["size"], ["zip", "cell"])
    pdf = fit.predict(rows).toPandas()
    error = pdf["y"] - pdf["prediction"]
    assert len(fit.categorical["zip"]) > 19_000
    assert abs(error.sum()) < 1e-6
    assert abs((error * pdf["size"]).sum() - alpha * fit.numeric["size"]) < 1e-3
    for c in ("zip", "cell"):
        per_value = error.groupby(pdf[c]).sum()
        weights = np.array([fit.categorical[c][v] for v in per_value.index])
        assert np.abs(per_value.to_numpy() - alpha * weights).max() < 1e-8


def test_rare_value_in_a_very_large_table():
    """Sums of a thousand million rows, two of them of a rare zip code whose label is higher by one."""
    counts = np.array([5e8, 5e8, 2.0])
    size = counts * np.array([100.0, -100.0, 30.0])
    gram = np.array([[counts.sum(), size.sum()], [size.sum(), 1e9 * 4e6]])
    label_sums = np.array([0.0, 0.0, 2.0])
    big = Groups(np.arange(3), 3)
    label = np.array([label_sums.sum(), 2 * 30.0])
    dense, _, weights = fit_weights(gram, label, counts, np.column_stack([counts, size]), label_sums, big, [], 0.0)
    fitted = dense[0] + weights + dense[1] * size / counts
    assert np.allclose(fitted, [0, 0, 1], atol=1e-6)


def test_rows_of_a_large_table_are_not_stored_for_a_fit(spark, monkeypatch):
    tasks = 2 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, 4000, 1, tasks).select(
        (F.col("id") % 5).cast("string").alias("zip"), (F.col("id") % 11).alias("size"), (F.col("id") % 11 * 2.0 + 1).alias("y")
    )
    kept, persist = [], type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    fit = linear.fit_linear(rows, "y", 0.0, ["size"], ["zip"])
    assert fit.n_train == 4000 and fit.numeric["size"] == pytest.approx(2)
    assert kept and not any("_y" in columns for columns in kept)
