"""Tip model: features against SQL, planted coefficients, metric formulas, attributions, tuning, export."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.ml import jobs
from ridelake.ml import tip_model as tm
from ridelake.ml.sql import load


@pytest.fixture(scope="module")
def trained(spark, sf01):
    from ridelake.workspace import Workspace
    ws = Workspace.for_run(spark, "tip_model_tests")
    features = jobs.build_features(spark, sf01, ws)
    return features, tm.fit_tip_model(features)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_features_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = jobs.tip_model_features(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), load("tip_model_features")))
    assert dict(df.dtypes)["passenger_count"] == "bigint" and dict(df.dtypes)["PULocationID"] == "string"


def test_planted_coefficients_are_recovered(spark):
    rng = np.random.default_rng(3)
    n = 2000
    pdf = pd.DataFrame({
        "passenger_count": rng.integers(1, 5, n), "trip_distance": rng.uniform(0, 10, n),
        "PULocationID": rng.choice(["1", "2", "3"], n), "DOLocationID": rng.choice(["7", "8"], n),
        "payment_type": rng.choice(["1", "2"], n), "fare_amount": rng.uniform(5, 50, n),
        "tolls_amount": rng.uniform(0, 5, n)})
    pdf["tip_amount"] = (0.5 + 0.2 * pdf.fare_amount + 0.1 * pdf.trip_distance
                         + np.where(pdf.payment_type == "1", 1.5, 0.0) + np.where(pdf.PULocationID == "2", 0.7, 0.0))
    df = spark.createDataFrame(pdf).selectExpr("CAST(passenger_count AS BIGINT) AS passenger_count", "trip_distance",
                                               "PULocationID", "DOLocationID", "payment_type", "fare_amount",
                                               "tolls_amount", "tip_amount")
    fitted = tm.fit_tip_model(df)
    ex = tm.explainer(fitted)
    assert ex.numeric_weights["fare_amount"] == pytest.approx(0.2, abs=1e-6)
    assert ex.numeric_weights["trip_distance"] == pytest.approx(0.1, abs=1e-6)
    w = ex.level_weights["payment_type"]
    assert w["1"] - w.get("2", 0.0) == pytest.approx(1.5, abs=1e-6)


def test_train_report(spark, trained):
    _, fitted = trained
    rows = {r.split: r for r in tm.split_report(fitted).collect()}
    total = rows["train"].rows + rows["eval"].rows
    assert 0.15 <= rows["eval"].rows / total <= 0.25
    assert rows["eval"].mean_absolute_error < rows["eval"].baseline_mae and rows["eval"].r2 > 0


def test_evaluate_matches_formulas(spark, trained):
    features, fitted = trained
    scored = tm.predict(fitted.model, tm.training_rows(features))
    got = tm.evaluate(scored).first()
    pdf = scored.select("tip_amount", "predicted_tip_amount").toPandas()
    y, p = pdf.tip_amount.to_numpy(), pdf.predicted_tip_amount.to_numpy()
    err = y - p
    assert got.mean_absolute_error == pytest.approx(np.mean(np.abs(err)), rel=1e-6)
    assert got.mean_squared_error == pytest.approx(np.mean(err ** 2), rel=1e-6)
    assert got.r2_score == pytest.approx(1 - np.sum(err ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)
    assert got.explained_variance == pytest.approx(1 - np.var(err) / np.var(y), rel=1e-6)
    ranks = np.sort(np.abs(err))
    lo, hi = np.searchsorted(ranks, got.median_absolute_error, "left"), np.searchsorted(ranks, got.median_absolute_error, "right")
    assert min(abs(lo - len(ranks) / 2), abs(hi - len(ranks) / 2)) <= 0.01 * len(ranks) + 1
    assert got.r2_score > 0


def test_predictions_are_finite_and_deterministic(spark, trained):
    features, fitted = trained
    scored = tm.predict(fitted.model, tm.training_rows(features)).toPandas()
    assert np.isfinite(scored.predicted_tip_amount).all()
    groups = scored.groupby(list(tm.FEATURES), dropna=False).predicted_tip_amount.nunique()
    assert (groups <= 1).all()


def test_attributions_add_up(spark, trained):
    features, fitted = trained
    ex = tm.explainer(fitted)
    rows = tm.training_rows(features).limit(500)
    scored = tm.predict(fitted.model, rows).select(
        "*", *[ex.attribution(c).alias(f"a_{c}") for c in tm.FEATURES]).toPandas()
    total = ex.baseline + scored[[f"a_{c}" for c in tm.FEATURES]].sum(axis=1)
    assert np.allclose(total, scored.predicted_tip_amount, atol=1e-6)
    top = tm.explain(fitted, rows).first().top_feature_attributions
    assert len(top) == 3
    mags = [abs(t.attribution) for t in top]
    assert mags == sorted(mags, reverse=True)


def test_tuning_marks_one_best_trial(spark, trained):
    features, _ = trained
    table, best = tm.tune(features)
    rows = table.collect()
    assert [r.trial_id for r in sorted(rows, key=lambda r: r.trial_id)] == [1, 2, 3, 4, 5]
    assert sum(r.is_optimal for r in rows) == 1
    assert all(0 <= r.l1_reg <= 20 and r.l2_reg in (0.0, 0.1, 1.0, 10.0) for r in rows)
    top = max(rows, key=lambda r: (r.r2_score, -r.trial_id))
    assert top.is_optimal


def test_exported_model_scores_the_same(spark, sf01):
    exported = jobs.tip_model_export_score(spark, sf01).toPandas()
    direct = jobs.tip_model_predict(spark, sf01).toPandas()
    keys = list(tm.FEATURE_COLUMNS)
    a = exported.sort_values(keys + ["predicted_tip_amount"]).predicted_tip_amount.to_numpy()
    b = direct.sort_values(keys + ["predicted_tip_amount"]).predicted_tip_amount.to_numpy()
    assert len(a) == len(b) and np.allclose(a, b, rtol=1e-9, atol=0)


def test_feature_info_exact_stats(spark, trained):
    features, _ = trained
    info = {r.input: r for r in tm.feature_info(tm.training_rows(features)).collect()}
    pdf = tm.training_rows(features).toPandas()
    fare = pdf.fare_amount
    assert info["fare_amount"].mean == pytest.approx(fare.mean(), rel=1e-9)
    assert info["fare_amount"].stddev == pytest.approx(fare.std(ddof=1), rel=1e-9)
    assert info["PULocationID"].category_count == pdf.PULocationID.nunique()
    assert info["passenger_count"].null_count == pdf.passenger_count.isna().sum()
