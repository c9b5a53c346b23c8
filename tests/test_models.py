"""Correlation, regression and clustering against known values, NumPy, pyspark.ml and brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from hazardlens.operators import correlation, readings, ridge
from tests.conftest import data_root
from tests.month_table import month_readings


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_correlations_match_known_values(spark):
    m = _by(correlation.correlation_matrix(month_readings(spark)), "var_a", "var_b")
    assert len(m) == 15
    assert m[("event_count", "temperature")]["r"] == pytest.approx(-0.696729, abs=1e-6)
    assert m[("event_count", "humidity")]["r"] == pytest.approx(0.764899, abs=1e-6)
    assert m[("humidity", "rainfall")]["r"] == pytest.approx(0.714257, abs=1e-6)
    assert m[("rainfall", "rainfall")]["r"] == 1.0
    assert m[("event_count", "event_count")]["n"] == 12


def test_strongest_predictor_and_line(spark):
    row = correlation.strongest_predictor(month_readings(spark)).collect()
    assert len(row) == 1
    assert row[0]["predictor"] == "humidity"
    assert row[0]["slope"] == pytest.approx(1.591550, abs=1e-6)
    assert row[0]["intercept"] == pytest.approx(-98.672832, abs=1e-6)
    fitted = correlation.trend_line(month_readings(spark)).collect()
    assert len(fitted) == 12
    for r in fitted:
        assert r["fitted"] == pytest.approx(-98.672832 + 1.591550 * r["x"], abs=1e-4)


def test_cluster_merges(spark):
    steps = correlation.correlation_cluster_order(month_readings(spark)).orderBy("step").collect()
    assert [s["step"] for s in steps] == [1, 2, 3, 4]
    merges = {tuple(s["members"]): s["height"] for s in steps}
    assert merges[("event_count", "humidity")] == pytest.approx(0.235101, abs=1e-6)
    assert merges[("event_count", "humidity", "rainfall")] == pytest.approx(0.407629, abs=1e-6)
    assert merges[("temperature", "wind_speed")] == pytest.approx(0.836717, abs=1e-6)
    heights = [s["height"] for s in steps]
    assert heights == sorted(heights)


def test_ridge_fixed_penalty_known_values(spark):
    coef = _by(ridge.ridge_fixed_penalty(month_readings(spark), 1.0), "term")
    want = {
        "intercept": 142.235722,
        "temperature": -5.900900,
        "humidity": 0.487766,
        "wind_speed": 4.601197,
        "rainfall": 0.022196,
    }
    for term, value in want.items():
        assert coef[(term,)]["coefficient"] == pytest.approx(value, abs=1e-5)


def test_ridge_cross_validation_known_folds(spark):
    path = ridge.ridge_cross_validation(month_readings(spark)).orderBy("lambda_index").collect()
    assert len(path) == 100
    assert path[0]["lambda"] == pytest.approx(7753.183842, rel=1e-8)
    assert path[-1]["lambda"] == pytest.approx(0.775318, rel=1e-6)
    chosen = [p for p in path if p["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["lambda"] == pytest.approx(4.541056, rel=1e-6)
    assert chosen[0]["cv_error"] == pytest.approx(51.378668, rel=1e-6)
    coef = _by(ridge.ridge_coefficients(month_readings(spark)), "term")
    assert coef[("intercept",)]["coefficient"] == pytest.approx(97.383981, abs=1e-5)
    assert coef[("temperature",)]["coefficient"] == pytest.approx(-4.331014, abs=1e-6)
    assert coef[("rainfall",)]["coefficient"] == pytest.approx(0.015812, abs=1e-6)
    effects = _by(ridge.ridge_effects(month_readings(spark)), "predictor")
    assert effects[("temperature",)]["direction"] == "negative"
    assert sorted(r["strength_rank"] for r in effects.values()) == [1, 2, 3, 4]


def _analysis_numpy(spark, folder):
    pdf = readings.analysis_rows(
        spark.read.parquet(os.path.join(data_root(), folder, "climate_months.parquet"))
    ).toPandas()
    y = pdf["event_count"].astype(float).to_numpy()
    x = pdf[list(readings.MEASURES)].to_numpy(dtype=float)
    return pdf, x, y


def _numpy_ridge(x, y, lam):
    n = len(y)
    xm, ym = x.mean(0), y.mean()
    sx, sy = x.std(0), y.std()
    xc, yc = x - xm, y - ym
    beta = np.zeros(x.shape[1])
    act = sx > 0
    if sy > 0:
        a = xc[:, act].T @ xc[:, act] / n + np.diag(lam / sy * sx[act] ** 2)
        beta[act] = np.linalg.solve(a, xc[:, act].T @ yc / n)
    return ym - beta @ xm, beta


def test_ridge_fixed_matches_spark_ml_and_numpy(spark):
    path = os.path.join(data_root(), "sf0.01", "climate_months.parquet")
    raw = spark.read.parquet(path)
    ours = _by(ridge.ridge_fixed_penalty(raw, 1.0), "term")
    pdf, x, y = _analysis_numpy(spark, "sf0.01")
    b0, beta = _numpy_ridge(x, y, 1.0)
    assert ours[("intercept",)]["coefficient"] == pytest.approx(b0, rel=1e-8)
    for j, m in enumerate(readings.MEASURES):
        assert ours[(m,)]["coefficient"] == pytest.approx(beta[j], rel=1e-7, abs=1e-10)
    rows = readings.analysis_rows(raw).withColumn("label", raw["event_count"].cast("double"))
    vec = VectorAssembler(inputCols=list(readings.MEASURES), outputCol="features").transform(rows)
    model = LinearRegression(
        regParam=1.0, elasticNetParam=0.0, solver="normal", standardization=True
    ).fit(vec)
    assert model.intercept == pytest.approx(b0, rel=1e-6)
    assert list(model.coefficients) == pytest.approx(list(beta), rel=1e-6, abs=1e-9)


def test_cross_validation_matches_refitting_each_fold(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.01", "climate_months.parquet"))
    path = ridge.ridge_cross_validation(raw).orderBy("lambda_index").collect()
    pdf, x, y = _analysis_numpy(spark, "sf0.01")
    fold = pdf["station_id"].to_numpy() % 10
    for p in path[::17]:
        sse, count = 0.0, 0
        for k in np.unique(fold):
            tr, te = fold != k, fold == k
            b0, beta = _numpy_ridge(x[tr], y[tr], p["lambda"])
            sse += float(((y[te] - b0 - x[te] @ beta) ** 2).sum())
            count += int(te.sum())
        assert p["cv_error"] == pytest.approx(sse / count, rel=1e-7)


def test_ridge_by_region_statuses(spark):
    folder = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(f"{folder}/climate_months.parquet")
    stations = spark.read.parquet(f"{folder}/weather_stations.parquet")
    out = ridge.ridge_by_region(raw, stations, 1.0).collect()
    regions = {r["region_code"] for r in out}
    assert len(out) == 5 * len(regions)
    assert {r["status"] for r in out} <= {"ok", "too_few_rows", "constant_response"}


def test_trend_lines_by_station_agree_with_global_fit_per_station(spark):
    folder = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(f"{folder}/climate_months.parquet")
    lines = _by(correlation.trend_lines_by_station(raw), "station_id")
    some = sorted(lines)[:3]
    for (sid,) in some:
        one = correlation.strongest_predictor(raw.where(raw["station_id"] == sid)).collect()
        if lines[(sid,)]["status"] == "ok":
            assert one[0]["predictor"] == lines[(sid,)]["predictor"]
            assert one[0]["slope"] == pytest.approx(lines[(sid,)]["slope"], rel=1e-9)
        else:
            assert one == []


def test_constant_column_gives_null_not_error(spark):
    df = month_readings(spark).withColumn("wind_speed", F.lit(2.0))
    m = _by(correlation.correlation_matrix(df), "var_a", "var_b")
    assert m[("wind_speed", "wind_speed")]["r"] is None
    assert m[("event_count", "wind_speed")]["r"] is None
    coef = _by(ridge.ridge_fixed_penalty(df, 1.0), "term")
    assert coef[("wind_speed",)]["coefficient"] == 0.0
