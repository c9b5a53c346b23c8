"""The two end-to-end report jobs: consistency with their parts, side tables, edge case."""

import os

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import correlation, readings, ridge
from hazardlens.plans import ingest, reports
from hazardlens.sources.tables import CLIMATE_MONTHS, SCHEMAS
from tests.conftest import data_root


def test_climate_report_agrees_with_its_parts(spark, out_dir):
    folder = os.path.join(data_root(), "sf0.01")
    report = {r["term"]: r for r in reports.climate_regression_report(spark, folder, out_dir).collect()}
    assert list(sorted(report)) == sorted(ridge.TERMS)
    current, _ = readings.current_readings(spark.read.parquet(f"{folder}/climate_months.parquet"))
    fit = {r["term"]: r for r in ridge.ridge_cv_fit(current).collect()}
    strongest = correlation.strongest_predictor(current).collect()[0]["predictor"]
    n = readings.analysis_rows(current).count()
    for term, row in report.items():
        assert row["coefficient"] == pytest.approx(fit[term]["coefficient"], rel=1e-9)
        assert row["lambda"] == pytest.approx(fit[term]["lambda"], rel=1e-12)
        assert row["n"] == n
        assert row["is_strongest"] == (term == strongest)
    assert report["intercept"]["r_with_response"] is None
    store = ingest.store_for(spark, folder, out_dir)
    for table in ("report_correlation_matrix", "report_cv_path", "report_trend_line", "readings_current"):
        assert store.current_path(table) is not None
    assert store.read("report_cv_path").where("chosen").count() == 1


def test_climate_report_without_enough_rows_returns_nothing(spark, out_dir, tmp_path):
    folder = tmp_path / "tiny"
    folder.mkdir()
    # One made-up reading for the test: too few rows for any model.
    one = spark.createDataFrame(
        [(1, 2024, "JANUARI", 3, 28.0, 80.0, 2.0, 300.0, None)], SCHEMAS[CLIMATE_MONTHS]
    )
    one.write.parquet(str(folder / "climate_months.parquet"))
    assert reports.climate_regression_report(spark, str(folder), out_dir).count() == 0


def test_forecast_report_is_consistent_with_its_models(spark, out_dir):
    folder = os.path.join(data_root(), "sf0.01")
    out = reports.disaster_forecast_report(spark, folder, out_dir)
    store = ingest.store_for(spark, folder, out_dir)
    models = store.read("forecast_models")  # one that did not converge still forecasts
    steps = store.read("forecast_steps")
    first = steps.where("step = 1").join(models, "region_key").select(
        "forecast", (F.col("level") + F.col("phi") * F.col("trend")).alias("expected")
    )
    for r in first.collect():
        assert r["forecast"] == pytest.approx(r["expected"], rel=1e-12)
    assert steps.count() == 3 * models.where("level is not null").count()
    regions = store.read("forecast_series").select("region_key").distinct().count()
    assert out.count() == 3 * regions
    assert out.where("status = 'ok' and forecast is null").count() == 0
    assert out.where("tier is null").count() == 0
    for table in ("forecast_series", "forecast_accuracy", "forecast_outlook"):
        assert store.current_path(table) is not None


def test_climate_report_matches_sql(spark, out_dir):
    from tests.frames import assert_same_rows, duck

    folder = os.path.join(data_root(), "odd")
    got = reports.climate_regression_report(spark, folder, out_dir).toPandas()
    want = duck(folder).execute(ridge.CLIMATE_REGRESSION_REPORT_SQL).df()
    assert_same_rows(got, want)
