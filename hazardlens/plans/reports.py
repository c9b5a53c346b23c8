"""End-to-end report jobs that write their side tables and return one summary table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.functions.values import TIER_UNKNOWN
from hazardlens.operators import boundaries as bnd
from hazardlens.operators import climate_effects, climate_map, climate_trends
from hazardlens.operators import correlation as corr
from hazardlens.operators import forecasting as fc
from hazardlens.operators import readings as rd
from hazardlens.operators import region_climate as rc
from hazardlens.operators import ridge
from hazardlens.operators import series as ser
from hazardlens.operators import smoothing, versions
from hazardlens.plans import inputs
from hazardlens.plans.ingest import READINGS_CURRENT, READINGS_QUARANTINE, store_for
from hazardlens.sources import read_geojson_features, write_geojson_features
from hazardlens.sources.store import new_run_id

KEY = "region_key"


def climate_regression_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Correlations, strongest predictor and tuned ridge model on current readings.

    Writes the current readings, the correlation matrix, the cross-validation path
    and the fitted trend line; returns one row per model term (no rows when fewer
    than two complete readings exist).
    """
    store = store_for(spark, folder, out_dir)
    run_id = new_run_id()
    current, quarantine = rd.current_readings(inputs.readings(spark, folder))
    staged = [
        (READINGS_CURRENT, "", store.stage(READINGS_CURRENT, current, run_id)),
        (READINGS_QUARANTINE, "", store.stage(READINGS_QUARANTINE, quarantine, run_id)),
    ]
    readings = spark.read.parquet(staged[0][2])
    matrix_path = store.stage("report_correlation_matrix", corr.correlation_matrix(readings), run_id)
    path_path = store.stage("report_cv_path", ridge.ridge_cross_validation(readings), run_id)
    line_path = store.stage("report_trend_line", corr.trend_line(readings), run_id)
    fit = ridge.ridge_cv_fit(readings)
    fit_path = store.stage("report_ridge_fit", fit, run_id)
    staged += [
        ("report_correlation_matrix", "", matrix_path),
        ("report_cv_path", "", path_path),
        ("report_trend_line", "", line_path),
        ("report_ridge_fit", "", fit_path),
    ]
    store.commit(run_id, staged)

    matrix = spark.read.parquet(matrix_path)
    fit = spark.read.parquet(fit_path)
    with_y = matrix.where((F.col("var_a") == rd.RESPONSE) & (F.col("var_b") != rd.RESPONSE))
    r = with_y.select(F.col("var_b").alias("term"), F.col("r").alias("r_with_response"))
    n = matrix.agg(F.max("n").alias("n"))
    terms = spark.createDataFrame([(t,) for t in ridge.TERMS], "term string")
    strongest = corr.strongest_predictor(readings).select(F.col("predictor").alias("term"))
    base = terms.crossJoin(F.broadcast(n)).where(F.col("n") >= 2)
    report = (
        base.join(r, "term", "left")
        .join(strongest.withColumn("is_strongest", F.lit(True)), "term", "left")
        .join(fit.select("term", "coefficient", "lambda", "cv_error"), "term", "left")
    )
    return report.select(
        "term",
        "r_with_response",
        F.coalesce("is_strongest", F.lit(False)).alias("is_strongest"),
        "coefficient",
        F.max("lambda").over(_all()).alias("lambda"),
        F.max("cv_error").over(_all()).alias("cv_error"),
        F.col("n").cast("bigint").alias("n"),
    )


def _all() -> Window:
    return Window.partitionBy()


def disaster_forecast_report(
    spark: SparkSession, folder: str, out_dir: str | None = None, h: int = 3,
    high: float = 25, medium: float = 15,
) -> DataFrame:
    """Series, maximum-likelihood fits, forecasts, diagnostics and risk tiers.

    Writes forecast_series, forecast_models, forecast_steps, forecast_accuracy and
    forecast_outlook; returns the outlook with each region's model.
    """
    store = store_for(spark, folder, out_dir)
    run_id = new_run_id()
    series_path = store.stage("forecast_series", ser.monthly_series(inputs.events(spark, folder)), run_id)
    series = spark.read.parquet(series_path)
    models_path = store.stage("forecast_models", smoothing.fit(series, KEY), run_id)
    models = spark.read.parquet(models_path)
    arrays = smoothing.series_arrays(series, KEY)
    params = models.where(F.col("status") == "ok").select(KEY, "alpha", "beta", "phi", "l0", "b0")
    refit = smoothing.smooth(arrays.join(params, KEY))
    last = series.groupBy(KEY).agg(F.max("period").alias("last_period"))
    model_rows = models.join(last, KEY)
    steps = smoothing.forecast(model_rows, KEY, h)
    accuracy = smoothing.accuracy(smoothing.states(refit, KEY), KEY)

    def steps_then_outlook() -> tuple[str, str]:
        steps_path = store.stage("forecast_steps", steps, run_id)
        outlook = fc.risk_outlook(spark.read.parquet(steps_path), KEY, high, medium)
        return steps_path, store.stage("forecast_outlook", outlook, run_id)

    # The accuracy table and the forecast chain are independent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        chain = pool.submit(steps_then_outlook)
        acc_path = store.stage("forecast_accuracy", accuracy, run_id)
        steps_path, outlook_path = chain.result()
    store.commit(
        run_id,
        [
            ("forecast_series", "", series_path),
            ("forecast_models", "", models_path),
            ("forecast_steps", "", steps_path),
            ("forecast_accuracy", "", acc_path),
            ("forecast_outlook", "", outlook_path),
        ],
    )
    # regions without a model keep their steps, with an unknown tier and the reason
    every = models.select(
        KEY, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "status", "damped", "alpha", "beta", "phi", "aicc"
    )
    outlook = spark.read.parquet(outlook_path)
    label = F.concat(F.lit(fc.OUTLOOK_LABEL), F.col("step").cast("string"))
    return (
        every.join(outlook, [KEY, "step"], "left")
        .withColumns({"label": label, "tier": F.coalesce("tier", F.lit(TIER_UNKNOWN))})
        .select(*outlook.columns, "damped", "alpha", "beta", "phi", "aicc", "status")
    )


def build_region_climate_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write events beside climate per region and month; return the written table."""
    table = rc.region_climate(inputs.events(spark, folder), inputs.readings(spark, folder), inputs.stations(spark, folder))
    return _written(spark, folder, "region_climate", table, out_dir)


def climate_driven_forecast(spark: SparkSession, folder: str, out_dir: str | None = None, h: int = 3) -> DataFrame:
    """Expected events per region from its forecast climate; writes the regressions behind it."""
    models = rc.climate_models(build_region_climate_table(spark, folder, out_dir))
    return rc.climate_driven_forecast(_written(spark, folder, "region_climate_models", models, out_dir), h)


def hazard_climate_effects(spark: SparkSession, folder: str, out_dir: str | None = None, lam: float = 0.001) -> DataFrame:
    """A Poisson regression of each hazard's events on the climate; writes the regional climate."""
    measures = rc.regional_measures(inputs.readings(spark, folder), inputs.stations(spark, folder))
    measures = _written(spark, folder, "region_measures", measures, out_dir)
    return climate_effects.hazard_climate_effects(measures, climate_effects.category_incidents(inputs.events(spark, folder)), lam)


def climate_change_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Long-term trend of each measure and of disasters per region; writes the yearly changes."""
    changes = climate_trends.yearly_changes(inputs.readings(spark, folder), inputs.stations(spark, folder))
    return climate_trends.climate_change_report(_written(spark, folder, "climate_yearly_changes", changes, out_dir))


def estimate_region_climate(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Write the estimated monthly climate of every region on the map; return the written table."""
    points = climate_map.feature_points(bnd.parse_boundaries(inputs.boundaries(spark, folder))[0])
    readings = rd.current_readings(inputs.readings(spark, folder))[0]
    return _written(spark, folder, "region_climate_estimates", climate_map.estimate_region_climate(points, readings, inputs.stations(spark, folder), k), out_dir)


def incident_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every incident; return the written table."""
    return _written(spark, folder, "incident_history", versions.incident_history(inputs.events(spark, folder)), out_dir)


def _written(spark: SparkSession, folder: str, name: str, table: DataFrame, out_dir: str | None) -> DataFrame:
    store, run_id = store_for(spark, folder, out_dir), new_run_id()
    path = store.stage(name, table, run_id)
    store.commit(run_id, [(name, "", path)])
    return spark.read.parquet(path)


def publish_region_map(
    spark: SparkSession, folder: str, geojson: str | list[str], category: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Add each region's event total to boundaries in GeoJSON files and write them as a map.

    The map is GeoJSON with one feature per line, listed in the store as `region_map`.
    """
    features = read_geojson_features(spark, geojson)
    totals = _written(spark, folder, "region_map_totals", bnd.published_totals(inputs.events(spark, folder), features, category), out_dir)
    store, run_id = store_for(spark, folder, out_dir), new_run_id()
    path = f"{store.root}/maps/region_map/run={run_id}"
    write_geojson_features(totals, path, "geometry_json", NAMOBJ="boundary_name", Total_Bencana="total_events")
    store.commit(run_id, [("region_map", "", path)])
    return totals.drop("geometry_json")
