"""Jobs over the station readings: series, scaling, summaries, KPIs and peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import correlation as corr
from hazardlens.operators import readings as rd
from hazardlens.operators import ridge, significance
from hazardlens.plans import inputs


def measure_series(spark: SparkSession, folder: str, year=None, month=None) -> DataFrame:
    return rd.measure_series(inputs.readings(spark, folder), year, month)


def normalized_measures(spark: SparkSession, folder: str, year=None, month=None) -> DataFrame:
    return rd.normalized_measures(inputs.readings(spark, folder), year, month)


def normalized_measures_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return rd.normalized_measures_by_station(inputs.readings(spark, folder))


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rd.measure_summary(inputs.readings(spark, folder))


def measure_summary_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return rd.measure_summary_by_station(inputs.readings(spark, folder))


def analysis_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rd.analysis_summary(inputs.readings(spark, folder))


def measure_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return rd.measure_extremes(inputs.readings(spark, folder))


def approx_measure_quantiles(
    spark: SparkSession, folder: str, probabilities=(0.25, 0.5, 0.75), eps: float = 0.01
) -> DataFrame:
    return rd.approx_measure_quantiles(inputs.readings(spark, folder), probabilities, eps)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rd.kpi_summary(inputs.readings(spark, folder))


def monthly_response_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rd.monthly_response_totals(inputs.readings(spark, folder))


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return rd.peak_month(inputs.readings(spark, folder))


def rows_at_maximum(spark: SparkSession, folder: str) -> DataFrame:
    return rd.rows_at_maximum(inputs.readings(spark, folder))


def peak_month_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return rd.peak_month_by_region(inputs.readings(spark, folder), inputs.stations(spark, folder))


def log_measurement_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return rd.log_measurement_agreement(
        inputs.events(spark, folder),
        inputs.readings(spark, folder),
        inputs.stations(spark, folder),
    )


# ---- correlation and regression ----


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return corr.correlation_matrix(inputs.readings(spark, folder))


def correlation_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    return corr.correlation_pairwise(inputs.readings(spark, folder))


def correlation_cluster_order(spark: SparkSession, folder: str) -> DataFrame:
    return corr.correlation_cluster_order(inputs.readings(spark, folder))


def strongest_predictor(spark: SparkSession, folder: str) -> DataFrame:
    return corr.strongest_predictor(inputs.readings(spark, folder))


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    return corr.trend_line(inputs.readings(spark, folder))


def trend_lines_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return corr.trend_lines_by_station(inputs.readings(spark, folder))


def correlation_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return corr.correlation_by_region(inputs.readings(spark, folder), inputs.stations(spark, folder))


def ridge_fixed_penalty(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    return ridge.ridge_fixed_penalty(inputs.readings(spark, folder), lam)


def ridge_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    return ridge.ridge_cross_validation(inputs.readings(spark, folder))


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return ridge.ridge_coefficients(inputs.readings(spark, folder))


def ridge_effects(spark: SparkSession, folder: str) -> DataFrame:
    return ridge.ridge_effects(inputs.readings(spark, folder))


def ridge_by_region(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    return ridge.ridge_by_region(inputs.readings(spark, folder), inputs.stations(spark, folder), lam)


def regression_significance(spark: SparkSession, folder: str) -> DataFrame:
    return significance.regression_significance(inputs.readings(spark, folder))
