"""Column expressions: months, region keys, tiers, labels; approximate quantile bounds."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlens.functions import (
    boundary_region_key,
    event_region_key,
    fractional_year,
    month_label,
    month_number,
    nan_to_null,
    risk_tier,
    thousands,
)
from hazardlens.operators import readings
from tests.conftest import data_root


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "raw, want",
    [("JANUARI", 1), ("mei", 5), ("  Desember ", 12), ("\tAGUSTUS", 8), ("May", None), ("AGT", None), (None, None)],
)
def test_month_number(spark, raw, want):
    assert _one(spark, month_number, raw) == want


def test_month_label(spark):
    assert _one(spark, month_label, 2, "v int") == "Februari"
    assert _one(spark, month_label, None, "v int") is None


@pytest.mark.parametrize(
    "name, event_key, boundary_key",
    [
        ("Kota A", "A", "A"),
        ("KABUPATEN A", "A", "A"),
        ("A", "A", "A"),
        ("KOTA KOTA X", "KOTA X", "X"),
        ("KABUPATEN  X", " X", "X"),
        ("Kab. X", "KAB. X", "KAB. X"),
        (" kota  b ", " B", "B"),
        (None, None, None),
    ],
)
def test_region_keys(spark, name, event_key, boundary_key):
    # Made-up region names for the test.
    assert _one(spark, event_region_key, name) == event_key
    assert _one(spark, boundary_region_key, name) == boundary_key


@pytest.mark.parametrize(
    "forecast, tier",
    [(14.5, "Rendah"), (14.6, "Sedang"), (24.5, "Sedang"), (24.6, "Tinggi"), (float("nan"), "Tidak Diketahui"), (None, "Tidak Diketahui")],
)
def test_tier_of_rounded_forecast(spark, forecast, tier):
    assert _one(spark, lambda c: risk_tier(F.bround(c, 0)), forecast, "v double") == tier


def test_labels_and_values(spark):
    assert _one(spark, thousands, 1234567, "v bigint") == "1,234,567"
    assert _one(spark, lambda c: thousands(F.bround(c, 0)), 2967.5, "v double") == "2,968"
    assert _one(spark, nan_to_null, float("nan"), "v double") is None
    assert _one(spark, fractional_year, None, "v date") is None
    import datetime as dt

    assert _one(spark, fractional_year, dt.date(2024, 4, 1), "v date") == pytest.approx(2024.25)


def test_approximate_quantiles_within_rank_error(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.01", "climate_months.parquet"))
    eps = 0.01
    out = readings.approx_measure_quantiles(raw, (0.1, 0.5, 0.9), eps).collect()
    pdf = readings.clean_readings(raw).toPandas()
    for r in out:
        values = np.sort(pdf[r["measure"]].dropna().to_numpy())
        n = len(values)
        assert r["n"] == n
        lo = np.searchsorted(values, r["value"], side="left") + 1
        hi = np.searchsorted(values, r["value"], side="right")
        # Some position the value occupies lies within p*n +/- eps*n.
        assert lo - eps * n - 1 <= r["p"] * n <= hi + eps * n + 1
