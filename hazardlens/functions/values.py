"""Value cleaning, labels and tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlens.functions.text import _col

# Risk tier labels of the dashboard: unknown, high, medium, low.
TIER_UNKNOWN = "Tidak Diketahui"
TIER_HIGH = "Tinggi"
TIER_MEDIUM = "Sedang"
TIER_LOW = "Rendah"


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into SQL NULL."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def risk_tier(value: Column | str, high: float = 25, medium: float = 15) -> Column:
    """Tier a (rounded) forecast; NaN is tested first because NaN >= x is true in Spark."""
    v = _col(value)
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(TIER_UNKNOWN))
        .when(v >= high, F.lit(TIER_HIGH))
        .when(v >= medium, F.lit(TIER_MEDIUM))
        .otherwise(F.lit(TIER_LOW))
    )


def thousands(c: Column | str) -> Column:
    """Whole number with a comma every three digits: 1234567 -> '1,234,567'."""
    return F.format_number(_col(c), 0)


def fractional_year(period: Column | str) -> Column:
    """year + (month - 1) / 12 of a DATE, the time axis of the forecast chart."""
    p = _col(period)
    return F.year(p) + (F.month(p) - 1) / F.lit(12.0)
