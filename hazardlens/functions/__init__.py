"""Column expressions shared by the operators (all native Spark expressions)."""

from hazardlens.functions.text import WHITESPACE, remove_all, remove_first, trimmed
from hazardlens.functions.months import (
    MONTH_NAMES,
    month_label,
    month_number,
    month_start,
)
from hazardlens.functions.regions import boundary_region_key, event_region_key
from hazardlens.functions.values import (
    fractional_year,
    nan_to_null,
    risk_tier,
    thousands,
)

__all__ = [
    "WHITESPACE",
    "MONTH_NAMES",
    "boundary_region_key",
    "event_region_key",
    "fractional_year",
    "month_label",
    "month_number",
    "month_start",
    "nan_to_null",
    "remove_all",
    "remove_first",
    "risk_tier",
    "thousands",
    "trimmed",
]
