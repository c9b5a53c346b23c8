"""Smoothing recursion, forecasts, diagnostics and fitting."""

import datetime as dt
import os

import numpy as np
import pytest
from hazardlens.operators import series as ser

KEY = "region_key"


def _series(spark, values, key="X", start=(2024, 1), skip=()):
    rows, t = [], 0
    y0, m0 = start
    for i, v in enumerate(values):
        if i in skip:
            continue
        t += 1
        month = m0 - 1 + i
        rows.append((key, dt.date(y0 + month // 12, month % 12 + 1, 1), float(v), t))
    return spark.createDataFrame(rows, "region_key string, period date, y double, t int")


def _python_recursion(y, alpha, beta, phi, l0, b0):
    level, trend, out = l0, b0, []
    for v in y:
        mu = level + phi * trend
        r = v - mu
        level, trend = mu + alpha * r, phi * trend + beta * r
        out.append((mu, r, level, trend))
    return out


def test_monthly_series_gap_flag(spark):
    # Made-up incident reports for the test.
    rows = [
        (1, 3301, "JANUARI", "BANJIR", "A", 2024, None, None),
        (2, 3301, "MARET", "BANJIR", "A", 2024, None, None),
        (3, 3301, "MARET", "BANJIR", "A", 2024, None, None),
        (4, 3302, "MEI", "BANJIR", "B", 2024, None, None),
    ]
    from hazardlens.sources.tables import DISASTER_EVENTS, SCHEMAS

    ev = spark.createDataFrame(rows, SCHEMAS[DISASTER_EVENTS])
    out = {(r["region_key"], r["t"]): r for r in ser.monthly_series(ev).collect()}
    assert out[("A", 1)]["has_gaps"] and out[("A", 2)]["y"] == 2.0
    assert out[("A", 2)]["period"] == dt.date(2024, 3, 1)
    assert not out[("B", 1)]["has_gaps"] and out[("B", 1)]["n_points"] == 1
