"""Tail probabilities, regression tests and analysis of variance against known values."""

import os

import numpy as np
import pytest

from hazardlens.functions.distributions import f_upper, t_two_sided
from hazardlens.operators import region_climate, significance
from hazardlens.plans import event_jobs
from tests.conftest import data_root
from tests.frames import duck

READINGS = "station_id long, obs_year int, month_raw string, event_count long, temperature double, humidity double, wind_speed double, rainfall double, submitted_at timestamp"


@pytest.mark.parametrize("t, df, p", [(12.706, 1, 0.05), (2.228, 10, 0.05), (2.750, 30, 0.01), (-1.984, 100, 0.05), (0, 5, 1)])
def test_student_t_table(t, df, p):
    assert t_two_sided(t, df) == pytest.approx(p, abs=2e-5)


@pytest.mark.parametrize("f, a, b, p", [(161.45, 1, 1, 0.05), (4.96, 1, 10, 0.05), (2.87, 4, 20, 0.05), (5.99, 4, 10, 0.01), (3.34, 4, 30, 0.0226)])
def test_f_table(f, a, b, p):
    assert f_upper(f, a, b) == pytest.approx(p, rel=0.01)


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_slope_of_a_small_table(spark):
    # y on temperature 1..5 is 2, 4, 5, 4, 5: slope 0.6, standard error 0.2828, t 2.1213, r2 0.6
    months = ["JANUARI", "FEBRUARI", "MARET", "APRIL", "MEI"]
    rows = [(1, 2020, m, y, float(x), 50.0, float("nan") if x == 9 else 1.0 * x * x, 3.0, None) for x, (m, y) in enumerate(zip(months, [2, 4, 5, 4, 5]), 1)]
    rows += rows[:2]  # repeated submissions count once
    got = {r["predictor"]: r for r in significance.regression_significance(readings(spark, rows)).collect()}
    line = got["temperature"]
    assert [round(line[c], 4) for c in ("intercept", "slope", "std_error", "t_value", "p_value", "r_squared")] == [2.2, 0.6, 0.2828, 2.1213, 0.1240, 0.6]
    assert all(got[m]["slope"] is None and got[m]["n"] == 5 for m in ("humidity", "rainfall"))
    none = significance.regression_significance(readings(spark, [])).collect()
    assert len(none) == 4 and all(r["n"] == 0 and r["p_value"] is None for r in none)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_anova_sums_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = {r["source"]: r for r in event_jobs.category_anova(spark, folder).collect()}
    for source, df, squares in duck(folder).execute(significance.ANOVA_SUMS_SQL).fetchall():
        assert got[source]["df"] == df and got[source]["sum_squares"] == pytest.approx(squares)
    row = got["category"]
    assert row["f_value"] == pytest.approx(row["mean_square"] / got["residual"]["mean_square"]) and 0 <= row["p_value"] <= 1


def test_one_category_has_no_anova(spark):
    columns = "incident_no long, month_raw string, hazard_type string, region_name string, event_year int"
    events = spark.createDataFrame([(1, "MEI", "BANJIR", "X", 2020), (2, "MEI", "Banjir ", "X", 2021), (3, "MEI", None, "X", 2021)], columns)
    assert significance.category_anova(events).count() == 0
    two = significance.category_anova(events.union(spark.createDataFrame([(4, "MEI", "ANGIN", "X", 2020)], columns))).collect()
    assert [(r["source"], r["df"], r["f_value"]) for r in two] == [("category", 1, None), ("residual", 1, None)]


def test_climate_models(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(20, 3, (40, 4))
    y = np.round(3 + x @ [0.5, -0.2, 0, 1] + rng.normal(0, 1, 40)).astype(int)
    rows = []
    for i in range(40):
        month = f"{2018 + i // 12}-{i % 12 + 1:02d}-01"
        rows.append((1, month, int(y[i]), *map(float, x[i])))
        rows.append((2, month, 5, *map(float, x[i])))  # constant response
        rows.append((3, month, int(y[i]), *map(float, x[i, :3]), float(2 * x[i, 0])))  # measures that depend on each other
        if i < 5:
            rows.append((4, month, int(y[i]), *map(float, x[i])))
    rows.append((5, "2018-01-01", 1, None, 1.0, 1.0, 1.0))
    table = spark.createDataFrame(rows, "region_code int, month string, event_count long, temperature double, humidity double, wind_speed double, rainfall double")
    table = table.withColumn("period", table["month"].cast("date"))
    got = {(r["region_code"], r["step"]): r for r in region_climate.climate_driven_forecast(region_climate.climate_models(table)).collect()}
    assert [got[code, 1]["status"] for code in range(1, 6)] == ["ok", "ok", "no_unique_fit", "too_few_rows", "too_few_rows"]
    assert got[2, 1]["r_squared"] is None and got[2, 1]["predicted_events"] == pytest.approx(5) and got[5, 3]["n"] == 0
    ones = np.column_stack([np.ones(40), x])
    b = np.linalg.lstsq(ones, y, rcond=None)[0]
    r2 = 1 - ((y - ones @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    row = got[1, 2]
    ahead = [row[m] for m in ("temperature", "humidity", "wind_speed", "rainfall")]
    assert row["predicted_events"] == pytest.approx(b[0] + b[1:] @ ahead, abs=1e-5) and row["r_squared"] == pytest.approx(r2, abs=1e-6)
    assert str(row["period"]) == "2021-06-01"
