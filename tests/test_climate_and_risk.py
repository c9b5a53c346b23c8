"""Histories, nowcasts, alerts, priorities and climate effects on small tables made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlens.operators.alerts import first_reports, merge_first_reports, risk_alerts
from hazardlens.operators.climate_effects import hazard_climate_effects
from hazardlens.operators.climate_map import estimate_region_climate
from hazardlens.operators.climate_trends import climate_change_report, yearly_changes
from hazardlens.operators.nowcast import nowcast_event_counts
from hazardlens.operators.priorities import mitigation_priorities
from hazardlens.operators.versions import incident_history
from hazardlens.sources.tables import CLIMATE_MONTHS, DISASTER_EVENTS, SCHEMAS


def at(month: int, day: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Reports from (incident_no, hazard_type, region_name, month_raw, reported_at)."""
    named = [
        {"incident_no": no, "region_code": 1, "month_raw": month, "hazard_type": hazard, "region_name": region, "event_year": 2024, "reported_at": when, "chronology": None}
        for no, hazard, region, month, when in rows
    ]
    schema = SCHEMAS[DISASTER_EVENTS]
    return spark.createDataFrame([tuple(row[c] for c in schema.names) for row in named], schema)


def test_history_has_a_version_per_change(spark):
    reports = events(spark, [
        (1, "Banjir", "A", "MEI", at(5, 3)), (1, "Banjir", "A", "MEI", at(5, 3)), (1, "Banjir", "A", "MEI", at(5, 4)),
        (1, "Longsor", None, "MEI", at(5, 6)), (1, "Banjir", "A", "MEI", at(5, 7)), (2, None, None, None, None), (2, "Banjir", None, None, None),
    ])
    rows = incident_history(reports).orderBy("incident_no", "version").collect()
    assert [(r["incident_no"], r["version"], r["hazard_type"], r["is_current"], r["changed"]) for r in rows] == [
        (1, 1, "Banjir", False, []), (1, 2, "Longsor", False, ["hazard_type", "region_name"]), (1, 3, "Banjir", True, ["hazard_type", "region_name"]),
        (2, 1, "Banjir", False, []), (2, 2, None, True, ["hazard_type"]),
    ]
    assert [r["valid_to"] for r in rows[:3]] == [rows[1]["valid_from"], rows[2]["valid_from"], None]


def test_nowcast_adds_what_older_months_gained_later(spark):
    # October: two known at once and two a month later, so November's counts should double
    reports = [(i, "Banjir", "A", "OKTOBER", at(10 + i // 2, 20)) for i in range(4)] + [(9, "Banjir", "A", "DESEMBER", at(12, 5))]
    reports += [(10, "Banjir", "A", "DESEMBER", at(1, 5, 2025)), (11, "Banjir", "A", "MARS", at(12, 5))]
    rows = {r["period"].month: r for r in nowcast_event_counts(events(spark, reports)).collect()}
    assert (rows[10]["reported"], rows[10]["expected"]) == (4, 4.0)
    assert (rows[12]["reported"], rows[12]["completeness"], rows[12]["expected"]) == (1, 0.5, 2.0)
    assert set(rows) == {10, 12}


def test_nowcast_reads_no_narratives(spark, tmp_path):
    reports = events(spark, [(1, "Banjir", "A", "MEI", at(5, 3)), (1, "Banjir", "A", "MEI", at(5, 3)), (2, None, None, "MEI", at(6, 3)), (None, "Banjir", "A", "MEI", at(5, 3))])
    reports.withColumn("chronology", F.when(F.rand(1) < 0.5, F.uuid())).write.parquet(f"{tmp_path}/reports")
    counts = nowcast_event_counts(spark.read.parquet(f"{tmp_path}/reports"))
    assert "chronology#" not in counts._jdf.queryExecution().executedPlan().toString()
    assert [(r["region_code"], r["period"].month, r["reported"]) for r in counts.collect()] == [(1, 5, 3)]


def test_nowcast_merges_reports_once(spark):
    counts = nowcast_event_counts(events(spark, [(1, "Banjir", "A", "MEI", at(5, 3)), (2, "Banjir", "A", "JUNI", at(7, 3))]))
    assert sorted((r["period"].month, r["reported"], r["expected"]) for r in counts.collect()) == [(5, 1, 1.0), (6, 1, 1.0)]
    plan = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len([x for x in plan.splitlines() if "SortAggregate" in x and "partial_min" not in x]) == 1


def test_alerts_do_not_depend_on_the_order_of_arrival(spark):
    reports = [(i, "Banjir", "Kota A", "MEI", at(5, i + 1)) for i in range(6)] + [(0, "Banjir", "A", "MEI", at(6, 1)), (7, "Banjir", "A", "MEI", None)]
    whole = risk_alerts(first_reports(events(spark, reports)), medium=2, high=6).orderBy("reached_at").collect()
    parts = first_reports(events(spark, reports[4:])).union(first_reports(events(spark, reports[:4])))
    assert risk_alerts(merge_first_reports(parts), medium=2, high=6).orderBy("reached_at").collect() == whole
    assert [(r["region_key"], r["tier"], r["reached_at"].day, r["incidents"]) for r in whole] == [("A", "Sedang", 2, 6), ("A", "Tinggi", 6, 6)]


def test_priorities_weigh_rare_hazards_like_common_ones(spark):
    counts = {("A", "Banjir"): 10, ("B", "Banjir"): 2, ("B", "gempa"): 1, ("C", "BANJIR"): 2}
    reports = [(i, hazard, region, "MEI", at(5)) for (region, hazard), n in counts.items() for i in range(n)]
    rows = [tuple(r) for r in mitigation_priorities(events(spark, reports)).orderBy("position").collect()]
    assert rows == [("A", 10, 1, 0.5, "BANJIR", 1), ("B", 3, 2, 0.5, "GEMPA", 2), ("C", 2, 1, 0.0, "BANJIR", 3)]
    assert mitigation_priorities(events(spark, [])).count() == 0


def readings(spark, rows):
    """Submissions from (station_id, year, temperature), all of May."""
    schema = SCHEMAS[CLIMATE_MONTHS]
    base = dict.fromkeys(schema.names) | {"month_raw": "Mei", "submitted_at": at(6)}
    return spark.createDataFrame([tuple((base | {"station_id": s, "obs_year": y, "temperature": t})[c] for c in schema.names) for s, y, t in rows], schema)


def test_trend_compares_a_station_with_itself_only(spark):
    stations = spark.createDataFrame([(1, 33), (2, 33), (3, 34)], "station_id long, region_code int")
    # both warm by 0.1 a year; the colder one opened later, which must not look like cooling
    rows = [(1, 2000 + i, 20 + i / 10) for i in range(8)] + [(2, 2008 + i, 5 + i / 10) for i in range(8)] + [(3, 2000, 1.0), (3, 2001, 1.0), (9, 2000, 1.0)]
    found = {(r["region_code"], r["series"]): r for r in climate_change_report(yearly_changes(readings(spark, rows), stations)).collect()}
    warming = found[33, "temperature"]
    variance = 2 * 8 * 7 * 21 / 18
    assert (warming["pairs"], warming["score"], warming["trend"]) == (56, 56, "up") and math.isclose(warming["slope_per_year"], 0.1)
    assert warming["p_value"] == round(math.erfc(55 / math.sqrt(variance) / math.sqrt(2)), 6)
    assert tuple(found[34, "temperature"])[2:] == (1, 0.0, 0, 1.0, "none")
    assert tuple(found[34, "rainfall"])[2:] == (0, None, 0, 1.0, "none") and len(found) == 10


def test_slopes_are_exchanged_once_by_value(spark):
    pair = "pairs array<struct<change: double, years: int>>"
    rows = [(33, "rainfall", [(1.0, 1), (4.0, 2), (9.0, 3)], 3.0), (33, "rainfall", [(0.0, 1)], 1.0), (34, "rainfall", [], 0.0), (None, "rainfall", [(1.0, 1)], 1.0)]
    changes = spark.createDataFrame(rows, f"region_code int, series string, {pair}, variance double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = climate_change_report(changes)
        plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
        found = {r["region_code"]: (r["pairs"], r["slope_per_year"]) for r in report.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert found == {33: (4, 1.5), 34: (0, None), None: (1, None)}
    assert len([x for x in plan if "Exchange hashpartitioning(" in x and "value#" in x and "Reused" not in x]) == 1


def test_poisson_fit_is_at_the_minimum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(27, 2, 120), rng.normal(80, 5, 120), np.full(120, 3.0), rng.gamma(2, 100, 120)])
    y = rng.poisson(np.exp(-6 + 0.25 * x[:, 0] + 0.003 * x[:, 3]))
    dates = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(120)]
    measures = [(1, d, *map(float, row)) for d, row in zip(dates, x, strict=True)] + [(2, dates[0], None, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(measures, "region_code int, period date, temperature double, humidity double, wind_speed double, rainfall double")
    counts = [(1, d, "BANJIR", int(n)) for d, n in zip(dates, y, strict=True) if n] + [(1, dates[5], "GEMPA", 1), (2, dates[0], "ANGIN", 4)]
    incidents = spark.createDataFrame(counts, "region_code int, period date, category string, events long")
    rows = {(r["category"], r["term"]): r for r in hazard_climate_effects(table, incidents).collect()}
    assert {c for c, _ in rows} == {"BANJIR", "GEMPA"} and rows["BANJIR", "wind_speed"]["coefficient"] == 0
    for category, seen in (("BANJIR", y), ("GEMPA", np.arange(120) == 5)):
        b = np.array([rows[category, m]["coefficient"] for m in ("temperature", "humidity", "wind_speed", "rainfall")])
        m = np.exp(rows[category, "intercept"]["coefficient"] + x @ b)
        assert math.isclose(m.sum(), seen.sum(), rel_tol=1e-8) and rows[category, "rainfall"]["events"] == seen.sum()
        spread = x.std(axis=0)
        slope = ((m - seen)[:, None] * (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)).mean(axis=0) + 0.001 * spread * b
        assert np.abs(slope).max() < 1e-8


@pytest.mark.parametrize("k", [1, 2, 5])
def test_estimates_use_the_nearest_stations_with_a_value(spark, k):
    points = spark.createDataFrame([(7, 110.0, -7.0)], "feature_id long, lon double, lat double")
    stations = spark.createDataFrame([(1, 110.0, -7.0), (2, 110.0, -6.0), (3, 110.0, -8.0)], "station_id long, longitude double, latitude double")
    month = dt.date(2024, 5, 1)
    rows = [(1, month, None, 50.0, None, 1.0), (2, month, 20.0, 60.0, None, 1.0), (3, month, 30.0, 70.0, None, 1.0)]
    current = spark.createDataFrame(rows, "station_id long, period date, temperature double, humidity double, wind_speed double, rainfall double")
    (row,) = estimate_region_climate(points, current, stations, k).collect()
    assert math.isclose(row["temperature"], 20.0 if k == 1 else 25.0) and math.isclose(row["humidity"], 50.0, abs_tol=1e-5)
    assert (row["wind_speed"], row["rainfall"], row["nearest_km"]) == (None, 1.0, 0.001)
