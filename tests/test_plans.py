"""Plan shape and per-key laws: pushdown, partial aggregation, no row-wise Python."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import readings, rollups
from hazardlens.operators import cubes
from hazardlens.plans import climate_jobs, event_jobs, inputs
from tests.conftest import data_root
from tests.frames import assert_same_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _folder(scale="sf0.01"):
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (event_jobs.region_profile, ["IsNotNull(region_name)", "IsNotNull(hazard_type)"]),
        (event_jobs.top_regions, ["IsNotNull(region_name)"]),
        (event_jobs.region_month_counts, ["IsNotNull(region_name)", "IsNotNull(event_year)"]),
    ],
)
def test_null_key_filters_reach_the_scan(spark, job, pushed):
    plan = _plan(job(spark, _folder()))
    for f in pushed:
        assert f in plan


def test_year_filter_reaches_the_scan(spark):
    plan = _plan(event_jobs.filtered_month_cube(spark, _folder(), year=2020))
    assert "EqualTo(event_year,2020)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(cubes.region_cube(inputs.events(spark, _folder())))
    assert "ReadSchema: struct<hazard_type:string,region_name:string>" in plan
    plan = _plan(climate_jobs.kpi_summary(spark, _folder()))
    assert "ReadSchema: struct<event_count:bigint,temperature:double,rainfall:double>" in plan


@pytest.mark.parametrize(
    "job", [event_jobs.filtered_month_cube, event_jobs.region_profile, climate_jobs.measure_summary],
    ids=lambda j: j.__name__,
)
def test_aggregations_are_partial_before_the_shuffle(spark, job):
    plan = _plan(job(spark, _folder()))
    physical = plan.split("\n\n")[0]
    lines = [line.strip("+-: ") for line in physical.splitlines()]
    exchange = next(i for i, l in enumerate(lines) if l.startswith("Exchange"))
    assert any("Aggregate" in l for l in lines[exchange + 1 :]), physical


def test_results_do_not_depend_on_partitioning(spark):
    events = spark.read.parquet(f"{_folder('odd')}/disaster_events.parquet")
    a = rollups.region_profile(events).toPandas()
    b = rollups.region_profile(events.repartition(7)).toPandas()
    assert_same_rows(a, b)


def test_hot_key_holding_a_third_of_rows(spark):
    events = spark.read.parquet(f"{_folder('odd')}/disaster_events.parquet")
    hot = events.where(F.col("region_name").isNotNull()).limit(1).select("region_name").collect()[0][0]
    n = events.count()
    skewed = events.unionByName(
        events.limit(n // 2).withColumn("region_name", F.lit(hot))
    )
    prof = {r["region_key"]: r for r in rollups.region_profile(skewed).collect()}
    from hazardlens.functions import event_region_key

    key = spark.range(1).select(event_region_key(F.lit(hot))).collect()[0][0]
    expected = skewed.where(F.col("region_name").isNotNull() & F.col("hazard_type").isNotNull()).select(
        event_region_key("region_name").alias("k")
    ).where(F.col("k") == key).count()
    assert prof[key]["total_events"] == expected
    assert prof[key]["position"] == 1


def test_per_station_results_equal_separate_runs(spark):
    raw = spark.read.parquet(f"{_folder()}/climate_months.parquet")
    stations = [r[0] for r in raw.select("station_id").distinct().orderBy("station_id").limit(3).collect()]
    scaled = readings.normalized_measures_by_station(raw)
    summary = readings.measure_summary_by_station(raw)
    for sid in stations:
        one = raw.where(F.col("station_id") == sid)
        assert_same_rows(
            scaled.where(F.col("station_id") == sid).toPandas(),
            readings.normalized_measures(one).toPandas(),
        )
        assert_same_rows(
            summary.where(F.col("station_id") == sid).drop("station_id").toPandas(),
            readings.measure_summary(one).toPandas(),
        )
