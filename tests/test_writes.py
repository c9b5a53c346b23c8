"""Jobs that write tables: ingest, upsert, refresh and streams."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hazardlens.operators import readings as rd
from hazardlens.plans import ingest
from hazardlens.sources import InputUnreadableError
from hazardlens.sources.store import TableStore, new_run_id
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck


def _folder(name="odd"):
    return os.path.join(data_root(), name)


def test_ingest_readings_matches_sql(spark, out_dir):
    folder = _folder()
    current = ingest.ingest_climate_months(spark, folder, out_dir)
    want = duck(folder).execute(rd.CURRENT_READINGS_SQL).df()
    assert_same_rows(current.toPandas(), want)
    key = ["station_id", "obs_year", "month_no"]
    assert current.groupBy(*key).count().where("count > 1").count() == 0


def _brute_force_boundaries(folder):
    table = pq.read_table(f"{folder}/boundary_features.parquet").to_pylist()
    good = {}
    for row in table:
        try:
            g = json.loads(row["geometry_json"]) if row["geometry_json"] else None
        except json.JSONDecodeError:
            g = None
        if not g or g.get("type") not in ("Polygon", "MultiPolygon"):
            continue
        coords = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        good[row["feature_id"]] = (g["type"], len(coords), coords)
    return table, good


def test_ingest_boundaries_against_python_json(spark, out_dir):
    folder = _folder()
    clean = {r["feature_id"]: r for r in ingest.ingest_boundaries(spark, folder, out_dir).collect()}
    table, good = _brute_force_boundaries(folder)
    assert set(clean) == set(good)
    for fid, (gtype, parts, coords) in good.items():
        assert clean[fid]["geometry_type"] == gtype
        assert clean[fid]["part_count"] == parts
        assert [[[list(p) for p in ring] for ring in part] for part in clean[fid]["coordinates"]] == coords
    quarantine = ingest.read_current(spark, folder, ingest.BOUNDARIES_QUARANTINE, out_dir)
    assert quarantine.count() == len(table) - len(good)


def test_unreadable_input_names_it(spark, out_dir, tmp_path):
    with pytest.raises(InputUnreadableError, match="boundary_features"):
        ingest.ingest_boundaries(spark, str(tmp_path), out_dir)


def _split_events(spark, folder, target, parts):
    """Write the event table as `parts` single Parquet files split by a row hash."""
    df = spark.read.parquet(f"{folder}/disaster_events.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    files = []
    for i in range(parts):
        out = f"{target}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(out)
        (leaf,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        files.append(f"{out}/{leaf}")
    return files


def test_refresh_writes_eight_tables_and_replaces_on_rerun(spark, out_dir):
    folder = _folder()
    first = {r["table_name"]: r["row_count"] for r in ingest.refresh_dashboard_tables(spark, folder, out_dir).collect()}
    assert len(first) == 8
    total = spark.read.parquet(f"{folder}/disaster_events.parquet").count()
    assert first["events_clean"] + first["events_quarantine"] == total
    cube = ingest.read_current(spark, folder, ingest.MONTH_CUBE, out_dir)
    assert cube.agg({"event_count": "sum"}).collect()[0][0] == first["events_clean"]
    second = {r["table_name"]: r["row_count"] for r in ingest.refresh_dashboard_tables(spark, folder, out_dir).collect()}
    assert second == first
    assert ingest.read_current(spark, folder, ingest.EVENTS_CLEAN, out_dir).count() == first["events_clean"]


def test_refresh_fails_without_replacing_when_boundaries_unreadable(spark, out_dir, tmp_path):
    folder = _folder()
    ingest.refresh_dashboard_tables(spark, folder, out_dir)
    before = ingest.store_for(spark, folder, out_dir).current_path(ingest.EVENTS_CLEAN)
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in ("disaster_events", "climate_months"):
        os.symlink(f"{folder}/{name}.parquet", broken / f"{name}.parquet")
    with pytest.raises(InputUnreadableError):
        ingest.refresh_dashboard_tables(spark, str(broken), out_dir)
    assert ingest.store_for(spark, folder, out_dir).current_path(ingest.EVENTS_CLEAN) == before
    assert ingest.store_for(spark, str(broken), out_dir).current_path(ingest.EVENTS_CLEAN) is None


def test_jobs_may_commit_at_the_same_time(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(5).coalesce(1)

    def write(i):
        run_id = new_run_id()
        store.commit(run_id, [("t", str(i), store.stage("t", df, run_id, str(i)))])

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, range(24)))
    assert set(store.committed_parts("t")) == {str(i) for i in range(24)}
