"""Ingest, upsert and refresh jobs that write tables.

Tables are staged in fresh folders and made current by one manifest append (see
`hazardlens.sources.store`), so a rerun replaces a table without deleting the old
files, and a run that fails part-way leaves the previous tables current. Each job
returns the table it wrote, read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.operators import boundaries as bnd
from hazardlens.operators import cubes, incidents
from hazardlens.operators import readings as rd
from hazardlens.plans import inputs
from hazardlens.sources.store import TableStore, new_run_id, output_root, source_root
from hazardlens.sources.tables import DISASTER_EVENTS, SCHEMAS

EVENTS_CLEAN = "events_clean"
EVENTS_QUARANTINE = "events_quarantine"
READINGS_CURRENT = "readings_current"
READINGS_QUARANTINE = "readings_quarantine"
BOUNDARIES_CLEAN = "boundaries_clean"
BOUNDARIES_QUARANTINE = "boundaries_quarantine"
MONTH_CUBE = "month_cube"
REGION_CUBE = "region_cube"
EVENTS_SPLIT = "events_split"
INCIDENT_PARTS = "incident_parts"
INCIDENT_FILES = "incident_files"


def store_for(spark: SparkSession, folder: str, out_dir: str | None = None) -> TableStore:
    """The tables derived from one input folder, under the output root."""
    return TableStore(spark, source_root(output_root(spark, out_dir), folder))


def _write_all(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Stage every table, commit them together, and return their paths."""
    run_id = new_run_id()
    staged = [(name, "", store.stage(name, df, run_id)) for name, df in tables.items()]
    store.commit(run_id, staged)
    return {name: path for name, _, path in staged}


EVENTS_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("incident_no", T.LongType()),
        T.StructField("region_code", T.IntegerType()),
        T.StructField("event_year", T.IntegerType()),
        T.StructField("month_no", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("region_key", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("chronology", T.StringType()),
    ]
)
EVENTS_QUARANTINE_SCHEMA = T.StructType(
    list(SCHEMAS[DISASTER_EVENTS].fields) + [T.StructField("reason", T.StringType())]
)
# Tables stored as partitions of a wider write, read with their own columns.
TABLE_SCHEMAS = {EVENTS_CLEAN: EVENTS_CLEAN_SCHEMA, EVENTS_QUARANTINE: EVENTS_QUARANTINE_SCHEMA}


def _stage_events(store: TableStore, reports: DataFrame, run_id: str) -> dict[str, str]:
    """One scan of the log writes both the clean table and the quarantine.

    The flagged rows are written once, partitioned by status; each table is one
    partition folder, read with its own declared columns.
    """
    base = store.stage(EVENTS_SPLIT, incidents.flag_events(reports), run_id, partition_by="status")
    return {EVENTS_CLEAN: f"{base}/status=clean", EVENTS_QUARANTINE: f"{base}/status=quarantine"}


def ingest_disaster_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned event table and its quarantine; return the cleaned table."""
    store = store_for(spark, folder, out_dir)
    run_id = new_run_id()
    paths = _stage_events(store, inputs.events(spark, folder), run_id)
    store.commit(run_id, [(name, "", path) for name, path in paths.items()])
    return store.read_path(paths[EVENTS_CLEAN], EVENTS_CLEAN_SCHEMA)


def ingest_climate_months(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the current readings (latest submission per station-month) and quarantine."""
    store = store_for(spark, folder, out_dir)
    current, quarantine = rd.current_readings(inputs.readings(spark, folder))
    paths = _write_all(store, {READINGS_CURRENT: current, READINGS_QUARANTINE: quarantine})
    return spark.read.parquet(paths[READINGS_CURRENT])


def ingest_boundaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed boundaries and quarantined features; fail naming an unreadable input."""
    store = store_for(spark, folder, out_dir)
    clean, quarantine = bnd.parse_boundaries(inputs.boundaries(spark, folder))
    paths = _write_all(store, {BOUNDARIES_CLEAN: clean, BOUNDARIES_QUARANTINE: quarantine})
    return spark.read.parquet(paths[BOUNDARIES_CLEAN])


def upsert_disaster_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log into the current-incident table; the latest report wins.

    Each input file is reduced once to the latest report per incident and kept as a part,
    known by the file's path, size and time of change. The table is the merge of the parts
    of all files that the log consists of now. So a run costs its new files only, and rows
    that were written anew, moved to other files or removed count as they now stand.
    """
    store = store_for(spark, folder, out_dir)
    file = F.sha1(F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"))
    reports = inputs.events(spark, folder)
    listed = [row["file"] for row in reports.select(file.alias("file")).distinct().collect()]
    parts = store.committed_parts(INCIDENT_FILES)
    new = [f for f in listed if f not in parts]
    if new:
        run_id = new_run_id()
        fresh = reports.select("*", file.alias("file")).where(F.col("file").isin(new))
        path = store.stage(INCIDENT_PARTS, incidents.latest_reports(fresh, by=("file",)), run_id, run_id, partition_by="file")
        added = {f: f"{path}/file={f}" for f in new}
        store.commit(run_id, [(INCIDENT_FILES, f, where) for f, where in added.items()])
        parts |= added
    schema = _incident_part_schema(spark)
    if not listed:
        return spark.createDataFrame([], schema)
    current = spark.read.schema(schema).parquet(*(parts[f] for f in listed))
    return current if len(listed) == 1 else incidents.merge_latest(current)


def _incident_part_schema(spark: SparkSession) -> T.StructType:
    return T.StructType(
        list(SCHEMAS[DISASTER_EVENTS].fields) + [T.StructField("report_count", T.LongType())]
    )


def refresh_dashboard_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every cleaned table and cube in one run; return (table_name, row_count).

    All three inputs are opened before anything is written, so an unreadable input
    fails the run with nothing replaced; the eight tables become current together.
    Independent tables are written as concurrent Spark jobs; the two cubes are then
    computed from the written clean events.
    """
    store = store_for(spark, folder, out_dir)
    events_raw = inputs.events(spark, folder)
    readings_raw = inputs.readings(spark, folder)
    features_raw = inputs.boundaries(spark, folder)
    run_id = new_run_id()

    current, readings_quarantine = rd.current_readings(readings_raw)
    boundaries_clean, boundaries_quarantine = bnd.parse_boundaries(features_raw)
    first = {
        READINGS_CURRENT: current,
        READINGS_QUARANTINE: readings_quarantine,
        BOUNDARIES_CLEAN: boundaries_clean,
        BOUNDARIES_QUARANTINE: boundaries_quarantine,
    }
    with ThreadPoolExecutor(max_workers=2) as pool:
        events_future = pool.submit(_stage_events, store, events_raw, run_id)
        paths = _stage_concurrently(store, first, run_id)
        paths.update(events_future.result())
    written = store.read_path(paths[EVENTS_CLEAN], EVENTS_CLEAN_SCHEMA)
    cubes_ = {MONTH_CUBE: cubes.month_cube_of(written), REGION_CUBE: cubes.region_cube_of(written)}
    paths.update(_stage_concurrently(store, cubes_, run_id))
    names = [EVENTS_CLEAN, EVENTS_QUARANTINE, *first, *cubes_]
    staged = [(name, "", paths[name]) for name in names]
    manifest = store.commit(run_id, staged, count_rows=True)
    return manifest.select("table_name", "row_count").orderBy("table_name")


def _stage_concurrently(store: TableStore, tables: dict[str, DataFrame], run_id: str) -> dict[str, str]:
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(store.stage, name, df, run_id) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_current(spark: SparkSession, folder: str, name: str, out_dir: str | None = None) -> DataFrame:
    """The current version of a table written from `folder`."""
    return store_for(spark, folder, out_dir).read(name, TABLE_SCHEMAS.get(name))


def _refresh_counts_sql() -> str:
    from hazardlens.operators.boundaries import BOUNDARIES_CLEAN_SQL
    from hazardlens.operators.readings import CURRENT_READINGS_SQL, READINGS_CLEAN_SQL

    clean = incidents.CLEAN_EVENTS_SQL
    return f"""
WITH ev AS ({clean})
SELECT 'boundaries_clean' AS table_name, (SELECT count(*) FROM ({BOUNDARIES_CLEAN_SQL}))::BIGINT AS row_count
UNION ALL SELECT 'boundaries_quarantine',
  ((SELECT count(*) FROM boundary_features) - (SELECT count(*) FROM ({BOUNDARIES_CLEAN_SQL})))::BIGINT
UNION ALL SELECT 'events_clean', (SELECT count(*) FROM ev)::BIGINT
UNION ALL SELECT 'events_quarantine',
  ((SELECT count(*) FROM disaster_events) - (SELECT count(*) FROM ev))::BIGINT
UNION ALL SELECT 'month_cube',
  (SELECT count(*) FROM (SELECT DISTINCT event_year, month_no, category FROM ev))::BIGINT
UNION ALL SELECT 'readings_current', (SELECT count(*) FROM ({CURRENT_READINGS_SQL}))::BIGINT
UNION ALL SELECT 'readings_quarantine',
  (SELECT count(*) FROM ({READINGS_CLEAN_SQL})
   WHERE month_no IS NULL OR station_id IS NULL OR obs_year IS NULL)::BIGINT
UNION ALL SELECT 'region_cube',
  (SELECT count(*) FROM (SELECT DISTINCT region_key, category FROM ev))::BIGINT"""


REFRESH_COUNTS_SQL = _refresh_counts_sql()


def build_month_cube(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the month cube and return the written table."""
    cube = cubes.month_cube(inputs.events(spark, folder))
    return spark.read.parquet(_write_all(store_for(spark, folder, out_dir), {MONTH_CUBE: cube})[MONTH_CUBE])


def build_region_cube(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the region cube and return the written table."""
    cube = cubes.region_cube(inputs.events(spark, folder))
    return spark.read.parquet(_write_all(store_for(spark, folder, out_dir), {REGION_CUBE: cube})[REGION_CUBE])
