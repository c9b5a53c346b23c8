"""Where jobs write their tables, and how a write becomes current.

Every write goes to a fresh folder `<root>/tables/<name>/run=<run_id>` and becomes
visible only when a row naming it is added to the manifest `<root>/_manifest`. Each
commit is a folder of its own there, so jobs may commit at the same time.
Readers take the newest committed entry. So a rerun replaces a table without
deleting anything, a failed run leaves the previous tables current, and a part that
was committed once (a stream batch, an input file) is never added twice.

The root is a shared folder: `hazardlens.output.dir` if set, else a `hazardlens`
folder inside `spark.checkpoint.dir`. A local session without either setting gets
a fresh temporary checkpoint folder; on a cluster one of them must be set.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("part_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set here only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazardlens-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get("hazardlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/hazardlens"


def source_root(root: str, source: str) -> str:
    """A sub-folder of `root` for the tables derived from one input source."""
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.rstrip("/").split("/")[-1])[-40:]
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{root.rstrip('/')}/{name}-{tag}"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned result tables under one root folder, made current by a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def stage(
        self, name: str, df: DataFrame, run_id: str, part_id: str = "", partition_by: str | None = None
    ) -> str:
        """Write `df` to a fresh folder; it is not visible until committed.

        With `partition_by`, each value's rows land in `<path>/<column>=<value>`, so
        one scan can produce several tables that are committed separately.
        """
        suffix = f"part={part_id}/" if part_id else ""
        path = f"{self.root}/tables/{name}/{suffix}run={run_id}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def read_path(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a committed folder; with a schema, only its columns (empty if absent)."""
        if schema is None:
            return self.spark.read.parquet(path)
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def is_committed(self, commit_id: str) -> bool:
        return self.exists(f"{self.manifest_path}/{commit_id}/_SUCCESS")

    def commit(
        self, run_id: str, staged: list[tuple[str, str, str]], count_rows: bool = False, commit_id: str | None = None
    ) -> DataFrame:
        """Add (table_name, part_id, path) entries together, with row counts if asked.

        With a `commit_id` of the caller's, `is_committed` tells later whether this was done.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (
                run_id,
                name,
                part_id,
                path,
                (self.spark.read.parquet(path).count() if self.exists(path) else 0)
                if count_rows
                else None,
                now,
            )
            for name, part_id, path in staged
        ]
        manifest = self.spark.createDataFrame(rows, _MANIFEST_SCHEMA)
        # An id can only be there without _SUCCESS if its commit was cut off
        manifest.coalesce(1).write.mode("overwrite" if commit_id else "errorifexists").parquet(f"{self.manifest_path}/{commit_id or run_id}")
        return manifest

    def _entries(self) -> DataFrame | None:
        if not self.exists(self.manifest_path):
            return None
        return self.spark.read.schema(_MANIFEST_SCHEMA).option("recursiveFileLookup", True).parquet(self.manifest_path)

    def current_path(self, name: str) -> str | None:
        entries = self._entries()
        if entries is None:
            return None
        latest = (
            entries.where(F.col("table_name") == name)
            .orderBy(F.desc("committed_at"), F.desc("run_id"))
            .select("path")
            .limit(1)
            .collect()
        )
        return latest[0]["path"] if latest else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        return self.read_path(path, schema)

    def committed_parts(self, name: str) -> dict[str, str]:
        """part_id -> path of every committed part of a part-wise table.

        A part's latest entry wins, so compaction can re-point parts to the folder
        that now holds their merged rows.
        """
        entries = self._entries()
        if entries is None:
            return {}
        rows = (
            entries.where(F.col("table_name") == name)
            .groupBy("part_id")
            .agg(F.max_by("path", F.struct("committed_at", "run_id")).alias("path"))
            .collect()
        )
        return {r["part_id"]: r["path"] for r in rows}

    def read_merged(
        self, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """The merged view of a part-wise table.

        Every part (and every compacted folder) already holds one row per key, so a
        table held in a single folder is read as it is, without another shuffle.
        """
        folders = sorted(set(self.committed_parts(name).values()))
        if not folders:
            return merge(self.spark.createDataFrame([], schema))
        parts = self.spark.read.schema(schema).parquet(*folders)
        return parts if len(folders) == 1 else merge(parts)

    def compact(
        self,
        name: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame],
        max_folders: int = 32,
    ) -> bool:
        """Merge the parts of `name` into one folder once they span too many folders.

        Every merged part id is re-pointed to the new folder, so a replayed batch or
        file still finds itself committed. Parts committed meanwhile keep their own
        folders. Old folders stay on disk and are simply no longer read.
        """
        parts = self.committed_parts(name)
        folders = sorted(set(parts.values()))
        if len(folders) <= max_folders:
            return False
        merged = merge(self.spark.read.schema(schema).parquet(*folders))
        run_id = new_run_id()
        path = self.stage(name, merged, run_id, f"compacted-{run_id}")
        self.commit(run_id, [(name, part_id, path) for part_id in parts])
        return True
