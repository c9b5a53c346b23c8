"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are lifted to the unit sphere, where the largest inner product is the smallest
distance. Each hash table projects them on a few random normal directions and cuts the
projections into cells. A query visits, in every table, its own cell and then those
around it in the order of their estimated success: the nearer a cell's border is to the
query's projection, the sooner. All vectors met are ranked by their exact inner product.

Cells are dealt out in slices of bounded size, so neither a common vector nor a crowded
cell fills a task. The defaults find over nine in ten true neighbours even of random
64-dimensional vectors, the hardest case; clustered vectors need fewer probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

TABLES, DIRECTIONS, WIDTH, PROBES = 3, 4, 2.0, 16
SLICE = 4096
REACH = np.array([*product(range(-2, 3), repeat=DIRECTIONS)])


def usable(vector: Column) -> Column:
    """Not null, all components finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _cells(rows: DataFrame, longest: float, probes: int, seed: int) -> DataFrame:
    """(table, cell, id, vector): every vector once per table, or once per probe.

    `longest` lifts indexed vectors; a query has none and is scaled to the sphere.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            norms = np.linalg.norm(vectors, axis=1)
            scale = norms if probes > 1 else np.full(len(norms), longest)
            lifted = np.c_[vectors / scale[:, None], np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))]
            random = np.random.default_rng(seed)
            for table in range(TABLES):
                directions = random.normal(size=(lifted.shape[1], DIRECTIONS))
                at = (lifted @ directions + random.uniform(0, WIDTH, DIRECTIONS)) / WIDTH
                cells = np.floor(at).astype(np.int64)[:, None]
                if probes > 1:
                    cells = cells + REACH
                    away = np.maximum(0, np.maximum(cells - at[:, None], at[:, None] - cells - 1))
                    nearest = np.argsort((away**2).sum(-1), axis=1, kind="stable")[:, :probes]
                    cells = np.take_along_axis(cells, nearest[:, :, None], 1)
                names = (cells + 128 & 255) @ (256 ** np.arange(DIRECTIONS))
                which = pa.array(np.repeat(np.arange(batch.num_rows), names.shape[1]))
                tables = pa.array(np.full(names.size, table, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [tables, pa.array(names.ravel()), batch.column(0).take(which), batch.column(1).take(which)],
                    ["table", "cell", "id", "vector"],
                )

    return rows.mapInArrow(hashed, "table int, cell long, id long, vector array<double>")


def _best(queries: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """Each query's k best vectors of one slice; a tie goes to the smaller id."""
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not queries.num_rows or not index.num_rows:
        return empty
    index = index.sort_by("id")
    ids, vectors = index["id"].to_numpy(), _matrix(index["vector"])
    parts = [empty]
    for start in range(0, queries.num_rows, 1024):
        block = queries.slice(start, 1024)
        asked, of = _matrix(block["vector"]), block["id"].to_numpy()
        # equal vectors may differ in the last bit here; the order of ids outweighs that
        rough = asked @ vectors.T
        rough -= np.arange(len(ids)) * 1e-15 * np.maximum(1, np.abs(rough).max())
        rough[of[:, None] == ids] = -np.inf
        top = np.argpartition(-rough, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(of), 1))
        scores = (vectors[top] * asked[:, None]).sum(-1)
        row, column = np.nonzero(np.take_along_axis(rough, top, 1) > -np.inf)
        parts.append(pa.table({"query_id": of[row], "vec_id": ids[top[row, column]], "score": scores[row, column]}))
    return pa.concat_tables(parts)


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of `index` found per query.

    Both tables hold (vec_id, embedding). Nearness is the inner product of the original
    vectors in double precision, ties go to the smaller id, and a row never finds its own
    id. Vectors that are null, zero, hold a null or non-finite component, or are shorter
    than the longest take no part. A query that meets fewer than k vectors in its cells
    searches all cells, so small tables are searched whole. Repeated ids count once.
    """
    def good(df: DataFrame) -> DataFrame:
        wide = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").alias("id"), wide.alias("vector")).where(usable(wide))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest, size = good(index).agg(F.max(norm), F.max(F.size("vector"))).first()
    right = F.size("vector") == F.lit(size or 0)
    cells = saved(_cells(good(index).where(right), longest or 1.0, 1, seed), "vector-cells")
    asked = good(queries).where(right)
    slices = cells.groupBy("table", "cell").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    dealt = cells.join(slices, ["table", "cell"]).withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")).drop("slices")
    schema = "query_id long, vec_id long, score double"

    def search(probed: DataFrame) -> DataFrame:
        """`probed` has a row for each query and cell that it visits."""
        visits = probed.join(slices, ["table", "cell"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
        keys = ["table", "cell", "slice"]
        found = visits.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInArrow(lambda q, v: _best(q, v, k), schema)
        # a vector met in several tables has one score
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    found = saved(search(_cells(asked, 0.0, probes, seed)), "neighbours")
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = asked.join(enough, "id", "left_anti")
    if not short.isEmpty():
        everywhere = F.broadcast(slices.where(F.col("table") == 0).agg(F.collect_set("cell").alias("cells")))
        every = short.join(everywhere).select(F.lit(0).alias("table"), F.explode("cells").alias("cell"), "id", "vector")
        found = found.unionByName(search(every)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
