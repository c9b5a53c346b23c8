"""Merkle trees over tables: one root for all rows, and a proof for each row.

Each group of rows (such as a source) is a tree of its own, whose leaves are the rows in
order; the groups' roots are the leaves of one more tree. While a tree has several nodes,
every FANOUT consecutive ones are hashed into their parent.

Rows are cut into aligned blocks of FANOUT ** LEVELS leaves, and the lower levels are
hashed within each block. The upper levels are a butterfly exchange: in each round, blocks
whose numbers differ in one digit only swap the roots of their subtrees, and each of them
hashes the common ancestor itself. So after the last round every block holds its own way to
the top, no step gathers more than FANOUT nodes, and nothing is passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

FANOUT = 16
LEVELS = 3

#: What stands left and right of a node among its parent's children, from leaf to root.
PROOF = "array<struct<left:string,right:string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a row in hex: `-` for each null, else the value's byte count, `:`, the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; null without either."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_nodes(proof: Column) -> Column:
    """All hashes of a proof as one text, from the leaf's siblings up, left to right."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at["left"], at["right"])), "")


def _parents(nodes: Column, fanout: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, F.lit(fanout)), ""), 256))


def _siblings(nodes: Column, at: Column, fanout: int) -> Column:
    """What stands beside node `at` in its run of `fanout` nodes."""
    place = (at % fanout).cast("int")
    at = at.cast("int")
    left = F.slice(nodes, at - place + 1, place)
    right = F.slice(nodes, at + 2, F.lit(fanout - 1) - place)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `_tree` (a number for each `_by`, in order), `_at` and `_total` in it.

    The table is sorted once; each partition's rows are then counted from where the
    partitions before it end, so a group may span any number of them.
    """
    ordered = rows.orderBy("_by", *order).withColumn("_id", F.monotonically_increasing_id())
    ordered = saved(ordered, "leaves").withColumn("_part", F.shiftright("_id", 33))
    parts = ordered.groupBy("_by", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    tree = Window.partitionBy("_by")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        F.col("_by").alias("_of"), F.col("_part").alias("_in"), (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
        F.min("_first").over(tree).alias("_tree"), F.sum("_n").over(tree).alias("_total"),
    )
    joined = ordered.join(parts, F.col("_by").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")))
    return joined.select("_tree", "_total", (F.col("_id") + F.col("_shift")).alias("_at"), "_leaf", "_row")


def _swapped(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(_tree, _block, _top, _upper): each tree's root, and the way to it from each block."""
    highest = blocks.agg(F.max("_height")).first()[0] or 0
    state = blocks.select("_tree", "_height", "_blocks", "_block", F.col("_node").alias("_top"), F.array().cast(PROOF).alias("_upper"))
    for turn in range(highest - levels):
        span = fanout**turn  # blocks below each of the nodes that are swapped
        own = F.col("_block") % span
        # The last subtree may have fewer blocks than the others; each stands in for those it lacks.
        last = F.floor((F.col("_blocks") - 1) / span)
        stands_in = F.sequence(own, F.lit(span - 1).cast("long"), F.col("_blocks") - last * span)
        to = F.when(F.floor(F.col("_block") / span) == last, stands_in).otherwise(F.array(own))
        meet = Window.partitionBy("_tree", F.floor(F.col("_block") / (span * fanout)), "_to").orderBy("_block")
        nodes = F.collect_list("_top").over(meet.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        met = state.withColumn("_to", F.explode(to)).withColumn("_nodes", nodes).where(F.col("_to") == own)
        beside = _siblings(F.col("_nodes"), F.floor(F.col("_block") / span) % fanout, fanout)
        grows = F.col("_height") > levels + turn
        state = met.select(
            "_tree", "_height", "_blocks", "_block",
            F.when(grows, F.sha2(F.array_join("_nodes", ""), 256)).otherwise(F.col("_top")).alias("_top"),
            F.when(grows, F.concat("_upper", F.array(beside))).otherwise(F.col("_upper")).alias("_upper"),
        )
    return saved(state.select("_tree", "_block", "_top", "_upper"), "upper-proofs")


def _planted(rows: DataFrame, order: list[str], fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of all trees over `rows` (_by, _leaf, _row), and the way up from each."""
    size = fanout**levels
    height = sum((F.when(F.col("_total") > fanout**k, 1).otherwise(0) for k in range(63) if fanout**k < 2**62), F.lit(0))
    gathered = _numbered(rows, order).groupBy("_tree", "_total", F.floor(F.col("_at") / size).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("_at", "_leaf", "_row")), lambda a, b: (a["_at"] - b["_at"]).cast("int")).alias("_rows")
    )
    blocks = gathered.select(
        "_tree", "_block", F.ceil(F.col("_total") / size).alias("_blocks"), height.alias("_height"),
        F.transform("_rows", lambda r: r["_row"]).alias("_rows"), F.transform("_rows", lambda r: r["_leaf"]).alias("_level0"),
    )
    node = F.col("_level0")[0]
    for level in range(1, levels + 1):
        blocks = blocks.withColumn(f"_level{level}", _parents(F.col(f"_level{level - 1}"), fanout))
        node = F.when(F.col("_height") >= level, F.col(f"_level{level}")[0]).otherwise(node)
    blocks = saved(blocks.withColumn("_node", node), "leaf-blocks")
    return blocks, _swapped(blocks, fanout, levels)


def _unfolded(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(_row, _proof) of every leaf, where the proof goes as far as `_upper` does."""

    def proven(row: Column, at: Column) -> Column:
        lower = F.array(*(_siblings(F.col(f"_level{k}"), F.floor(at / fanout**k), fanout) for k in range(levels)))
        lower = F.slice(lower, F.lit(1), F.least(F.col("_height"), F.lit(levels)))
        return F.struct(row.alias("_row"), lower.alias("_lower"))

    rows = blocks.select("_top", "_root", "_upper", F.inline(F.transform("_rows", proven)))
    return rows.select("_row", "_top", "_root", F.concat(F.col("_lower").cast(PROOF), "_upper").alias("_proof"))


def prove(df: DataFrame, leaf: str = "leaf", by: str = "source", order: str = "doc_id", fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """`df` with the root of its tree (`subroot`), of all (`root`), and its `proof`.

    `leaf` names the column that holds each row's hash, `by` the groups and `order` the
    order within them; nulls come first, and rows with equal order go by their hash. So
    repeated rows are leaves of their own, and a null hash adds nothing to its parent. Columns named subroot, root or proof are
    replaced, all others kept. An empty table stays empty.
    """
    kept = [c for c in df.columns if c not in ("subroot", "root", "proof")]
    rows = df.select(F.struct(*kept).alias("_row"), F.col(by).alias("_by"), F.col(order).alias("_order"), F.col(leaf).alias("_leaf"))
    blocks, ways = _planted(rows, ["_order", "_leaf"], fanout, levels)

    tops = ways.where("_block = 0").select(F.lit(0).alias("_by"), F.col("_top").alias("_leaf"), F.col("_tree").alias("_row"))
    above, ways_above = _planted(tops, ["_row"], fanout, levels)
    above = above.join(ways_above, ["_tree", "_block"]).withColumn("_root", F.col("_top"))
    roots = _unfolded(above, fanout, levels).select(F.col("_row").alias("_tree"), "_root", F.col("_proof").alias("_rest"))

    ways = ways.join(roots, "_tree").withColumn("_upper", F.concat("_upper", "_rest")).drop("_rest")
    proven = _unfolded(blocks.join(ways, ["_tree", "_block"]), fanout, levels)
    return proven.select("_row.*", F.col("_top").alias("subroot"), F.col("_root").alias("root"), F.col("_proof").alias("proof"))
