"""Merkle roots and proofs against trees built by hand."""

from hashlib import sha256

import pytest

from hazardlens.llm import merkle
from pyspark.sql import functions as F


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root over `leaves`, and the siblings of each from the leaf up."""
    nodes, where, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for at, proof in zip(where, proofs):
            start = at - at % fanout
            proof += [n for k, n in enumerate(nodes[start : start + fanout], start) if k != at]
        nodes = [h("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        where = [at // fanout for at in where]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, levels, sizes", [(2, 1, (1, 2, 3, 21, 32, 33)), (3, 2, (28, 100, 9, 1)), (16, 3, (300, 1, 17))])
def test_roots_and_proofs(spark, fanout, levels, sizes):
    sources = [None, *(chr(97 + k) for k in range(len(sizes) - 1))]
    rows = [(k, source, h(f"{source}{k}"), "kept") for source, n in zip(sources, sizes) for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string").repartition(7)
    proven = merkle.prove(df.withColumn("_at", F.lit("also kept")), fanout=fanout, levels=levels)
    got = {(r["source"], r["doc_id"]): r for r in proven.withColumns({"nodes": merkle.proof_nodes(F.col("proof")), "folded": merkle.fold(F.col("leaf"), F.col("proof"))}).collect()}
    trees = [tree([r[2] for r in rows if r[1] == source], fanout) for source in sources]
    root, upper = tree([t[0] for t in trees], fanout)
    assert len(got) == len(rows)
    for source, (top, proofs), rest in zip(sources, trees, upper):
        for k, proof in enumerate(proofs):
            row = got[source, k]
            assert (row["subroot"], row["root"], row["folded"], row["_at"]) == (top, root, root, "also kept")
            assert row["nodes"] == "".join(proof + rest)


def test_digest_tells_null_from_text_and_fields_apart(spark):
    df = spark.createDataFrame([(1, None, "é"), (None, "-", ""), (1, "1", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.digest("a", "b", "c")).collect()]
    assert got == [h("1:1-2:é"), h("-1:-0:"), h("1:11:10:")]


def test_repeated_rows_and_missing_ids_are_leaves_and_none_is_lost(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "a", "y"), (1, "a", "x"), (1, "a", None)]
    proven = merkle.prove(spark.createDataFrame(rows, "doc_id long, source string, leaf string"))
    assert proven.count() == len(rows)
    assert merkle.prove(proven.where("doc_id = 7")).count() == 0
