"""Removing lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join. A line's tokens are its five-word shingles, ordered by
rarity: how many lines hold them, as a table of fixed size estimates it for the whole corpus.
A line of fewer words, such as a menu entry or a footer, is one token, so it only equals
lines of the same words. Two lines with a Jaccard similarity of SIMILAR or more share one of
the first few tokens (the prefix), have about as many tokens (length), and share a token early
enough to reach the similarity at all (position). Pairs that pass are verified on all tokens.

Among the lines that share a token, each is first compared with the earliest. Only lines
that this does not remove are compared with the others before them, so a group of copies
costs its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.packing import packed, packed_schema, unpacked
from hazardlens.llm.scratch import saved
from hazardlens.llm.shingles import shingle_sets
from hazardlens.llm.similar_sets import CROWD, SENT, size_class

WORDS = 5
SIMILAR = 0.8

#: Tokens are counted in 2 ** SLOT_BITS slots, by hash.
SLOT_BITS = 18
#: Documents whose lines a task hashes at once.
ROWS = 200
#: Tokens per task where lines meet by them.
TASK_TOKENS = 1 << 21

PLACE = "struct<doc_id:long,n:int>"
#: What a line sends to where it meets others: one of its first tokens, a digest of all of
#: them, the line's place, its number of tokens, and where the token stands among them.
ENTRY = {"tokens": np.uint32, "digests": np.uint64, "docs": np.int64, "lines": np.int32, "sizes": np.int32, "ranks": np.int32}


def _places(docs: np.ndarray, lines: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(docs, pa.int64()), pa.array(lines, pa.int32())], ["doc_id", "n"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: its place, its shingles as 32-bit hashes, and their digest.

    Lines are compared on the hashes alone. Only tokens that two similar lines do not share could
    be mistaken for each other, which happens to one pair in hundreds of millions.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            split = [text.split(b"\n") for text in rows["text"].to_pylist()]
            count = np.array([*map(len, split)])
            sets = shingle_sets([line for lines in split for line in lines], WORDS, cased=True)
            docs = np.repeat(rows["doc_id"].to_numpy(), count)
            lines = np.arange(len(docs)) - np.repeat(np.cumsum(count) - count, count)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.hashes)])[sets.bounds]
            some = np.diff(sets.bounds) > 0
            tokens = (sets.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            bounds = np.append(sets.bounds[:-1][some], len(tokens)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[some]), pa.array(lines[some].astype(np.int32)), pa.array(np.diff(total)[some].view(np.int64)), pa.ListArray.from_arrays(bounds, tokens)],
                ["doc_id", "n", "digest", "tokens"],
            )


def _flat(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a batch and the number of them in each line."""
    return tokens.flatten().to_numpy().view(np.uint32), tokens.value_lengths().to_numpy().astype(np.int64)


def _slot(tokens: np.ndarray) -> np.ndarray:
    return tokens >> np.uint32(32 - SLOT_BITS)


def _frequencies(hashed: DataFrame) -> np.ndarray:
    """How many lines hold the tokens of each slot, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_slot(_flat(batch["tokens"])[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    counted = hashed.select("tokens").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << SLOT_BITS, np.int64)
    often[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return often


def _earliest(groups: list[np.ndarray], docs: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by `groups`, then by place; where groups start in it; each entry's group."""
    order = np.lexsort((lines, docs, *groups))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([g[order][1:] != g[order][:-1] for g in groups])
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _meeting(table: pa.Table) -> pa.Table:
    """Lines that share a token with others, with the earliest of these; and copies.

    Equal lines have the same first tokens, so they meet here by each of them. All but
    the earliest are copies, which have no token in the result and meet nobody else.
    """
    entries = unpacked(table, ENTRY)
    known = entries[5] < 0
    copies = [(entries[2][known], entries[3][known])]
    tokens, digests, docs, lines, sizes, ranks = (c[~known] for c in entries)
    order, first, group = _earliest([digests, tokens], docs, lines)
    head = order[first][group]
    copy = (docs[order] != docs[head]) | (lines[order] != lines[head])
    told = order[copy & (ranks[order] == 0)]
    copies.append((docs[told], lines[told]))
    tokens, docs, lines, sizes, ranks = (c[order[first]] for c in (tokens, docs, lines, sizes, ranks))
    order, first, group = _earliest([tokens], docs, lines)
    count = np.diff(np.append(first, len(order)))[group]
    met = count > 1
    head, order, count = order[first][group][met], order[met], count[met]
    nobody = pa.nulls(sum(len(d) for d, _ in copies))
    gone = _places(*(np.concatenate(c) for c in zip(*copies, strict=True)))
    columns = {
        "token": (pa.array(tokens[order].view(np.int32)), nobody.cast(pa.int32())),
        "at": (_places(docs[order], lines[order]), gone),
        "n": (pa.array(sizes[order]), nobody.cast(pa.int32())),
        "i": (pa.array(ranks[order]), nobody.cast(pa.int32())),
        "head": (_places(docs[head], lines[head]), gone),
        "crowded": (pa.array(count > CROWD), nobody.cast(pa.bool_())),
    }
    return pa.table({name: pa.chunked_array(parts) for name, parts in columns.items()})


def _met(hashed: DataFrame) -> DataFrame:
    """(token, at, n, i, head, crowded): see `_meeting`."""
    often = _frequencies(hashed)
    parts = int(often.sum()) // TASK_TOKENS + 1

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = _flat(batch["tokens"])
            digests = batch["digest"].to_numpy().view(np.uint64)
            docs, lines = (c.to_numpy() for c in batch["at"].flatten())
            # copies within the batch are told apart at once, so they send one entry each
            order, first, group = _earliest([digests], docs, lines)
            head = order[first][group]
            copy, single = order[(docs[order] != docs[head]) | (lines[order] != lines[head])], np.zeros(len(order), bool)
            single[order[first]] = True
            owner = np.repeat(np.arange(len(sizes)), sizes)
            tokens, owner = tokens[single[owner]], owner[single[owner]]
            order = np.lexsort((often[_slot(tokens)] << 32 | tokens, owner))
            n = np.where(single, sizes, 0)
            rank = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            prefix = rank < (sizes - np.ceil(SIMILAR * sizes - 1e-9) + 1)[owner]
            line, rank = np.append(owner[prefix], copy), np.append(rank[prefix], np.full(len(copy), -1))
            token = np.append(tokens[order][prefix], np.zeros(len(copy), np.uint32))
            columns = (token, digests[line], docs[line], lines[line], sizes[line], rank)
            part = np.where(rank < 0, docs[line], token) % parts
            yield from packed(part, {name: c.astype(kind) for (name, kind), c in zip(ENTRY.items(), columns, strict=True)}).to_batches()

    return (
        hashed.mapInArrow(prefixes, packed_schema(*ENTRY)).groupBy("part")
        .applyInArrow(_meeting, f"token int, at {PLACE}, n int, i int, head {PLACE}, crowded boolean")
    )


def _overlap(n: Column, m: Column) -> Column:
    """Common tokens that lines with n and m tokens need to be similar."""
    return F.ceil(SIMILAR / (1 + SIMILAR) * (n + m) - 1e-9)


def _may_match(a: str, b: str) -> Column:
    """Length and position filter for rows that share the token at places i_a and i_b.

    The first token that two lines share has none of their common tokens before it, so
    all must be among those from there on. Later shared tokens need not pass.
    """
    left = F.least(F.col(f"n_{a}") - F.col(f"i_{a}"), F.col(f"n_{b}") - F.col(f"i_{b}"))
    return (F.least(f"n_{a}", f"n_{b}") >= SIMILAR * F.greatest(f"n_{a}", f"n_{b}") - 1e-9) & (
        left >= _overlap(F.col(f"n_{a}"), F.col(f"n_{b}"))
    )


def _verified(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The places `at` of pairs (at, earlier) whose tokens are similar."""
    both = F.size(F.array_intersect("_tokens", "_others"))
    return (
        pairs.join(tokens.toDF("_at", "_tokens"), F.col("at") == F.col("_at")).join(tokens.toDF("_earlier", "_others"), F.col("earlier") == F.col("_earlier"))
        .where(both >= _overlap(F.size("_tokens"), F.size("_others"))).select("at").distinct()
    )


def repeated_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """(at): places of all lines that equal or nearly equal an earlier line."""
    texts = df.select(F.col("doc_id").cast("long"), F.col(text).cast("binary").alias("text")).dropna()
    hashed = texts.mapInArrow(_hashed, "doc_id long, n int, digest long, tokens array<int>")
    hashed = saved(hashed.select(F.struct("doc_id", "n").alias("at"), "digest", "tokens"), "line-tokens")
    met = saved(_met(hashed), "shared-tokens")
    copies, shared = met.where("token IS NULL").select("at"), met.where("token IS NOT NULL")
    compared = saved(shared.select("at").distinct(), "compared-places")
    if compared.count() <= SENT:  # beyond that, the join exchanges the tokens of all lines
        compared = F.broadcast(compared)
    all_tokens = saved(hashed.select("at", "tokens").join(compared, "at", "left_semi"), "compared-lines")

    a = shared.toDF("token", "at", "n_a", "i_a", "head", "crowded")
    b = shared.drop("head", "crowded").toDF("token", "earlier", "n_b", "i_b")
    leading = b.join(shared.where(F.col("at") == F.col("head")).select("token", F.col("at").alias("earlier")), ["token", "earlier"])
    to_first = a.join(leading, "token").where((F.col("at") != F.col("earlier")) & _may_match("a", "b"))
    near = saved(_verified(to_first.select("at", "earlier").distinct(), all_tokens), "near-lines")
    rest = a.where(F.col("at") != F.col("head")).join(near, "at", "left_anti")
    # where many lines meet, each asks only for the sizes that its place leaves possible, so
    # one that was edited much never meets the many copies of what it was
    most = F.floor((F.col("n_a") - F.col("i_a")) * (1 + SIMILAR) / SIMILAR + 1e-9) - F.col("n_a")
    least = F.ceil(SIMILAR * F.col("n_a") - 1e-9)
    sizes = F.when(F.col("crowded"), F.sequence(size_class(least), size_class(most))).otherwise(F.array(F.lit(-1)))
    rest = rest.where(most >= least).withColumn("size", F.explode(sizes))
    met = shared.select("token", F.col("at").alias("earlier"), F.col("n").alias("n_b"), F.col("i").alias("i_b"), F.when(F.col("crowded"), size_class(F.col("n"))).otherwise(-1).alias("size"))
    others = rest.join(met, ["token", "size"]).where((F.col("earlier") < F.col("at")) & (F.col("earlier") != F.col("head")) & _may_match("a", "b"))
    further = _verified(others.select("at", "earlier").distinct(), all_tokens)
    return copies.unionByName(near).unionByName(further)


def remove_repeated_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with repeated lines cut out of its text, and their number in `n_removed`.

    Lines are ordered by document id, then by number. A line goes if any earlier line is
    similar enough, whether that one stays or goes. Blank lines always
    stay. Null texts stay null; a text may become empty. Rows with equal ids and texts lose
    the same lines, and a null id loses none.
    A column named `n_removed` is replaced; all others are kept.
    """
    removed = saved(repeated_lines(df, text), "repeated-lines")
    by_doc = removed.groupBy(F.col("at.doc_id").alias("_doc")).agg(F.collect_set("at.n").alias("_gone"))
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_gone", i))
    return (
        df.join(by_doc, F.col("doc_id") == F.col("_doc"), "left")
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .drop("_doc", "_gone")
    )
