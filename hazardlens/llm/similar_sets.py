"""Groups of documents with similar sets of word n-grams.

A method names the keys of each document, and documents that share a key may be similar.
Listing all pairs that share one would take the square of a group's size, so:

1. Equal sets form a class, and only one document of each class goes on.
2. Each document is compared with one other per key, the one whose n-grams are the most
   common. Of a text and its edited copies that is the text with the fewest edits.
3. What is linked now forms components. A missing link joins two of them, so one of its
   documents is not in the component of the document both were to be compared with. Such
   documents are compared with others that share a key by that document, if they also
   share one of their rarest n-grams, early enough for the similarity to be reached.

N-grams are ordered by how many documents hold them, which a table of fixed size estimates
for the whole corpus. Any fixed order gives the same links; this one keeps passages that
many documents quote from bringing them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.components import connected
from hazardlens.llm.scratch import saved
from hazardlens.llm.shingles import ShingleSets, shingle_sets

#: N-grams are counted in so many slots, by hash.
SLOTS = 1 << 18
#: Texts whose sets a task holds at once.
ROWS = 2000
#: Pairs that a task compares at once.
BLOCK = 1024
#: Ids that are sent to all tasks at most, to pick texts before they are exchanged.
SENT = 1_000_000
#: Documents that share an n-gram are also told apart by size if there are more than this.
CROWD = 50
#: Classes of set sizes: so many for each doubling.
SIZES = 64


def texts_of(df: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, text) with texts as bytes, empty for null, of all rows that have an id."""
    texts = df.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return texts.where(F.col("doc_id").isNotNull())


def _blocks(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            yield rows, shingle_sets(rows["text"].to_pylist(), words)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents hold the n-grams of each slot, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for _, sets in _blocks(batches, words):
            total += np.bincount(_slots(sets.hashes), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return often


def described(
    texts: DataFrame, words: int, percent: int, often: np.ndarray, keys: Callable[[ShingleSets, np.ndarray], list[np.ndarray]]
) -> DataFrame:
    """(doc_id, n, low, high, common, rarest, keys) of every document.

    The size of its set and two digests of it, how common its n-grams are, the rarest ones
    in order (of which two similar sets share at least one), and the method's keys, which
    `keys` gives for many sets at once from them and the rank of each n-gram.
    """
    level = np.minimum(often, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)
    weight = np.log1p(often)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _blocks(batches, words):
            slots = _slots(sets.hashes)
            rank = level[slots] | sets.hashes >> np.uint64(24)
            low, high, common, rarest = [], [], [], []
            for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True):
                own, n = sets.hashes[a:b], int(b - a)
                low.append(own.sum().view(np.int64) if n else 0)
                high.append((own * (own >> np.uint64(31) | np.uint64(1))).sum().view(np.int64) if n else 0)
                common.append(float(weight[slots[a:b]].mean()) if n else 0.0)
                length = n - -(-percent * n // 100) + 1 if n else 0
                rarest.append(own[np.argsort(rank[a:b], kind="stable")[:length]].view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.diff(sets.bounds)), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(common, pa.float64()), pa.array(rarest, longs), pa.array(keys(sets, rank), longs)],
                ["doc_id", "n", "low", "high", "common", "rarest", "keys"],
            )

    return texts.mapInArrow(describe, "doc_id long, n long, low long, high long, common double, rarest array<long>, keys array<long>")


def compared(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows (a, b) of `pairs` whose sets are similar enough.

    Pairs are dealt to tasks by the document of the two that has more partners. Its set
    travels once, with others of its block, or once for every BLOCK partners if it has more
    than that. So a task holds few sets, and each set travels about once per partner at most.
    """
    pairs = saved(pairs, "candidate-pairs")
    partners = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).groupBy("doc_id").agg(F.count("*").alias("n"))
    partners = saved(partners, "partner-counts")
    for side in ("a", "b"):
        pairs = pairs.join(partners.toDF(side, f"n_{side}"), side)
    more = F.col("n_a") > F.col("n_b")
    hub, other = (F.when(more, F.col(x)).otherwise(F.col(y)) for x, y in ("ab", "ba"))
    blocks, parts = pairs.count() // BLOCK + 1, F.ceil(F.greatest("n_a", "n_b") / BLOCK)
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64(hub), F.lit(blocks)).cast("int").alias("p"), F.pmod(F.xxhash64(other), parts).cast("int").alias("q"))
    sides = pairs.select(F.col("a").alias("doc_id"), "p", "q").union(pairs.select("b", "p", "q"))
    places = sides.groupBy("doc_id").agg(F.collect_set(F.struct("p", "q")).alias("places"))
    if partners.count() <= SENT:  # beyond that, the join alone picks them
        texts = texts.join(F.broadcast(partners.select("doc_id")), "doc_id", "left_semi")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _blocks(batches, words):
            own = [sets.hashes[a:b].tobytes() for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["places"], pa.array(own, pa.binary())], ["doc_id", "places", "tokens"])

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        sets = {d: np.frombuffer(t, np.uint64) for d, t in zip(rows["doc_id"].to_pylist(), rows["tokens"].to_pylist(), strict=True)}
        near = []
        for a, b in zip(asked["a"].to_pylist(), asked["b"].to_pylist(), strict=True):
            few, many = sorted((sets[a], sets[b]), key=len)
            at = np.minimum(np.searchsorted(many, few), len(many) - 1)
            both = int(np.count_nonzero(many[at] == few))
            near.append(100 * both >= percent * (len(few) + len(many) - both))
        return asked.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    sets = texts.join(places, "doc_id").mapInArrow(hashed, "doc_id long, places array<struct<p:int,q:int>>, tokens binary")
    sets = sets.select("doc_id", "tokens", F.inline("places"))
    return sets.groupBy("p", "q").cogroup(pairs.groupBy("p", "q")).applyInArrow(compare, "a long, b long")


def size_class(n: Column) -> Column:
    """Sets of nearly the same size share a class; larger sets never have a lower one."""
    return F.floor(F.log2(n) * SIZES).cast("int")


def _across(placed: DataFrame, one_each: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of different components that may be similar.

    `placed` holds (doc_id, leader, own, its): each document, the one it was compared with,
    and the components of both. An n-gram at place i of a set of n leaves n - i for the two
    sets to share, which bounds the size of the other set. A document asks only for sizes
    within the bound where many share an n-gram, so one with many edits of its own never meets
    the copies it resembles.
    """
    apart = placed.where("own != its")
    leaders = apart.select("leader").distinct()
    near = placed.join(leaders, "leader")
    met = near.select("doc_id", "own").union(near.select(F.col("leader").alias("doc_id"), F.col("its").alias("own"))).distinct()
    asks = apart.select("doc_id", F.lit(True).alias("asks")).distinct()
    sets = saved(one_each.select("doc_id", "n", "rarest").join(met.join(asks, "doc_id", "left"), "doc_id"), "met-sets")
    grams = sets.select("doc_id", "n", "own", "asks", F.posexplode("rarest").alias("i", "gram"))
    holders = grams.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1")
    grams = grams.join(holders.select("gram", (F.col("docs") > CROWD).alias("crowded")), "gram")
    most = F.floor((F.col("n") - F.col("i")) * (100 + percent) / percent) - F.col("n")
    least = F.ceil(F.col("n") * percent / 100)
    asking = grams.where(F.col("asks") & (most >= least)).select(
        "gram", F.explode(F.when(F.col("crowded"), F.sequence(size_class(least), size_class(most))).otherwise(F.array(F.lit(-1)))).alias("size"),
        F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("i").alias("i_a"), F.col("own").alias("own_a"),
    )
    own_size = F.when(F.col("crowded"), size_class(F.col("n"))).otherwise(-1)
    asked = grams.select("gram", own_size.alias("size"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "i", "own")
    needed = (F.col("n_a") + F.col("n_b")) * percent
    enough = F.least(F.col("n_a") - F.col("i_a"), F.col("n_b") - F.col("i")) * (100 + percent) >= needed
    pairs = asking.join(asked, ["gram", "size"]).where((F.col("own_a") != F.col("own")) & enough)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_groups(
    texts: DataFrame, sets: DataFrame, words: int, percent: int, by: str = "keys",
    may_link: Callable[[DataFrame, DataFrame], DataFrame] = lambda pairs, sets: pairs,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `texts`, from `described` sets.

    Documents that share a value of the array `by` are candidates. `may_link` drops pairs
    (a, b) that cannot be similar, given the described sets.
    """
    sets, same = saved(sets, "described-sets"), ["n", "low", "high"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    one_each = sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    one_each = saved(one_each.dropDuplicates(["doc_id"]).drop("low", "high"), "set-classes")

    entries = one_each.select("doc_id", "n", "common", F.explode(by).alias("key"))
    first = F.max(F.struct("common", (-F.col("doc_id")).alias("less"), "n")).alias("first")
    leaders = entries.groupBy("key").agg(first, F.count("*").alias("docs")).where("docs > 1")
    led = entries.join(leaders, "key").select("doc_id", "n", (-F.col("first.less")).alias("leader"), F.col("first.n").alias("its_n"))
    led = saved(led.where("doc_id != leader").distinct(), "leaders")
    fits = F.least("n", "its_n") * 100 >= F.greatest("n", "its_n") * percent
    to_leaders = led.where(fits).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    links = saved(compared(texts, may_link(to_leaders, one_each), words, percent), "links")

    component = saved(connected(links.toDF("doc_id", "other")), "components")
    placed = (
        led.select("doc_id", "leader").join(component.withColumnRenamed("component_id", "own"), "doc_id", "left")
        .join(component.toDF("leader", "its"), "leader", "left")
        .select("doc_id", "leader", F.coalesce("own", "doc_id").alias("own"), F.coalesce("its", "leader").alias("its"))
    )
    further = compared(texts, may_link(_across(placed, one_each, percent), one_each), words, percent)
    component = connected(links.unionByName(further).toDF("doc_id", "other"))
    return (
        sets.join(classes, same, "left")
        .join(component.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "class_id", "doc_id").alias("component_id"))
    )
