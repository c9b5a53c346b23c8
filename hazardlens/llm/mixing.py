"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A source whose target is k times its size or more
gives k certain copies of each document; the rest of the target is drawn without
replacement. Documents are ranked by their random odds u / (1 - u), divided by their
inclusion odds, and taken from the lowest rank until the words are reached. Inclusion
odds grow with the square root of a document's size, so probabilities are unequal:
longer documents, which carry more context, are preferred.

The random numbers are hashes of the document ids, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

#: Ranks are first summed in so many intervals per source; only the interval in which a
#: source reaches its target is then ordered document by document.
INTERVALS = 4096

#: A document that no longer fits ends a draw. The next draw fills the gap from the
#: documents that do fit.
DRAWS = 4


def word_count(text: Column | str) -> Column:
    """Number of maximal runs without white space (blank, tab to carriage return)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: `source_size`, and its `target` in words.

    Sources in code-point order, null last, weigh `weights` in turn and share the sum of
    all sizes. No target exceeds `max_copies` times its source; what is cut off goes to
    the others by weight. Windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    # With sources ordered by limit per weight, those cut off come first. The unit that
    # the others share is the largest of the units left after each possible cut.
    unit = (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("_weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
        .withColumns({"_cap": F.col("source_size") * max_copies, "_all": F.sum("source_size").over(everything)})
        .withColumn("_unit", unit)
        .withColumn("_unit", F.max("_unit").over(everything))
        .select("source", "source_size", F.least(F.col("_cap").cast("double"), F.col("_unit") * F.col("_weight")).alias("target"))
    )


def _draw(docs: DataFrame) -> DataFrame:
    """Mark further documents in rank order while they fit `_need`, their source's gap."""
    fits = ~F.col("_drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("_need"))
    by_source = Window.partitionBy("source").orderBy("_interval")
    cut = (
        docs.where(fits).groupBy("source", "_interval").agg(F.sum("size").alias("_words"), F.first("_need").alias("_need"))
        .withColumn("_upto", F.sum("_words").over(by_source))
        .where(F.col("_upto") > F.col("_need"))
        .groupBy("source").agg(F.min(F.struct("_interval", (F.col("_upto") - F.col("_words")).alias("before"))).alias("_cut"))
        .withColumnRenamed("source", "_of")
    )
    marked = docs.join(cut, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    inside = fits & F.coalesce(F.col("_interval") == F.col("_cut._interval"), F.lit(False))
    whole = fits & F.coalesce(F.col("_interval") < F.col("_cut._interval"), F.lit(True))
    in_order = Window.partitionBy("source").orderBy("_rank", "doc_id")
    edge = marked.where(inside).withColumn("_drawn", F.col("_cut.before") + F.sum("size").over(in_order) <= F.col("_need"))
    rest = marked.where(~inside).withColumn("_drawn", F.col("_drawn") | whole)
    drawn = saved(edge.unionByName(rest).drop("_cut"), "mix-draw")
    words = (
        drawn.where("_drawn").groupBy(F.col("source").alias("_of")).agg(F.sum("size").alias("_words"))
    )
    return (
        drawn.join(words, F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("_need", F.col("_remainder") - F.coalesce("_words", F.lit(0)))
        .drop("_of", "_words")
    )


def mix(df: DataFrame, seed: int = 42, max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document of `df` (doc_id, text, source).

    Returns doc_id, source, `size` (words), `source_size`, `target` and `copies`, from 0
    to `max_copies`. The words taken from a source miss its target by less than one of
    its smaller documents; a source without words has target 0 and gives none. A null
    text has size 0, a null source is a source of its own. Rows with equal ids and
    sizes are interchangeable. Other columns of `df` are ignored.
    """
    sizes = saved(df.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = source_targets(sizes, max_copies).withColumnRenamed("source", "_of")
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    certain = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    docs = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
        .withColumns({"_certain": certain.cast("int"), "_random": random})
        .withColumns({
            "_rank": F.col("_random") / (1 - F.col("_random")) / F.sqrt(F.greatest("size", F.lit(1))),
            "_remainder": F.round(F.col("target") - F.col("_certain") * F.col("source_size")).cast("long"),
            "_drawn": F.lit(False),
        })
        .withColumns({"_interval": _interval(F.col("_rank")), "_need": F.col("_remainder")})
        .drop("_random")
    )
    for _ in range(DRAWS):
        docs = _draw(docs)
    return docs.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("_certain") + F.col("_drawn").cast("int")).alias("copies"),
    )


def _interval(rank: Column) -> Column:
    """Intervals that follow the rank's order and hold about as many documents each."""
    scaled = rank * 16  # about the square root of a usual document's size
    return F.floor(scaled / (1 + scaled) * INTERVALS).cast("int")
