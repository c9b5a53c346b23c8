"""A modified Kneser-Ney language model of bytes within words.

Words are padded with blanks and cut into 4-byte n-grams. Python tasks pre-count them;
Spark adds up the counts of the whole corpus and turns them into probabilities. The texts
that are scored are those that were counted, so every n-gram met has its own entry, and a
language's model is one sorted array of packed n-grams beside their log probabilities,
searched by bisection.

A text must not vouch for itself. An n-gram met once in the corpus is only in the text that
is scored, so it gets the probability it would have without that occurrence. Random
characters are as unlikely as they should be, however the model was made.

No n-gram is left out. Languages are scored in turn if all their models together are more
than a task should hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

ORDER = 4
#: N-grams that tasks hold at once, unless a single language has more.
HELD = 2**22

#: Distinct words that a task counts before it hands on their n-grams.
WORDS_AT_ONCE = 500_000


def word_grams(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the padded words, packed big-endian, and each word's number of them."""
    words = list(words)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    flat = np.frombuffer(b"   " + b"   ".join(w + b" " for w in words), np.uint8)
    ends = np.cumsum(sizes + ORDER - 1)
    at = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
    packed = np.zeros(len(at), np.int64)
    for back in range(ORDER - 1, -1, -1):
        packed = packed << 8 | flat[at - back]
    return packed, sizes


def _counted(lang: str | None, words: Counter) -> pa.RecordBatch:
    grams, sizes = word_grams(words)
    distinct, where = np.unique(grams, return_inverse=True)
    counts = np.bincount(where, np.repeat(np.fromiter(words.values(), float), sizes), len(distinct))
    langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(distinct), np.int64)))
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(distinct), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"]
    )


def count_grams(df: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n) over all whole texts, added up over tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str | None, Counter] = defaultdict(Counter)
        for batch in batches:
            for of, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                seen[of].update((line or "").encode("utf-8", "replace").split())
            for of in [x for x, words in seen.items() if len(words) > WORDS_AT_ONCE]:
                yield _counted(of, seen.pop(of))
        yield from (_counted(of, words) for of, words in seen.items() if words)

    counted = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInArrow(
        count, "lang string, gram long, n long"
    )
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _of(lang: Column) -> Column:
    """A language's name in the model, which is never null."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


TOGETHER = "*"


def _discounted(counts: DataFrame) -> DataFrame:
    """(of, gram, own, rest, once, others): what each n-gram keeps, and what its context hands on.

    `others` is what the context would hand on if an n-gram seen `once` had not been.

    Each count gives up a discount, found from how many n-grams were seen once, twice and
    so on. At most 256 n-grams share a context.
    """
    seen = [F.greatest(F.lit(1), F.count_if(F.col("n") == i)).cast("double") for i in (1, 2, 3, 4)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    discounts = [
        F.least(F.greatest(i - (i + 1) * y * seen[i] / seen[i - 1], F.lit(0.1)), F.lit(0.9 * i)) for i in (1, 2, 3)
    ]
    each = counts.groupBy("of").agg(F.array(*discounts).alias("discounts"))
    context = Window.partitionBy("of", F.shiftright("gram", 8))
    total, taken = F.sum("n").over(context), F.sum("taken").over(context)
    others = F.coalesce(F.try_divide(taken - F.col("taken"), (total - F.col("n")).cast("double")), F.lit(1.0))
    return (
        counts.join(F.broadcast(each), "of")
        .withColumn("taken", F.element_at("discounts", F.least("n", F.lit(3)).cast("int")))
        .select("of", "gram", ((F.col("n") - F.col("taken")) / total).alias("own"), (taken / total).alias("rest"), (F.col("n") == 1).alias("once"), others.alias("others"))
    )


def _probabilities(below: Column, below_without: Column) -> tuple[Column, Column]:
    """Of an n-gram, from those of the next shorter one: as counted, and without a single occurrence."""
    p = F.col("own") + F.col("rest") * below
    return p.alias("p"), F.when(F.col("once"), F.col("others") * below_without).otherwise(p).alias("without")


def gram_scores(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(of, gram, own, every): log probabilities of the last byte of every n-gram in `df`.

    `own` is by the model of the language `of`, `every` by that of all languages together.
    The longest n-grams keep their counts; a shorter one counts the distinct bytes seen
    before it.
    """
    grams = saved(count_grams(df, text, lang), "gram-counts")
    together = grams.groupBy("gram").agg(F.sum("n").alias("n")).select(F.lit(TOGETHER).alias("of"), "gram", "n")
    counts, orders = grams.select(_of(F.col("lang")).alias("of"), "gram", "n").unionByName(together), []
    for order in range(ORDER, 0, -1):
        orders.append(_discounted(counts))
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
        counts = counts.groupBy("of", shorter.alias("gram")).agg(F.count("*").alias("n"))
    p = orders.pop().select("of", "gram", *_probabilities(F.lit(1 / 256), F.lit(1 / 256)))
    for order in range(2, ORDER + 1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
        p = (
            orders.pop().withColumn("shorter", shorter).join(p.toDF("of", "shorter", "below", "below_without"), ["of", "shorter"])
            .select("of", "gram", *_probabilities(F.col("below"), F.col("below_without")))
        )
    logs = saved(p.select("of", "gram", F.log("without").alias("own")), "gram-logs")
    every = logs.where(F.col("of") == TOGETHER).select("gram", F.col("own").alias("every"))
    return saved(logs.where(F.col("of") != TOGETHER).join(every, "gram"), "gram-scores")


class ByteModel:
    """Scores words by the sum of their log probabilities.

    Every language has a model of its own, and one more holds all languages together.
    That one gets a share of FOREIGN in each word's probability, so a passage quoted from
    another language does not make a text look like noise.
    """

    FOREIGN = 0.1

    def __init__(self, scores: pa.Table):
        self.languages = {}
        scores = scores.sort_by([("of", "ascending"), ("gram", "ascending")])
        names, first = np.unique(scores["of"].to_numpy(), return_index=True)
        for of, a, b in zip(names, first, np.append(first, len(scores))[1:], strict=True):
            self.languages[of] = tuple(scores[name][a:b].to_numpy() for name in ("gram", "own", "every"))

    def score(self, lang: str | None, words: list[bytes]) -> np.ndarray:
        """Scores of words that `lang` has in the texts the model was made from."""
        grams, sizes = word_grams(words)
        starts = np.cumsum(sizes) - sizes
        table, *logs = self.languages["" if lang is None else f"={lang}"]
        at = np.searchsorted(table, grams)
        own, every = (np.add.reduceat(of[at], starts) for of in logs)
        return np.logaddexp(own + np.log(1 - self.FOREIGN), every + np.log(self.FOREIGN))


def fit(df: DataFrame, text: str = "text", lang: str = "lang") -> Iterator[tuple[DataFrame, ByteModel]]:
    """Parts of `df`, all rows once, each with the model of its languages.

    Rows without a language form one more. Usually there is one part.
    """
    scores = gram_scores(df, text, lang)
    parts, room = [[]], HELD
    for of, n in sorted(map(tuple, scores.groupBy("of").count().collect())):
        if n > room and parts[-1]:
            parts.append([])
            room = HELD
        parts[-1].append(of)
        room -= n
    of = _of(F.col(lang))
    # languages without any word go with the first part
    later = [name for part in parts[1:] for name in part]
    yield df.where(~of.isin(later)) if later else df, ByteModel(scores.where(F.col("of").isin(parts[0])).toArrow())
    for part in parts[1:]:
        yield df.where(of.isin(part)), ByteModel(scores.where(F.col("of").isin(part)).toArrow())
