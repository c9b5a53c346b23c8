"""Rules that tell documents worth training on from junk.

Fixed rules reject documents that are very short or mostly repeat themselves. For the
others a language model of the same corpus decides: a document whose perplexity lies far
outside the band that is usual for its language is too odd or too monotonous to keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm import perplexity
from hazardlens.llm.scratch import saved

WINDOW = 8
LEAST_WORDS = 20
#: Percent of the words.
MOST_REPEATED = 30

#: Width of a language's band: so many times the distance from its median to its
#: quartile, and at least this much (in nats a byte), plus an allowance for short texts,
#: whose perplexity varies more.
SPREADS, LEAST_WIDTH, SHORT_TEXT = 6.0, 0.6, 3.0

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
)
_MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = sum(hashes[i : i + n] * _MIX[i] for i in range(WINDOW))
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(counts[which] > 1)
    change[repeated] += 1
    change[repeated + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The first five MEASURES of one text, given its words in UTF-8."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measured(df: DataFrame, text: str, lang: str, model: perplexity.ByteModel) -> DataFrame:
    """`df` with a struct `_measures`."""

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scores: dict[str | None, dict[bytes, float]] = {}
        for texts, langs in batches:
            rows = []
            for whole, of in zip(texts.to_pylist(), langs.to_pylist(), strict=True):
                words = (whole or "").encode("utf-8", "replace").split()
                known = scores.setdefault(of, {})
                if len(known) > perplexity.WORDS_AT_ONCE:
                    known.clear()
                if new := list(set(words).difference(known)):
                    known.update(zip(new, model.score(of, new).tolist(), strict=True))
                size = sum(map(len, words)) + len(words)
                unlikely = -sum(map(known.__getitem__, words)) / size if words else None
                rows.append((*text_measures(whole or "", words), unlikely))
            names = [field.split()[0] for field in MEASURES.split(", ")]
            types = [pa.int64()] * 5 + [pa.float64()]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return df.withColumn("_measures", measure(text, lang))


def judge(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """`df` with MEASURES, `base_failed` and `kept`; columns of these names are replaced.

    Words are runs without white space. A null text counts as an empty one: it has no
    words, fails, and is not kept. Rows without a language are judged against each other.
    Repeated rows get equal verdicts.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]
    df = df.drop(*names, "base_failed", "kept")
    parts = [saved(_measured(part, text, lang, model), "quality") for part, model in perplexity.fit(df, text, lang)]
    measured = reduce(DataFrame.unionByName, parts)
    rows = measured.select("*", "_measures.*").drop("_measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = (
        rows.where(~failed).groupBy(F.col(lang).alias("_lang"))
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("_q"))
    )
    low, middle, high = (F.col("_q")[i] for i in range(3))
    spare = F.lit(SHORT_TEXT) / F.sqrt("n_words")
    off = F.col("log_perplexity") - middle
    width = F.greatest(F.lit(LEAST_WIDTH), F.when(off > 0, high - middle).otherwise(middle - low) * SPREADS)
    return (
        rows.join(usual, F.col(lang).eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.abs(off) <= width + spare, F.lit(False)))
        .drop("_lang", "_q")
    )
