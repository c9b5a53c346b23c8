"""Near-duplicate documents: a Jaccard join of word n-gram sets, and its components.

Two sets that are similar enough must share a token within the first few tokens of each,
whatever order all tokens are put in. Two orders are used, both from rare tokens to common
ones: by frequency, and by the frequency's magnitude with ties broken anew. A pair must
pass both filters before its sets are compared (see `similar_sets`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.shingles import ShingleSets
from hazardlens.llm.similar_sets import described, frequencies, similar_groups, texts_of


def _second_prefixes(sets: ShingleSets, rank: np.ndarray, percent: int) -> list[np.ndarray]:
    """The first tokens of every set in the second order, twice as many as in the first."""
    magnitude = np.frexp((rank >> np.uint64(40)).astype(np.float64))[1].astype(np.uint64)
    second = magnitude << np.uint64(56) | (sets.hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(8)
    prefixes = []
    for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True):
        n = int(b - a)
        length = n - -(-percent * n // 100) + 1 if n else 0
        prefixes.append(sets.hashes[a:b][np.argsort(second[a:b], kind="stable")[: max(2 * length - 1, 0)]].view(np.int64))
    return prefixes


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `df`.

    Documents link when their sets of `words`-word shingles have a Jaccard similarity of
    `percent` or more; `component_id` is the smallest id reachable by links, the own one
    included. A text with fewer words is one shingle. Null texts and texts without words
    have an empty set and link with nothing. Rows that share an id count as one document
    if their texts are equal. Rows with a null id are left out. Other columns of `df` are
    ignored.
    """

    def share_second(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs that share enough tokens in the second order.

        Similar sets share one token within their prefixes, and k within prefixes that
        are k - 1 longer. The second ones are nearly twice as long, so k is their length.
        """
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("keys").alias(f"second_{side}")), side)
        enough = F.floor(F.least("n_a", "n_b") * (100 - percent) / 100) + 1
        return pairs.where(F.size(F.array_intersect("second_a", "second_b")) >= enough).select("a", "b")

    texts = texts_of(df, text)
    sets = described(texts, words, percent, frequencies(texts, words), lambda sets, rank: _second_prefixes(sets, rank, percent))
    return similar_groups(texts, sets, words, percent, by="rarest", may_link=share_second)
