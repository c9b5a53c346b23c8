"""Near-duplicate documents by min-max hashing.

Under a random order of all word n-grams, two sets have the same first n-gram with a
probability equal to their Jaccard similarity, and the same last one too. Keeping both
gives a signature of two values for each order, so half the hashing does, and the two vary
against each other, so the share of equal values varies less than that of first ones alone.

The values are cut into bands of ROWS. Documents that share a whole band are candidates,
whose full sets are then compared (see `similar_sets`).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from hazardlens.llm.shingles import ShingleSets
from hazardlens.llm.similar_sets import described, frequencies, similar_groups, texts_of

#: Values in a band: the first and last n-gram of half as many orders.
ROWS = 6
#: Chance that a pair just similar enough shares no band.
MISSED = 1e-5


def bands(sets: ShingleSets, percent: int) -> list[np.ndarray]:
    """For every set the hashes of its bands; none for an empty set."""
    count = math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** ROWS))
    orders = np.random.default_rng(1).integers(0, 2**31, count * ROWS // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    full = np.flatnonzero(np.diff(sets.bounds))
    grams, starts = (sets.hashes >> np.uint64(32)).astype(np.uint32), sets.bounds[:-1][full]
    found = np.zeros((len(full), count), np.uint64)
    for i, order in enumerate(orders if len(full) else ()):
        placed, band = grams * order, i // (ROWS // 2)
        for end in (np.minimum, np.maximum):
            value = end.reduceat(placed, starts).astype(np.uint64)
            found[:, band] = (found[:, band] ^ value + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15)
            found[:, band] ^= found[:, band] >> np.uint64(29)
    keys = [np.zeros(0, np.int64)] * (len(sets.bounds) - 1)
    for at, row in zip(full.tolist(), found.view(np.int64), strict=True):
        keys[at] = row
    return keys


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `df`.

    Documents link when their sets of `words`-word shingles have a Jaccard similarity of
    `percent` or more; `component_id` is the smallest id reachable by links, the own one
    included. A text with fewer words is one shingle. Null texts and texts without words
    have an empty set and link with nothing. Rows that share an id count as one document
    if their texts are equal. Rows with a null id are left out. Other columns of `df` are
    ignored.
    """
    texts = texts_of(df, text)
    sets = described(texts, words, percent, frequencies(texts, words), lambda sets, rank: bands(sets, percent))
    return similar_groups(texts, sets, words, percent)
