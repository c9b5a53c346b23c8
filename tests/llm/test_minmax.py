"""Min-max hashing against all pairs of documents, and the share of equal values it rests on."""

from itertools import combinations

import numpy as np

from hazardlens.llm import minmax
from hazardlens.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, n_shingles string, keys string"


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, n, percent):
    sets, group = [shingles(t, n) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def edited(rng, words, times):
    words = list(words)
    for at in rng.integers(0, len(words), times):
        words[at] = f"n{rng.integers(0, 9999)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    texts = [None, "", " \n", "One", "one", "a b", "A B", "x " * 3000]
    for size in (30, 90, 200):
        base = [f"w{x}" for x in rng.integers(0, 900, size)]
        # many copies with few to many edits, and copies of copies
        texts += [edited(rng, base, rng.integers(0, size // 20 + 3)) for _ in range(60)]
        texts += [edited(rng, texts[-1 - i].split(), 1) for i in range(20)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [passage + " " + " ".join(f"u{i}x{j}" for j in range(20)) for i in range(40)]  # alike, but not enough
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    got = sorted(map(tuple, minmax.near_duplicates(df, words=3, percent=85).collect()))
    assert got == expected(texts, 3, 85)


def test_missing_and_repeated_ids(spark):
    text = "some words that are long enough to count as a text of their own"
    rows = [(None, text, "", ""), (5, text, "", ""), (5, text, "", ""), (3, text + " now", "", ""), (9, None, "", "")]
    got = minmax.near_duplicates(spark.createDataFrame(rows, DOCS), words=3, percent=80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(3, 3), (5, 3), (5, 3), (9, 9)]
    assert minmax.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_bands_agree_as_often_as_the_similarity_says():
    words = [f"w{i}" for i in range(400)]
    pairs = [words, *(words[:-40] + [f"v{i}x{j}" for j in range(40)] for i in range(300))]
    keys = np.array(minmax.bands(shingle_sets([" ".join(p).encode() for p in pairs], 1), 85))
    share = (keys[1:] == keys[0]).mean()
    assert abs(share - (360 / 440) ** minmax.ROWS) < 0.05
