"""Spelling variants: words that are one letter apart, and the form each comes from.

Words are arranged in a trie by how often they hold each letter: the first level by the
number of e, the next by the number of a, and so on. One inserted letter raises one count,
a deleted one lowers one, and a replaced one may do both. So a search walks down the trie
with one surplus and one deficit to spend, and meets every word one letter away. Words of
the leaves it reaches are compared letter by letter.

The trie is cut at a depth where no subtree holds more than SUBTREE words. Each subtree is
built in a task of its own, and a word is sent only to those that its budget can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

#: Letters from A to Z with or without accents, in runs as long as possible.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Letters by frequency in European languages; a level of the trie each. All others share the last.
LETTERS = "eainrtsoldumcphgbvfzkwyjxq"
#: Words that a task holds as a trie.
SUBTREE = 20_000
#: A node with so few words is a leaf.
LEAF = 8
#: Letters at each end of a word that are compared at once with those of others.
ENDS = 32
#: Words searched at once.
SEARCHED = 4_000


def word_counts(df: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): words of all texts with A-Z in lower case, and how often they occur."""
    runs = df.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= min_chars)
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds each of LETTERS, and all other characters."""
    level = np.full(0x110000, len(LETTERS), np.int8)
    level[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.bincount(owner * (len(LETTERS) + 1) + level[letters], minlength=len(words) * (len(LETTERS) + 1))
    return flat.reshape(len(words), -1)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return len(b) - len(a) < 2 and a != b and a[i + (len(a) == len(b)) :] == b[i + 1 :]


class Ends:
    """The first and last letters of words, to find those that may be one letter apart."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words], np.int64)
        self.first, self.last = self._rows([w[:ENDS] for w in words]), self._rows([w[: -ENDS - 1 : -1] for w in words])

    def _rows(self, words: list[str]) -> np.ndarray:
        rows, size = np.zeros((len(words), ENDS), np.uint8), np.minimum(self.size, ENDS)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        rows[np.arange(ENDS) < size[:, None]] = letters.astype(np.uint8)
        return rows

    def may_be_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether equal letters from both ends leave at most one out. True for long words."""
        longer = np.maximum(self.size[a], self.size[b])
        from_start = (self.first[a] != self.first[b]).argmax(axis=1)
        from_end = (self.last[a] != self.last[b]).argmax(axis=1)
        return (from_start + from_end >= longer - 1) | (longer > ENDS)


class CountTrie:
    """A trie over the rows of `counts`: words with equal counts so far share a node."""

    def __init__(self, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 2
        self.order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        counts = counts[self.order]
        node = np.zeros(len(counts), np.int64)
        self.levels = []  # per level, its nodes' keys (parent and count), first words and ends
        for level in range(counts.shape[1]):
            key, first, node = np.unique(node * self.base + counts[:, level], return_index=True, return_inverse=True)
            self.levels.append((key, first, np.append(first[1:], len(counts))))

    def search(self, counts: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(asked, met): rows of `counts` and the words they reach with what they may spend."""
        asked, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        met = []
        first, end = np.zeros(len(counts), np.int64), np.full(len(counts), len(self.order))
        for level, (keys, firsts, ends) in enumerate(self.levels):
            few = end - first <= LEAF
            met.append((asked[few], first[few], end[few]))
            asked, node, surplus, deficit = (x[~few] for x in (asked, node, surplus, deficit))
            own = counts[asked, level]
            steps = [(asked, node, own, surplus, deficit)]
            for step, left in ((1, surplus), (-1, deficit)):
                can = (left > 0) & (own + step >= 0) & (own + step < self.base)
                steps.append((asked[can], node[can], own[can] + step, surplus[can] - (step > 0), deficit[can] - (step < 0)))
            asked, node, own, surplus, deficit = (np.concatenate(x) for x in zip(*steps, strict=True))
            key = np.where(own < self.base, node * self.base + own, -1)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            there = keys[at] == key
            asked, node, surplus, deficit = asked[there], at[there], surplus[there], deficit[there]
            first, end = firsts[node], ends[node]
        met.append((asked, first, end))
        asked, first, end = (np.concatenate(x) for x in zip(*met, strict=True))
        size = end - first
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        return np.repeat(asked, size), self.order[place]


def _keys(counts: np.ndarray) -> pa.Array:
    """Rows of counts as values that Spark can group by."""
    counts = np.ascontiguousarray(counts, np.int32)
    return pa.array(counts.view(f"V{4 * counts.shape[1]}").ravel().tolist(), pa.binary())


def _cut_depth(words: DataFrame) -> int:
    """The first level from which no subtree holds more than SUBTREE words."""
    for depth in range(3, len(LETTERS) + 2):

        def tops(batches: Iterator[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([_keys(letter_counts(batch["word"].to_pylist())[:, :depth])], ["top"])

        sizes = words.select("word").mapInArrow(tops, "top binary").groupBy("top").count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= SUBTREE:
            break
    return depth


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every pair of words in `words` that are one letter apart, both ways."""
    depth = _cut_depth(words)
    # the levels above the cut where a word may gain and lose a letter to reach a later subtree
    steps = [(None, None), *((up, None) for up in range(depth)), *((up, down) for up in range(depth) for down in range(up + 1, depth))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own subtree, and to the later ones that it can reach."""
        for batch in batches:
            top = letter_counts(batch["word"].to_pylist())[:, :depth]
            for up, down in steps:
                there = top.copy()
                if up is not None:
                    there[:, up] += 1
                if down is not None:
                    there[:, down] -= 1
                can = (there >= 0).all(axis=1)
                left = [pa.array(np.full(can.sum(), step is None)) for step in (up, down)]
                yield pa.RecordBatch.from_arrays([_keys(there[can]), batch["word"].filter(pa.array(can)), *left], ["subtree", "word", "surplus", "deficit"])

    def search(rows: pa.Table) -> pa.Table:
        texts = rows["word"].to_pylist()
        counts = letter_counts(texts)[:, depth:]
        surplus, deficit = (rows[c].to_numpy().astype(np.int8) for c in ("surplus", "deficit"))
        home = (surplus & deficit).astype(bool)
        own = np.flatnonzero(home)
        pairs, ends = [], Ends(texts)
        if len(own):
            trie = CountTrie(counts[own])
            for start in range(0, len(texts), SEARCHED):
                part = slice(start, start + SEARCHED)
                asked, met = trie.search(counts[part], surplus[part], deficit[part])
                asked, met = asked + start, own[met]
                once = (asked < met) | ~home[asked]
                asked, met = asked[once], met[once]
                close = ends.may_be_near(asked, met)
                for i, j in zip(asked[close].tolist(), met[close].tolist(), strict=True):
                    if one_letter_apart(texts[i], texts[j]):
                        pairs += [(texts[i], texts[j]), (texts[j], texts[i])]
        word, near = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string())})

    sent = words.select("word").mapInArrow(send, "subtree binary, word string, surplus boolean, deficit boolean")
    return sent.groupBy("subtree").applyInArrow(search, "word string, near string")


def spelling_variants(df: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the texts.

    `n_near` words are one letter away. `form` is the most frequent of them, the first in
    code-point order among equals, if it occurs at least `times` as often as the word;
    else null. `root` is where the forms lead in the end, the word itself without one.
    Null and empty texts have no words, and other columns of `df` are ignored.
    """
    words = saved(word_counts(df, text, min_chars, min_count), "word-counts")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # the smallest (-n, word) is the most frequent one, the first among equals
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    often = F.col("form_n") >= times * F.col("n")
    forms = saved(
        known.select(
            "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # each round doubles the way that a word has come; forms grow `times` as frequent with each step
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.join(ways.toDF("root", "next"), "root", "left")
        ways = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    rooted = forms.join(ways.select("word", "root"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
