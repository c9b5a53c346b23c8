"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from hazardlens.llm import spelling

DOCS = "doc_id long, text string, word string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def expected(words, times):
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and distance(w, v) == 1] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def made_up_words(seed, roots):
    rng = random.Random(seed)
    counts = Counter()
    for _ in range(roots):
        word, n = "".join(rng.choices("aeinrtsßéo", k=rng.randint(6, 10))), 400
        while n:
            counts[word] += n
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice(("", "x", "e")) + word[at + (kind > 0) :]
            n //= rng.randint(2, 8)
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_variants_match_all_pairs(spark, monkeypatch):
    words = made_up_words(1, 60) | {"x" * 900: 5, "x" * 901: 25, "x" * 902: 125}
    texts = [" ".join([w[0].upper() + w[1:] if i % 2 and w[0] < "z" else w] * n) for i, (w, n) in enumerate(words.items())]
    df = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, ""), (-3, "short rare_word")], "doc_id long, text string")
    got = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    assert got == expected(words, 5)
    monkeypatch.setattr(spelling, "SUBTREE", 5)  # cut the trie deeper
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == got


def test_one_letter_apart():
    words = ["abc", "abd", "ab", "abcd", "acb", "", "a", "bc", "xabc", "aab", "aaab"]
    for a in words:
        for b in words:
            assert spelling.one_letter_apart(a, b) == (distance(a, b) == 1)


def test_texts_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, "12 34", "x"), (2, None, "x")], DOCS)).count() == 0
