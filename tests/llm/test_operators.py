"""Each operator against a brute-force version, on small made-up rows with odd ones."""

import glob
import itertools
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from hazardlens.llm import byte_bpe, licenses, line_dedup, mixing, neighbours, ngram_join
from hazardlens.llm import packing, perplexity, personal_data, quality_rules, repeats, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_tokens string"
VOICE = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix blue potions near an old stone bridge"
ODD = [None, "", " ", "\n\n", "a", "é 😀  don't\t\tstop \n x", "x" * 3000, "word " * 400, VOICE, VOICE, VOICE + " again"]


def documents(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_byte_bpe_matches_the_library_and_round_trips(spark):
    tokens = byte_bpe.read_ranks(byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    df = documents(spark, [*ODD, "<|endoftext|> <unk> ▁"]).withColumn("ids", byte_bpe.encode_column("text", tokens))
    for row in df.withColumn("raw", byte_bpe.decode_column("ids", tokens)).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["raw"]) == (row["text"] or "").encode()


def test_token_counts_match_the_library_and_are_reused(spark, out_dir):
    path = byte_bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df = documents(spark, [*ODD, "an <|endoftext|> inside"])
    for _ in range(2):
        counted = by_id(token_counts.token_counts(df, path, f"{out_dir}/cache"))
        for row in df.collect():
            text = row["text"] or ""
            assert counted[row["doc_id"]]["n_tokens"] == len(library.encode(text, add_special_tokens=False))
        distinct = len({row["text"] or "" for row in df.collect()})
        assert spark.read.parquet(f"{out_dir}/cache").count() == distinct


def test_personal_data_by_form_and_by_context(spark):
    # made-up people and numbers
    seeds = [f"my customer number 4111 1111 1111 11{i}{(8 * i + 1) % 10}" for i in range(10)]
    texts = [*ODD, *seeds, "write to a.b@mail.example.org, or +1 (555) 010-2345; host 10.0.0.256 10.0.0.25"]
    texts += [f"my customer number {c} ok" for c in ("4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "378282246310005")]
    texts.append("my customer number QX-77120-Z ok")
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    spans = {i: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in row["formed"]] for i, row in found.items()}
    mixed = texts.index(next(t for t in texts if t and t.startswith("write to")))
    words = [(kind, texts[mixed][a:b]) for kind, a, b in spans[mixed]]
    assert words == [("email", "a.b@mail.example.org"), ("phone", "+1 (555) 010-2345"), ("ip", "10.0.0.25")]
    assert [texts[-1][s["start"] : s["end"]] for s in found[len(texts) - 1]["found"]] == ["QX-77120-Z"]
    assert all(not spans[i] and not found[i]["found"] for i in range(len(ODD)))


def test_whole_identifiers_are_seeds(spark):
    # made-up addresses and numbers
    names = ("ann.lee", "bo.kim", "cy.fox", "di.ray", "ed.poe")
    texts = [f"please write {name}@example.org soon" for name in names] + ["please write QX-77120-Z soon"]
    texts += [f"then ring +1 (555) 010-23{i}4 today" for i in range(5)] + ["then ring QX-77121-Z today"]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    spans = [[texts[i][s["start"] : s["end"]] for s in found[i]["found"]] for i in range(len(texts))]
    assert spans == [[]] * 5 + [["QX-77120-Z"]] + [[]] * 5 + [["QX-77121-Z"]]


def test_patterns_are_followed_to_the_end_of_a_chain(spark):
    # each pattern shares most of its values with the one before
    links = [("p0", f"v0-{i}", True) for i in range(40)]
    for n in range(1, 7):
        links += [(f"p{n - 1}", f"v{n}-{i}", False) for i in range(4)] + [(f"p{n}", f"v{n}-{i}", False) for i in range(4)]
        links += [(f"p{n}", f"s{n}-{i}", True) for i in range(12)]
    trusted = personal_data.trusted_patterns(spark.createDataFrame(links, "pattern string, value string, seed boolean"))
    assert {r["pattern"] for r in trusted.collect()} == {f"p{n}" for n in range(7)}


def test_quality_measures(spark):
    texts = [*ODD, "a b c d e f g h i " * 5, "one two\none two\n \n# $"]
    for row in quality_rules.judge(documents(spark, texts)).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_every_byte_of_a_small_language_is_modelled(spark, monkeypatch):
    small = "żółw gęś jaźń " + VOICE
    texts = [(0, small, "pl"), (1, "the same few words " * 200_000, "en"), (2, small, None), (3, None, "xx")]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    alone = {(r["of"], r["gram"]): r["own"] for r in perplexity.gram_scores(df.where("doc_id != 1")).collect()}
    among = {(r["of"], r["gram"]): r["own"] for r in perplexity.gram_scores(df).collect()}
    grams = set(perplexity.word_grams(small.encode().split())[0].tolist())
    assert {g for of, g in among if of == "=pl"} == grams
    assert all(among[key] == pytest.approx(p) for key, p in alone.items())

    def plain(counts, order):
        """Probabilities by the textbook, order by order: as counted, and without a single occurrence."""
        seen = [max(1, sum(n == i for n in counts.values())) for i in (1, 2, 3, 4)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        cut = [min(max(i - (i + 1) * y * seen[i] / seen[i - 1], 0.1), 0.9 * i) for i in (1, 2, 3)]
        below = plain(Counter(g[1:] for g in counts), order - 1) if order > 1 else {b"": (1 / 256, 1 / 256)}
        out = {}
        for g, n in counts.items():
            same = [m for h, m in counts.items() if h[:-1] == g[:-1]]
            rest, (p, without) = sum(cut[min(m, 3) - 1] for m in same), below[g[1:]]
            p = (n - cut[min(n, 3) - 1] + rest * p) / sum(same)
            others = (rest - cut[0]) / (sum(same) - 1) if sum(same) > 1 else 1
            out[g] = (p, others * without if n == 1 else p)
        return out

    counts = Counter(int(g).to_bytes(4, "big") for g in perplexity.word_grams(small.encode().split())[0])
    for gram, (_, p) in plain(counts, 4).items():
        assert among["=pl", int.from_bytes(gram, "big")] == pytest.approx(np.log(p))

    whole = by_id(quality_rules.judge(df))
    monkeypatch.setattr(perplexity, "HELD", 1)  # one language at a time
    assert by_id(quality_rules.judge(df)) == whole and len(whole) == 4


def test_random_characters_do_not_pass_for_a_language(spark):
    rng = np.random.default_rng(5)
    syllables = ["".join(pair) for pair in itertools.product("bdfgklmnprst", "aeiou")]
    words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(2000)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    noise = [" ".join("".join(map(chr, rng.integers(low, high, 6))) for _ in range(80)) for low, high in ((0x4E00, 0x9FFF), (0x100, 0xD7FF), (0x21, 0x7E))]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + noise)], "doc_id long, text string, lang string")
    assert {i for i, row in by_id(quality_rules.judge(df)).items() if not row["kept"]} == {300, 301, 302}


def test_repeats_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pieces = ["".join(rng.choice(list("abé "), n)) for n in (49, 50, 51, 120, 300)]
    texts = [*ODD, *("".join(rng.choice(pieces, 4)) for _ in range(25))]
    got, seen = by_id(repeats.remove_repeats(documents(spark, texts))), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        starts = [k for k in range(len(raw) - 49) if raw[k : k + 50] in seen]
        gone = {j for k in starts for j in range(k, k + 50)}
        seen |= {raw[k : k + 50] for k in range(len(raw) - 49)}
        assert bytes(got[i]["kept"]) == bytes(b for j, b in enumerate(raw) if j not in gone)


def test_a_repeat_is_cut_wherever_its_document_has_it(spark):
    rng = np.random.default_rng(4)
    left, core, right = ("".join(rng.choice(list("abcdefgh"), n)) for n in (90, 70, 90))
    texts = [core, *[(left + core + right) * 3] * 2]
    got = by_id(repeats.remove_repeats(documents(spark, texts)))
    assert [bytes(got[i]["kept"]).decode() for i in range(3)] == [core, (left + right) * 3, ""]


def test_mixing_reaches_its_targets(spark):
    texts = [*ODD, *(" ".join(["w"] * (5 + i % 17)) for i in range(600))]
    mixed = mixing.mix(documents(spark, texts)).collect()
    for source in (None, "a", "b"):
        rows = [r for r in mixed if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in rows)
        assert abs(taken - rows[0]["target"]) <= 20
        assert all(0 <= r["copies"] <= 3 for r in rows)
    assert sum({r["source"]: r["target"] for r in mixed}.values()) == pytest.approx(sum(r["size"] for r in mixed))
    again = mixing.mix(documents(spark, texts).repartition(5))
    assert {(r["doc_id"], r["copies"]) for r in again.collect()} == {(r["doc_id"], r["copies"]) for r in mixed}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 60)) for _ in range(4)]
    texts = [*ODD, *base]
    for text in base * 8:  # chains of edits, so that some links need the second step
        words = text.split()
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            words[at] = f"n{rng.integers(0, 99)}"
        texts.append(" ".join(words))
    sets = [
        {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").encode().lower().split()) else set()
        for t in texts
    ]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = by_id(ngram_join.near_duplicates(documents(spark, texts), words=3, percent=80))
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_neighbours_find_nine_in_ten_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] + [1.0] * 31), (1003, [None] + [1.0] * 31)]
    index = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(index, index.where("vec_id % 20 == 0"), k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 300 and hits >= 270
    few = neighbours.nearest(index.where("vec_id < 5"), index.where("vec_id = 0"), k=10)
    assert few.count() == 4


def test_repeated_lines_match_all_pairs(spark):
    line = VOICE.split()
    near = " ".join([*line[:-1], "tower"])
    texts = [*ODD, near + "\nshort line\nshort line", " ".join(reversed(line)) + "\n" + VOICE, None]
    texts += ["Home\n\nabout us\none two three four", "Home \n\n about\tus\r\nabout\none two three four five\none two three four"]
    got, earlier = by_id(line_dedup.remove_repeated_lines(documents(spark, texts))), []
    for i, text in enumerate(texts):
        kept = []
        for one in (text or "").split("\n"):
            words = one.split()
            tokens = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
            if not any(tokens and len(tokens & t) >= 0.8 * len(tokens | t) for t in earlier):
                kept.append(one)
            earlier.append(tokens)
        assert got[i]["text"] == (None if text is None else "\n".join(kept))
        assert got[i]["n_tokens"] == "clash"


def test_licenses_are_stated_or_inherited_from_the_nearest_folder(spark):
    rows = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        ("r/a/b/x.py", "plain text"), ("r/c/y.py", None), ("r/a/z.py", "Intro.\nLicensed under the Apache License, Version 2.0."),
        ("other/q.py", ""), (None, "no path"),
    ] + [(f"n/{i}", VOICE) for i in range(30)]
    got = {r["path"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[p] for p, _ in rows[:7]] == ["MIT", "CC-BY-NC-4.0", "CC-BY-NC-4.0", "MIT", "Apache-2.0", None, None]


def test_licenses_are_found_in_real_texts_and_headers(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\nimport os\n"
    texts = licenses.license_texts()
    cases = [(name, text) for name, text in texts.items()]
    cases += [(name, text.split("\n\n", 2)[2]) for name, text in texts.items() if name in ("MIT", "ISC")]
    cases += [
        ("MIT", "MIT License"), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("MIT", "/* (SPDX-License-Identifier: MIT) */"),
        ("(MIT OR Apache-2.0) AND Zlib", "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib\n"),
        ("GPL-3.0", gpl.format("", 3)), ("GPL-2.0", gpl.format("", 2)), ("AGPL-3.0", gpl.format("Affero ", 3)),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n" + texts["GPL-3.0"].split("\n", 2)[2]),
        ("Apache-2.0", " * Licensed under the Apache\n * License, Version 2.0 (the \"License\"); you may not use this file"),
        (None, "You need permission to enter, and a driving license."),
    ]
    rows = [(str(i), text) for i, (_, text) in enumerate(cases)] + [(f"n/{i}", VOICE) for i in range(60)]
    got = {r["path"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [name for name, _ in cases]


def test_an_unknown_license_file_is_not_passed_over(spark):
    rows = [("r/LICENSE", "MIT License"), ("r/a/LICENSE", "All rights reserved. Ask the owner."), ("r/a/b/x.py", "x = 1"), ("r/y.py", "y = 1")]
    rows += [(f"n/{i}", VOICE) for i in range(30)]
    got = {r["path"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[p] for p, _ in rows[:4]] == ["MIT", None, None, "MIT"]


def test_empty_tables(spark):
    none = documents(spark, [])
    for operator in (quality_rules.judge, repeats.remove_repeats, mixing.mix, ngram_join.near_duplicates, line_dedup.remove_repeated_lines, personal_data.find_personal_data):
        assert operator(none).count() == 0


def test_lines_that_share_nothing_leave_little_scratch(spark):
    """Only the tokens themselves are saved for lines that meet no other."""
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    texts = [" ".join(f"w{i}x{j}" for j in range(300)) for i in range(400)]
    assert all(row["n_removed"] == 0 for row in line_dedup.remove_repeated_lines(documents(spark, texts)).collect())
    written = set(glob.glob(f"{folder}/**/*.parquet", recursive=True)) - before
    assert sum(map(os.path.getsize, written)) < 5 * 296 * 400


def test_copies_within_and_across_tasks_are_removed_once(spark):
    """The earliest line stays wherever its copies lie; a row given twice does not remove itself."""
    line = "one two three four five six seven"
    rows = [(i, f"own line {i}\n{line}") for i in range(60)] + [(0, f"own line 0\n{line}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {(row["doc_id"], row["n_removed"]) for row in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {(0, 0), *((i, 1) for i in range(1, 60))}


def test_packed_stretches_compress_to_few_bytes():
    """Ids, places and lengths cost little beside the hashes, and come back as they were."""
    rng = np.random.default_rng(1)
    bounds = np.arange(0, 600_001, 3000)
    hashes, text, starts, sizes = repeats.anchored_stretches(rng.integers(97, 123, 600_000).astype(np.uint8), bounds)
    columns = [(hashes >> np.uint64(32)).astype(np.uint32), 7_000_000 + text * 37, starts.astype(np.int32), sizes.astype(np.int32)]
    table = packing.packed(text % 3, dict(zip(repeats.STRETCH, columns, strict=True)))
    raw = b"".join(value for name in repeats.STRETCH for value in table[name].to_pylist())
    assert len(pa.compress(raw, codec="lz4_raw", asbytes=True)) < 9 * len(hashes)
    order = np.argsort(text % 3, kind="stable")
    for before, after in zip(columns, packing.unpacked(table, repeats.STRETCH), strict=True):
        assert np.array_equal(before[order], after)
