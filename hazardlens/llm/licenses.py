r"""Licences of files: stated in them, or inherited down folders.

A file states its licence in one of four ways, looked for in this order:

1. an SPDX line;
2. the title of a licence or the standard notice of a source file, word for word, however
   its lines are broken and marked as comments;
3. the text of a licence, most of whose three-term shingles the file holds;
4. a sentence close to a template. Both are sparse TF-IDF vectors of their terms, and the
   best cosine names the licence.

A file that states none takes that of the licence file in its nearest ancestor folder.
Everything runs as Spark expressions and joins.

Only the templates' terms are counted over the corpus, so what reaches Spark's driver
has the size of the templates. Any other term weighs as much as one seen once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

#: Short statements by which files declare a licence, and the licence of each.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "MIT License": "MIT",
    "ISC License": "ISC",
    "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
    "Subject to the terms of the Mozilla Public License, version 2.0": "MPL-2.0",
    "Use of this source code is governed by a BSD-style license": "BSD-3-Clause",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Dedicated to the public domain under CC0 1.0": "CC0-1.0",
}

#: Titles of licences and notices of source files, as terms. All hold "license".
NOTICES = {
    "apache license version 2.0 january 2004": "Apache-2.0",
    "licensed under the apache license version 2.0": "Apache-2.0",
    "mozilla public license version 2.0 1. definitions": "MPL-2.0",
    "subject to the terms of the mozilla public license v. 2.0": "MPL-2.0",
    "creative commons attribution 4.0 international public license": "CC-BY-4.0",
    "creative commons attribution 4.0 international license": "CC-BY-4.0",
    "creative commons attribution-sharealike 4.0 international public license": "CC-BY-SA-4.0",
    "creative commons attribution-sharealike 4.0 international license": "CC-BY-SA-4.0",
    "creative commons attribution-noncommercial 4.0 international public license": "CC-BY-NC-4.0",
    "creative commons attribution-noncommercial 4.0 international license": "CC-BY-NC-4.0",
}
for _kind, _version, _dated, _name in (
    ("general", "2", "june 1991", "GPL-2.0"), ("general", "3", "29 june 2007", "GPL-3.0"),
    ("lesser general", "2.1", "february 1999", "LGPL-2.1"), ("lesser general", "3", "29 june 2007", "LGPL-3.0"),
    ("affero general", "3", "19 november 2007", "AGPL-3.0"),
):
    NOTICES |= {
        f"gnu {_kind} public license version {_version} {_dated}": _name,
        f"gnu {_kind} public license version {_version} as published by the free software foundation": _name,
        f"gnu {_kind} public license as published by the free software foundation version {_version}": _name,
        f"gnu {_kind} public license as published by the free software foundation either version {_version}": _name,
    }

SPDX = r"(?i)SPDX-License-Identifier:[\x20\t]*(\(*[a-z0-9.+:-]+\)*(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+\(*[a-z0-9.+:-]+\)*)*)"

#: A file with this share of a licence text's shingles holds that text.
HELD = 0.75
SHINGLE = r"(?<![^\x20])(?=([^\x20]++\x20[^\x20]++\x20[^\x20]++))"
#: Every licence text grants something, in one of these words.
GRANTS = r"(?i)licen[cs]|permi(?:t|ssion)|public domain"

TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
SENTENCE = r"\n|(?<=[.!?])[\x20\t]+"
SIMILAR = 0.75
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[^/]*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


@cache
def license_texts() -> dict[str, str]:
    """The full texts that come with this package, by licence."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name)}


def _in_whole(text: Column) -> Column:
    """struct<cosine, license> of what a file states in ways 1 to 3, or null."""
    def found(cosine: Column, name: Column) -> Column:
        return F.struct(cosine.cast("double").alias("cosine"), name.alias("license"))

    def noticed(plain: Column) -> Column:
        """The notice that comes first."""
        places = [F.struct(F.instr(plain, F.lit(f" {notice} ")).alias("at"), F.lit(name).alias("name")) for notice, name in NOTICES.items()]
        return F.array_min(F.filter(F.array(*places), lambda p: p["at"] > 0))["name"]

    def held(shingles: Column) -> Column:
        """The text of which most is held: one may contain another."""
        shares = []
        for name, whole in license_texts().items():
            terms = re.findall(TERM, whole.lower())
            size = len(set(zip(terms, terms[1:], terms[2:])))
            of = F.regexp_extract_all(F.lit(" ".join(terms)), F.lit(SHINGLE), 1)
            common = F.size(F.array_intersect(shingles, of))
            shares.append(F.struct(common.alias("n"), F.lit(size).alias("of"), F.lit(name).alias("name")))
        best = F.array_max(F.filter(F.array(*shares), lambda s: s["n"] >= HELD * s["of"]))
        return _once(best, lambda b: F.when(b.isNotNull(), found(F.sqrt(b["n"] / b["of"]), b["name"])))

    def by_words(plain: Column) -> Column:
        notice = _once(noticed(plain), lambda name: F.when(name.isNotNull(), found(F.lit(1), name)))
        return F.coalesce(notice, _once(F.regexp_extract_all(plain, F.lit(SHINGLE), 1), held))

    expression = F.regexp_extract(text, SPDX, 1)
    closed = F.when(expression.contains("("), expression).otherwise(F.replace(expression, F.lit(")"), F.lit("")))
    plain = F.concat(F.lit(" "), F.array_join(_terms(text), " "), F.lit(" "))
    return F.when(text.rlike(GRANTS), F.coalesce(
        F.when(text.rlike(SPDX), found(F.lit(1), closed)), _once(plain, by_words)
    ))


def _document_frequencies(sentences: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many sentences each term occurs; under "", the number of sentences."""
    known = F.array(F.lit(""), *map(F.lit, vocabulary))
    found = F.array_intersect(F.concat(F.array(F.lit("")), _terms(F.col("sentence"))), known)
    counted = sentences.select(F.explode(found).alias("term")).groupBy("term").count()
    return {row["term"]: row["count"] for row in counted.collect()}


def _cosines(terms: Column, weights: dict[str, float], unknown: float, templates: list[tuple[str, list[str]]]) -> Column:
    """The best struct<cosine, license> of a sentence's terms over all templates."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))

    def weight(term: Column) -> Column:
        times = F.size(terms) - F.size(F.array_remove(terms, term))
        return times * F.coalesce(F.try_element_at(table, term), F.lit(unknown))

    squares = F.transform(F.array_distinct(terms), lambda t: weight(t) * weight(t))
    norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))
    scores = []
    for name, words in templates:
        vector = {w: words.count(w) * weights[w] for w in words}
        length = math.sqrt(sum(x * x for x in vector.values()))
        dot = sum((F.when(F.array_contains(terms, w), weight(F.lit(w))).otherwise(0.0) * x for w, x in vector.items()), F.lit(0.0))
        scores.append(F.struct((dot / (norm * length)).alias("cosine"), F.lit(name).alias("license")))
    return F.array_max(F.array(*scores))


def _telling(templates: list[tuple[str, list[str]]], weights: dict[str, float]) -> list[str]:
    """Terms of which a sentence needs one: without them no cosine reaches SIMILAR."""
    needed = set()
    for _, words in templates:
        squares = sorted(((words.count(w) * weights[w]) ** 2, w) for w in set(words))
        total, left = sum(x for x, _ in squares), 0.0
        for square, word in squares:
            left += square
            if left >= SIMILAR**2 * total * (1 - 1e-9):
                needed.add(word)
    return sorted(needed)


def file_licenses(df: DataFrame, path: str = "path", text: str = "text", templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """`df` without its text, with `license`, `cosine` and `stated_in`.

    `stated_in` is the path that the licence comes from: the file's own, or that of a
    licence file (LICENSE, COPYING, with any ending) in the nearest folder above that has
    one. If a folder has several, the clearest statement wins, then the smaller path. If
    none of them is recognised, nothing is inherited: what holds further up need not hold
    there. `templates` gives the licence that each short statement stands for. An SPDX
    line is returned as it is written; `cosine` is 1 for that and for exact notices. All
    three columns are null for files without a licence, among them null and empty texts
    outside such folders. A null path inherits nothing. Columns of these names are
    replaced.
    """
    words = [(name, re.findall(TERM, statement.lower())) for statement, name in templates.items()]
    vocabulary = sorted({w for _, of in words for w in of})
    files = df.drop("license", "cosine", "stated_in")
    sentences = files.select(F.explode(F.split(F.col(text), SENTENCE)).alias("sentence"))
    counts = _document_frequencies(sentences, vocabulary)
    total = counts.get("", 0) + 1
    weights = {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in vocabulary}

    telling = F.array(*map(F.lit, _telling(words, weights)))
    stated = F.filter(F.split(F.col(text), SENTENCE), lambda s: F.arrays_overlap(_terms(s), telling))
    best = F.array_max(F.transform(stated, lambda s: _cosines(_terms(s), weights, math.log(total + 1), words)))
    close = _once(best, lambda b: F.when(b["cosine"] >= SIMILAR, b))
    rows = saved(
        files.withColumn("_best", F.coalesce(_in_whole(F.col(text)), close)).drop(text)
        .withColumn("_row", F.monotonically_increasing_id()),
        "stated-licenses",
    )

    folder = F.regexp_replace(F.col(path), "/?[^/]*$", "")
    given = F.struct((-F.col("_best.cosine")).alias("order"), F.col(path).alias("from"), F.col("_best.license").alias("license"))
    clearest = F.min(F.when(F.col("_best").isNotNull(), given))
    folders = (
        rows.where(F.col(path).rlike(LICENCE_FILE))
        .groupBy(folder.alias("_folder")).agg(clearest.alias("_given"))
    )
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    inherited = (
        rows.where(F.col("_best").isNull()).select("_row", F.explode(F.array_distinct(above)).alias("_folder"))
        .join(folders, "_folder")
        .groupBy("_row").agg(F.max_by("_given", F.length("_folder")).alias("_given"))
    )
    own = F.col("_best").isNotNull()
    return rows.join(inherited, "_row", "left").select(
        *(c for c in files.columns if c != text),
        F.when(own, F.col("_best.license")).otherwise(F.col("_given.license")).alias("license"),
        F.when(own, F.col("_best.cosine")).otherwise(-F.col("_given.order")).alias("cosine"),
        F.when(own, F.col(path)).otherwise(F.col("_given.from")).alias("stated_in"),
    )
