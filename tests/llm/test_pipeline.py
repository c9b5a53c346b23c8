"""Stages of the corpus pipeline on documents with repeated or missing ids."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def words(start, n=40):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, words(0), "a"), (1, words(0), "a"), (1, words(100), "a"), (2, words(0) + " more", "a"), (None, words(0), "a"), (None, words(200), "b")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[2], rows[4], rows[5]])


def test_mixing_with_repeated_and_missing_ids(spark):
    # one source weighs as much as it holds, so every document is taken once
    rows = [(1, words(0), None), (1, words(0), None), (1, words(100), None), (1, words(0, 9), None), (None, words(0), None), (None, words(0), None)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, mixed)) == Counter(rows)
