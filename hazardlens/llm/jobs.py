"""Jobs `(spark, folder) -> DataFrame` that apply the operators to whole tables.

They return ids, counts and digests, which are small, comparable and cheap to store;
the operators themselves return texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm import byte_bpe, line_dedup, minmax, mixing, neighbours, ngram_join, personal_data, quality_rules, repeats, token_counts
from hazardlens.llm.scratch import shared_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    tokens = byte_bpe.read_ranks(byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = _read(spark, folder, "documents").select(
        "doc_id", byte_bpe.encode_column("text", tokens).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_column("ids", tokens), 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    """Token count of every document, flagging those over a 512-token window.

    Without `cache_path` the run starts with an empty cache in a new folder; give a
    lasting folder to reuse counts between runs.
    """
    counted = token_counts.token_counts(
        _read(spark, folder, "documents").select("doc_id", "text"),
        byte_bpe.tokenizer_file("byte_bpe_50k.json"),
        cache_path or shared_path(spark, "token-counts"),
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    mixed = mixing.mix(_read(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    names = F.array(*map(F.lit, (*personal_data.KINDS, personal_data.FOUND)))

    def written(span: Column) -> Column:
        return F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])

    found = F.transform(
        "found", lambda s: F.struct(s["start"].alias("start"), F.lit(len(personal_data.KINDS)).alias("kind"), s["end"].alias("end"))
    )
    every = F.array_sort(F.concat("formed", found))
    rows = personal_data.find_personal_data(_read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("formed", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(personal_data.KINDS)
    ]
    return rows.select(
        "doc_id", *counts,
        F.sha2(F.array_join(F.transform("formed", written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(every, written), ",").alias("spans"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    judged = quality_rules.judge(_read(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_perplexity", "lang",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that an earlier one holds."""
    rows = repeats.remove_repeats(_read(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return rows.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_read(spark, folder, "documents"), words=3, percent=90)


def remove_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    rows = line_dedup.remove_repeated_lines(documents)
    return rows.select("doc_id", "n_removed", F.sha2("text", 256).alias("text_sha256"), "text")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their three-word shingles, first ones kept."""
    groups = minmax.near_duplicates(_read(spark, folder, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
