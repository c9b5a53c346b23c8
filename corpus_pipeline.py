"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's `docs`. All but the last return the columns of
`docs`. A lost executor costs a running stage its tasks, not the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm import byte_bpe, line_dedup, mixing, ngram_join, quality_rules
from hazardlens.llm.scratch import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    cut = line_dedup.remove_repeated_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and all without an id.

    Rows that share an id are documents of their own if their texts differ, and one
    document if not.
    """
    own_id = F.shiftleft(F.col("doc_id").cast("long"), 24) + F.xxhash64("text").bitwiseAND(F.lit((1 << 24) - 1))
    named = docs.where("doc_id IS NOT NULL").withColumn("_id", own_id)
    groups = saved(ngram_join.near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), words=5, percent=80), "document-groups")
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("_id")).count()
    kept = named.join(first, "_id")
    once = kept.where("count = 1").unionByName(kept.where("count > 1").dropDuplicates(["_id", "text"]))
    return once.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them.

    The draw goes by id, so documents without one are not drawn but kept, once each.
    """
    named = docs.where("doc_id IS NOT NULL")
    mixed = mixing.mix(named)
    ids = mixed.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.max("copies").alias("copies"))
    single = named.join(ids.where("_rows = 1 AND copies > 0").drop("_rows"), "doc_id")
    # rows of equal id, source and size are interchangeable; numbers pair them one to one
    several, alike = ids.where("_rows > 1").select("doc_id"), ["doc_id", "_source", "size"]
    by = Window.partitionBy(*alike)
    rows = (
        named.join(several, "doc_id", "left_semi").withColumns({"_source": F.struct("source"), "size": mixing.word_count("text")})
        .withColumn("_number", F.row_number().over(by.orderBy(F.xxhash64("text"))))
    )
    taken = (
        mixed.join(several, "doc_id", "left_semi").select("doc_id", F.struct("source").alias("_source"), "size", "copies")
        .withColumn("_number", F.row_number().over(by.orderBy("copies")))
    )
    paired = rows.join(taken.where("copies > 0"), [*alike, "_number"])
    columns = [*docs.columns, "copies"]
    repeated = single.select(columns).unionByName(paired.select(columns)).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    tokens = byte_bpe.read_ranks(byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode_column("text", tokens).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
