"""Token counts through a cache keyed by content digest and tokenizer version.

A text's count never changes for one tokenizer file, so counts are stored under the
digests of both. Counting joins the digests of a table to the stored counts, encodes
each distinct text that has none once, and appends the new counts to the cache.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.units import UnitMemory

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


class JsonCounter:
    """Counts tokens with the `tokenizers` library.

    A byte-level tokenizer without normaliser encodes every blank-led unit on its own,
    so each distinct unit is encoded once and the counts are added. Texts that hold the
    string of an added token, and all other tokenizers, go through the library whole.
    """

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(content)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(content)
        before = spec.get("pre_tokenizer") or {}
        self.by_unit = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.memory = UnitMemory(self.encode_units)

    def encode_units(self, units: list[str]) -> list[int]:
        return [len(x) for x in self.library.encode_batch_fast(units, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if self.by_unit and not any(token in text for token in self.added):
            return sum(self.memory.of(text))
        return self.encode_units([text])[0]


class PieceCounter:
    """Counts tokens with the `sentencepiece` library."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def count(self, text: str) -> int:
        return len(self.library.encode(text))


@functools.lru_cache(maxsize=2)
def _counter(content: bytes, json_file: bool) -> JsonCounter | PieceCounter:
    return (JsonCounter if json_file else PieceCounter)(content)


def count_column(text: Column | str, content: bytes, json_file: bool) -> Column:
    """Tokens of each whole text, without begin, end or added special tokens."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(content, json_file)
        for batch in batches:
            yield pa.array((counter.count(t or "") for t in batch.to_pylist()), pa.int64())

    return count(text)


def token_counts(df: DataFrame, tokenizer_path: str, cache_path: str, text: str = "text") -> DataFrame:
    """`df` without its text, with `n_bytes` (UTF-8) and `n_tokens` of each text.

    `tokenizer_path` names a `tokenizers` .json or a `sentencepiece` .model file.
    `cache_path` is a folder that all executors share; it is created when missing and
    grows by one append per call. Two concurrent calls may both append a count for the
    same text; the counts are equal and read once.

    A null text counts as an empty one, with no tokens. Repeated texts are encoded
    once. Columns of `df` named `n_bytes` or `n_tokens` are replaced.
    """
    spark = df.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(whole, 256))

    def stored() -> DataFrame:
        return (
            spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
            .where(F.col("tokenizer") == version)
            .groupBy(F.col("digest").alias("_digest"))
            .agg(F.max("n_tokens").alias("n_tokens"))
        )

    # copies within a task merge before the shuffle, so a text held by a third of all
    # rows reaches its partition once per task
    distinct = df.select(digest.alias("_digest"), whole.alias("_text")).dropDuplicates(["_digest"])
    misses = distinct.join(stored(), "_digest", "left_anti")
    (
        misses.select(
            F.lit(version).alias("tokenizer"),
            F.col("_digest").alias("digest"),
            count_column("_text", content, tokenizer_path.endswith(".json")).alias("n_tokens"),
        )
        .write.mode("append").parquet(cache_path)
    )
    keyed = df.withColumns({"_digest": digest, "n_bytes": F.octet_length(whole).cast("long")})
    return keyed.drop(text, "n_tokens").join(stored(), "_digest", "left").drop("_digest")
