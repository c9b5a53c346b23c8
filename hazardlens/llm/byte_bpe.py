"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

A rank file lists a vocabulary as `base64(bytes) rank` lines. Its entries become the
pieces of a sentencepiece BPE model, without training: every byte is written as one
printable character, a piece scores minus its rank, and text is not normalised. The
model always merges the pair with the highest score, which is the lowest rank, so its
ids are those of the rank file. A text is first cut by the split pattern and every
pre-token is encoded on its own. Decoding maps ids back to their bytes.

The vocabulary (about a megabyte) is read on Spark's driver and shipped to the tasks.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlens.llm.units import UnitMemory

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, at their ranks, which must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks[i] for i in range(len(ranks)))


def byte_characters() -> str:
    """One printable, non-space character for each of the 256 byte values."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
    return "".join(chr(moved.get(b, b)) for b in range(256))


_CHARACTERS = byte_characters()


def _mapped(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_CHARACTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    """A protocol-buffer field: bytes with their length, or an unsigned integer."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: tuple[bytes, ...]) -> bytes:
    """A sentencepiece model file whose piece ids are the tokens' ranks.

    One unknown piece, which the format demands, follows the last rank; it is never
    produced, since every byte is a piece.
    """
    def piece(text: str, score: float, kind: int) -> bytes:
        number = _varint(2 << 3 | 5) + np.float32(score).tobytes()
        return _field(1, _field(1, text.encode()) + number + _field(3, kind))

    pieces = [piece(_mapped(token), -rank, 1) for rank, token in enumerate(tokens)]
    bpe = _field(3, 2) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + piece("<unk>", 0.0, 2) + _field(2, bpe) + _field(3, identity)


class ByteEncoder:
    """Encodes texts; ids are kept as the bytes of 32-bit integers."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.whole = {token: np.int32(rank).tobytes() for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memory = UnitMemory(self.encode_units)

    def encode_units(self, units: list[str]) -> list[bytes]:
        words = [[w.encode("utf-8", "replace") for w in self.split(unit)] for unit in units]
        new = list({w for unit in words for w in unit if w not in self.whole})
        ids = zip(new, self.model.encode([_mapped(w) for w in new], num_threads=1), strict=True)
        found = {word: np.array(x, np.int32).tobytes() for word, x in ids}
        return [b"".join(self.whole.get(w) or found[w] for w in unit) for unit in words]

    def encode(self, text: str) -> bytes:
        return b"".join(self.memory.of(text))


@functools.lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> ByteEncoder:
    return ByteEncoder(tokens)


def encode_column(text: Column | str, tokens: tuple[bytes, ...]) -> Column:
    """The token ids of each whole text as array<int>; a null text has no tokens."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokens)
        for batch in batches:
            ids = [encoder.encode(t or "") for t in batch.to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(pa.array(ends), flat)

    return encode(text)


def decode_column(ids: Column | str, tokens: tuple[bytes, ...]) -> Column:
    """The bytes that token ids stand for; null ids give no bytes.

    Bytes, not a string: ids cut out of a longer sequence may end inside a character.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array([*map(len, tokens)])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            rows = []
            for row in batch:
                i = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
                n = sizes[i]
                at = np.repeat(starts[i] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                rows.append(letters[at].tobytes())
            yield pa.array(rows, pa.binary())

    return decode(ids)
