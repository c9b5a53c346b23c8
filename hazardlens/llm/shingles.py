"""Sets of word n-grams of many texts at once, as arrays of 64-bit hashes.

Words are runs without white space, compared without regard to the case of A-Z unless
asked otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Texts are hashed in blocks of so many bytes; a longer text is a block of its own.
#: Arrays of this length are reused by the allocator; fetching larger ones anew each time
#: takes longer than the work on them.
BLOCK = 1 << 17

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _block_powers(factor: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * BLOCK, factor, np.uint64)]))


def _powers(factor: int, n: int) -> np.ndarray:
    """The powers of `factor` from 0 to n, computed once for blocks of the usual size."""
    if n <= 2 * BLOCK:
        return _block_powers(factor)[: n + 1]
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, factor, np.uint64)]))


@dataclass
class ShingleSets:
    """Distinct shingles of texts one after the other, sorted by hash within each."""

    bounds: np.ndarray  #: n + 1 borders between the texts' sets
    hashes: np.ndarray
    lengths: np.ndarray  #: bytes in the shingle's words


def _sets(texts: list[bytes], words_each: int, cased: bool) -> tuple[np.ndarray, ...]:
    joined = b" ".join([*texts, b""])
    flat = np.frombuffer(joined if cased else joined.lower(), np.uint8)
    ends_of = np.cumsum([len(t) + 1 for t in texts])
    edges = np.flatnonzero(np.diff(~_SPACE[flat], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # a word's hash is its part of a running sum, moved back to position zero
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[flat] * _powers(_FACTOR, len(flat))[:-1])])
    back = _powers(pow(_FACTOR, -1, 2**64), len(flat))
    words = _mixed((total[ends] - total[starts]) * back[starts])
    text = np.searchsorted(ends_of, starts, side="right")
    count = np.bincount(text, minlength=len(texts))
    begin = np.cumsum(count) - count
    # one shingle starts at each word but the last ones; a short text is one shingle
    n = np.where(count > 0, np.maximum(count - words_each + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + begin[owner]
    size = np.minimum(count[owner], words_each)
    hashes, lengths = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.int64)
    letters = ends - starts
    for i in range(words_each):
        has = i < size
        at = np.where(has, first + i, 0)
        hashes = _mixed(hashes * np.uint64(_FACTOR) + np.where(has, words[at] if len(words) else 0, np.uint64(0)))
        lengths += np.where(has, letters[at] if len(words) else 0, 0)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner, lengths = hashes[order], owner[order], lengths[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(texts)), hashes[new], lengths[new]


def shingle_sets(texts: list[bytes], words_each: int, cased: bool = False) -> ShingleSets:
    """The set of every text: empty without words, one shingle with fewer than asked."""
    parts, block, size = [], [], 0
    for text in [*texts, None]:
        if block and (text is None or size + len(text) > BLOCK):
            parts.append(_sets(block, words_each, cased))
            block, size = [], 0
        if text is not None:
            block.append(text)
            size += len(text)
    counts, hashes, lengths = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else np.zeros((3, 0), np.int64)
    return ShingleSets(np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), hashes.astype(np.uint64), lengths)
