"""Arrays packed into few rows, for exchanges of very many small entries.

The bytes of each array are laid out by significance: all lowest bytes, then all second
ones, and so on. The high bytes of ids, places and lengths are nearly all equal, so the
compression of exchanges takes them almost to nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def planes(values: np.ndarray) -> bytes:
    """The bytes of an array by significance; `unpacked` reads them."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(raw: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_schema(*names: str) -> str:
    return ", ".join(["part long", *(f"{name} binary" for name in names)])


def packed(key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per value of `key`, named `part`, holding its part of every column."""
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    ends = np.append(first, len(key))[1:]
    parts = [[planes(c[a:b]) for a, b in zip(first, ends, strict=True)] for c in (c[order] for c in columns.values())]
    return pa.table([pa.array(keys.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)], names=["part", *columns])


def unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    """The columns named in `kinds`, each as one array over all rows; nulls hold nothing."""
    return [
        np.concatenate([np.empty(0, kind), *(_values(x, kind) for x in table[name].to_pylist() if x)])
        for name, kind in kinds.items()
    ]
