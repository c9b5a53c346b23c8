"""Removing passages that an earlier document already holds, with suffix arrays.

A byte goes if it lies in a string of LEAST bytes that also starts in a document with a
smaller id. The work is dealt out so that equal strings meet, without sorting all text:

1. Every window of LEAST bytes has an anchor, the GRAM-byte string with the smallest
   hash inside it. Equal windows have equal anchors. Windows in a row mostly share one,
   so a document is a list of stretches, each with its anchor's hash.
2. Stretches whose anchor occurs in one document only cannot repeat and are dropped.
3. The text of the others is dealt out by anchor. Each task builds an enhanced suffix
   array of its distinct stretches and scans the tree of common-prefix intervals with a
   stack. An interval whose strings are preceded by different bytes is a maximal repeat;
   all its occurrences but those in the first document are removed.

Tasks exchange packed arrays rather than rows, since there are many stretches. Copies
within a task count once, with their smallest id, before anything is dealt out, so a
passage that a third of all documents share takes one entry per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.packing import packed, packed_schema, planes, unpacked

LEAST, GRAM = 50, 20
SPAN = LEAST - GRAM + 1

#: Bytes of text per task. The number of tasks follows the size of the table.
TASK_BYTES = 5 << 20

#: Texts a task cuts into stretches at once. Larger arrays would be fetched anew each time.
ROWS = 500

_LAST = 2**63 - 1
_TOP = np.uint64(2**64 - 1)


def anchored_stretches(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, text number, first window, number of windows) of every stretch.

    `flat` holds all texts one after the other, `bounds` their n + 1 borders.
    """
    n = len(flat) - LEAST + 1
    if n < 1:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    padded = np.concatenate([flat, np.zeros(GRAM, np.uint8)])
    best = np.zeros(len(flat), np.uint64)
    for at in (0, 8, GRAM - 8):  # the string's bytes, eight at a time
        best = (best ^ np.ndarray(len(flat), np.uint64, padded.data, at, (1,))) * np.uint64(0x9E3779B97F4A7C15)
        best ^= best >> np.uint64(29)
    best *= np.uint64(0x94D049BB133111EB)
    best ^= best >> np.uint64(32)
    where = np.arange(len(flat), dtype=np.int32)
    width = 1
    while width < SPAN:  # the smallest hash of each window, the first of equal ones
        step = min(width, SPAN - width)
        later = best[step:] < best[:-step]
        best = np.where(later, best[step:], best[:-step])
        where = np.where(later, where[step:], where[:-step])
        width += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.arange(n) + LEAST <= bounds[text + 1]
    starts = np.flatnonzero(np.concatenate([[True], (where[1:n] != where[: n - 1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])]))
    sizes = np.diff(np.append(starts, n))
    keep = inside[starts]
    starts, sizes = starts[keep], sizes[keep]
    return best[starts], text[starts], starts - bounds[text[starts]], sizes


def _flat(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = texts.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


#: Within a part, 32 bits tell anchors apart well enough: a mix-up costs time, not results.
STRETCH = {"hashes": np.uint32, "docs": np.int64, "starts": np.int32, "sizes": np.int32}
SPANS = {"docs": np.int64, "starts": np.int32, "ends": np.int32}


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """The stretches whose anchor occurs in two documents or more, by document."""
    columns = unpacked(table, STRETCH)
    order = np.argsort(columns[0], kind="stable")
    hashes, docs = columns[0][order], columns[1][order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    spread = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    keep = order[np.repeat(spread, np.diff(np.append(first, len(order))))]
    return packed(columns[1][keep] % parts, {name: c[keep] for name, c in zip(STRETCH, columns, strict=True)})


def suffix_array(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`starts` in the order of the LEAST bytes there, and which equal the one before."""
    rank = np.zeros(len(flat) + LEAST, np.int64)
    rank[: len(flat)] = flat
    width = 1
    while width < LEAST:  # ranks of `width` bytes give ranks of up to twice as many
        step = min(width, LEAST - width)
        pair = rank[: len(flat)] * (int(rank.max()) + 1) + rank[step : step + len(flat)]
        if width < 4:
            rank[: len(flat)] = pair
        else:
            rank[: len(flat)] = np.unique(pair, return_inverse=True)[1]
        width += step
    keys = rank[starts]
    order = np.argsort(keys, kind="stable")
    return starts[order], np.concatenate([[False], keys[order][1:] == keys[order][:-1]])


def maximal_repeats(text: bytes, suffixes: list[int], ends: list[int]) -> Iterator[tuple[int, list[int]]]:
    """(length, occurrences) of every maximal repeat among suffixes that share LEAST bytes.

    The suffixes are sorted here to their full length; `ends` tells where each must stop.
    A stack holds the open intervals. One is reported when it closes, unless the same
    byte precedes all its members: then a longer repeat reports them.
    """
    ordered = sorted(zip((text[s:e] for s, e in zip(suffixes, ends, strict=True)), suffixes, strict=True))
    stack: list[tuple[int, int]] = []  # common length, first member
    for i in range(1, len(ordered) + 1):
        common = 0
        if i < len(ordered):
            a, b = ordered[i - 1][0], ordered[i][0]
            common = LEAST
            limit = min(len(a), len(b))
            while common < limit and a[common] == b[common]:
                common += 1
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            members = [s for _, s in ordered[first:i]]
            before = {text[s - 1] if s else 0 for s in members}
            if len(before) > 1 or 0 in before:
                yield length, members
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def _repeated(table: pa.Table, parts: int) -> pa.Table:
    """Spans that an earlier document holds, from all stretches of some anchors."""
    done = unpacked(table, {f"done_{name}": kind for name, kind in SPANS.items()})
    docs, starts, sizes = unpacked(table, {name: STRETCH[name] for name in ("docs", "starts", "sizes")})
    text = b"".join(x for x in table["text"].to_pylist() if x)
    lengths = sizes + LEAST - 1
    ends = np.cumsum(lengths)
    pieces = [text[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
    at: dict[bytes, int] = {}
    which = np.fromiter((at.setdefault(piece, len(at)) for piece in pieces), np.int64, len(pieces))
    first = np.full(len(at), _LAST)
    np.minimum.at(first, which, docs)
    later = docs > first[which]  # an earlier document holds the whole stretch
    spans = [(docs[later], starts[later], starts[later] + lengths[later])]
    if at:
        # A zero byte before each distinct stretch marks its start. Zero bytes inside a
        # text do no harm: they only let a repeat be reported that a longer one contains.
        joined = b"".join(b"\0" + piece for piece in at)
        long = np.fromiter(map(len, at), np.int64, len(at))
        begin = np.cumsum(long + 1) - long
        windows = long - LEAST + 1
        owner = np.repeat(np.arange(len(at)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        suffixes, same = suffix_array(np.frombuffer(joined, np.uint8), begin[owner] + inside)
        runs = np.flatnonzero(same & ~np.append(same[1:], False)) + 1
        heads = np.flatnonzero(~same & np.append(same[1:], False))
        found: list[tuple[int, int, int]] = []
        homes = np.searchsorted(begin, suffixes, side="right") - 1
        # the first document of a stretch may hold it several times
        originals = np.flatnonzero(~later)
        originals = originals[np.argsort(which[originals], kind="stable")]
        places = np.searchsorted(which[originals], np.arange(len(at) + 1))
        for a, b in zip(heads.tolist(), runs.tolist(), strict=True):
            members, home = suffixes[a:b], homes[a:b]
            if first[home].min() == first[home].max():
                continue  # repeats within one document stay
            of = dict(zip(members.tolist(), home.tolist(), strict=True))
            for length, occurrences in maximal_repeats(joined, members.tolist(), (begin + long)[home].tolist()):
                earliest = min(first[of[s]] for s in occurrences)
                for s in occurrences:
                    if first[of[s]] > earliest:
                        found.append((of[s], s - begin[of[s]], length))
        if found:
            stretch, offset, length = np.array(found, np.int64).T
            times = places[stretch + 1] - places[stretch]
            row = originals[np.arange(times.sum()) + np.repeat(places[stretch] - np.cumsum(times) + times, times)]
            offset, length = np.repeat(offset, times), np.repeat(length, times)
            spans.append((docs[row], starts[row] + offset, starts[row] + offset + length))
    columns = [np.concatenate([d, *c]).astype(d.dtype) for d, *c in zip(done, *spans, strict=True)]
    return packed(columns[0] % parts, dict(zip(SPANS, columns, strict=True)))


def remove_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of `df`.

    `spans` lists the removed runs as struct<start, end> in UTF-8 bytes, `kept` is what
    remains, as bytes: a run may end inside a character. Null texts count as empty;
    texts shorter than LEAST bytes stay whole. Ids should be unique: rows that share an
    id never remove each other. A null id counts as the largest. Other columns of `df`
    are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    total = df.agg(F.sum(F.octet_length(whole))).first()[0] or 0
    parts = int(total // TASK_BYTES) + 1
    texts = df.select(F.pmod(key, F.lit(parts)).alias("part"), key.alias("doc_id"), whole.alias("text"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                hashes, number, starts, sizes = anchored_stretches(*_flat(rows["text"]))
                docs = rows["doc_id"].to_numpy()[number]
                columns = [(hashes >> np.uint64(32)).astype(np.uint32), docs, starts.astype(np.int32), sizes.astype(np.int32)]
                yield from packed(hashes % np.uint64(parts), dict(zip(STRETCH, columns, strict=True))).to_batches()

    def cut(texts: pa.Table, chosen: pa.Table) -> pa.Table:
        """The bytes of shared stretches, by anchor; copies here are settled at once."""
        hashes, docs, starts, sizes = unpacked(chosen, STRETCH)
        held = dict(zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), strict=True))
        order = np.argsort(docs, kind="stable")
        seen: dict[bytes, int] = {}
        open_, done = defaultdict(list), defaultdict(list)
        for i, doc, start, size, part in zip(order.tolist(), docs[order].tolist(), starts[order].tolist(), sizes[order].tolist(), (hashes[order] % np.uint64(parts)).tolist(), strict=True):
            piece = held[doc][start : start + size + LEAST - 1]
            if seen.setdefault(piece, doc) < doc:
                done[part].append((doc, start, start + len(piece)))
            else:
                open_[part].append((i, piece))
        rows = []
        for part in open_.keys() | done.keys():
            chosen_ = [i for i, _ in open_[part]]
            settled = np.array(done[part], np.int64).reshape(-1, 3).T
            rows.append((
                part, *(planes(c[chosen_]) for c in (docs, starts, sizes)), b"".join(p for _, p in open_[part]),
                *(planes(c.astype(kind)) for c, kind in zip(settled, SPANS.values(), strict=True)),
            ))
        names = ["part", "docs", "starts", "sizes", "text", *(f"done_{name}" for name in SPANS)]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.table([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)], names=names)

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        docs, starts, ends = unpacked(spans, SPANS)
        order = np.argsort(docs, kind="stable")
        docs, starts, ends = docs[order], starts[order], ends[order]
        rows = []
        for doc, raw in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), strict=True):
            a, b = np.searchsorted(docs, doc), np.searchsorted(docs, doc, side="right")
            change = np.bincount(starts[a:b], minlength=len(raw) + 1) - np.bincount(ends[a:b], minlength=len(raw) + 1)
            gone = np.cumsum(change[: len(raw)]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            left = np.frombuffer(raw, np.uint8)[~gone].tobytes() if a < b else raw
            rows.append((doc, len(raw), [{"start": s, "end": e} for s, e in edges.tolist()], left))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), kind, pa.binary()), strict=True)], names=["doc_id", "n_bytes", "spans", "kept"])

    by_document, names = texts.groupBy("part"), [*SPANS]
    shared = (
        texts.select("doc_id", "text").mapInArrow(stretches, packed_schema(*STRETCH))
        .groupBy("part").applyInArrow(lambda t: _shared(t, parts), packed_schema(*STRETCH))
    )
    pieces = by_document.cogroup(shared.groupBy("part")).applyInArrow(
        cut, packed_schema("docs", "starts", "sizes", "text", *(f"done_{name}" for name in names))
    )
    spans = pieces.groupBy("part").applyInArrow(lambda t: _repeated(t, parts), packed_schema(*names))
    kept = by_document.cogroup(spans.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") < _LAST, F.col("doc_id")))
