"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A text operator that compares words seldom needs the words themselves.  The
functions here read the UTF-8 buffer of an Arrow string column and return one
hash per word, without a Python object per word.  Every separator is an ASCII
character, so bytes can be classified one by one and multi-byte characters
stay whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of a task.
CHUNK_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3  # odd, and 1 - it has few factors of two


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _byte_class(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but space, tab, line feed, VT, FF and carriage return.
SPACED = _byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                            *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, _BLOCK_BYTES + 1)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64), _BLOCK_BYTES + 1)


class Words(NamedTuple):
    """Words of several texts, in order."""

    data: np.ndarray      # bytes of all texts, A-Z lower-cased if asked for
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    offsets: np.ndarray   # words of text i are offsets[i]:offsets[i + 1]
    hashes: np.ndarray    # uint64 per word


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if texts.type != pa.large_string():
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    cut = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[cut[0]:cut[-1]], cut - cut[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK_BYTES, side="right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        if hi - lo > _BLOCK_BYTES:  # one word longer than a block
            up, down = _powers(_MULTIPLIER, hi - lo + 1), _INVERSE
        else:
            up, down = _POWERS, _INVERSE
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        first = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[first]) * down[first]
        i = j
    return _mix(out)


def words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split every text into words and hash them."""
    data, cuts = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = cuts[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, cuts), span_hashes(data, starts, ends))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words (across texts too: cut by offsets)."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = _mix(out + hashes[k:k + size] + np.uint64(k + 1))
    return out


def chunked(batches: Iterable[pa.RecordBatch], text_column: str = "text",
            limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def with_columns(docs, compute, columns: str, text_column: str = "text",
                 keep: list[str] | None = None, limit: int = CHUNK_BYTES):
    """Append columns that `compute` derives from each chunk of rows.

    `compute(batch)` returns one Arrow array per column of the DDL string
    `columns`.  New columns replace columns of the same name.  `keep` names the
    columns to carry through; by default all.  `limit` is the text per chunk.
    """
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(columns)
    names = [f.name for f in new.fields]
    gone = {n.lower() for n in names}
    old = [f for f in docs.schema.fields
           if f.name.lower() not in gone and (keep is None or f.name in keep)]
    kept = [f.name for f in old]

    def run(batches):
        for batch in chunked(batches, text_column, limit):
            made = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + list(made), names=kept + names)

    return docs.mapInArrow(run, StructType(old + new.fields))


def list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """List array whose item i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
