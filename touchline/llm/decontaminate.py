"""Find benchmark passages in training documents with an FM-index per shard.

A shard is a few megabytes of neighbouring documents inside one task.  Its
words become integers, the shard is indexed (suffix array, Burrows-Wheeler
transform, wavelet tree, sampled suffix positions), and all benchmark windows
are searched at once by backward search.  Occurrences are located through the
sampled positions and merged into spans to remove.

No document leaves its task, so there is no shuffle, and a passage found in a
third of all documents costs no more than one found once per shard.

Only stretches whose neighbouring words also stand side by side in some
benchmark item are indexed.  No window can lie anywhere else, so the result is
the same as with a full index, at a small part of its cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import text as tx
from touchline.session import ship_code

#: Benchmark words searched in one pass over the documents; more take more passes.
BLOCK_WORDS = 2_000_000
_SAMPLE_EVERY = 8
_END, _GAP, _FIRST = 0, 1, 2  # symbols: end of the shard, gap between stretches, first word


class Index:
    """FM-index of an integer sequence that ends with its only 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        suffixes = suffix_array(symbols)
        last = symbols[suffixes - 1]
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []  # wavelet tree, level by level: zeros before each position, zeros
        order = last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (order >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros, int(zeros[-1])))
            order = np.concatenate([order[~ones], order[ones]])
        self.last = last
        self.sampled = suffixes % _SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = suffixes[self.sampled]

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a position."""
        start = np.zeros_like(upto)
        for bit, zeros, total in self.levels:
            one = (symbol >> bit) & 1 == 1
            a, b = zeros[start], zeros[upto]
            start = np.where(one, total + start - a, a)
            upto = np.where(one, total + upto - b, b)
        return upto - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix array that start with each pattern, as [low, high)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for k in range(patterns.shape[1]):  # last symbol first
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = patterns[live, lengths[live] - 1 - k]
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix array row: walk back to a sampled one."""
        out, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            hit = self.sampled[rows[open_]]
            done = open_[hit]
            out[done] = self.samples[self.sample_rank[rows[done]]] + steps[done]
            open_ = open_[~hit]
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
        return out


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        second = np.zeros(n, np.int64)
        second[:n - step] = rank[step:] + 1
        key = rank * (n + int(symbols.max()) + 2) + second
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class Windows(NamedTuple):
    """The distinct windows of a block of benchmark items."""

    vocabulary: np.ndarray    # sorted word hashes; word k is symbol k + 2
    neighbours: np.ndarray    # sorted pairs of symbols that stand side by side in an item
    patterns: np.ndarray      # symbols per window, padded with 0
    lengths: np.ndarray
    owner_offsets: np.ndarray  # owners[owner_offsets[i]:owner_offsets[i + 1]] hold window i
    owners: np.ndarray        # positions in item_ids
    item_ids: list            # distinct ids as text; None for items without an id


def build_windows(ids: list, texts: list, size: int) -> Windows | None:
    found = tx.words(pa.array(texts, pa.string()), tx.ALPHANUMERIC)
    if not len(found.hashes):
        return None
    vocabulary, symbols = np.unique(found.hashes, return_inverse=True)
    symbols = symbols + _FIRST
    names = sorted({str(i) for i in ids if i is not None})
    number = {name: k for k, name in enumerate(names)} | {None: len(names)}
    owners_of: dict[tuple, set] = {}
    pairs = []
    for k, item in enumerate(ids):
        own = symbols[found.offsets[k]:found.offsets[k + 1]]
        pairs.append(own[:-1] * (len(vocabulary) + _FIRST) + own[1:])
        own = own.tolist()
        for i in range(max(1, len(own) - size + 1) if own else 0):
            owners_of.setdefault(tuple(own[i:i + size]), set()).add(
                number[None if item is None else str(item)])
    patterns = np.zeros((len(owners_of), size), np.int64)
    lengths = np.array([len(w) for w in owners_of], np.int64)
    for i, window in enumerate(owners_of):
        patterns[i, :len(window)] = window
    owners = [sorted(o) for o in owners_of.values()]
    return Windows(vocabulary, np.unique(np.concatenate(pairs)), patterns, lengths,
                   np.concatenate([[0], np.cumsum([len(o) for o in owners])]),
                   np.array([x for o in owners for x in o], np.int64), names + [None])


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def occurrences(found: tx.Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every window found inside one of the texts."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = _member(found.hashes, windows.vocabulary)
    known = np.flatnonzero(symbols >= 0)
    if not len(known):
        return nothing
    symbols = symbols[known] + _FIRST
    text = np.searchsorted(found.offsets, known, side="right")
    joined = (np.diff(known) == 1) & (np.diff(text) == 0)
    pairs = symbols[:-1] * (len(windows.vocabulary) + _FIRST) + symbols[1:]
    joined[joined] = _member(pairs[joined], windows.neighbours) >= 0
    stretch = np.concatenate([[0], np.cumsum(~joined)])
    long_enough = np.bincount(stretch)[stretch] >= windows.lengths.min()
    known, symbols, stretch = known[long_enough], symbols[long_enough], stretch[long_enough]
    if not len(known):
        return nothing
    place = np.arange(len(known)) + np.concatenate([[0], np.cumsum(np.diff(stretch) != 0)])
    shard = np.full(place[-1] + 2, _GAP, np.int64)
    shard[place], shard[-1] = symbols, _END
    origin = np.zeros(len(shard), np.int64)
    origin[place] = known
    index = Index(shard)
    low, high = index.search(windows.patterns, windows.lengths)
    count = high - low
    window = np.repeat(np.arange(len(low)), count)
    rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    return origin[index.locate(rows)], window


def _characters(data: np.ndarray) -> np.ndarray:
    """Characters that start before each byte position."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


_FOUND = "array<struct<item:string,begin:int,stop:int>>"
_SUMMARY = (f"n_words long, n_hit long, items array<string>, "
            "spans array<struct<begin:int,stop:int>>")


def _searcher(shared, text_column: str, carried: bool, last: bool):
    """Search one block of windows; the last pass merges what all passes found."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        windows: Windows = shared.value
        found = tx.words(batch.column(text_column), tx.ALPHANUMERIC)
        first, window = occurrences(found, windows)
        doc = np.searchsorted(found.offsets, first, side="right") - 1
        stop = first + windows.lengths[window]
        owner_count = np.diff(windows.owner_offsets)[window]
        total = int(owner_count.sum())
        at = np.repeat(windows.owner_offsets[window] - np.concatenate(
            [[0], np.cumsum(owner_count)[:-1]]) if len(window) else window, owner_count) + np.arange(total)
        item = windows.owners[at]
        # one row per (document, item) and stretch of its overlapping windows
        doc, begin, stop = (np.repeat(x, owner_count) for x in (doc, first, stop))
        order = np.lexsort((begin, item, doc))
        doc, item, begin, stop = doc[order], item[order], begin[order], stop[order]
        names = windows.item_ids
        rows = [[] for _ in range(batch.num_rows)]
        if carried:
            for d, old in enumerate(batch.column("_found").to_pylist()):
                rows[d] = [(x["item"], x["begin"], x["stop"]) for x in old or ()]
        previous = None
        for d, i, b, s in zip(doc.tolist(), item.tolist(), begin.tolist(), stop.tolist()):
            b, s = b - int(found.offsets[d]), s - int(found.offsets[d])
            if previous == (d, i) and b <= rows[d][-1][2]:
                rows[d][-1] = (names[i], rows[d][-1][1], max(s, rows[d][-1][2]))
            else:
                rows[d].append((names[i], b, s))
            previous = d, i
        if not last:
            return [pa.array([[dict(zip(("item", "begin", "stop"), x)) for x in r] for r in rows],
                             pa.list_(pa.struct([("item", pa.string()), ("begin", pa.int32()),
                                                 ("stop", pa.int32())])))]
        hit, items, spans = [], [], []
        letters = _characters(found.data) if any(rows) else None
        text_starts = tx.text_bytes(batch.column(text_column))[1]
        for d, r in enumerate(rows):
            merged = merge_spans([x[1:] for x in r])
            hit.append(sum(s - b for b, s in merged))
            items.append(sorted({x[0] for x in r if x[0] is not None}))
            if merged:
                o = int(found.offsets[d])
                zero = letters[text_starts[d]]
                spans.append([{"begin": int(letters[found.starts[o + b]] - zero),
                               "stop": int(letters[found.ends[o + s - 1]] - zero)} for b, s in merged])
            else:
                spans.append([])
        return [pa.array(np.diff(found.offsets), pa.int64()), pa.array(hit, pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("stop", pa.int32())])))]

    return run


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans as sorted, separate spans."""
    out: list[tuple[int, int]] = []
    for begin, stop in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((begin, stop))
    return out


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, size: int,
            block_words: int) -> Iterator[Windows]:
    ids, texts, held = [], [], 0
    for row in benchmark.select(id_column, text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1]) // 5 + 1
        if held >= block_words:
            yield build_windows(ids, texts, size)
            ids, texts, held = [], [], 0
    if ids:
        yield build_windows(ids, texts, size)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        text_column: str = "text", item_id: str = "item_id",
                        item_text: str = "text", block_words: int = BLOCK_WORDS,
                        keep: list[str] | None = None) -> DataFrame:
    """Append what of each document also stands in a benchmark.

    Words are runs of ASCII letters and digits and of other characters beyond
    ASCII, with A-Z lower-cased.  A window is `window` consecutive words of an
    item; a shorter item is one window, an item without words none.  Appended:

    - n_words: words of the document;
    - n_hit: words inside any occurrence of any window;
    - items: sorted distinct ids (as text) of the items with an occurring window;
    - spans: the merged stretches to remove, as character offsets [begin, stop).

    A null or empty text has no words and no hits.  Items without an id count
    for n_hit and spans but not for items.  Repeated items and documents are
    allowed, and appended columns replace columns of the same name.  The
    benchmark is searched in blocks of about `block_words` words, each in one
    pass over the documents, so its size isn't bounded by memory.  `keep` names
    the document columns to return; by default all.
    """
    spark = docs.sparkSession
    ship_code(spark)
    out = docs
    blocks = [spark.sparkContext.broadcast(b)
              for b in _blocks(benchmark, item_id, item_text, window, block_words) if b]
    if not blocks:
        blocks = [spark.sparkContext.broadcast(Windows(
            *(np.zeros(0, t) for t in (np.uint64, np.int64)), np.zeros((0, window), np.int64),
            np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), []))]
    for k, block in enumerate(blocks):
        last = k == len(blocks) - 1
        out = tx.with_columns(out, _searcher(block, text_column, k > 0, last),
                              _SUMMARY if last else f"_found {_FOUND}", text_column,
                              keep if last else None)
    return out.drop("_found")


def is_contaminated(n_hit, n_words):
    """True when at least a twentieth of a document's words is benchmark text."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: word counts, the items found in it with their digest, and the verdict."""
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans")
