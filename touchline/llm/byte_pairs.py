"""Byte pair encoding and decoding with tree concatenation of long unsplit text.

A text is split into parts that merges never leave, and each distinct part is
encoded once per chunk.  Long parts, such as text without spaces, are cut in
halves until every leaf is short.  All leaves are encoded side by side; then
neighbouring halves are joined, again side by side.

Two encoded halves differ from the encoding of the whole only around their
join.  So a window of a few tokens on either side is encoded again and grows
until its outermost tokens are those of the halves.  A token sequence is the
encoding of its text exactly if every two neighbours in it are the encoding of
theirs.  With agreement at both ends, each pair of neighbours has been encoded
together, either in a half or in the window, so the result is exact.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm import text as tx
from touchline.session import ship_code

#: Most symbols that are encoded without cutting them in halves.
LEAF_SYMBOLS = 32
#: Rows decoded at once.
DECODED_ROWS = 256
_NO_MERGE = 1 << 30
_SHIFT = 24  # ids are below 1 << _SHIFT


class Model(NamedTuple):
    """Merges by their pair of ids, and how text becomes symbols."""

    pairs: np.ndarray    # left << _SHIFT | right, in order
    ranks: np.ndarray    # rank of each pair; lower ones merge first
    merged: np.ndarray   # id by rank
    inner: np.ndarray    # id by code point of a symbol inside a part
    last: np.ndarray     # id by code point of a symbol that ends a part
    splitter: str        # the model file without its vocabulary
    special: dict[str, int]
    tokens: pa.Array     # text by id


def load_model(path: str) -> Model:
    """Read a tokenizer file with byte-level pair merges that drops white space.

    Raises ValueError for a file that works otherwise.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model = file["model"]
    vocabulary = model["vocab"]
    ending = model.get("end_of_word_suffix") or ""
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    if model["type"] != "BPE" or not all(c in vocabulary and c + ending in vocabulary for c in alphabet):
        raise ValueError(f"{path}: not a byte-level pair model")
    if model.get("ignore_merges") or model.get("dropout") or model.get("continuing_subword_prefix"):
        raise ValueError(f"{path}: encodes by more than its merges")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in file["added_tokens"]):
        raise ValueError(f"{path}: special tokens depend on the text around them")
    splitter = json.dumps({**file, "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [],
                           "post_processor": None, "truncation": None, "padding": None})
    ready = Tokenizer.from_str(splitter)
    if [p for p, _ in ready.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
        raise ValueError(f"{path}: white space is part of the tokens")

    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right = (np.array([vocabulary[m[i]] for m in merges], np.int64) for i in (0, 1))
    pairs = left << _SHIFT | right
    order = np.argsort(pairs)
    top = max(map(ord, alphabet)) + 1
    inner, last = np.zeros(top, np.int64), np.zeros(top, np.int64)
    for c in alphabet:
        inner[ord(c)], last[ord(c)] = vocabulary[c], vocabulary[c + ending]
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    texts = [""] * (max(*vocabulary.values(), *special.values()) + 1)
    for token, i in (vocabulary | special).items():
        texts[i] = token
    merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
    return Model(pairs[order], order, merged, inner, last, splitter, special, pa.array(texts))


def _find(model: Model, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of the merge of each pair, or _NO_MERGE."""
    key = left << _SHIFT | right
    at = np.minimum(np.searchsorted(model.pairs, key), len(model.pairs) - 1)
    return np.where(model.pairs[at] == key, model.ranks[at], _NO_MERGE)


def merge_symbols(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode many parts at once: (token ids, place of each token's first symbol), in order.

    Every round applies in each part the merge of lowest rank, the leftmost of
    equal ones.  Parts without a merge left drop out.
    """
    part = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ids, place = symbols.astype(np.int64), np.arange(len(symbols))
    rank = np.full(len(ids), _NO_MERGE)
    if len(ids) > 1 and len(model.pairs):
        inside = np.flatnonzero(part[1:] == part[:-1])
        rank[inside] = _find(model, ids[inside], ids[inside + 1])
    done = []
    while len(ids):
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        lowest = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), first)
        going = lowest < _NO_MERGE * len(ids)
        at = lowest[going] % len(ids)
        ids[at] = model.merged[rank[at]]
        keep = np.repeat(going, np.diff(np.append(first, len(ids))))
        done.append((place[~keep], ids[~keep]))
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        ids, place, part, rank = ids[keep], place[keep], part[keep], rank[keep]
        # only the merged tokens have new neighbours
        for left in (moved[at], moved[at] - 1):
            left = left[(left >= 0) & (left < len(ids))]
            ends = (left + 1 == len(ids)) | (part[left] != part[np.minimum(left + 1, len(ids) - 1)])
            rank[left] = np.where(ends, _NO_MERGE, _find(model, ids[left], ids[np.minimum(left + 1, len(ids) - 1)]))
    if not done:
        return ids, place
    place, ids = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(place)
    return ids[order], place[order]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), then the same for the next."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _join_halves(model: Model, symbols: np.ndarray, ids: np.ndarray, begins: np.ndarray,
                 left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> None:
    """Make the encodings of left:middle and middle:right that of left:right, for many pairs of halves.

    `begins` marks the first symbol of every token and `ids` holds its id there.
    """
    reach = 1
    while len(middle):
        starts = np.flatnonzero(begins)
        join = np.searchsorted(starts, middle)
        low = np.maximum(join - reach, np.searchsorted(starts, left))
        high = np.minimum(join + reach, np.searchsorted(starts, right))
        a, b = starts[low], np.append(starts, len(symbols))[high]
        inside = _ranges(a, b - a)
        cuts = np.concatenate([[0], np.cumsum(b - a)])
        new, place = merge_symbols(model, symbols[inside], cuts)
        first = np.searchsorted(place, cuts)
        agree = (((a == left) | (new[first[:-1]] == ids[a]))
                 & ((b == right) | (new[first[1:] - 1] == ids[starts[high - 1]])))
        begins[inside[np.repeat(agree, b - a)]] = False
        new_in = np.repeat(agree, np.diff(first))
        at = inside[place[new_in]]
        begins[at], ids[at] = True, new[new_in]
        left, middle, right = left[~agree], middle[~agree], right[~agree]
        reach *= 2


def encode_parts(model: Model, symbols: np.ndarray, offsets: np.ndarray,
                 leaf: int = LEAF_SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Encode parts of any length: part i has ids[cuts[i]:cuts[i + 1]]."""
    lengths = np.diff(offsets)
    halvings = np.ceil(np.log2(np.maximum(lengths / leaf, 1))).astype(np.int64)
    leaves = _ranges(np.zeros(len(lengths), np.int64), 1 << halvings)
    owner = np.repeat(np.arange(len(lengths)), 1 << halvings)
    edges = np.append(offsets[owner] + (lengths[owner] * leaves >> halvings[owner]), len(symbols))
    found, place = merge_symbols(model, symbols, edges)
    ids, begins = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), bool)
    ids[place], begins[place] = found, True
    for level in range(int(halvings.max(initial=0)), 0, -1):
        halved = np.flatnonzero(halvings >= level)
        odd = 2 * _ranges(np.zeros(len(halved), np.int64), np.full(len(halved), 1 << (level - 1))) + 1
        owner = np.repeat(halved, 1 << (level - 1))
        _join_halves(model, symbols, ids, begins,
                     *(offsets[owner] + (lengths[owner] * k >> level) for k in (odd - 1, odd, odd + 1)))
    starts = np.flatnonzero(begins)
    return ids[starts], np.searchsorted(starts, offsets)


class Encoder:
    """Encodes whole Arrow columns of text inside a task."""

    def __init__(self, model: Model) -> None:
        from tokenizers import Tokenizer

        self.model = model
        ready = Tokenizer.from_str(model.splitter)
        self.normal = ready.normalizer.normalize_str if ready.normalizer else str
        self.split = ready.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(f"({re.escape(t)})" for t in model.special) or "(?!)")

    def _parts(self, word: str) -> list[tuple[str, int]]:
        """Parts of a word with the id of a special token, or -1."""
        out, at = [], 0
        for found in self.special.finditer(word):
            out += [(p, -1) for p, _ in self.split(self.normal(word[at:found.start()]))]
            out.append(("", self.model.special[found[0]]))
            at = found.end()
        return out + [(p, -1) for p, _ in self.split(self.normal(word[at:]))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; null is empty."""
        found = tx.words(texts, lower=False)
        _, one, word_of = np.unique(found.hashes, return_index=True, return_inverse=True)
        parts, n_parts = [], []
        for a, b in zip(found.starts[one].tolist(), found.ends[one].tolist()):
            made = self._parts(found.data[a:b].tobytes().decode())
            parts += made
            n_parts.append(len(made))
        special = np.array([i for _, i in parts], np.int64)
        parts = [p for p, _ in parts]
        lengths = np.array([len(p) for p in parts], np.int64)
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        symbols = self.model.inner[points]
        ends = cuts[1:][lengths > 0] - 1
        symbols[ends] = self.model.last[points[ends]]
        # a special token is one symbol that no merge knows
        alone = np.flatnonzero(special >= 0)
        symbols = np.insert(symbols, cuts[alone], special[alone])
        lengths[alone] = 1
        ids, at = encode_parts(self.model, symbols, np.concatenate([[0], np.cumsum(lengths)]))
        word_cuts = at[np.concatenate([[0], np.cumsum(n_parts)]).astype(np.int64)]
        counts = np.diff(word_cuts)[word_of]
        total = np.concatenate([[0], np.cumsum(counts)])
        return tx.list_array(pa.array(ids[_ranges(word_cuts[word_of], counts)], pa.int32()), total[found.offsets])


def with_token_ids(docs: DataFrame, path: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append `ids`, the token ids of a text column, by the tokenizer file at `path`.

    Special tokens that stand in a text get their own ids; none are added.  A
    null or blank text has no ids.  Every row is returned, also repeated ones.
    A column named `ids` is replaced; `keep` names the columns to carry through.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_model(path))
    ready = []

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        if not ready:
            ready.append(Encoder(shared.value))
        return [ready[0].encode(batch.column(text_column))]

    return tx.with_columns(docs, encode, "ids array<int>", text_column, keep)


def with_decoded_text(encoded: DataFrame, path: str) -> DataFrame:
    """Append `decoded`, the tokens behind the column `ids` with a space between two; null is empty.

    The vocabulary is lower-case and knows no white space, so this is the text
    as the model sees it, not the original.  A column named `decoded` is replaced.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    ship_code(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(load_model(path).tokens)
    kept = [f for f in encoded.schema.fields if f.name.lower() != "decoded"]
    names = [f.name for f in kept]

    def decode(batches):
        for batch in batches:
            for part in (batch.slice(at, DECODED_ROWS) for at in range(0, batch.num_rows, DECODED_ROWS)):
                ids = part.column("ids").cast(pa.list_(pa.int32()))
                ids = pc.if_else(ids.is_valid(), ids, pa.scalar([], ids.type))
                tokens = pa.ListArray.from_arrays(ids.offsets, shared.value.take(ids.values))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pc.binary_join(tokens, " ")], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*kept, StructField("decoded", StringType())]))
