"""SentencePiece-style encoding and decoding: unigram Viterbi over a double-array trie.

Spaces become part of the piece they precede, and one is put before each text,
so decoding is plain concatenation.  Characters without a piece fall back to
their bytes.  Every text comes back exactly.

No piece spans two words, so the best segmentation of a text is that of its
words.  Each distinct word of a chunk is segmented once, and all of them
together: one trie step or one Viterbi step handles all words at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm import text as tx
from touchline.session import ship_code

#: Bytes of text encoded at once.
CHUNK_BYTES = 2 << 20
#: Bytes of distinct words whose candidate pieces are held together.
SEGMENT_BYTES = 256 << 10
_SPACE, _LINE = 0x20, 0x0A
_MARK = "▁"


class Model(NamedTuple):
    """Pieces by id, with their log scores and the trie that finds them."""

    base: np.ndarray         # double-array trie: child of node n for byte b is base[n] + b
    parent: np.ndarray       # parent of each used slot, -1 for free ones
    piece: np.ndarray        # piece that ends at a node, or -1
    scores: np.ndarray       # log score per piece
    byte_pieces: np.ndarray  # id of the piece for each byte
    data: np.ndarray         # bytes of all pieces
    offsets: np.ndarray      # piece i is data[offsets[i]:offsets[i + 1]]


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double-array trie of byte strings: (base, parent, piece)."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, value in pieces.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = value
    size = len(children) * 2 + 1024
    base, parent, piece = (np.full(size, x, np.int64) for x in (0, -1, -1))
    used = bytearray(size)
    used[0] = 1
    parent[0] = -2
    free, todo = 1, [(0, 0)]
    while todo:
        node, slot = todo.pop()
        piece[slot] = ends[node]
        below = sorted(children[node])
        if not below:
            continue
        while used[free]:
            free += 1
        at, tries = max(free - below[0], 1), 0
        while True:
            if at + 256 >= len(used):
                grow = len(used)
                used += bytearray(grow)
                base, parent, piece = (np.concatenate([x, np.full(grow, v, np.int64)])
                                       for x, v in ((base, 0), (parent, -1), (piece, -1)))
            if not any(used[at + b] for b in below):
                break
            at += 1
            tries += 1
        if tries > 50:  # the region is nearly full: later nodes start behind it
            free = at
        base[slot] = at
        for b in below:
            used[at + b] = 1
            parent[at + b] = slot
            todo.append((children[node][b], at + b))
    top = max(i for i, u in enumerate(used) if u) + 257
    pad = lambda x, v: np.concatenate([x, np.full(max(0, top - len(x)), v, np.int64)])[:top]
    return pad(base, 0), pad(parent, -1), pad(piece, -1)


def load_model(path: str) -> Model:
    """Read the pieces of a SentencePiece model file with byte fallback.

    A unigram model brings log scores.  A merge-based model brings ranks
    instead; those become log probabilities by Zipf's law.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=path)
    count = file.get_piece_size()
    names = [file.id_to_piece(i) for i in range(count)]
    normal = [i for i in range(count) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i)
                                              or file.is_unused(i))]
    texts = [b""] * count
    scores = np.zeros(count)
    for i in normal:
        texts[i] = names[i].replace(_MARK, " ").encode()
        scores[i] = file.get_score(i)
    if np.array_equal(np.sort(-scores[normal]), np.arange(len(normal))):
        scores[normal] = -np.log(1 - scores[normal]) - np.log(np.log(len(normal) + 1) + 0.5772)
    byte_pieces = np.full(256, -1, np.int64)
    for i in range(count):
        if file.is_byte(i):
            value = int(names[i][1:-1], 16)
            byte_pieces[value], texts[i] = i, bytes([value])
    if (byte_pieces < 0).any():
        raise ValueError("the model needs a piece for every byte")
    return make_model(texts, scores, byte_pieces, normal)


def make_model(texts: list[bytes], scores: np.ndarray, byte_pieces: np.ndarray, normal: list[int]) -> Model:
    for i in normal:
        if b" " in texts[i].lstrip(b" ") or (b"\n" in texts[i] and texts[i] != b"\n"):
            raise ValueError(f"piece {i} spans words")
    trie = build_trie({texts[i]: i for i in normal if texts[i]})
    return Model(*trie, np.asarray(scores, float), byte_pieces,
                 np.frombuffer(b"".join(texts), np.uint8),
                 np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), then the same for the next."""
    before = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def segment(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of many words: word i has ids[cuts[i]:cuts[i + 1]].

    Of equally good segmentations, the one found first wins: the last piece
    starts as early as possible.
    """
    stops = np.repeat(offsets[1:], np.diff(offsets))
    letter = np.flatnonzero((data & 0xC0) != 0x80)
    letter = np.union1d(letter, offsets[:-1][np.diff(offsets) > 0])
    next_letter = np.minimum(np.append(letter[1:], len(data)), stops[letter])
    # every piece that starts at a character, and the character itself as bytes
    starts, ends, ids = [letter], [next_letter], [np.full(len(letter), -1)]
    at, node, step = letter, np.zeros(len(letter), np.int64), 0
    while len(at):
        inside = at + step < stops[at]
        at, node = at[inside], node[inside]
        child = model.base[node] + data[at + step]
        found = model.parent[child] == node
        at, node = at[found], child[found]
        step += 1
        hit = model.piece[node] >= 0
        starts.append(at[hit])
        ends.append(at[hit] + step)
        ids.append(model.piece[node[hit]])
    start, end, piece = np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)
    score = np.where(piece >= 0, model.scores[piece], model.scores.min() - 10)
    # all words advance together, from one start to the next and by piece length
    word_start = np.repeat(offsets[:-1], np.diff(offsets))
    place = start - word_start[start]
    order = np.lexsort((piece < 0, end - start, place))
    start, end, piece, score, place = (x[order] for x in (start, end, piece, score, place))
    turn = np.flatnonzero((np.diff(place) != 0) | (np.diff(end - start) != 0) | (np.diff(piece < 0) != 0)) + 1
    best = np.full(len(data) + 1, -np.inf)
    # a word's last position is the next one's first, so starts are kept apart
    ready = np.full(len(data) + 1, -1)
    edges = np.concatenate([[0], turn, [len(start)]]).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        if a == b:
            continue
        s, e = start[a:b], end[a:b]
        total = score[a:b] + (best[s] if place[a] else 0.0)
        better = total > best[e]
        best[e[better]] = total[better]
        ready[e[better]] = np.arange(a, b)[better]
    # walk back from the ends of all words together
    word = np.flatnonzero(np.diff(offsets) > 0)
    at, first = offsets[1:][word], offsets[:-1][word]
    words, chosen = [], []
    while len(word):
        edge = ready[at]
        words.append(word)
        chosen.append(edge)
        at = start[edge]
        more = at > first
        word, at, first = word[more], at[more], first[more]
    if not words:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    words, chosen = np.concatenate(words[::-1]), np.concatenate(chosen[::-1])
    order = np.argsort(words, kind="stable")
    words, chosen = words[order], chosen[order]
    count = np.where(piece[chosen] >= 0, 1, end[chosen] - start[chosen])
    flat = np.repeat(piece[chosen], count)
    as_bytes = model.byte_pieces[data[np.minimum(_ranges(start[chosen], count), len(data) - 1)]]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(words, count, len(offsets) - 1).astype(np.int64))])
    return np.where(flat >= 0, flat, as_bytes), cuts


def segment_spans(model: Model, data: np.ndarray, starts: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As `segment`, for words given as spans; works through SEGMENT_BYTES of them at a time."""
    total = np.cumsum(lengths)
    ids, counts, at = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
    while at < len(lengths):
        done = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, done + SEGMENT_BYTES, side="right")))
        size = lengths[at:end]
        some, cuts = segment(model, data[_ranges(starts[at:end], size)], np.concatenate([[0], np.cumsum(size)]))
        ids.append(some)
        counts.append(np.diff(cuts))
        at = end
    return np.concatenate(ids), np.cumsum(np.concatenate(counts))


def encode(model: Model, texts: pa.Array) -> pa.ListArray:
    """Piece ids of each text; null and empty texts have none."""
    data, cuts = tx.text_bytes(texts)
    filled = np.diff(cuts) > 0
    data = np.insert(data, cuts[:-1][filled], _SPACE)
    cuts = cuts + np.concatenate([[0], np.cumsum(filled)])
    # a word starts at the first of its spaces; a line feed is a word of its own
    space, line = data == _SPACE, data == _LINE
    start = np.zeros(len(data), bool)
    start[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    start[cuts[:-1][filled]] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    hashes = tx.span_hashes(data, starts, ends)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    ids, at = segment_spans(model, data, starts[first], ends[first] - starts[first])
    counts = np.diff(at)[word]
    total = np.concatenate([[0], np.cumsum(counts)])
    return tx.list_array(pa.array(ids[_ranges(at[:-1][word], counts)].astype(np.int32)),
                         total[np.searchsorted(starts, cuts)])


def decode(model: Model, ids: pa.ListArray) -> pa.Array:
    """Texts of piece ids: the pieces joined, without the space put before each text."""
    flat = ids.flatten().to_numpy()
    lengths = np.diff(model.offsets)[flat]
    data = model.data[_ranges(model.offsets[:-1][flat], lengths)]
    total = np.concatenate([[0], np.cumsum(lengths)])
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    cuts = total[np.concatenate([[0], np.cumsum(counts)])]
    filled = np.diff(cuts) > 0
    drop = cuts[:-1][filled]
    data = np.delete(data, drop[data[drop] == _SPACE])
    gone = np.zeros(len(cuts), np.int64)
    gone[1:][filled] = 1
    cuts = cuts - np.cumsum(gone)
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(data.tobytes()))


def with_pieces(docs: DataFrame, model_path: str, text_column: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Append piece_ids, n_pieces and round_trip to every row.

    round_trip says that decoding gives the text back, which holds for every
    text; a null text counts as empty and has no pieces.  `model_path` is read
    where the job starts.  Appended columns replace columns of the same name.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(load_model(model_path))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text_column)
        ids = encode(shared.value, texts)
        whole = pc.equal(decode(shared.value, ids), pc.fill_null(texts, "").cast(pa.large_string()))
        return [ids, pc.list_value_length(ids).cast(pa.int64()), whole]

    return tx.with_columns(docs, run, "piece_ids array<int>, n_pieces long, round_trip boolean",
                           text_column, keep, CHUNK_BYTES)


def decoded(encoded: DataFrame, model_path: str, ids_column: str = "piece_ids") -> DataFrame:
    """Append decoded_text, the text of each row's piece ids."""
    from pyspark.sql.types import StringType, StructField, StructType

    spark = encoded.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(load_model(model_path))
    old = [f for f in encoded.schema.fields if f.name.lower() != "decoded_text"]
    names = [f.name for f in old]

    def run(batches):
        for batch in batches:
            text = decode(shared.value, batch.column(ids_column)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [text],
                                             names=names + ["decoded_text"])

    return encoded.mapInArrow(run, StructType(old + [StructField("decoded_text", StringType())]))
