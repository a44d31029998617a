"""Language model scoring with a probabilistic suffix tree over words.

A text is a sequence of words and one end token.  The tree holds contexts of up
to two preceding words.  A context becomes a state if its next-word distribution
diverges from that of its longest shorter suffix: the likelihood gained on the
training text must pay for the parameters it adds.  Each token is scored at the
longest suffix of its past that is a state.  Distributions are smoothed by
absolute discounting towards the shorter suffix and end in add-one unigram
counts, so every text has a probability above zero.

Every context of a token ends in the word before it.  So tokens are dealt once,
by that word, and whoever gets them holds all runs below it: it counts them,
tests the contexts and scores the tokens, and only sums per text travel back.
No run is left out, however rare.  Tokens travel in packed blocks, in which the
most frequent words are short numbers.  Counts of other words are sent to where
those words follow.  A word before so many tokens that they'd burden one task is
split by the word before it, and its own next-word distribution is joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text as tx
from touchline.llm.graph import staged
from touchline.session import ship_code

#: Most words that are sent to every task with their counts.
COMMON_WORDS = 500_000
#: Tokens that are dealt to one group, on average.
GROUP_TOKENS = 2_000_000
#: Most tokens after one word that stay together; above that they are split over groups.
SPLIT_TOKENS = 12_000_000
#: Nats of training likelihood that a context must gain per listed next word.
MIN_GAIN = 4.0
_DISCOUNT = 0.5
_TURN = 13  # bits by which a context's hash is turned in the key of a word pair
_END_HASH = 0


class Model(NamedTuple):
    """What every task knows of the training text."""

    hashes: np.ndarray    # hash of each common word by its code; code 0 is no word
    levels: np.ndarray    # counts of common words, each once
    widths: np.ndarray    # number of codes with each of these counts
    split: np.ndarray     # hashes of words that are split, in order
    groups: int
    slice: int            # tokens that a task works on at once, if their contexts allow it
    scale: float          # divisor of add-one counts
    min_gain: float

    def counts(self) -> np.ndarray:
        return np.repeat(self.levels, self.widths)


class Lexicon(NamedTuple):
    """Common words in order of their hashes, with their codes."""

    words: np.ndarray
    codes: np.ndarray


def _lexicon(model: Model) -> Lexicon:
    order = np.argsort(model.hashes[1:])
    return Lexicon(model.hashes[1:][order], np.append(order + 1, 0))


def find(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def pack(types: tuple, *columns: np.ndarray) -> bytes:
    """Compress columns as numbers of the given types, bytes of equal weight side by side."""
    columns = [np.ascontiguousarray(c, t) for c, t in zip(columns, types, strict=True)]
    raw = b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    head = np.array([len(raw), *(len(c) for c in columns)], np.int64).tobytes()
    return head + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(types: tuple, block: bytes) -> list[np.ndarray]:
    """Columns of a packed block."""
    size, *lengths = np.frombuffer(block, np.int64, len(types) + 1)
    raw = np.frombuffer(pa.decompress(block[8 * len(types) + 8:], int(size), codec="zstd"), np.uint8)
    out, at = [], 0
    for n, kind in zip(lengths, map(np.dtype, types)):
        end = at + n * kind.itemsize
        out.append(np.ascontiguousarray(raw[at:end].reshape(kind.itemsize, n).T).view(kind).reshape(n))
        at = end
    return out


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of word pairs from the hashes of both words; as in `_pair_key`."""
    return (context << np.uint64(_TURN) | context >> np.uint64(64 - _TURN)) ^ word


def _pair_key() -> Column:
    turned = F.shiftleft("context", _TURN).bitwiseOR(F.shiftrightunsigned("context", 64 - _TURN))
    return turned.bitwiseXOR(F.col("suffix"))


def _count_words(batches):
    """Distinct word hashes of each chunk with their counts in training texts (n) and in all (times).

    Every text adds one end token.
    """
    for batch in tx.chunked(batches):
        found = tx.words(batch.column("text"))
        learned = batch.column("learned").to_numpy(zero_copy_only=False)
        keys, at, times = np.unique(found.hashes, return_inverse=True, return_counts=True)
        n = np.bincount(at, np.repeat(learned, np.diff(found.offsets)), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(keys.view(np.int64), _END_HASH)), pa.array(np.append(n, learned.sum())),
            pa.array(np.append(times, batch.num_rows))], names=["word", "n", "times"])


class Tokens(NamedTuple):
    """Tokens of a chunk of texts, each with up to two words before it."""

    words: np.ndarray    # distinct hashes, in order
    common: np.ndarray   # code of each distinct word, or 0
    at: np.ndarray       # token's place among the distinct words
    place: np.ndarray    # token's place in its text
    text: np.ndarray     # token's text
    group: np.ndarray    # group that the token is dealt to
    split: np.ndarray    # True after a word that is split


def _tokens(texts: pa.Array, model: Model, lexicon: Lexicon) -> Tokens:
    found = tx.words(texts)
    n = len(texts)
    lengths = np.diff(found.offsets) + 1
    starts = found.offsets[:-1] + np.arange(n)
    hashes = np.full(len(found.hashes) + n, _END_HASH, np.uint64)
    inner = np.ones(len(hashes), bool)
    inner[starts + lengths - 1] = False
    hashes[inner] = found.hashes
    words, at = np.unique(hashes, return_inverse=True)
    common = lexicon.codes[find(words, lexicon.words)]
    place = np.arange(len(hashes)) - np.repeat(starts, lengths)
    # the word before decides the group, or the word itself where a text begins
    before = np.where(place > 0, np.roll(at, 1), at)
    split = (find(words, model.split) >= 0)[before] & (place > 0)
    key = words[before]
    if split.any():
        second = np.where(place > 1, np.roll(hashes, 2), np.uint64(1))
        key = np.where(split, _pair_keys(second, key), key)
    group = (tx._mix(key) % np.uint64(model.groups)).astype(np.int64)
    return Tokens(words, common, at, place, np.repeat(np.arange(n), lengths), group, split)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stand first among their equals in sorted order, and the number of each row's kind."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind


def _ask_counts(shared):
    """Each word that isn't common, with the groups where it follows and its count in training texts."""

    def run(batches):
        model = shared.value
        lexicon = _lexicon(model)
        for batch in tx.chunked(batches):
            t = _tokens(batch.column("text"), model, lexicon)
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            rare = np.flatnonzero(t.common[t.at] == 0)
            first, kind = _distinct(t.group[rare], t.at[rare])
            n = np.bincount(kind, learned[t.text[rare]], len(first)).astype(np.int64)
            first = rare[first]
            yield pa.RecordBatch.from_arrays([pa.array(t.words[t.at[first]].view(np.int64)), pa.array(t.group[first]),
                                              pa.array(n)], names=["key", "group", "n"])

    return run


def _ask_pairs(shared):
    """Each pair whose first word is split, with the groups where it occurs and its count in training texts."""

    def run(batches):
        model = shared.value
        lexicon = _lexicon(model)
        for batch in tx.chunked(batches):
            t = _tokens(batch.column("text"), model, lexicon)
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            some = np.flatnonzero(t.split)
            first, kind = _distinct(t.group[some], t.at[some], t.at[some - 1])
            n = np.bincount(kind, learned[t.text[some]], len(first)).astype(np.int64)
            first = some[first]
            yield pa.RecordBatch.from_arrays([
                pa.array(t.words[t.at[first - 1]].view(np.int64)), pa.array(t.words[t.at[first]].view(np.int64)),
                pa.array(t.group[first]), pa.array(n)], names=["context", "suffix", "group", "n"])

    return run


_DEALT = "group long, chunk long, texts binary, tokens binary"
_TEXT_TYPES = (np.int64, np.bool_, np.bool_, np.int64, np.int64, np.float64)
_TOKEN_TYPES = (np.int32, np.uint32, np.uint32, np.uint32, np.uint64)
_SUM_TYPES = (np.int32, np.int32, np.float64, np.float64)


def _deal(shared):
    """Blocks of tokens for each group, and one block on the texts of each chunk."""

    def run(batches):
        model = shared.value
        lexicon, logs = _lexicon(model), np.log10(model.counts() + 1.0)
        for batch in tx.chunked(batches):
            t = _tokens(batch.column("text"), model, lexicon)
            n = batch.num_rows
            ids = batch.column("doc_id")
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            code = t.common[t.at]
            about = pack(_TEXT_TYPES, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False),
                         batch.column("scored").to_numpy(zero_copy_only=False), np.bincount(t.text, minlength=n),
                         np.bincount(t.text, code > 0, n), np.bincount(t.text, logs[code], n))
            order = np.argsort(t.group, kind="stable")
            groups, starts = np.unique(t.group[order], return_index=True)
            blocks = []
            for part in np.split(order, starts[1:]):
                words, unnamed = [], []
                for k in range(3):
                    words.append(np.where(t.place[part] >= k, code[part - k], 0).astype(np.uint32))
                    unnamed.append(np.flatnonzero((t.place[part] >= k) & (words[k] == 0)))
                rare, number = np.unique(np.concatenate([t.at[part[i] - k] for k, i in enumerate(unnamed)]),
                                         return_inverse=True)
                cuts = np.cumsum([len(i) for i in unnamed])[:-1]
                for column, i, numbers in zip(words, unnamed, np.split(number, cuts)):
                    column[i] = len(model.hashes) + numbers
                mark = 2 * t.text[part] + learned[t.text[part]]
                blocks.append(pack(_TOKEN_TYPES, np.diff(mark, prepend=0), *words, t.words[rare]))
            chunk = batch.column("row")[0].as_py()
            size = len(groups)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(groups, chunk % model.groups)), pa.array(np.full(size + 1, chunk)),
                pa.array([None] * size + [about], pa.binary()), pa.array([*blocks, None], pa.binary())],
                names=["group", "chunk", "texts", "tokens"])

    return run


def _slices(order: np.ndarray, context: np.ndarray, size: int) -> list[np.ndarray]:
    """Cut an order in which equal contexts stand together into parts of about `size` that keep them together."""
    ends = np.append(np.flatnonzero(context[order[1:]] != context[order[:-1]]) + 1, len(order))
    return np.split(order, np.unique(ends[np.searchsorted(ends, np.arange(size, len(order), size))]))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the number of each key among them."""
    least, span = int(keys.min()), int(np.ptp(keys)) + 1
    if span > 4 * len(keys):
        return np.unique(keys, return_inverse=True)
    present = np.zeros(span, bool)  # without sorting, as after one very frequent word
    present[keys - least] = True
    return np.flatnonzero(present) + least, (np.cumsum(present) - 1)[keys - least]


def _smooth(context: np.ndarray, word: np.ndarray, below: np.ndarray, learned: np.ndarray,
            min_gain: float) -> np.ndarray:
    """Probability of each token after its context, given the one after the shorter suffix.

    All tokens with one of the contexts must be present, and equal contexts
    stand together.  Contexts that don't pass the divergence test leave the
    shorter suffix's probability as it is.
    """
    if not len(context):
        return below
    size = int(word.max()) + 1
    context = np.cumsum(np.diff(context, prepend=context[0]) != 0)
    runs, at = _runs(context * size + word)
    n, shorter = np.bincount(at, learned, len(runs)), np.empty(len(runs))
    shorter[at] = below
    owner = runs // size
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    width = np.diff(starts, append=len(runs))
    seen, listed = np.add.reduceat(n, starts), np.add.reduceat((n > 0).astype(float), starts)
    total = np.repeat(np.maximum(seen, 1), width)
    smooth = (np.maximum(n - _DISCOUNT, 0) + _DISCOUNT * np.repeat(listed, width) * shorter) / total
    gain = np.add.reduceat(n * np.log(np.where(n > 0, smooth / shorter, 1)), starts)
    state = (seen > 0) & (gain > min_gain * listed)
    return np.where(np.repeat(state, width), smooth, shorter)[at]


def _answers(table: pa.Table, column: str, keys: np.ndarray) -> np.ndarray:
    """Value of each key among the group's rows with that column, or 0."""
    rows = table.filter(table.column(column).is_valid())
    known = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(known)
    return np.append(rows.column(column).to_numpy()[order], 0)[find(keys, known[order])]


def _score_group(shared):
    """Sums per text over the tokens of one group."""

    def run(table: pa.Table) -> pa.Table:
        model = shared.value
        about = table.filter(table.column("texts").is_valid()).select(["chunk", "texts"])
        dealt = table.filter(table.column("tokens").is_valid())
        blocks = [unpack(_TOKEN_TYPES, b.as_py()) for b in dealt.column("tokens")]
        chunks, sums = about.column("chunk").to_pylist(), []
        if blocks:
            known = len(model.hashes)
            rare = np.unique(np.concatenate([b[4] for b in blocks]))
            words = []
            for k in range(1, 4):
                parts = []
                for b in blocks:  # numbers of rare words in the block become numbers in the group
                    names = np.append(known + np.searchsorted(rare, b[4]), 0)
                    parts.append(np.where(b[k] < known, b[k], names[np.maximum(b[k].astype(np.int64) - known, -1)])
                                 .astype(np.int32))
                words.append(np.concatenate(parts))
            word, before, second = words
            marks = [np.cumsum(b[0], dtype=np.int32) for b in blocks]
            learned = np.concatenate([m % 2 == 1 for m in marks])
            del blocks

            counts = np.append(model.counts(), _answers(table, "count", rare))
            hashes = np.concatenate([model.hashes, rare])
            base = (counts + 1) / model.scale
            apart = find(hashes, model.split) >= 0
            apart[0] = False
            chance = base[word]
            # contexts of two words are pairs that end in the same word, so one order serves both lengths
            pair = before * np.int64(len(hashes)) + second
            order = np.argsort(pair)
            for some in _slices(order[np.count_nonzero(before == 0):], before, model.slice):
                if len(some) and apart[before[some]].any():
                    far = apart[before[some]]
                    split, some = some[far], some[~far]
                    chance[split] = _answers(table, "chance", _pair_keys(hashes[before[split]], hashes[word[split]]))
                chance[some] = _smooth(before[some], word[some], chance[some], learned[some], model.min_gain)
            for some in _slices(order, pair, model.slice):
                some = some[second[some] > 0]
                chance[some] = _smooth(pair[some], word[some], chance[some], learned[some], model.min_gain)
            del pair, order

            gain = np.log10(chance / base[word])
            rest = np.where(word >= known, counts[word], 0)  # common words are in the sums of their chunk
            at = 0
            for chunk, mark in zip(dealt.column("chunk").to_pylist(), marks):
                here = slice(at, at + len(mark))
                at += len(mark)
                text = mark >> 1
                new = np.flatnonzero(np.diff(text, prepend=-1))
                chunks.append(chunk)
                sums.append(pack(_SUM_TYPES, np.diff(text[new], prepend=0),
                                 np.add.reduceat((rest[here] > 0).astype(np.int64), new),
                                 np.add.reduceat(np.log10(rest[here] + 1.0), new), np.add.reduceat(gain[here], new)))
        return pa.table([pa.array(chunks, pa.int64()),
                         pa.array(about.column("texts").to_pylist() + [None] * len(sums), pa.binary()),
                         pa.array([None] * about.num_rows + sums, pa.binary())], names=["chunk", "texts", "sums"])

    return run


def _score_chunk(table: pa.Table) -> pa.Table:
    """Rows of one chunk of texts from the sums of all groups."""
    blocks = table.column("texts").drop_null()
    ids, valid, scored, n_tokens, known, base = unpack(_TEXT_TYPES, blocks[0].as_py())
    gain = np.zeros(len(ids))
    for block in table.column("sums").drop_null():
        text, more, rest, gained = unpack(_SUM_TYPES, block.as_py())
        text = np.cumsum(text)  # each text once
        known[text] += more
        base[text] += rest
        gain[text] += gained
    return pa.table([pa.array(x[scored]) for x in (n_tokens, known, base, gain)] + [
        pa.array(ids[scored], mask=~valid[scored])], names=["n_tokens", "n_known", "base", "gain", "doc_id"])


def _split_pairs(pairs: DataFrame, counts: DataFrame, scale: float, min_gain: float) -> DataFrame:
    """Probability of the second word of each pair (context, suffix, group, n), sent to its group.

    The contexts are few, since each has many tokens.
    """
    once = pairs.groupBy("context", "suffix").agg(F.sum("n").alias("n"))
    below = counts.select(F.col("word").alias("suffix"), ((F.col("n") + 1) / F.lit(scale)).alias("below"))
    once = staged(once.join(below, "suffix"), "pairs")
    totals = once.groupBy("context").agg(F.sum("n").alias("seen"), F.sum((F.col("n") > 0).cast("long")).alias("listed"))
    smooth = once.join(F.broadcast(totals.where("seen > 0")), "context").withColumn(
        "smooth", (F.greatest(F.col("n") - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * F.col("listed") * F.col("below"))
        / F.col("seen"))
    states = smooth.where("n > 0").groupBy("context").agg(
        F.sum(F.col("n") * F.log(F.col("smooth") / F.col("below"))).alias("gain"), F.first("seen").alias("seen"),
        F.first("listed").alias("listed")).where(F.col("gain") > min_gain * F.col("listed")).drop("gain")
    chance = once.join(F.broadcast(states), "context", "left").select(
        "context", "suffix", F.when(F.col("seen").isNull(), F.col("below")).otherwise(
            (F.greatest(F.col("n") - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * F.col("listed") * F.col("below"))
            / F.col("seen")).alias("chance"))
    return pairs.select("context", "suffix", "group").distinct().join(chance, ["context", "suffix"]).select(
        "group", _pair_key().alias("key"), "chance")


def _score(rows: DataFrame, common_share: float, min_gain: float, group_tokens: int, split_tokens: int) -> DataFrame:
    """Score the rows of (doc_id, text, learned, scored) that are `scored` with a tree of those `learned`."""
    spark = rows.sparkSession
    ship_code(spark)
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learned", "scored")
    texts = rows.select("text", "learned")
    counts = staged(texts.mapInArrow(_count_words, "word long, n long, times long")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "words")
    tokens, vocabulary, dealt = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)),
                                           F.coalesce(F.sum("times"), F.lit(0))).first()
    scale = float(tokens + vocabulary + 1)
    seen = counts.where((F.col("n") > 0) & (F.col("n") >= common_share * tokens))
    sizes = seen.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    sizes = sizes[sizes["count"].cumsum() <= COMMON_WORDS]
    least = int(sizes["n"].min()) if len(sizes) else tokens + 1
    common = seen.where(F.col("n") >= least).select("word", "n").toPandas().sort_values(["n", "word"], ascending=False)
    split = np.sort(np.array([r.word for r in counts.where(F.col("times") > split_tokens).select("word").collect()],
                             np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(Model(
        np.append(np.uint64(0), common["word"].to_numpy(np.int64).view(np.uint64)),
        np.append(0, sizes["n"].to_numpy(np.int64)), np.append(1, sizes["count"].to_numpy(np.int64)),
        split, -(-dealt // group_tokens) or 1, -(-group_tokens // 4), scale, min_gain))

    asked = texts.mapInArrow(_ask_counts(shared), "key long, group long, n long")
    answers = asked.select("group", "key", F.sum("n").over(Window.partitionBy("key")).alias("count")).where("count > 0")
    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_deal(shared), _DEALT).unionByName(
        answers, allowMissingColumns=True)
    if len(split):
        pairs = staged(texts.mapInArrow(_ask_pairs(shared), "context long, suffix long, group long, n long")
                       .groupBy("context", "suffix", "group").agg(F.sum("n").alias("n")), "pairs")
        parts = parts.unionByName(_split_pairs(pairs, counts, scale, min_gain), allowMissingColumns=True)
    else:
        parts = parts.withColumn("chance", F.lit(None).cast("double"))
    sums = parts.groupBy("group").applyInArrow(_score_group(shared), "chunk long, texts binary, sums binary")
    scored = sums.groupBy("chunk").applyInArrow(
        _score_chunk, "n_tokens long, n_known long, base double, gain double, doc_id long")
    base = F.col("base") - F.col("n_tokens") * float(np.log10(scale))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain")).alias("score"))


def score_texts(docs: DataFrame, training: DataFrame, common_share: float = 0.0, min_gain: float = MIN_GAIN,
                group_tokens: int = GROUP_TOKENS, split_tokens: int = SPLIT_TOKENS) -> DataFrame:
    """Score every row of (doc_id, text) with a tree learned from the texts of `training`.

    Tokens are runs of non-blanks with A-Z lower-cased, then one end token.
    Returned per row, log10 throughout: score is the tree's probability of the
    text; base_score that of add-one unigram counts; n_known counts tokens seen
    in training; train_tokens all training tokens.  All unseen words count as
    one unknown word, in both scores.  A null, empty or blank text is its end
    token alone.  Repeated rows are each returned.

    Words with less than `common_share` of all training tokens are looked up
    instead of sent to every task, as are those beyond COMMON_WORDS; neither
    this nor the sizes of groups change a result.
    """
    yes, no = F.lit(True), F.lit(False)
    rows = docs.select("doc_id", "text", no.alias("learned"), yes.alias("scored")).unionByName(
        training.select(F.lit(None).cast("long").alias("doc_id"), "text", yes.alias("learned"), no.alias("scored")))
    return _score(rows, common_share, min_gain, group_tokens, split_tokens)


def held_out(remainder: int, modulus: int):
    """True for documents kept from training, by a checksum of their id; also for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(True))


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score all documents with a tree learned from six sevenths of them."""
    apart = held_out(2, 7)
    scored = _score(docs.select("doc_id", "text", (~apart).alias("learned"), F.lit(True).alias("scored")),
                    0.0, MIN_GAIN, GROUP_TOKENS, SPLIT_TOKENS)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
