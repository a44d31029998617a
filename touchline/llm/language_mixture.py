"""Language identification as a mixture: how much of a text is in which language.

Each language has a distribution over letter trigrams, counted from all
labelled texts.  For a new text, expectation-maximisation estimates the
proportions of the languages that best explain its words.  A penalty per
language keeps the set small; the largest language of the chosen set is the
prediction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import text as tx
from touchline.llm.suffix_tree import held_out
from touchline.session import ship_code

#: Trigrams share this many counters, which bounds the model per language.
BUCKETS = 1 << 16
_ROUNDS = 8
_UNKNOWN = "und"


def _trigrams(found: tx.Words) -> np.ndarray:
    """Bucket of the trigram around each byte; blanks all count as one."""
    data = np.where(tx.SPACED[found.data], found.data, 32).astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (
        padded[2:] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def _count(batches):
    for batch in tx.chunked(batches):
        found = tx.words(batch.column("text"))
        buckets = _trigrams(found)
        _, cuts = tx.text_bytes(batch.column("text"))
        codes = batch.column("lang").dictionary_encode()
        owner = np.repeat(codes.indices.to_numpy(), np.diff(cuts))
        inside = tx.SPACED[found.data]
        size = len(codes.dictionary)
        counts = np.bincount(owner[inside] * np.int64(BUCKETS) + buckets[inside], minlength=size * BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [codes.dictionary.take(pa.array(at // BUCKETS)).cast(pa.string()), pa.array(at % BUCKETS),
             pa.array(counts[at])], names=["lang", "bucket", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities per trigram bucket, from all rows of (text, lang)."""
    ship_code(labelled.sparkSession)
    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.1)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(int)] += counts["n"].to_numpy()
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, starts: np.ndarray, text: np.ndarray,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages per text, and the log likelihood they reach.

    `likelihood` has a row per word and a column per language; `text` numbers
    the text of each word and `starts` is the first word of each text.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    words = np.diff(np.append(starts, len(text)))[:, None]
    for _ in range(_ROUNDS):
        part = likelihood * share[text]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, starts) / words
    return share, np.add.reduceat(np.log((likelihood * share[text]).sum(1) + 1e-30), starts)


def detect(found: tx.Words, table: np.ndarray, penalty: float) -> np.ndarray:
    """Proportion of each language per text; 0 outside the chosen set, and in a text without words."""
    shares = np.zeros((len(found.offsets) - 1, len(table)))
    filled = np.flatnonzero(np.diff(found.offsets) > 0)
    if not len(filled) or not len(table):
        return shares
    buckets = _trigrams(found)
    logs = np.empty((len(found.starts), len(table)), np.float32)
    edges = np.stack([found.starts, np.minimum(found.ends, len(buckets) - 1)], 1).ravel()
    for k, row in enumerate(table):
        values = row[buckets]
        sums = np.add.reduceat(values, edges)[::2]
        # a word that ends with the data reaches its last byte here
        logs[:, k] = sums + np.where((found.ends == len(buckets)) & (found.starts < len(buckets) - 1),
                                     values[-1], 0)
    starts = found.offsets[:-1][filled]
    text = np.repeat(np.arange(len(filled)), np.diff(found.offsets)[filled])
    # one word is weak evidence and its trigrams overlap: temper it, and keep exp() in range
    logs = np.maximum((logs - logs.max(1, keepdims=True)) / 3, -20)
    likelihood = np.exp(logs)
    share, _ = mixture(likelihood, starts, text, np.ones((len(filled), len(table)), np.float32))
    order = np.argsort(-share, axis=1, kind="stable")
    cost = penalty * np.log(np.diff(found.offsets)[filled] + 1)
    chosen, reached = np.zeros(share.shape), np.full(len(filled), -np.inf)
    for size in range(1, len(table) + 1):
        # no set explains a text better than with a log likelihood of 0
        able = -cost * size > reached
        if not able.any():
            break
        inside = able[text]
        part_text = (np.cumsum(able) - 1)[text[inside]]
        part_starts = np.flatnonzero(np.diff(part_text, prepend=-1))
        allowed = np.zeros((int(able.sum()), len(table)), share.dtype)
        np.put_along_axis(allowed, order[able, :size], 1, axis=1)
        if size == 1:  # nothing to estimate
            part, fit = allowed, np.add.reduceat(logs[inside][np.arange(len(part_text)), order[able][part_text, 0]],
                                                 part_starts)
        else:
            part, fit = mixture(likelihood[inside], part_starts, part_text, allowed)
        fit = fit - cost[able] * size
        better = fit > reached[able]
        at = np.flatnonzero(able)[better]
        chosen[at], reached[at] = part[better], fit[better]
    shares[filled] = chosen
    return shares


def identify_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Append lang_pred, score and languages to every row with a text.

    lang_pred is a language of `labelled`, or `und` for a null text or one
    without a letter.  score is the share of the text in that language, 0 for
    `und`.  languages holds all languages of the text with their shares, largest
    first; it is empty for `und`.  Appended columns replace columns of the same name.
    """
    languages, table = train(labelled)
    shared = docs.sparkSession.sparkContext.broadcast((languages, table))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        names, logs = shared.value
        shares = detect(tx.words(batch.column("text")), logs, penalty)
        known = np.array(names + [_UNKNOWN], object)
        text, language = np.nonzero(shares)
        order = np.lexsort((language, -shares[text, language], text))
        text, language = text[order], language[order]
        offsets = np.searchsorted(text, np.arange(len(shares) + 1))
        first = np.append(language, -1)[np.where(np.diff(offsets) > 0, offsets[:-1], -1)]
        mixed = pa.StructArray.from_arrays([pa.array(known[language], pa.string()), pa.array(shares[text, language])],
                                           ["lang", "share"])
        return [pa.array(known[first], pa.string()), pa.array(shares.max(1, initial=0.0)),
                tx.list_array(mixed, offsets)]

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = tx.with_columns(docs.withColumn("_letter", has_letter), run,
                            "lang_pred string, score double, languages array<struct<lang:string,share:double>>")
    return found.withColumns({
        "lang_pred": F.when(F.col("_letter"), F.col("lang_pred")).otherwise(_UNKNOWN),
        "score": F.when(F.col("_letter"), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).otherwise(0.0),
        "languages": F.when(F.col("_letter"), F.col("languages")).otherwise(
            F.array().cast("array<struct<lang:string,share:double>>")),
    }).drop("_letter")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict all documents from the labelled two thirds that aren't held out."""
    apart = held_out(1, 3)
    return identify_languages(docs.select("doc_id", "text"), docs.where(~apart)).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score", "languages")
