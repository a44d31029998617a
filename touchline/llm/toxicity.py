"""Toxicity by weak supervision: many unreliable voters, one linear classifier.

Voters are lexicon entries (a word occurs) and patterns (a word with a certain
beginning occurs).  They are found in labelled texts by their association with
toxic ones.  A generative label model then estimates how often each voter fires
on toxic and on clean texts, counts voters that fire together as one source of
evidence, and turns votes and given labels into posterior labels.  A linear
classifier trained on those scores every text.

Learning uses a bounded number of labelled texts (`MAX_LABELLED`); scoring
reads all of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import text as tx
from touchline.llm.graph import staged
from touchline.llm.suffix_tree import find, held_out
from touchline.session import ship_code

#: Labelled texts to learn from; beyond that, those with the smallest hash of their id.
MAX_LABELLED = 30_000
#: How many times likelier a voter must fire on toxic texts than on others.
MIN_RATIO = 8.0
#: Least likelihood ratio statistic, far beyond what chance gives a single feature.
MIN_EVIDENCE = 18.0
_BEGINNINGS = (4, 5, 6)  # bytes
_LABEL_ACCURACY = 0.95


def votes_cast(texts: pa.Array, voters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: words and word beginnings by hash.

    With `voters` (sorted), only those features, given by their positions.
    """
    found = tx.words(texts, tx.ALPHANUMERIC)
    _, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    word, first = rank[word], first[order]
    starts, ends = found.starts[first], found.ends[first]
    text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    owners, features = [], []
    for size in (0, *_BEGINNINGS):
        able = np.flatnonzero(ends - starts > size)
        stops = ends[able] if not size else starts[able] + size
        hashes = (tx.span_hashes(found.data, starts[able], stops) ^ np.uint64(size)).view(np.int64)
        feature = np.zeros(len(first), np.int64)
        use = np.zeros(len(first), bool)
        if voters is None:
            feature[able], use[able] = hashes, True
        else:
            feature[able] = find(hashes, voters)
            use[able] = feature[able] >= 0
        at = np.flatnonzero(use[word])
        owners.append(text[at])
        features.append(feature[word[at]])
    owner, feature = np.concatenate(owners), np.concatenate(features)
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    once = np.ones(len(owner), bool)
    once[1:] = (np.diff(owner) != 0) | (np.diff(feature) != 0)
    return owner[once], feature[once]


def _count(batches):
    for batch in tx.chunked(batches, limit=1 << 20):
        toxic = batch.column("toxic").to_numpy()
        text, feature = votes_cast(batch.column("text"))
        keys, at = np.unique(feature, return_inverse=True)
        hits = np.bincount(at, toxic[text], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(hits), pa.array(np.bincount(at) - hits)],
                                         names=["feature", "toxic", "clean"])


def find_voters(labelled: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """All features that mark toxic texts beyond chance, sorted.

    Their number is bounded by what MAX_LABELLED texts can hold.
    """
    counts = (labelled.mapInArrow(_count, "feature long, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    rate = toxic / (toxic + clean)
    seen = F.col("a") + F.col("b")
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (term(F.col("a"), seen * rate) + term(F.col("b"), seen * (1 - rate)))
    ratio = (F.col("a") / toxic) / ((F.col("b") + 0.5) / clean)
    kept = counts.where((ratio >= MIN_RATIO) & (evidence >= MIN_EVIDENCE)).select("feature").toPandas()
    return np.sort(kept["feature"].to_numpy(np.int64))


def label_model(votes: np.ndarray, given: np.ndarray, times: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of toxic per row of votes, with its given label and number of texts."""
    spread = (votes - (times @ votes) / times.sum()).astype(np.float32)
    scale = np.sqrt(times @ spread ** 2) + 1e-6
    together = (spread.T @ (spread * times[:, None].astype(np.float32))) / np.outer(scale, scale)
    weight = 1 / np.maximum((np.maximum(together, 0) ** 2).sum(0), 1)  # a clique counts once
    anchor = np.where(given > 0, 1, -1) * np.log(_LABEL_ACCURACY / (1 - _LABEL_ACCURACY))
    posterior = np.where(given > 0, _LABEL_ACCURACY, 1 - _LABEL_ACCURACY)
    for _ in range(rounds):
        toxic, clean = times * posterior, times * (1 - posterior)
        on_toxic = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        on_clean = (clean @ votes + 0.5) / (clean.sum() + 1)
        fired = weight * np.log(on_toxic / on_clean)
        silent = weight * np.log((1 - on_toxic) / (1 - on_clean))
        prior = np.log(toxic.sum() / clean.sum())
        total = prior + anchor + votes @ (fired - silent) + silent.sum()
        posterior = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, times: np.ndarray, penalty: float = 0.05,
               rounds: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps: (weights, intercept)."""
    inputs = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    ridge = np.append(np.full(votes.shape[1], penalty), 0.0)
    probe = np.ones(inputs.shape[1])
    for _ in range(20):  # largest curvature
        probe = inputs.T @ (times * (inputs @ probe))
        top = np.linalg.norm(probe)
        probe = probe / top
    step = 1 / (top / 4 + penalty)
    weights = ahead = np.zeros(inputs.shape[1])
    for k in range(rounds):
        error = times * (1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30))) - target)
        moved = ahead - step * (inputs.T @ error + ridge * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
          ) -> tuple[np.ndarray, np.ndarray, float]:
    """Voters (sorted feature hashes), their weights and the intercept."""
    ship_code(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    # copies count once for each label they carry, so the order of rows doesn't matter;
    # there are at most max_labelled short rows, so they can go to every task
    labelled = staged(docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
                      .select("toxic", "text").distinct(), "labelled")
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    nothing = np.zeros(0, np.int64), np.zeros(0), float(np.log((toxic + 0.5) / (total - toxic + 0.5)))
    if not toxic or toxic == total:
        return nothing
    voters = find_voters(labelled, toxic, total - toxic)
    if not len(voters):
        return nothing
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches):
        for batch in tx.chunked(batches, limit=1 << 20):
            text, voter = votes_cast(batch.column("text"), shared.value)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), tx.list_array(pa.array(voter.astype(np.int32)), cuts)],
                names=["toxic", "voters"])

    cast = (labelled.mapInArrow(vote, "toxic long, voters array<int>")
            .groupBy("toxic", "voters").count().orderBy("toxic", "voters").toPandas())
    matrix = np.zeros((len(cast), len(voters)), np.float32)
    for i, fired in enumerate(cast["voters"]):
        matrix[i, fired] = 1
    times = cast["count"].to_numpy(float)
    posterior = label_model(matrix, cast["toxic"].to_numpy(), times)
    # toxic texts are rare: both classes get the same say
    share = (times @ posterior) / times.sum()
    balanced = times * np.where(posterior > 0.5, 1.0, share / (1 - share))
    weights, intercept = fit_linear(matrix, posterior, balanced)
    return voters, weights, intercept


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Append toxicity, from 0 to 1, to every row with a text.

    A null, empty or wordless text gets the score of a text without votes.  An
    existing column of that name is replaced.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        voters, weights, intercept = shared.value
        text, voter = votes_cast(batch.column("text"), voters)
        total = intercept + np.bincount(text, weights[voter], batch.num_rows)
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))]

    return tx.with_columns(docs, run, "toxicity double")


def train_apart(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on the labels of the two thirds of documents that aren't held out."""
    return train(docs.select("doc_id", "text"), labels.where(~held_out(1, 3)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    scored = score_toxicity(docs.select("doc_id", "text"), train_apart(docs, labels))
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
