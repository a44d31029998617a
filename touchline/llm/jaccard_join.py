"""Exact Jaccard self-join of documents on word shingles, as connected components.

Two sets with a Jaccard similarity of at least t differ in at most H elements,
where H follows from their sizes.  Elements are hashed into segments.  If every
segment i gets a budget v_i of 1 (equal segments are found) or 2 (segments that
differ in one element are found too, through one-deletion neighbourhoods) and
the budgets sum to more than H, then at least one segment of a similar pair is
found: otherwise they would differ in at least sum(v_i) elements.

Sets are dealt into size bands, so that partners share a band or lie in
neighbouring ones.  Per band, a cost model with the band's true row count picks
how many segments get budget 2, or how many spare segments make empty ones
needless.

Most texts have no partner at all, and a cheap test finds that out first: a
similar pair shares several of the smallest hashes of both sets.  Only sets of
which enough such hashes occur elsewhere are cut into segments.

Rows that share a segment signature become candidates for each other.  Instead
of all pairs, each row is linked to one neighbour with the same signature,
first inside a task and then across tasks, so a signature shared by a third of
all rows costs one row per task.  Connected candidates are then compared
exactly, in blocks of bounded size, and only links that join separate groups
leave a block.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text as tx
from touchline.llm.graph import connected_components, staged
from touchline.session import ship_code

#: Set elements compared in one block; a block pair holds twice as many.
BLOCK_ELEMENTS = 1_000_000
#: What the cost model assumes of notices, menus and quotes: one in so many pairs
#: of unrelated texts has this share of its elements in common.
PASSAGE_PAIRS = 1e-6
PASSAGE_SHARE = 1 / 3


class Scheme(NamedTuple):
    """How sets are cut when the larger set of a pair lies in one size band."""

    segments: int   # number of segments
    wide: int       # the first so many segments have budget 2
    spare: int = 0  # segments beyond those needed; sets with no more empty ones leave these out


class Bands:
    """Size bands for a threshold: band k holds sizes from edges[k] to edges[k + 1] - 1."""

    def __init__(self, threshold: Fraction, largest: int) -> None:
        self.threshold = threshold
        edges = [1]
        while edges[-1] <= largest:
            # the smallest size that can't pair with a set at the band's lower edge
            edges.append(int(edges[-1] / threshold) + 1)
        self.edges = np.array(edges, np.int64)

    def of(self, size):
        return np.searchsorted(self.edges, size, side="right") - 1

    def most_different(self, band: int) -> int:
        """Largest symmetric difference of a similar pair whose larger set is in the band."""
        size = int(self.edges[band + 1]) - 1
        return int((1 - self.threshold) / (1 + self.threshold) * 2 * size)


def choose_scheme(difference: int, size: int, rows: int) -> Scheme:
    """Cheapest cut that finds all pairs differing in `difference` elements, for `rows` sets of about `size`.

    A set has one signature per segment, and one more per element of each
    segment with budget 2.  Segments that are empty in both sets of an unrelated
    pair match by chance, and every such pair costs a comparison of `size`
    elements.  Either budgets of 2 or spare segments make that rarer: with s
    spare segments, s + 1 are equal in a similar pair, so a set with at most s
    empty segments needs no signatures for them.

    Unrelated sets also match where a whole segment lies in a passage that they
    share, which is likelier the smaller segments are.  Such pairs grow with the
    square of the rows.  So large tables get fewer and larger segments with
    budget 2, although these need a signature per element.
    """
    def shared(segments: int, wide: int) -> float:
        """Cost of comparing the pairs that match in a shared passage."""
        alike = (segments + wide * size / segments / PASSAGE_SHARE) * PASSAGE_SHARE ** (size / segments)
        return PASSAGE_PAIRS * float(rows) ** 2 * min(1.0, alike) * size

    best = None
    for wide in range((difference + 1) // 2 + 1):
        segments = difference + 1 - wide
        per_segment = size / segments
        chance = (segments - wide + wide * (1 + 2 * per_segment)) * math.exp(-2 * per_segment)
        cost = (rows * (segments + wide * per_segment) + float(rows) ** 2 * chance * size
                + shared(segments, wide))
        if best is None or cost < best[0]:
            best = cost, Scheme(segments, wide, 0)
        elif cost > 4 * best[0]:
            break
    for spare in range(1, difference + 2):
        segments = difference + 1 + spare
        if rows * segments > best[0]:
            break
        # at most this likely, more than `spare` segments of a set are empty
        crowded = math.exp(min(0.0, _log_choices(segments, spare + 1)
                               + size * math.log1p(-(spare + 1) / segments))) if spare + 1 < segments else 0.0
        cost = rows * segments + float(rows) ** 2 * crowded ** 2 * size + shared(segments, 0)
        if cost < best[0]:
            best = cost, Scheme(segments, 0, spare)
    return best[1]


def _log_choices(n: int, k: int) -> float:
    """Logarithm of the number of ways to choose k of n."""
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def shingle_sets(found: tx.Words, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of n-word shingles per text; a shorter text is one shingle."""
    runs = tx.sequence_hashes(found.hashes, n)
    out = []
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            out.append(tx.sequence_hashes(found.hashes[a:b], b - a))
        else:
            out.append(found.hashes[:0])
    return out


def signatures(elements: np.ndarray, band: int, scheme: Scheme) -> np.ndarray:
    """Signatures of one set under a band's scheme."""
    spread = tx._mix(elements + np.uint64(band + 1))
    segment = (spread >> np.uint64(32)) % np.uint64(scheme.segments)
    sums = np.zeros(scheme.segments, np.uint64)
    np.add.at(sums, segment, spread)
    salt = tx._mix(np.arange(scheme.segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
    whole = tx._mix(sums ^ salt)
    if not scheme.wide:
        filled = np.bincount(segment.astype(np.int64), minlength=scheme.segments) > 0
        return whole[filled] if (~filled).sum() <= scheme.spare else whole
    near = segment < scheme.wide
    at = segment[near]
    return np.unique(np.concatenate([whole, tx._mix((sums[at] - spread[near]) ^ salt[at])]))


def _sizes(n: int):
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(tx.words(batch.column("text")), n)
        prints = [int(tx._mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s))]))[0]) if len(s) else None
                  for s in sets]
        second = [int(np.bitwise_xor.reduce(tx._mix(s + np.uint64(7)))) if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array(prints, pa.uint64()).view(pa.int64()),
                pa.array(second, pa.uint64()).view(pa.int64())]

    return run


def first_elements(sizes: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """How many of its smallest hashes each set shows, and how many of those a similar set shows too.

    Similar sets have at least `least(size)` elements in common.  So the first
    s of these lie among the first size - least(size) + s elements of either set.
    A partner may be smaller and show fewer, hence the lower number expected.
    """
    up, down = threshold.numerator, threshold.denominator

    def least(size):
        return -(-up * size // down)

    def expected(size):
        return np.minimum(1 + (down - up) * size // (2 * down), least(size))

    return sizes - least(sizes) + expected(sizes), expected(least(sizes))


def _first_elements(n: int, threshold: Fraction):
    """Rows (element, doc_id) for the smallest hashes, and (found, needed) once per document.

    An element that several texts of a chunk show is counted here; one row without a doc_id
    tells other tasks of it.
    """

    def run(batches):
        for batch in tx.chunked(batches):
            sets = shingle_sets(tx.words(batch.column("text")), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            shown, needed = first_elements(sizes, threshold)
            key, at, times = np.unique(np.concatenate([s[:k] for s, k in zip(sets, shown.tolist())]),
                                       return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(sets)), np.minimum(shown, sizes))
            found = np.bincount(owner, times[at] > 1, len(sets)).astype(np.int64)
            of_key = np.zeros(len(key), np.int64)
            of_key[at] = owner
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            filled = np.flatnonzero(sizes)
            met = np.concatenate([np.ones(len(key), bool), np.zeros(len(filled), bool)])
            none = np.zeros(len(key), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key.view(np.int64), filled])),
                pa.array(np.concatenate([ids[of_key], ids[filled]]),
                         mask=np.concatenate([times > 1, np.zeros(len(filled), bool)])),
                pa.array(np.concatenate([none, found[filled]]), mask=met),
                pa.array(np.concatenate([none, needed[filled]]), mask=met)],
                names=["element", "doc_id", "found", "needed"])

    return run


def likely_similar(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Ids (doc_id) of all documents that have a similar one, and of few others."""
    shown = docs.select("doc_id", "text").mapInArrow(
        _first_elements(n, threshold), "element long, doc_id long, found long, needed long")
    # a document's own row has a mere number for an element, so it is kept apart by `needed`
    tasks = F.count("*").over(Window.partitionBy("element", "needed"))
    return (shown.withColumn("tasks", tasks).where("doc_id is not null and (needed is not null or tasks > 1)")
            .groupBy("doc_id").agg(F.sum(F.coalesce("found", F.lit(1))).alias("found"), F.min("needed").alias("needed"))
            .where("found >= needed").select("doc_id"))


def _candidate_rows(n: int, threshold: Fraction, schemes: dict[int, Scheme], edges: np.ndarray):
    """Rows (signature, id, neighbour): a row whose signature was seen in this task names a
    neighbour at once; only the first row of each signature travels to other tasks."""

    def run(batches):
        for batch in tx.chunked(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sets = shingle_sets(tx.words(batch.column("text")), n)
            keys, owners = [], []
            for i, elements in enumerate(sets):
                size = len(elements)
                if not size:
                    continue
                band = int(np.searchsorted(edges, size, side="right")) - 1
                for k in (band, band + 1):
                    # the next band's sets pair with this one only if it's large enough
                    if k in schemes and (k == band or size >= threshold * int(edges[k])):
                        keys.append(signatures(elements, k, schemes[k]))
                        owners.append(np.full(len(keys[-1]), i))
            if not keys:
                continue
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key, kind="stable")
            key, owner = key[order], owner[order]
            again = np.concatenate([[False], key[1:] == key[:-1]])
            first = ~again
            a, b = owner[again], owner[np.flatnonzero(again) - 1]
            links = np.unique(np.stack([a, b], 1)[a != b], axis=0)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[first].view(np.int64), np.arange(len(links))])),
                pa.array(np.concatenate([ids[owner[first]], ids[links[:, 0]]]).astype(np.int64)),
                pa.array(np.concatenate([np.zeros(int(first.sum()), np.int64), ids[links[:, 1]]]).astype(np.int64),
                         mask=np.concatenate([np.ones(int(first.sum()), bool), np.zeros(len(links), bool)]))],
                names=["signature", "doc_id", "neighbour"])

    return run


def similar_links(left: list[np.ndarray], right: list[np.ndarray] | None,
                  threshold: Fraction) -> list[tuple[int, int]]:
    """Links that join all similar sets into groups: (i, j) counts left first, then right.

    With right given, only pairs between the two lists are compared.
    """
    table = left if right is None else right
    shift = 0 if right is None else len(left)
    sizes = np.array([len(s) for s in table], np.int64)
    elements = np.concatenate(table)
    owner = np.repeat(np.arange(len(table)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    up, down = threshold.numerator, threshold.denominator
    group = np.arange(shift + len(table))
    out = []
    for i, own in enumerate(left):
        low, high = np.searchsorted(elements, own), np.searchsorted(elements, own, side="right")
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(table))
        union = sizes + len(own) - shared
        near = np.flatnonzero((shared * down >= up * union) & (shared > 0)) + shift
        groups, one = np.unique(group[near], return_index=True)
        for g, j in zip(groups.tolist(), near[one].tolist()):
            if g != group[i]:
                out.append((i, j))
                group[group == g] = group[i]
    return out


def _compare(n: int, threshold: Fraction):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        ids, side, sets = [], [], []
        for batch in tx.chunked(table.to_batches()):
            ids += batch.column("doc_id").to_pylist()
            side += batch.column("second").to_pylist()
            sets += shingle_sets(tx.words(batch.column("text")), n)
        left = [i for i, s in enumerate(side) if not s]
        right = [i for i, s in enumerate(side) if s]
        order = left + right
        links = []
        if table.column("inner")[0].as_py() or right:
            links = similar_links([sets[i] for i in left], [sets[i] for i in right] or None, threshold)
        return pa.Table.from_arrays([pa.array([ids[order[i]] for i, _ in links], pa.int64()),
                                     pa.array([ids[order[j]] for _, j in links], pa.int64())], schema=schema)

    return run


def _candidate_groups(texts: DataFrame, n: int, threshold: Fraction, schemes: dict[int, Scheme],
                      edges: np.ndarray) -> DataFrame:
    """Groups (node, component) of documents that are connected by shared signatures."""
    marked = texts.select("doc_id", "text").mapInArrow(
        _candidate_rows(n, threshold, schemes, edges), "signature long, doc_id long, neighbour long")
    # a row that names a neighbour has a mere number for a signature, so it is linked to nothing else
    before = F.when(F.col("neighbour").isNull(), F.lag("doc_id").over(
        Window.partitionBy("signature", "neighbour").orderBy("doc_id")))
    return connected_components(
        marked.withColumn("before", before)
        .select(F.col("doc_id").alias("a"), F.explode(F.array("neighbour", "before")).alias("b"))
        .where("b is not null and a != b").distinct())


def jaccard_components(docs: DataFrame, n: int = 3, threshold: float = 0.9,
                       block_elements: int = BLOCK_ELEMENTS) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Words are runs of non-blanks, A-Z lower-cased.  A document's set holds its
    distinct n-word shingles; a document of fewer words is one shingle.  Two
    documents link when the Jaccard similarity of their sets is at least
    `threshold`; component_id is the smallest doc_id reachable by links.

    A null, empty or blank text has an empty set and is its own component.
    Rows that repeat a doc_id are each returned and count as one document for
    links.  A row without a doc_id is returned with a null component_id.
    """
    ship_code(docs.sparkSession)
    exact = Fraction(threshold).limit_denominator(1000)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = staged(tx.with_columns(docs, _sizes(n), "n_shingles long, print1 long, print2 long",
                                  keep=["doc_id"]), "sets")
    known = rows.where("doc_id is not null and n_shingles > 0")

    # equal sets: the smallest id stands for all of them
    equal = staged(known.groupBy("n_shingles", "print1", "print2").agg(
        F.min("doc_id").alias("first_id")), "equal")
    classes = known.join(equal, ["n_shingles", "print1", "print2"]).select("doc_id", "first_id").distinct()
    classes = staged(classes, "classes")
    of_doc = classes.groupBy("doc_id").agg(F.min("first_id").alias("first_id"), F.count("*").alias("n"))
    # an id that repeats with another text ties the groups of both texts together
    tied = (classes.join(of_doc.where("n > 1").select("doc_id"), "doc_id")
            .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    # only different sets that may have a partner go on, with their texts
    docs = docs.where("doc_id is not null")
    different = staged(likely_similar(docs, n, exact).join(
        equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "likely")
    # a merge join at every size: neither the ids nor the texts are bounded
    docs = staged(docs.join(different.hint("merge"), "doc_id", "left_semi"), "texts")

    # one scheme per size band, by the number of such sets in it
    largest = rows.agg(F.max("n_shingles")).first()[0] or 0
    bands = Bands(exact, largest)
    per_band = {}
    if largest:
        cut = F.lit(-1)
        for edge in bands.edges.tolist():
            cut = cut + (F.col("n_shingles") >= edge).cast("int")
        per_band = {r[0]: r[1] for r in equal.join(
            different, equal.first_id == different.doc_id, "left_semi").groupBy(cut.alias("band")).count().collect()}
    schemes = {}
    for k in range(len(bands.edges) - 1):
        if (difference := bands.most_different(k)) and per_band.get(k):
            schemes[k] = choose_scheme(difference, int(bands.edges[max(k - 1, 0)]),
                                       per_band[k] + per_band.get(k - 1, 0))

    sizes = known.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))

    def candidates(texts: DataFrame, schemes: dict[int, Scheme]) -> DataFrame:
        """Members of candidate groups, one per different set, with the elements of the group."""
        near = _candidate_groups(texts, n, exact, schemes, bands.edges)
        near = near.join(sizes, near.node == F.col("doc_id")).select("doc_id", "component", "n")
        near = staged(near, "candidates")
        return near.join(near.groupBy("component").agg(F.sum("n").alias("elements")), "component")

    # Unrelated sets that share a few elements can chain into large groups.  Their
    # members are cut again with budget 2 everywhere, which such sets seldom pass.
    # Both cuts keep similar sets together, so no link is lost.
    members = staged(candidates(docs, schemes), "members")
    large = F.col("elements") > block_elements
    strict = {k: Scheme((bands.most_different(k) + 2) // 2, (bands.most_different(k) + 2) // 2) for k in schemes}
    again = docs.join(members.where(large).select("doc_id").hint("merge"), "doc_id", "left_semi")
    members = members.where(~large).unionByName(candidates(again, strict))

    # compare the different sets of each candidate group exactly, in blocks of bounded size
    members = members.withColumn("blocks", F.ceil(F.col("elements") / block_elements).cast("int"))
    members = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).drop("n", "elements")
    members = staged(members, "members")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # a merge join at every size: the members aren't bounded, and neither is their text
    compared = (docs.join(members.hint("merge"), "doc_id").select("doc_id", "text", "component", "own", other)
                .select("doc_id", "text", "component",
                        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        (F.col("own") > F.col("other")).alias("second"),
                        (F.col("own") == F.col("other")).alias("inner")))
    links = compared.groupBy("component", "i", "j").applyInArrow(_compare(n, exact), "a long, b long")
    found = connected_components(links.unionByName(tied))
    component = (of_doc.join(found, of_doc.first_id == found.node, "left")
                 .select("doc_id", F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
