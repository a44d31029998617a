"""Merkle manifest against trees that are built plainly."""

import hashlib
import zlib

import numpy as np
import pytest

from touchline.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of every row."""
    sources = {}
    for i, text, lang, source, n, _ in rows:
        sources.setdefault(source, []).append((i, row_digest(i, source, lang, n, text), text, lang, n))
    for members in sources.values():
        members.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([m[1] for m in sources[s]]) for s in names}
    trunk = levels_of([trees[s][-1][0] for s in names])
    for at, source in enumerate(names):
        for place, (i, leaf, text, lang, n) in enumerate(sources[source]):
            node, beside = leaf, ""
            if i is not None and zlib.crc32(str(i).encode()) % 5 == 0 and text:
                node = row_digest(i, source, lang, n, "".join(c.lower() if c < "\x80" else c for c in text))
            for levels, k in ((trees[source], place), (trunk, at)):
                for level in levels[:-1]:
                    run = level[k - k % 16:k - k % 16 + 16]
                    before, after = "".join(run[:k % 16]), "".join(run[k % 16 + 1:])
                    beside, node, k = beside + before + after, digest(before + node + after), k // 16
            yield i, leaf, trees[source][-1][0], trunk[-1][0], digest(beside), node, node == trunk[-1][0]


@pytest.mark.parametrize("block_levels", [2, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, block_levels):
    rows = [(i, f"Text {i} É", "de", "hot", i, "extra") for i in range(1, 275)]
    rows += [(1000 + i, f"Text {i}", None, f"s{i}", None, None) for i in range(20)]
    rows += [(2000, None, "en", None, 0, None), (2001, "", "en", None, 0, None), (2002, "AbC", "en", "", 3, None),
             (None, "No id", "en", "s1", 5, None), (1001, "Id twice", "en", "s1", 8, None)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    found = merkle_manifest.document_proofs(docs, block_levels).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)
    assert {r.verified for r in found} == {True, False}


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "Same", "en", "s", 4, None)] * 40, SCHEMA)
    found = merkle_manifest.document_proofs(docs).collect()
    assert len(found) == 40 and len({(r.leaf, r.root) for r in found}) == 1


def test_an_empty_table_has_no_proofs(spark):
    assert merkle_manifest.document_proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_addresses_fill_a_subtree_and_keep_lower_subtrees_together():
    for levels in (1, 2, 3, 4, 5):
        places = np.concatenate([merkle_manifest.address(d, np.arange(16 ** d), levels) for d in range(levels)])
        assert np.array_equal(np.sort(places), np.arange(merkle_manifest.subtree_size(levels)))
    # with four levels, a node two levels up and all below it are stored side by side
    below = [merkle_manifest.address(2, 5, 4), *merkle_manifest.address(3, np.arange(80, 96), 4)]
    assert below == list(range(min(below), min(below) + 17))
