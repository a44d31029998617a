"""Text operators against brute force, exact round trips and held-out accuracy on small rows."""

import collections
import hashlib
import math
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from touchline.llm import (
    decontaminate, graph, jaccard_join, language_mixture, pieces, quality_rules, rule_classifier, suffix_tree,
    text, toxicity, url_filter, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "na", "vi", "du", "pe"]


def made_up(seed, n, syllables=SYLLABLES):
    """Words invented for these tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def texts_with_copies():
    """Near copies in chains, exact copies, short, empty, blank and long texts."""
    rng = random.Random(5)
    rows = []
    for g in range(12):
        base = made_up(g, rng.choice([12, 40, 130]))
        for _ in range(8):
            rows.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = f"new{rng.randrange(10**6)}"
    rows += ["Two words", "two WORDS", "one", "", " \n", None, None, " ".join(made_up(99, 30_000)), "a a a a a"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def components(rows, n, part):
    sets = {}
    for i, t in rows:
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j]) > 0:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("threshold, block", [(0.9, 1_000_000), (0.8, 200)])
def test_jaccard_components_match_all_pairs(spark, threshold, block):
    rows = texts_with_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.jaccard_components(
        docs, threshold=threshold, block_elements=block).collect()}
    assert got == components(rows, 3, round(threshold * 100))


def test_budget_two_segments_find_sets_that_differ_in_one_element():
    scheme = jaccard_join.Scheme(segments=1, wide=1)
    a = np.arange(1, 12, dtype=np.uint64)
    assert np.intersect1d(jaccard_join.signatures(a, 3, scheme), jaccard_join.signatures(a[1:], 3, scheme)).size
    rng = np.random.default_rng(3)
    spare = jaccard_join.Scheme(segments=24, wide=0, spare=6)
    for _ in range(300):  # sets that differ in 17 elements share a signature, however many segments are empty
        b = rng.integers(0, 2**62, int(rng.integers(18, 60))).astype(np.uint64)
        other = np.concatenate([b[9:], rng.integers(0, 2**62, 8).astype(np.uint64)])
        assert np.intersect1d(jaccard_join.signatures(b, 2, spare), jaccard_join.signatures(other, 2, spare)).size
    many = jaccard_join.choose_scheme(3, 20, 10**12)
    few = jaccard_join.choose_scheme(3, 20, 10)
    assert many.segments + many.wide == few.segments + few.wide == 4 and many.wide > few.wide


def test_unrelated_copies_in_different_tasks_are_no_candidates(spark):
    texts = [" ".join(made_up(s, 60, [f"{x}{s}" for x in SYLLABLES])) for s in range(3)]
    parts = [spark.createDataFrame([(10 * s, t), (10 * s + 1, t)], "doc_id long, text string").coalesce(1)
             for s, t in enumerate(texts)]
    bands = jaccard_join.Bands(Fraction(9, 10), 60)
    schemes = {k: jaccard_join.choose_scheme(bands.most_different(k), 50, 10) for k in range(len(bands.edges) - 1)
               if bands.most_different(k)}
    got = dict(jaccard_join._candidate_groups(parts[0].union(parts[1]).union(parts[2]), 3, Fraction(9, 10), schemes,
                                              bands.edges).collect())
    assert got == {0: 0, 1: 0, 10: 10, 11: 10, 20: 20, 21: 20}


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9])
def test_only_texts_with_a_similar_one_are_compared(spark, threshold):
    """Chains of near copies stay; made-up texts that share a notice with others don't."""
    rows = texts_with_copies()
    notice = made_up(7, 12)
    alone = {1000 + k: " ".join(made_up(500 + k, 200) + notice) for k in range(40)}
    exact = Fraction(threshold).limit_denominator(1000)
    docs = spark.createDataFrame(rows + list(alone.items()), "doc_id long, text string").repartition(5)
    got = {r[0] for r in jaccard_join.likely_similar(docs, 3, exact).collect()}
    groups = components(rows, 3, round(threshold * 100))
    times = collections.Counter(c for _, c in groups.values())
    assert got >= {i for i, (_, c) in groups.items() if times[c] > 1}
    assert threshold < 0.5 or not got & set(alone)


def test_jaccard_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "x y z w"), (4, "x y z w")],
                                 "doc_id long, text string")
    got = sorted(((r[0], r[2]) for r in jaccard_join.jaccard_components(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (4, 1), (None, None)]
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


def test_attach_finds_hot_rare_missing_and_null_keys(spark):
    keys = [1] * 900 + list(range(2, 2002)) + [None, 9999]
    rows = spark.createDataFrame(list(enumerate(keys)), "i long, k long")
    table = spark.createDataFrame([(k, -k, 900 if k == 1 else 1) for k in range(1, 2002)], "k long, v long, n long")
    got = graph.attach(rows, "k", table, "v", len(keys), "i")
    assert got.columns == ["i", "k", "v"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (i, k, -k if k and k < 2002 else None) for i, k in enumerate(keys)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, None)], "a long, b long")
    got = dict(graph.connected_components(edges).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_language_model_baseline_and_held_out_gain(spark):
    phrases = [" ".join(made_up(s, 6)) for s in range(20)]
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(phrases, k=12)).capitalize()) for i in range(150)] + [(900, None), (901, "zzz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 120")
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, training, common_share=0.01).collect()}
    counts = collections.Counter()
    for i, t in rows:
        if i < 120:
            counts.update([*WORD.findall(lower(t)), None])
    total, known = sum(counts.values()), len(counts)
    for i, t in rows:
        tokens = [*WORD.findall(lower(t)), None]
        base = sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
    assert sum(got[i].score - got[i].base_score for i in range(120, 150)) > 30 * 10


def suffix_model(texts, min_gain=4.0):
    """P(next word | past) of a suffix tree over all runs, by brute force; and its words."""
    follow = [collections.defaultdict(collections.Counter) for _ in range(3)]
    for t in texts:
        tokens = [*WORD.findall(lower(t)), None]
        for i, w in enumerate(tokens):
            for k in range(min(i, 2) + 1):
                follow[k][tuple(tokens[i - k:i])][w] += 1
    words = follow[0][()]
    states = {}

    def probability(past, w):
        if not past:
            return (words[w] + 1) / (sum(words.values()) + len(words) + 1)
        below, listed = probability(past[1:], w), follow[len(past)].get(past)
        if not listed:
            return below
        seen = sum(listed.values())
        smooth = lambda n, p: (max(n - 0.5, 0) + 0.5 * len(listed) * p) / seen
        if past not in states:
            shorter = {x: probability(past[1:], x) for x in listed}
            states[past] = sum(n * math.log(smooth(n, shorter[x]) / shorter[x])
                               for x, n in listed.items()) > min_gain * len(listed)
        return smooth(listed[w], below) if states[past] else below

    return probability, words


@pytest.mark.parametrize("common_share", [1.0, 0.002, 0.0])
def test_suffix_tree_holds_every_run_and_its_distributions_sum_to_one(spark, common_share):
    phrases = [" ".join(made_up(s, 5)) for s in range(12)]
    rng = random.Random(8)
    texts = [" ".join(rng.choices(phrases, k=9)) for _ in range(60)] + ["rare pair once", "one rare pair", "", None]
    probability, words = suffix_model(texts)
    some = WORD.findall(phrases[0])
    for past in [(), ("rare",), ("rare", "pair"), (some[0],), tuple(some[:2]), ("unseen", some[0])]:
        assert sum(probability(past, w) for w in [*words, "unseen"]) == pytest.approx(1)
    assert probability(("rare",), "pair") > 50 * probability((), "pair")
    rows = list(enumerate(texts + ["a rare pair", "unseen rare", phrases[3] + " unseen " + phrases[4]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(
        docs, docs.where(f"doc_id < {len(texts)}"), common_share=common_share).collect()}
    for i, t in rows:
        tokens = [*WORD.findall(lower(t)), None]
        assert got[i] == pytest.approx(sum(math.log10(probability(tuple(tokens[max(0, k - 2):k]), w))
                                           for k, w in enumerate(tokens)))


def test_suffix_tree_is_the_same_in_many_groups_with_split_words(spark):
    """Frequent words are split over groups by the word before them; made-up texts, some only scored."""
    rng = random.Random(4)
    texts = [" ".join(w for x in rng.choices(made_up(1, 30), k=25) for w in rng.choice([["the", x], ["of", "the", x]]))
             for _ in range(50)] + ["", None, "the", "the the the"]
    rows = list(enumerate(texts + ["of the unseen the", "the of unseen of the"]))
    probability, _ = suffix_model(texts)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for share in (0.0, 0.02):
        got = {r.doc_id: r.score for r in suffix_tree.score_texts(
            docs, docs.where(f"doc_id < {len(texts)}"), share, group_tokens=300, split_tokens=200).collect()}
        for i, t in rows:
            tokens = [*WORD.findall(lower(t)), None]
            assert got[i] == pytest.approx(sum(math.log10(probability(tuple(tokens[max(0, k - 2):k]), w))
                                               for k, w in enumerate(tokens)))


def test_suffix_tree_stages_less_than_the_text(spark, monkeypatch):
    """Runs of words outnumber words, so none are written out one by one; made-up texts without repeats."""
    rows = []
    monkeypatch.setattr(suffix_tree, "staged", lambda df, purpose: rows.append(graph.staged(df, purpose)) or rows[-1])
    texts = [" ".join(random.Random(s).choices(made_up(2, 60), k=300)) for s in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert suffix_tree.score_texts(docs, docs).count() == len(texts)
    assert sum(df.count() for df in rows) < 1000 < len({p for t in texts for p in zip(t.split(), t.split()[1:])})


def test_rule_statistics_and_host_verdicts(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "fine", good + f" {i}") for i in range(30)] + [(100 + i, "spam", "buy " * 80) for i in range(30)]
    rows += [(200, "spam", good), (201, None, "a b a b a b\n\nx|\nx|"), (202, "fine", None), (203, "fine", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, _, t in rows:
        w = WORD.findall(t or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        hit = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""),
                                      len(lines) - len(set(lines)), len(hit))
    assert all(got[i].kept for i in range(30)) and not got[200].base_failed and not got[200].kept
    assert not got[202].kept and quality_rules.quality_verdicts(docs.limit(0)).count() == 0


def test_benchmark_text_matches_search_of_every_window(spark):
    items = [(i, " ".join(made_up(1000 + i, 20))) for i in range(12)] + [(50, "short Item"), (51, ""), (52, None)]
    rng = random.Random(2)
    rows = [(i, " ".join(made_up(i, 80) + rng.choice(items[:13])[1].upper().split()[:rng.choice([9, 15, 20])]))
            for i in range(60)] + [(90, None), (91, ""), (92, "é " + items[0][1] + ". " + items[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items + items[:2], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for i, t in items:
        w = word.findall(lower(t))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    for block in (10**6, 40):
        got = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, bench, block_words=block).collect()}
        for i, t in rows:
            w, hit, found = word.findall(lower(t)), set(), set()
            for size in (2, 13):
                for k in range(len(w) - size + 1):
                    if owners := windows.get(tuple(w[k:k + size])):
                        hit.update(range(k, k + size))
                        found |= owners
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))
            assert sum(len(word.findall(lower(t[a:b]))) for a, b in got[i].spans) == len(hit)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = []  # "grobulon" and its forms stand for an insult made up for this test
    for i in range(600):
        words = made_up(i, 40)
        if i % 6 == 0:
            words[rng.randrange(40)] = "grobulon" + rng.choice(["", "a", "us", "ek"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(700, None, None), (701, "", None), (702, "a grobulonix", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(table.drop("toxic"), table.drop("text")).collect()}
    assert all(scored[i].predicted == toxic for i, _, toxic in rows if toxic is not None and scored[i].held_out)
    assert [scored[i].predicted for i in (700, 701, 702)] == [0, 0, 1]
    assert toxicity.toxicity_scores(table.drop("toxic"), table.drop("text").limit(0)).count() == len(rows)


def test_archive_gives_back_every_record(spark, tmp_path):
    long = "<p>é\r\n" + "x" * 2000
    rows = [(1, "http://a/", long), (5, "http://b/\r\nWARC-Type: x", long), (3, None, "tiny"), (4, "u", "tiny"),
            (6, "http://c/", None), (None, "http://d/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.archive_round_trip(pages).collect()}
    expected = set()
    for i, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 1000 and i != 5
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                      5 if again else None))
    assert got == expected
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path)
    for r in warc.read_records(spark, path).collect():
        head, _, body = r.record.encode().partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body)
    warc.export_warc(warc.read_records(spark, path), str(tmp_path / "files"), "none")


def test_quality_rules_are_learned_on_statistics(spark):
    rows = [(i, " ".join(made_up(i, 60)) if i % 3 else "| ".join(made_up(i, 60)), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows + [(400, None, None), (401, "", None)], "doc_id long, text string, quality int")
    scored = {r.doc_id: r for r in rule_classifier.quality_scores(table.drop("quality"), table.drop("text")).collect()}
    assert all(scored[i].predicted == q for i, _, q in rows) and all(0 <= r.score <= 1 for r in scored.values())


def test_url_rules_and_mined_combinations(spark):
    urls = ["http://A.Example.net/en/1?x", "http://net", "x", None, "http://s.org/fr/", "https://example.com/de/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.page_verdicts(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("net", "", None, "allow") and got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == ("org/fr/", "allow") and got[5][2:] == ("example.com/de/", "block")
    more = [f"http://h{i}.net/casino/{i}" for i in range(40)] + [f"http://example.com/de/casino/{i}" for i in range(40)]
    more += [f"http://h{i}.org/fr/news/{i}" for i in range(40)] + ["http://q.io/casino/1", "http://q.io/news/1"]
    pages = spark.createDataFrame(list(enumerate(more)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.page_verdicts(pages).collect()}
    assert (got[120], got[121]) == ("block", "allow")


def test_url_combinations_are_mined_from_page_content(spark):
    # pages and hosts are made up for this test
    fine = lambda i: "<html><style>p{}</style><p>" + " ".join(f"w{i}x{k}" for k in range(70)) + "</p></html>"
    poor = "<html><script>" + "var a = 1; " * 90 + "</script><p>buy <b>now</b></p>"
    rows = [(f"http://h{i}.io/news/{i}", fine(i)) for i in range(2000)]
    rows += [(f"http://spam.io/a{i}", poor) for i in range(6)]  # far below one page in a hundred
    # neither token alone tells, both together do; the long URL's many tokens are held by the same pages
    rows += [(f"http://x{i}.io/win/bonus", poor) for i in range(6)]
    rows += [(f"http://y{i}.io/win/{word}", fine(i)) for i in range(9) for word in ("chess", "golf")]
    rows += [(f"http://z{i}.io/bonus/{word}", fine(i)) for i in range(9) for word in ("track", "level")]
    rows += [("http://long.io/" + "/".join(f"t{k}" for k in range(40)), poor if i % 2 else fine(i)) for i in range(12)]
    new = ["http://spam.io/new", "http://q.io/win/bonus", "http://q.io/win/golf", "http://q.io/bonus", "http://long.io/"]
    rows += [(url, None) for url in new]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.page_verdicts(pages).collect()}
    assert len(got) == len(rows)
    assert [got[len(rows) - len(new) + i] for i in range(len(new))] == ["block", "block", "allow", "allow", "allow"]


def test_language_shares_of_mixed_texts(spark):
    other = ["zhe", "qua", "xio", "bru", "fle", "ghy"]
    rows = [(i, " ".join(made_up(i, 30, SYLLABLES if i % 2 else other)), "aa" if i % 2 else "bb") for i in range(80)]
    mixed = " ".join(made_up(1, 60) + made_up(2, 20, other))
    docs = spark.createDataFrame(rows + [(100, mixed, None), (101, None, None), (102, "12 !", None), (103, "", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_mixture.identify_languages(docs, docs.where("doc_id < 40")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[100].lang_pred == "aa" and 0.6 < got[100].score < 0.9
    assert {got[i].lang_pred for i in (101, 102, 103)} == {"und"}


def test_texts_in_many_languages_keep_all_of_them(spark):
    sounds = {"a": ["zhe", "qua"], "b": ["xio", "bru"], "c": ["fle", "ghy"], "d": ["mok", "tup"], "e": ["vis", "ran"]}
    rows = [(i, " ".join(made_up(i, 40, sounds[lang])), lang) for i, lang in enumerate("abcde" * 12)]
    mixed = " ".join(" ".join(made_up(k, 100 + 20 * k, s)) for k, s in enumerate(sounds.values()))
    docs = spark.createDataFrame(rows + [(100, mixed, None), (101, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_mixture.identify_languages(docs, docs.where("doc_id < 60")).collect()}
    assert [x.lang for x in got[100].languages] == list("edcba") and got[101].languages == []
    assert [x.share for x in got[100].languages] == pytest.approx([0.257, 0.229, 0.2, 0.171, 0.143], abs=0.03)
    assert got[100].score == got[100].languages[0].share and [x.lang for x in got[0].languages] == ["a"]


def test_pieces_are_best_and_decode_to_the_text(monkeypatch):
    names = [b"", *(bytes([b]) for b in range(256)), *(c.encode() for c in (
        " a", "ab", "b", "abc", "c", " ", "  ", "é", "a", "bca"))]
    scores = np.concatenate([np.zeros(257), -np.array([1.0, 1.5, 1.2, 2.2, 1.1, 3, 4, 2, 1.4, 2.9])])
    model = pieces.make_model(names, scores, np.arange(1, 257), list(range(257, len(names))))
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcé \n日", k=rng.randint(0, 14))) for _ in range(300)] + [None, "x" * 500]
    ids = pieces.encode(model, pa.array(texts))
    monkeypatch.setattr(pieces, "SEGMENT_BYTES", 5)
    assert pieces.encode(model, pa.array(texts)).equals(ids)
    assert pieces.decode(model, ids).to_pylist() == [t or "" for t in texts]
    table = {names[i]: scores[i] for i in range(257, len(names))}
    for t, found in zip(texts, ids.to_pylist()):
        data = f" {t}".encode() if t else b""
        best = [0.0] + [-math.inf] * len(data)
        at = 0
        for i in range(len(data)):
            for size in range(1, 5):
                if data[i:i + size] in table and i + size <= len(data):
                    best[i + size] = max(best[i + size], best[i] + table[data[i:i + size]])
            if data[i] & 0xC0 != 0x80:
                stop = i + len(data[i:].decode()[0].encode())
                best[stop] = max(best[stop], best[i] + scores.min() - 10)
        total = 0.0
        for piece in found:
            as_byte = piece <= 256
            total += (scores.min() - 10) * ((names[piece][0] & 0xC0) != 0x80) if as_byte else scores[piece]
            at += 1
        assert total == pytest.approx(best[-1])


def test_word_hashes_follow_the_words():
    texts = ["Ab c", None, "", "c\tab\x0b", "é  É", "ab" * 3]
    found = text.words(pa.array(texts))
    spelled = [found.data[s:e].tobytes().decode() for s, e in zip(found.starts, found.ends)]
    assert spelled == [w for t in texts for w in WORD.findall(lower(t))]
    assert len(set(found.hashes.tolist())) == len(set(spelled))
    assert found.offsets.tolist() == [0, 2, 2, 2, 4, 6, 7]
