"""Jobs on markup, unseen relations, topics, ageing models and editors against direct counts over the small odd tables."""

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptspace.operators.corpus import assemble_corpus
from conceptspace.operators.normalize import normalize_documents
from conceptspace.plans import insight_queries as iq
from conceptspace.plans import wiki_queries as wq
from conceptspace.plans.study import Study


def units(x):
    n = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, n, out=np.zeros_like(x), where=n > 0)


def dense_model(texts, m=1000, k=100):
    """Vocabulary, idf and term factors of term lists, by NumPy."""
    total, found = Counter(), Counter()
    for terms in texts:
        total.update(terms)
        found.update(set(terms))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:m]
    idf = np.array([np.log((len(texts) + 1) / (found[t] + 1)) for t in vocab])
    a = weighted(texts, vocab, idf)
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    keep = min(k, int(np.sum(s >= 1e-6 * s[0])))
    return vocab, idf, s[:keep], vt[:keep].T, total


def weighted(texts, vocab, idf):
    place = {t: i for i, t in enumerate(vocab)}
    a = np.zeros((len(texts), len(vocab)))
    for i, terms in enumerate(texts):
        for t in terms:
            if t in place:
                a[i, place[t]] += 1
    return a * idf


def importance(vocab, s, v):
    length = np.round(np.linalg.norm(v * s, axis=1), 6)
    return {vocab[i]: rank for rank, i in enumerate(np.argsort(-length, kind="stable"), 1)}, dict(zip(vocab, length))


def test_clean_text_study(spark, ref):
    found = {r.term: r for r in iq.clean_text_study(spark, ref["dir"]).collect()}
    clean = {r.rev_id: r.clean_text or "" for r in wq.wiki_markup_cleanup(spark, ref["dir"]).collect()}
    docs = spark.createDataFrame([(i, f"{clean[r.rev_id]} {r.title}") for i, r in ref["corpus"].items()], "doc_id long, text string")
    lex = Study.open(spark, ref["dir"]).lexicons()
    sides = {"raw": wq.normalize_corpus(spark, ref["dir"]), "clean": normalize_documents(docs, lex, keep_columns=())}
    seen = set()
    for side, terms in sides.items():
        vocab, _, s, v, total = dense_model([r.terms for r in terms.collect()])
        ranks, length = importance(vocab, s, v)
        seen |= set(vocab)
        own = {t: r[f"{side}_rank"] for t, r in found.items() if r[f"{side}_rank"] is not None}
        assert set(own) == set(vocab) and sorted(own.values()) == list(range(1, len(vocab) + 1))
        order = sorted(own, key=own.get)  # equal but for lengths that differ in the last rounded digit
        assert all(length[a] >= length[b] - 2.1e-6 for a, b in itertools.pairwise(order))
        assert all(r[f"{side}_count"] == total[t] for t, r in found.items())
    assert set(found) == seen
    assert any(r.clean_rank is None for r in found.values())


def test_terms_that_meet(spark):
    rng = np.random.default_rng(1)
    texts = [sorted(set(rng.integers(0, 130, rng.integers(1, 6)).tolist())) for _ in range(300)]
    expect = np.zeros((131, 131), bool)
    for t in texts:
        expect[np.ix_(t, t)] = True
    rows = spark.createDataFrame([(t,) for t in texts], "term_ids array<int>").repartition(5)
    assert (iq.terms_that_meet(rows, 131, None) == expect).all()
    assert iq.terms_that_meet(rows.limit(0), 0, 0).shape == (0, 0)


def test_hidden_connections(spark, ref):
    pages = spark.read.parquet(os.path.join(ref["dir"], "wiki_pages.parquet")).where("redirect_title is not null")
    redirects = {(r.page_id, r.category) for r in pages.collect()}
    rows = [i for i, r in ref["corpus"].items() if (r.page_id, r.category) not in redirects]
    term_id = {r.term: i for i, r in ref["vocab"].items()}
    held = np.zeros((len(ref["corpus"]), len(term_id)))
    for r in wq.tfidf_weights(spark, ref["dir"]).collect():
        held[r.doc_id, r.term_id] = 1
    met = held[rows].T @ held[rows] > 0
    cos = np.round(units(ref["tv"]) @ units(ref["tv"]).T, 6)
    free = np.triu(~met & met.diagonal() & met.diagonal()[:, None], 1)
    best = np.sort(cos[free])[::-1][:200]
    found = defaultdict(list)
    for r in iq.hidden_connections(spark, ref["dir"]).collect():
        found[r["rank"]].append(r)
    assert sorted(found) == list(range(1, len(best) + 1))
    np.testing.assert_allclose([found[i + 1][0].score for i in range(len(best))], best, atol=1.1e-6)
    for own in found.values():
        a, b = term_id[own[0].term_a], term_id[own[0].term_b]
        assert a < b and free[a, b]
        strength = np.where(met[a] & met[b], np.minimum(cos[a], cos[b]), 0)
        expect = np.sort(strength[strength > 0])[::-1][:5]
        assert [r.link_rank for r in own] == list(range(1, max(1, len(expect)) + 1))
        if len(expect):
            np.testing.assert_allclose([r.strength for r in own], expect, atol=1.1e-6)
            assert all(met[a, term_id[r.link]] and met[b, term_id[r.link]] for r in own)
        else:
            assert own[0].link is None and own[0].strength is None


def test_discover_topics(spark, ref):
    found = sorted(iq.discover_topics(spark, ref["dir"]).collect(), key=lambda r: r.doc_id)
    x = units(ref["dv"])
    assert [r.doc_id for r in found] == np.flatnonzero(np.linalg.norm(ref["dv"], axis=1) > 0).tolist()
    x, topic = x[[r.doc_id for r in found]], np.array([r.topic for r in found])
    n = topic.max() + 1
    assert n <= 20
    centre = np.array([x[topic == t].mean(0) for t in range(n)])
    cos = x @ units(centre).T
    own = cos[np.arange(len(x)), topic]
    np.testing.assert_allclose([r.score for r in found], own, atol=1e-9)
    assert np.mean(own >= cos.max(1) - 1e-6) >= 0.99
    order = [(-np.sum(topic == t), np.flatnonzero(topic == t)[0]) for t in range(n)]
    assert order == sorted(order)
    for t in range(n):
        words = np.argsort(-np.round(ref["v"] @ centre[t], 9), kind="stable")[:5]
        assert {r.label for r in found if r.topic == t} == {", ".join(ref["vocab"][i].term for i in words)}
    best = 0
    for seed in range(10):
        c = x[np.random.default_rng(seed).choice(len(x), 20, replace=False)]
        for _ in range(100):
            near = np.argmax(x @ units(c).T, axis=1)
            c = np.array([x[near == t].mean(0) if (near == t).any() else c[t] for t in range(20)])
        best = max(best, (x @ units(c).T).max(1).mean())
    assert own.mean() >= 0.9 * best
    counts = Counter((r.topic, r.category) for r in found)
    assert counts == {(r.topic, r.category): r.documents for r in iq.topics_by_category(spark, ref["dir"]).collect()}


def test_model_aging(spark, ref):
    found = {(r.model_year, r.corpus_year): r for r in iq.model_aging(spark, ref["dir"]).collect()}
    years = sorted({y for y, _ in found})
    assert set(found) == {(a, b) for a in years for b in years if a <= b}
    st = Study.open(spark, ref["dir"])
    old, new = years[-3], years[-1]
    terms = {}
    for year in (old, new):
        docs = assemble_corpus(st.table("wiki_pages"), st.table("wiki_revisions").where(F.col("rev_ts") < F.lit(f"{year + 1}-01-01")))
        docs = docs.withColumn("doc_id", F.monotonically_increasing_id()).checkpoint()
        terms[year] = [r.terms for r in normalize_documents(docs.select("doc_id", "text"), st.lexicons(), keep_columns=()).collect()]
    for a, b in ((old, old), (old, new), (new, new)):
        vocab, idf, _, v, _ = dense_model(terms[a])
        rows, known = weighted(terms[b], vocab, idf), set(vocab)
        r = found[a, b]
        assert r.documents == len(terms[b])
        assert r.term_share == pytest.approx(sum(t in known for x in terms[b] for t in x) / sum(map(len, terms[b])), abs=1e-12)
        assert r.energy_share == pytest.approx(((rows @ v) ** 2).sum() / (rows**2).sum(), abs=1e-9)
    assert found[new, new].energy_share == pytest.approx(sum(r.energy for r in st.model().concepts.collect()), abs=1e-9)


def test_editor_influence(spark, ref):
    st = Study.open(spark, ref["dir"])
    revisions = st.table("wiki_revisions").dropDuplicates(["rev_id"]).select("rev_id", "page_id", "rev_ts", "text", "contributor_id", "contributor_name")
    docs = revisions.select(F.col("rev_id").alias("doc_id"), "text")
    terms = {r.doc_id: set(r.terms) for r in normalize_documents(docs, st.lexicons(), keep_columns=()).collect()}
    by_page = defaultdict(list)
    for r in sorted(revisions.drop("text").collect(), key=lambda r: (r.rev_ts, r.rev_id)):
        by_page[r.page_id].append(r)
    expect, shares = {}, defaultdict(list)
    for i, doc in ref["corpus"].items():
        body, credit = terms[doc.rev_id], Counter()
        for t in body:
            first = next(r for r in by_page[doc.page_id] if t in terms[r.rev_id])
            if first.contributor_id is not None or first.contributor_name is not None:
                credit[("id", first.contributor_id) if first.contributor_id is not None else ("name", first.contributor_name)] += 1
        if body:
            expect[i] = len(body), len(credit), max(credit.values(), default=0) / len(body)
            shares[doc.category].append(expect[i][2])
    found = {r.doc_id: r for r in iq.editor_influence(spark, ref["dir"]).collect()}
    assert {i: (r.terms, r.editors, r.top_share) for i, r in found.items()} == expect
    assert all(r.category_share == pytest.approx(np.mean(shares[r.category])) for r in found.values())
