"""Model-based study jobs against dense NumPy on the same TF-IDF matrix.

The TF-IDF weights themselves are checked against SQL elsewhere; here the
matrix is collected (the odd tables are small), factorized with
``numpy.linalg.svd`` and every ranking is recomputed by brute force.
"""

import math
import os

import numpy as np
import pytest

from conceptspace.plans import wiki_queries as wq


def _cos(x):
    nrm = np.linalg.norm(x, axis=1)
    un = x / np.where(nrm > 0, nrm, 1)[:, None] * (nrm > 0)[:, None]
    return np.clip(un @ un.T, -1, 1)


def _well_separated(s):
    gaps = np.abs(np.diff(s)) / s[:-1]
    return [i for i in range(len(s)) if (i == 0 or gaps[i - 1] > 1e-9) and (i == len(s) - 1 or gaps[i] > 1e-9)]


def test_concepts(spark, ref):
    rows = wq.fit_concept_model(spark, ref["dir"]).orderBy("concept").collect()
    assert [r["sigma"] for r in rows] == pytest.approx(list(ref["s"]), rel=1e-6)
    frob2 = float((ref["a"] ** 2).sum())
    assert [r["energy"] for r in rows] == pytest.approx(list(ref["s"] ** 2 / frob2), rel=1e-6)


def test_term_factors(spark, ref):
    got = {r["term_id"]: r["vector"] for r in wq.svd_term_factors(spark, ref["dir"]).collect()}
    ok = _well_separated(ref["s"])
    for t in range(len(got)):
        assert np.allclose(np.array(got[t])[ok], ref["v"][t, ok], rtol=1e-6, atol=1e-9)


def test_doc_factors_orthonormal(spark, ref):
    got = {r["doc_id"]: r["vector"] for r in wq.svd_doc_factors(spark, ref["dir"]).collect()}
    u = np.array([got[d] for d in sorted(got)])
    assert len(got) == len(ref["corpus"])
    assert np.allclose(u.T @ u, np.eye(u.shape[1]), atol=1e-8)
    assert np.allclose(u * ref["s"], ref["dv"], atol=1e-8)


def test_top_terms_and_docs(spark, ref):
    tn = np.linalg.norm(ref["tv"], axis=1)
    exp = sorted(range(len(tn)), key=lambda i: (-round(tn[i], 9), i))[:200]
    got = wq.top_terms(spark, ref["dir"]).orderBy("rank").collect()
    assert [r["term_id"] for r in got] == exp
    dn = np.linalg.norm(ref["dv"], axis=1)
    exp = sorted(range(len(dn)), key=lambda i: (-round(dn[i], 9), i))[:50]
    got = wq.top_docs(spark, ref["dir"]).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == exp
    assert [r["score"] for r in got] == pytest.approx([dn[i] for i in exp], rel=1e-6)


def test_too_many_concepts_fails(spark, ref):
    with pytest.raises(ValueError):
        wq.top_terms(spark, ref["dir"], c=len(ref["s"]) + 1)


def test_doc_pairs_and_knn(spark, ref):
    c = _cos(ref["dv"])
    n = c.shape[0]
    pairs = [(round(c[i, j], 9), i, j) for i in range(n) for j in range(i + 1, n)]
    most = sorted(pairs, key=lambda t: (-t[0], t[1], t[2]))[:100]
    got = wq.doc_pairs_most_similar(spark, ref["dir"]).orderBy("rank").collect()
    assert [(r["doc_id_a"], r["doc_id_b"]) for r in got] == [(i, j) for _, i, j in most]
    least = sorted(pairs)[:100]
    got = wq.doc_pairs_least_similar(spark, ref["dir"]).orderBy("rank").collect()
    assert [(r["doc_id_a"], r["doc_id_b"]) for r in got] == [(i, j) for _, i, j in least]
    knn = {}
    for r in wq.doc_knn_graph(spark, ref["dir"]).collect():
        knn.setdefault(r["doc_id"], {})[r["rank"]] = r["neighbor_id"]
    for i in range(n):
        exp = sorted((j for j in range(n) if j != i), key=lambda j: (-round(c[i, j], 9), j))[:10]
        assert [knn[i][k] for k in range(1, 11)] == exp


def test_category_relatedness(spark, ref):
    c = _cos(ref["dv"])
    cats = {d: r["category"] for d, r in ref["corpus"].items()}
    names = sorted(set(cats.values()))
    got = {(r["category_a"], r["category_b"]): r for r in wq.category_relatedness(spark, ref["dir"]).collect()}
    for i, ca in enumerate(names):
        for cb in names[i + 1:]:
            ia = [d for d in cats if cats[d] == ca]
            ib = [d for d in cats if cats[d] == cb]
            assert got[(ca, cb)]["pairs"] == len(ia) * len(ib)
            assert got[(ca, cb)]["mean_cosine"] == pytest.approx(c[np.ix_(ia, ib)].mean(), abs=1e-9)


def test_docs_for_term_and_terms_for_doc(spark, ref):
    score = ref["dv"] @ ref["v"][60] / ref["s"][0]
    exp = sorted(range(len(score)), key=lambda i: (-round(score[i], 9), i))[:100]
    got = wq.docs_for_term(spark, ref["dir"]).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == exp
    doc = [d for d, r in ref["corpus"].items() if r["page_id"] == 3271905 and r["category"] == "air_and_weather"][0]
    tscore = ref["v"] @ ref["dv"][doc] / ref["s"][0]
    exp = sorted(range(len(tscore)), key=lambda i: (-round(tscore[i], 9), i))[:20]
    got = wq.terms_for_doc(spark, ref["dir"]).orderBy("rank").collect()
    assert [r["term_id"] for r in got] == exp


def test_doc_neighbors(spark, ref):
    c = _cos(ref["dv"])
    doc = [d for d, r in ref["corpus"].items() if r["page_id"] == 3271905 and r["category"] == "air_and_weather"][0]
    exp = sorted((j for j in range(c.shape[0]) if j != doc), key=lambda j: (-round(c[doc, j], 9), j))
    got = wq.doc_neighbors(spark, ref["dir"]).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == exp
    assert [r["rank"] for r in got] == list(range(1, len(exp) + 1))


def test_term_pairs_and_band(spark, ref):
    c = _cos(ref["tv"])
    m = c.shape[0]
    iu = np.triu_indices(m, 1)
    scores = c[iu]
    order = np.lexsort((iu[1], iu[0], -np.round(scores, 9)))[:200]
    got = wq.term_pairs_most_similar(spark, ref["dir"]).orderBy("rank").collect()
    assert [(r["term_id_a"], r["term_id_b"]) for r in got] == [(iu[0][k], iu[1][k]) for k in order]
    srt = np.sort(scores)
    total = len(srt)
    lo, hi = srt[max(1, math.ceil(0.49 * total)) - 1], srt[max(1, math.ceil(0.51 * total)) - 1]
    band = wq.similarity_percentile_band(spark, ref["dir"]).count()
    assert abs(band - int(np.sum((scores >= lo - 1e-12) & (scores <= hi + 1e-12)))) <= 2


def test_cross_category_pairs(spark, ref):
    c = _cos(ref["dv"])
    cats = {d: r["category"] for d, r in ref["corpus"].items()}
    got = {}
    for r in wq.cross_category_doc_pairs(spark, ref["dir"]).collect():
        got.setdefault((r["category_a"], r["category_b"]), []).append((r["rank"], r["doc_id_a"], r["doc_id_b"]))
    names = sorted(set(cats.values()))
    for i, ca in enumerate(names):
        for cb in names[i + 1:]:
            cand = sorted((-round(c[x, y], 9), x, y) for x in cats if cats[x] == ca for y in cats if cats[y] == cb)[:20]
            assert [(x, y) for _, x, y in sorted(got[(ca, cb)])] == [(x, y) for _, x, y in cand]


def test_category_concepts(spark, ref):
    dv = ref["dv"]
    nrm = np.linalg.norm(dv, axis=1)
    un = dv / np.where(nrm > 0, nrm, 1)[:, None]
    cats = {d: r["category"] for d, r in ref["corpus"].items()}
    got = {}
    for r in wq.category_concepts(spark, ref["dir"]).collect():
        got.setdefault(r["category"], []).append((r["rank"], r["concept"], r["weight"]))
    for cat in set(cats.values()):
        rows = [d for d in cats if cats[d] == cat]
        mean = un[rows].mean(axis=0)
        exp = sorted(range(len(mean)), key=lambda c: (-round(mean[c], 9), c))[:5]
        assert [c for _, c, _ in sorted(got[cat])] == exp
        assert [w for *_, w in sorted(got[cat])] == pytest.approx([mean[c] for c in exp], abs=1e-9)
