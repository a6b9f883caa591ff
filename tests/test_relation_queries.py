"""Jobs on categories, years, model sizes and links against direct counts over the small odd tables."""

import itertools
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from conceptspace.operators import similarity
from conceptspace.plans import wiki_queries as wq
from conceptspace.plans.study import Study


def units(x):
    n = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, n, out=np.zeros_like(x), where=n > 0)


@pytest.fixture(scope="module")
def pages(spark, ref):
    return spark.read.parquet(os.path.join(ref["dir"], "wiki_pages.parquet")).toPandas()


def test_tail_and_tag_map(spark, ref):
    st = Study.open(spark, ref["dir"], keep_tail=False)
    texts = {r.doc_id: r.text or "" for r in ref["corpus"].values()}
    kept = {r.doc_id: len(r.terms) for r in wq.normalize_corpus(spark, st).collect()}
    usual = {r.doc_id: len(r.terms) for r in wq.normalize_corpus(spark, ref["dir"]).collect()}
    for i, text in texts.items():
        assert kept[i] <= usual[i] and (kept[i] == 0 or re.search("[.,!?]", text))
    assert sum(kept.values()) < sum(usual.values())
    verbs = {r.pos for r in wq.pos_tag(spark, Study.open(spark, ref["dir"], tag_map=(("NN", "v"),))).collect()}
    assert verbs == {"n", "v"}


def name_of(title):
    name = re.sub(r"\s+", " ", title.replace("_", " ")).strip()
    return name[:1].upper() + name[1:]


def test_approximate_search_leaves_targets_out(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + 0.1 * rng.normal(size=8)).tolist()) for i in range(2000)] + [(5000 + i, [0.0] * 8) for i in range(3)]
    targets = spark.createDataFrame(rows, "id long, vector array<double>")
    queries = spark.createDataFrame([(i, v) for i, v in rows[:60]], "qid long, vector array<double>")
    exact, found = (set((r.qid, r.id) for r in df.collect()) for df in (similarity.search(queries, targets, 20), similarity.approx_search(queries, targets, 20, cells=40)))
    assert len(found) == len(exact) and 0.9 <= len(found & exact) / len(exact) < 1


def test_percentiles_from_random_pairs(spark):
    rng = np.random.default_rng(1)
    x = units(rng.normal(size=(1500, 5)) + np.where(np.arange(1500) % 3 == 0, 2.0, 0.0)[:, None])
    vecs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    every = np.sort((x @ x.T)[np.triu_indices(1500, 1)])
    for p, score in similarity.sampled_quantiles(vecs, [0.01, 0.25, 0.5, 0.75, 0.99], pairs=400_000):
        assert abs(np.searchsorted(every, score) / len(every) - p) < 0.003


def test_randomized_fit_reads_sparse_rows(spark):
    """200,000 columns: dense rows of this width would take 3 GB for these 2000 documents."""
    from conceptspace.operators.factorize import project_rows, randomized_svd
    rng = np.random.default_rng(2)
    m, rows = 200_000, []
    for i in range(2000):
        topic = i % 4
        ids = np.unique(np.append(rng.integers(0, m, 6), topic * 50_000 + np.arange(3)))
        rows.append((i, ids.tolist(), [float(20 + topic) if j % 50_000 < 3 else 1.0 for j in ids]))
    df = spark.createDataFrame([*rows, (2000, [], [])], "doc_id long, term_ids array<int>, weights array<double>")
    fac = randomized_svd(df, m, 4, power_iters=3)
    gram = np.zeros((len(rows), len(rows)))
    held = defaultdict(list)
    for i, ids, ws in rows:
        for j, w in zip(ids, ws):
            held[j].append((i, w))
    for own in held.values():
        at, w = np.array([o[0] for o in own]), np.array([o[1] for o in own])
        gram[np.ix_(at, at)] += np.outer(w, w)
    np.testing.assert_allclose(fac.sigma, np.sqrt(np.linalg.eigvalsh(gram)[::-1][:4]), rtol=0.01)
    assert abs(fac.frob2 - np.trace(gram)) < 1e-6 * fac.frob2
    vectors = {r.doc_id: r.vector for r in project_rows(df, fac.v).collect()}
    i, ids, ws = rows[7]
    np.testing.assert_allclose(vectors[7], np.array(ws) @ fac.v[ids])
    assert not np.any(vectors[2000])
