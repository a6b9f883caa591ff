"""Concept model fit against worked values and against dense NumPy SVD."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptspace.functions.vectors import cosine, norm
from conceptspace.model import ConceptModel
from conceptspace.operators.factorize import exact_svd, randomized_svd
from conceptspace.operators.ranking import reconstructed_scores
from conceptspace.operators.search import fold_in
from conceptspace.operators.weighting import sparse_rows, term_counts, tfidf_weights, vocabulary_top_n

SEVEN_DOCS = [
    (0, "smog dust dust air"),
    (1, "dust air air wind"),
    (2, "lung cancer cancer smog"),
    (3, "lung lung cancer air"),
    (4, "city river river"),
    (5, "city city river dust smog"),
    (6, ""),
]


@pytest.fixture(scope="module")
def seven(spark):
    rows = [(d, t.split() if t else []) for d, t in SEVEN_DOCS]
    norm_df = spark.createDataFrame(rows, "doc_id bigint, terms array<string>")
    counts = term_counts(norm_df)
    model = ConceptModel.fit(counts, norm_df.select("doc_id"), 7, m=8, k=3)
    return norm_df, counts, model


def test_vocabulary_and_idf(seven):
    _, counts, model = seven
    vocab = {r["term"]: r for r in model.vocabulary.collect()}
    assert [t for t, _ in sorted(((r["term"], r["term_id"]) for r in vocab.values()), key=lambda x: x[1])] == [
        "air", "dust", "cancer", "city", "lung", "river", "smog", "wind"]
    assert vocab["wind"]["doc_freq"] == 1 and vocab["air"]["total_count"] == 4
    assert vocab["cancer"]["idf"] == pytest.approx(0.980829, abs=1e-6)
    assert vocab["wind"]["idf"] == pytest.approx(1.386294, abs=1e-6)


def test_singular_values_and_factors(seven):
    _, _, model = seven
    assert model.sigma == pytest.approx([3.144115, 2.987359, 2.333892], abs=1e-6)
    expected_v = {
        0: [0.243554, 0.139617, 0.593388], 1: [0.270076, -0.116779, 0.517935],
        2: [0.432408, 0.496175, -0.247741], 3: [0.474013, -0.485533, -0.139550],
        4: [0.429986, 0.508822, -0.166772], 5: [0.432458, -0.474835, -0.227040],
        6: [0.275353, -0.008508, 0.059236], 7: [0.091363, 0.022293, 0.464668],
    }
    for tid, vec in expected_v.items():
        assert model.v[tid] == pytest.approx(vec, abs=1e-6)
    v = model.v
    assert v.T @ v == pytest.approx(np.eye(3), abs=1e-9)


def test_term_and_doc_importance(seven):
    _, _, model = seven
    tnorm = {r["term_id"]: r["s"] for r in model.term_vectors(3).select("term_id", norm(F.col("vector")).alias("s")).collect()}
    assert tnorm[2] == pytest.approx(2.092783, abs=1e-6)
    assert tnorm[6] == pytest.approx(0.877080, abs=1e-6)
    dnorm = {r["doc_id"]: r["s"] for r in model.doc_vectors(3).select("doc_id", norm(F.col("vector")).alias("s")).collect()}
    for d, s in {0: 1.383365, 1: 1.943842, 2: 2.157530, 3: 2.142409, 4: 2.011283, 5: 2.296628, 6: 0}.items():
        assert dnorm[d] == pytest.approx(s, abs=1e-6)


def test_doc_cosines_and_term_scores(seven):
    _, _, model = seven
    dv = model.doc_vectors()
    q = dv.where("doc_id = 0").select(F.col("vector").alias("q"))
    cos = {r["doc_id"]: r["c"] for r in dv.crossJoin(q).select("doc_id", cosine(F.col("vector"), F.col("q")).alias("c")).collect()}
    for d, c in {1: 0.968713, 2: 0.085796, 3: 0.255167, 4: 0.137496, 5: 0.398348, 6: 0.0}.items():
        assert cos[d] == pytest.approx(c, abs=1e-6)
    wind = {r["doc_id"]: r["score"] for r in reconstructed_scores(dv, model.v[7], model.sigma[0], "doc_id").collect()}
    for d, s in {0: 0.193797, 1: 0.289781, 2: -0.037082, 4: -0.057870, 6: 0.0}.items():
        assert wind[d] == pytest.approx(s, abs=1e-6)


def test_fold_in_matches_worked_scores(seven, spark):
    _, _, model = seven
    q = spark.createDataFrame([(99, ["smog", "cancer"])], "qid bigint, terms array<string>")
    qv = fold_in(model, q).collect()[0]["vector"]
    lit = F.array(*[F.lit(float(x)) for x in qv])
    got = {r["doc_id"]: r["c"] for r in model.doc_vectors().select("doc_id", cosine(F.col("vector"), lit).alias("c")).collect()}
    for d, s in {0: 0.162247, 1: 0.064421, 2: 0.992353, 3: 0.970127, 4: 0.153195, 5: 0.194999, 6: 0.0}.items():
        assert got[d] == pytest.approx(s, abs=1e-6)


def test_refit_with_query_document(seven, spark):
    norm_df, _, _ = seven
    extra = spark.createDataFrame([(7, ["smog", "cancer"])], "doc_id bigint, terms array<string>")
    both = norm_df.unionByName(extra)
    model = ConceptModel.fit(term_counts(both), both.select("doc_id"), 8, m=8, k=3)
    dv = model.doc_vectors()
    q = dv.where("doc_id = 7").select(F.col("vector").alias("q"))
    got = {r["doc_id"]: r["c"] for r in dv.crossJoin(q).select("doc_id", cosine(F.col("vector"), F.col("q")).alias("c")).collect()}
    for d, s in {0: 0.101979, 1: 0.051750, 2: 0.992538, 3: 0.964972, 4: 0.158584, 5: 0.170018, 6: 0.0}.items():
        assert got[d] == pytest.approx(s, abs=1e-6)


def test_full_rank_gives_six_values(seven):
    _, counts, _ = seven
    norm_df = seven[0]
    model = ConceptModel.fit(counts, norm_df.select("doc_id"), 7, m=8, k=8)
    assert model.n_concepts == 6
    assert model.sigma[3:] == pytest.approx([1.500860, 1.048683, 0.871771], abs=1e-6)


def _random_rows(spark, n_docs, m, density, seed):
    rng = np.random.default_rng(seed)
    dense = (rng.random((n_docs, m)) < density) * rng.random((n_docs, m)) * 5
    dense[3] = 0  # an empty document
    dense[5] = dense[4]  # an exact copy
    rows = []
    for i in range(n_docs):
        ids = np.nonzero(dense[i])[0]
        rows.append((i, [int(x) for x in ids], [float(dense[i, x]) for x in ids]))
    df = spark.createDataFrame(rows, "doc_id bigint, term_ids array<int>, weights array<double>").repartition(5)
    return dense, df


def test_tsqr_matches_numpy_svd(spark):
    dense, rows = _random_rows(spark, 300, 40, 0.2, 1)
    fac = exact_svd(rows, 40, 10)
    s = np.linalg.svd(dense, compute_uv=False)
    assert fac.sigma == pytest.approx(s[:10], rel=1e-9)
    assert fac.frob2 == pytest.approx(float((dense ** 2).sum()), rel=1e-12)
    # A V = U S with orthonormal U
    u = dense @ fac.v / fac.sigma
    assert u.T @ u == pytest.approx(np.eye(10), abs=1e-8)
    # sign rule: each column's largest-magnitude entry is positive
    idx = np.argmax(np.abs(fac.v), axis=0)
    assert np.all(fac.v[idx, np.arange(10)] > 0)


def test_randomized_within_one_percent(spark):
    dense, rows = _random_rows(spark, 400, 60, 0.3, 2)
    exact = np.linalg.svd(dense, compute_uv=False)[:20]
    fac = randomized_svd(rows, 60, 20)
    assert np.all(np.abs(fac.sigma - exact) <= 0.01 * exact)


def test_k_above_m_is_rejected(spark):
    _, rows = _random_rows(spark, 20, 5, 0.5, 3)
    with pytest.raises(ValueError):
        exact_svd(rows, 5, 6)


def test_weights_and_sparse_rows(seven):
    norm_df, counts, model = seven
    w = tfidf_weights(counts, model.vocabulary)
    r = {(x["doc_id"], x["term_id"]): (x["tf"], x["weight"]) for x in w.collect()}
    assert r[(0, 1)][0] == 2 and r[(0, 1)][1] == pytest.approx(2 * 0.693147, abs=1e-6)
    assert not any(d == 6 for d, _ in r)
    rows = {x["doc_id"]: x for x in sparse_rows(w).collect()}
    assert rows[0]["term_ids"] == sorted(rows[0]["term_ids"])


def test_vocabulary_ties_break_by_term(spark):
    df = spark.createDataFrame([(0, ["b", "a", "c", "c"])], "doc_id bigint, terms array<string>")
    vocab = vocabulary_top_n(term_counts(df), 1, m=2).orderBy("term_id").collect()
    assert [r["term"] for r in vocab] == ["c", "a"]
