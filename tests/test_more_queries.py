"""Checks of the remaining study and table jobs against their stated behaviour."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from conceptspace.plans import wiki_queries as wq


def _cos(x):
    nrm = np.linalg.norm(x, axis=1)
    un = x / np.where(nrm > 0, nrm, 1)[:, None] * (nrm > 0)[:, None]
    return np.clip(un @ un.T, -1, 1)


def test_randomized_fit_within_one_percent(spark, ref):
    got = [r["sigma"] for r in wq.fit_concept_model_randomized(spark, ref["dir"]).orderBy("concept").collect()]
    assert len(got) == len(ref["s"])
    assert np.all(np.abs(np.array(got) - ref["s"]) <= 0.01 * ref["s"])


def test_approx_pairs_and_knn_recall(spark, ref):
    c = _cos(ref["dv"])
    n = c.shape[0]
    iu = np.triu_indices(n, 1)
    nth = np.sort(c[iu])[::-1][99]
    got = wq.doc_pairs_most_similar_approx(spark, ref["dir"]).collect()
    assert len(got) == 100
    assert sum(1 for r in got if r["score"] >= nth - 1e-9) >= 90
    for r in got:
        assert r["score"] == pytest.approx(c[r["doc_id_a"], r["doc_id_b"]], abs=1e-9)
    knn = wq.doc_knn_graph_approx(spark, ref["dir"]).collect()
    matched = 0
    for d in range(n):
        exact = sorted((c[d, j] for j in range(n) if j != d), reverse=True)[9]
        matched += sum(1 for r in knn if r["doc_id"] == d and r["score"] >= exact - 1e-9)
    assert matched >= 0.9 * n * 10
    assert all(r["doc_id"] != r["neighbor_id"] for r in knn)


def test_score_percentiles(spark, ref):
    c = _cos(ref["dv"])
    iu = np.triu_indices(c.shape[0], 1)
    srt = np.sort(c[iu])
    total = len(srt)
    rows = wq.doc_score_percentiles_approx(spark, ref["dir"]).orderBy("p").collect()
    assert len(rows) == 99
    prev = -2.0
    for r in rows:
        t = max(1, math.ceil(r["p"] * total))
        lo, hi = max(0, t - 1 - int(0.001 * total)), min(total, t + int(0.001 * total))
        assert srt[lo] - 1e-12 <= r["score"] <= srt[hi - 1] + 1e-12
        assert r["score"] >= prev
        prev = r["score"]


def test_concept_tops_and_max_loading(spark, ref):
    v = ref["v"]
    got = {}
    for r in wq.concept_top_terms(spark, ref["dir"]).collect():
        got.setdefault(r["concept"], []).append((r["rank"], r["term_id"]))
    for cidx in [0, 1, 5]:
        exp = sorted(range(v.shape[0]), key=lambda t: (-round(v[t, cidx], 9), t))[:10]
        assert [t for _, t in sorted(got[cidx])] == exp
    tv = ref["tv"]
    score = tv.max(axis=1)
    exp = sorted(range(len(score)), key=lambda t: (-round(score[t], 9), t))[:200]
    rows = wq.max_loading_importance(spark, ref["dir"]).where("kind = 'term'").orderBy("rank").collect()
    assert [r["id"] for r in rows] == exp


def test_term_neighbors_and_distances(spark, ref):
    c = _cos(ref["tv"])
    got = {}
    for r in wq.term_neighbors(spark, ref["dir"]).where("term_id < 30").collect():
        got.setdefault(r["term_id"], []).append((r["rank"], r["neighbor_id"]))
    for t, rows in got.items():
        exp = sorted((j for j in range(c.shape[0]) if j != t), key=lambda j: (-round(c[t, j], 9), j))[:10]
        assert [j for _, j in sorted(rows)] == exp
    for r in wq.term_pair_distances(spark, ref["dir"]).collect():
        if r["term_id_a"] is None or r["term_id_b"] is None:
            assert r["cosine"] is None and r["euclidean"] is None and r["manhattan"] is None
        else:
            a, b = ref["tv"][r["term_id_a"]], ref["tv"][r["term_id_b"]]
            assert r["euclidean"] == pytest.approx(np.linalg.norm(a - b), rel=1e-6, abs=1e-9)
            assert r["manhattan"] == pytest.approx(np.abs(a - b).sum(), rel=1e-6, abs=1e-9)


def test_similarity_matrices(spark, ref):
    c = _cos(ref["tv"])
    rows = wq.term_similarity_matrix(spark, ref["dir"]).collect()
    assert len(rows) == 200 * 200
    for r in rows[:500]:
        assert r["score"] == pytest.approx(c[r["term_id_a"], r["term_id_b"]], abs=1e-9)
    d = _cos(ref["dv"])
    rows = wq.doc_similarity_matrix(spark, ref["dir"]).collect()
    assert len(rows) == 100 * 100
    for r in rows[:500]:
        assert r["score"] == pytest.approx(d[r["doc_id_a"], r["doc_id_b"]], abs=1e-9)


def test_keyword_search_refit_ranks_every_document(spark, ref):
    rows = wq.keyword_search_refit(spark, ref["dir"]).orderBy("rank").collect()
    assert len(rows) == len(ref["corpus"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-round(r["score"], 9), r["doc_id"]) for r in rows]
    assert keys == sorted(keys)


def test_ppmi_svd_matches_numpy(spark, ref):
    vocab = {r["term"]: r["term_id"] for r in ref["vocab"].values()}
    m = len(vocab)
    mat = np.zeros((m, m))
    for r in wq.ppmi(spark, ref["dir"]).collect():
        i, j = vocab[r["term_a"]], vocab[r["term_b"]]
        mat[i, j] = mat[j, i] = r["ppmi"]
    s = np.linalg.svd(mat, compute_uv=False)
    got = {r["term_id"]: r["vector"] for r in wq.ppmi_svd_term_vectors(spark, ref["dir"]).collect()}
    vec = np.array([got[t] for t in range(m)])
    keep = min(100, int(np.sum(s >= 1e-6 * s[0])))
    assert vec.shape[1] == keep
    assert np.linalg.norm(vec, axis=0) == pytest.approx(s[:keep], rel=1e-6)


def test_distinct_terms_within_five_percent(spark, ref):
    norm = wq.normalize_corpus(spark, ref["dir"]).collect()
    exact = {}
    for r in norm:
        exact.setdefault(r["category"], set()).update(r["terms"])
    exact[None] = set().union(*exact.values())
    for r in wq.distinct_terms_approx(spark, ref["dir"]).collect():
        assert abs(r["estimate"] - len(exact[r["category"]])) <= 0.05 * len(exact[r["category"]])


def test_vocabulary_approx(spark, ref):
    exact = wq.vocabulary_top_n(spark, ref["dir"]).collect()
    cut = min(r["total_count"] for r in exact)
    exact_counts = {r["term"]: (r["total_count"], r["doc_freq"]) for r in exact}
    got = wq.vocabulary_top_n_approx(spark, ref["dir"]).orderBy("term_id").collect()
    assert len(got) == len(exact)
    assert sum(1 for r in got if r["total_count"] >= cut) >= 0.99 * len(got)
    for r in got:
        if r["term"] in exact_counts:
            assert (r["total_count"], r["doc_freq"]) == exact_counts[r["term"]]


def test_hashing_tf_counts(spark, ref):
    rows = wq.hashing_tf(spark, ref["dir"]).collect()
    total = sum(r["tf"] for r in rows)
    norm = wq.normalize_corpus(spark, ref["dir"]).collect()
    assert total == sum(len(r["terms"]) for r in norm)
    assert all(0 <= r["bucket"] < 262144 for r in rows)


def test_word2vec_runs(spark, ref):
    vecs = wq.word2vec_vectors(spark, ref["dir"]).limit(5).collect()
    assert len(vecs) == 5 and all(len(r["vector"]) == 100 for r in vecs)
    nb = wq.word2vec_term_neighbors(spark, ref["dir"]).where(F.col("term_id") < 5).collect()
    assert all(r["term_id"] != r["neighbor_id"] for r in nb)


def test_pair_metrics_by_name_or_function(spark, ref):
    from conceptspace.plans.study import Study
    st = Study.open(spark, ref["dir"])
    model = st.model()
    req = st.table("term_pair_requests")
    dist = {r["request_id"]: r for r in wq.term_pair_distances(spark, ref["dir"]).collect()}
    by_name = {r["request_id"]: r["score"] for r in wq.score_term_pairs(req, model, "euclidean").collect()}
    by_fn = {r["request_id"]: r["score"] for r in wq.score_term_pairs(
        req, model, lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0),
                                             lambda acc, x: acc + x)).collect()}
    for rid, r in dist.items():
        assert by_name[rid] == (None if r["euclidean"] is None else pytest.approx(r["euclidean"]))
        assert by_fn[rid] == (None if r["manhattan"] is None else pytest.approx(r["manhattan"]))
    with pytest.raises(ValueError):
        wq.score_term_pairs(req, model, "hamming")


def test_unknown_keys_are_errors(spark, ref):
    with pytest.raises(KeyError):
        wq.docs_for_term(spark, ref["dir"], term_id=10**6)
    with pytest.raises(KeyError):
        wq.doc_neighbors(spark, ref["dir"], page_id=-1, category="air_and_weather")
    with pytest.raises(KeyError):
        wq.terms_for_doc(spark, ref["dir"], page_id=3271905, category="no_such_category")


def test_saved_model_is_never_overwritten(spark, ref, scratch):
    from conceptspace.model import ConceptModel
    from conceptspace.plans.study import Study
    model = Study.open(spark, ref["dir"]).model()
    path = os.path.join(scratch, "model")
    saved = model.save(path)
    before = sorted(os.listdir(path))
    with pytest.raises(FileExistsError):
        saved.save(path)
    assert sorted(os.listdir(path)) == before
    again = ConceptModel.load(spark, path)
    assert np.allclose(again.sigma, model.sigma) and np.allclose(again.v, model.v)


def test_term_pair_sides_are_trimmed_and_folded(spark, ref):
    from conceptspace.plans.study import Study
    model = Study.open(spark, ref["dir"]).model()
    term = ref["vocab"][3]["term"]
    # Requests made up for the test: the same term with tabs, spaces and upper case.
    req = spark.createDataFrame([(1, None, f"\t{term.upper()} ", term), (2, None, term, None)],
                                "request_id bigint, asked_at timestamp, term_a string, term_b string")
    got = {r["request_id"]: r for r in wq.score_term_pairs(req, model).collect()}
    assert got[1]["term_id_a"] == got[1]["term_id_b"] == 3 and got[1]["score"] == 1.0
    assert got[1]["term_a"] == f"\t{term.upper()} "
    assert got[2]["term_id_b"] is None and got[2]["score"] is None


def test_study_report_has_every_section(spark, ref):
    sections = {r["section"] for r in wq.study_answer_report(spark, ref["dir"]).select("section").distinct().collect()}
    assert sections == {"important_terms", "important_docs", "similar_term_pairs", "similar_doc_pairs",
                        "term_pair_scores", "doc_pair_scores", "docs_for_term", "category_relatedness",
                        "category_concepts", "keyword_search"}


def test_document_pair_requests(spark, ref):
    docs = {(r["page_id"], r["category"]): d for d, r in ref["corpus"].items()}
    terms = {r["doc_id"]: set(r["terms"]) for r in wq.normalize_corpus(spark, ref["dir"]).collect()}
    asked = spark.read.parquet(os.path.join(ref["dir"], "doc_pair_requests.parquet")).collect()
    cosines = _cos(ref["dv"])
    scores = {r["request_id"]: r for r in wq.doc_pair_score(spark, ref["dir"]).collect()}
    shares = {r["request_id"]: r for r in wq.doc_pair_jaccard(spark, ref["dir"]).collect()}
    assert len(scores) == len(shares) == len(asked)
    for r in asked:
        a, b = docs.get((r["page_a"], r["category_a"])), docs.get((r["page_b"], r["category_b"]))
        score, share = scores[r["request_id"]], shares[r["request_id"]]
        assert (score["doc_id_a"], score["doc_id_b"]) == (share["doc_id_a"], share["doc_id_b"]) == (a, b)
        if a is None or b is None:
            assert score["score"] is None and share["jaccard"] is None
            continue
        assert score["score"] == pytest.approx(cosines[a, b], abs=1e-9)
        both, either = terms[a] & terms[b], terms[a] | terms[b]
        assert share["shared"] == len(both) and share["jaccard"] == pytest.approx(len(both) / max(1, len(either)))


def test_own_words_search_explains_scores(spark, ref):
    terms = {r["term"]: t for t, r in ref["vocab"].items()}
    words = [ref["vocab"][t]["term"] for t in (3, 8)]
    rows = wq.own_words_search(spark, ref["dir"], words=f"{words[1].upper()} {words[0]}.", n=20, explain=10_000).collect()
    query = sum(ref["vocab"][terms[w]]["idf"] * ref["v"][terms[w]] for w in words)
    total = {}
    for r in rows:
        total.setdefault((r["doc_id"], r["score"]), []).append(r["contribution"])
        assert r["asked"] == (r["term"] in words)
    assert total
    for (doc, score), parts in total.items():
        vector = ref["dv"][doc]
        assert score == pytest.approx(vector @ query / np.linalg.norm(vector) / np.linalg.norm(query), abs=1e-6)
        assert sum(parts) == pytest.approx(score, abs=1e-6)
    assert wq.own_words_search(spark, ref["dir"], words="").count() == 0
