"""Jobs that ask how the topics of wiki exports relate.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.  The
corpus, its lemmas and the fitted model are stages of :class:`Study`, built
once per data folder and reused. A :class:`Study` with other settings can take the place of
``data_dir``; the job then covers its categories, terms and model size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conceptspace.functions.text import unicode_trim, wiki_plain_text
from conceptspace.functions.vectors import cosine, cosine_of_pair, euclidean, manhattan, metric_column, norm, unit
from conceptspace.operators import corpus as corpus_ops
from conceptspace.operators import normalize as norm_ops
from conceptspace.operators import ranking, similarity
from conceptspace.operators.factorize import exact_svd
from conceptspace.operators.numbering import dense_number
from conceptspace.operators.search import fold_in, rank_documents
from conceptspace.operators.weighting import (hashing_tf as hashing_tf_op, ppmi as ppmi_op, ppmi_rows,
                                              term_cooccurrence as cooc_op, tfidf_weights as tfidf_op,
                                              vocabulary_top_n as vocab_op, vocabulary_top_n_approx as vocab_approx_op)
from conceptspace.plans.study import Study
from conceptspace.session import broadcast_if_small, checkpoint_root, small_table

def _study(spark: SparkSession, data_dir: str) -> Study:
    return Study.open(spark, data_dir)


# -- corpus and text -----------------------------------------------------------------------

def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered corpus: latest revision of each page per category export."""
    return _study(spark, data_dir).corpus().select(*corpus_ops.CORPUS_COLUMNS)


def export_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category page-id uniqueness and null-id report on the page exports."""
    return corpus_ops.export_id_check(_study(spark, data_dir).table("wiki_pages"))


def corpus_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: documents, null and empty bodies, token counts and text character checks."""
    return corpus_ops.corpus_text_profile(_study(spark, data_dir).corpus())


def clause_split(spark: SparkSession, data_dir: str, keep_tail: bool = True) -> DataFrame:
    """Trimmed clauses of every corpus text, cut at '.', ',', '!' and '?'."""
    return norm_ops.clause_split(_study(spark, data_dir).corpus().select("doc_id", "text"), keep_tail)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every clause."""
    return norm_ops.tokenize(clause_split(spark, data_dir, True))


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words, positions unchanged."""
    lex = _study(spark, data_dir).lexicons()
    return norm_ops.stopword_filter(tokenize(spark, data_dir), lex.stop_words, lex.is_small("stop_words"))


def _distinct_kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _study(spark, data_dir)
    lex = st.lexicons()
    docs = st.corpus().select("doc_id", "text")
    return norm_ops.kept_token_stream(docs, lex.stop_words, lex.is_small("stop_words")).select("token").distinct()


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and word class of every distinct kept token, from the part-of-speech lexicon."""
    lex = _study(spark, data_dir).lexicons()
    return norm_ops.pos_tag(_distinct_kept_tokens(spark, data_dir), lex.pos_lexicon, lex.is_small("pos_lexicon"),
                            _study(spark, data_dir).term_rules()["tag_map"])


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base form of every distinct (token, word class) from the lemma lexicons."""
    st = _study(spark, data_dir)
    return norm_ops.lemmatize(pos_tag(spark, data_dir).select("token", "pos"), st.lexicons())


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lemmas in text order, stop words removed."""
    return _study(spark, data_dir).normalized()


def wiki_markup_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision texts with wiki and HTML markup removed."""
    revs = _study(spark, data_dir).table("wiki_revisions").select("rev_id", "text").dropDuplicates(["rev_id"])
    return revs.select("rev_id", wiki_plain_text(F.col("text")).alias("clean_text"))


def distinct_terms_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct lemmas per category and overall (category null)."""
    terms = _study(spark, data_dir).normalized().select("category", F.explode("terms").alias("term"))
    est = terms.rollup("category").agg(F.approx_count_distinct("term", rsd).cast("double").alias("estimate"),
                                       F.grouping_id().alias("g"))
    cats = _study(spark, data_dir).normalized().select("category").distinct()
    per_cat = cats.join(est.where(F.col("g") == 0), "category", "left").select(
        "category", F.coalesce("estimate", F.lit(0.0)).alias("estimate"))
    overall = est.where(F.col("g") == 1).select(F.lit(None).cast("string").alias("category"), "estimate")
    return per_cat.unionByName(overall)


# -- weighting ---------------------------------------------------------------------------

def vocabulary_top_n(spark: SparkSession, data_dir: str, m: int | None = None) -> DataFrame:
    """The m most frequent terms with counts, document frequencies and IDF."""
    st = _study(spark, data_dir)
    return vocab_op(st.counts(), st.n_docs(), m or st.settings.m)


def vocabulary_pruned(spark: SparkSession, data_dir: str, m: int | None = None, min_df: int = 2,
                      max_df: float = 0.9) -> DataFrame:
    """Vocabulary after dropping terms found in too few or too many documents."""
    st = _study(spark, data_dir)
    return vocab_op(st.counts(), st.n_docs(), m or st.settings.m, min_df=min_df, max_df=max_df)


def vocabulary_top_n_approx(spark: SparkSession, data_dir: str, m: int | None = None) -> DataFrame:
    """Approximate vocabulary from a frequent-items sketch, with exact counts."""
    st = _study(spark, data_dir)
    return vocab_approx_op(st.normalized(), st.n_docs(), m or st.settings.m)


def tfidf_weights(spark: SparkSession, data_dir: str, m: int | None = None) -> DataFrame:
    """Raw count and TF-IDF weight of each vocabulary term in each document."""
    st = _study(spark, data_dir)
    return tfidf_op(st.counts(), st.model(m).vocabulary)


def hashing_tf(spark: SparkSession, data_dir: str, buckets: int = 262144) -> DataFrame:
    """Term counts per document in MurmurHash3 buckets, without a vocabulary."""
    return hashing_tf_op(_study(spark, data_dir).normalized(), buckets)


def term_cooccurrence(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Counts of vocabulary term pairs within a few positions of each other."""
    st = _study(spark, data_dir)
    return cooc_op(st.normalized(), st.model().vocabulary, window)


def ppmi(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Positive pointwise mutual information of co-occurring vocabulary term pairs."""
    return ppmi_op(term_cooccurrence(spark, data_dir, window))


def ppmi_svd_term_vectors(spark: SparkSession, data_dir: str, k: int | None = None, window: int = 5) -> DataFrame:
    """Term vectors from the SVD of the symmetric PPMI matrix (same TSQR path as the model)."""
    st = _study(spark, data_dir)
    vocab = st.model().vocabulary
    rows = ppmi_rows(ppmi(spark, data_dir, window), vocab)
    m_eff = vocab.count()
    fac = exact_svd(rows, m_eff, min(k or st.settings.k, m_eff))
    vecs = fac.v * fac.sigma[None, :]
    terms = vocab.select("term_id", "term").orderBy("term_id").collect()  # m rows
    data = [(int(t["term_id"]), t["term"], [float(x) for x in vecs[int(t["term_id"])]]) for t in terms]
    return small_table(spark, data, "term_id int, term string, vector array<double>")


# -- model -------------------------------------------------------------------------------

def fit_concept_model(spark: SparkSession, data_dir: str, m: int | None = None, k: int | None = None) -> DataFrame:
    """Fit (or reuse) the saved concept model; returns its concepts with strengths and energy."""
    return _study(spark, data_dir).model(m, k).concepts


def fit_concept_model_randomized(spark: SparkSession, data_dir: str, m: int | None = None, k: int | None = None) -> DataFrame:
    """Fit the concept model with randomized subspace iteration; returns its concepts."""
    return _study(spark, data_dir).model(m, k, method="randomized").concepts


def svd_term_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term factor matrix V of the saved model, one sign fixed per concept."""
    return _study(spark, data_dir).model().term_factors


def svd_doc_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document factor matrix U of the saved model."""
    return _study(spark, data_dir).model().doc_factors


def term_vectors(spark: SparkSession, data_dir: str, c: int | None = None) -> DataFrame:
    """Term vectors in concept space (V·S)."""
    return _study(spark, data_dir).model().term_vectors(c)


def doc_vectors(spark: SparkSession, data_dir: str, c: int | None = None) -> DataFrame:
    """Document vectors in concept space (U·S), with titles."""
    st = _study(spark, data_dir)
    return st.titled_doc_vectors(st.model(), c).select("doc_id", "title", "vector")


# -- importance --------------------------------------------------------------------------

def top_terms(spark: SparkSession, data_dir: str, n: int = 200, c: int | None = 100) -> DataFrame:
    """Terms with the longest concept-space vectors over the first c concepts."""
    model = _study(spark, data_dir).model()
    top = ranking.top_by_norm(model.term_vectors(c), n, "term_id")
    return top.join(model.vocabulary.select("term_id", "term"), "term_id").select(
        "rank", "term_id", "term", "score").orderBy("rank")


def top_docs(spark: SparkSession, data_dir: str, n: int = 50, c: int = 100) -> DataFrame:
    """Documents with the longest concept-space vectors over the first c concepts."""
    st = _study(spark, data_dir)
    top = ranking.top_by_norm(st.model().doc_vectors(c), n, "doc_id")
    return top.join(st.corpus().select("doc_id", "title", "category"), "doc_id").select(
        "rank", "doc_id", "title", "category", "score").orderBy("rank")


def concept_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each concept, the terms with the largest signed loading."""
    model = _study(spark, data_dir).model()
    top = ranking.concept_top(model.term_factors.select("term_id", "vector"), n, "term_id")
    return top.join(F.broadcast(model.vocabulary.select("term_id", "term")), "term_id").select(
        "concept", "rank", "term_id", "term", "loading")


def concept_top_docs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each concept, the documents with the largest signed loading, with titles."""
    st = _study(spark, data_dir)
    top = ranking.concept_top(st.model().doc_factors, n, "doc_id")
    return top.join(st.corpus().select("doc_id", "title", "category"), "doc_id").select(
        "concept", "rank", "doc_id", "title", "category", "loading")


def max_loading_importance(spark: SparkSession, data_dir: str, c: int = 100, n_terms: int = 200,
                           n_docs: int = 50) -> DataFrame:
    """Terms and documents ranked by their largest concept-space coordinate."""
    st = _study(spark, data_dir)
    model = st.model()
    terms = ranking.top_by_max(model.term_vectors(c), n_terms, "term_id").join(
        model.vocabulary.select("term_id", F.col("term").alias("name")), "term_id").select(
        F.lit("term").alias("kind"), "rank", F.col("term_id").cast("bigint").alias("id"), "name", "score")
    docs = ranking.top_by_max(model.doc_vectors(c), n_docs, "doc_id").join(
        st.corpus().select("doc_id", F.col("title").alias("name")), "doc_id").select(
        F.lit("doc").alias("kind"), "rank", F.col("doc_id").alias("id"), "name", "score")
    return terms.unionByName(docs)


def docs_for_term(spark: SparkSession, data_dir: str, term_id: int = 60, n: int = 100) -> DataFrame:
    """Documents most tied to one term through the concept space (reconstructed weight / sigma_0)."""
    st = _study(spark, data_dir)
    model = st.model()
    if not 0 <= term_id < model.v.shape[0]:
        raise KeyError(f"term_id {term_id} is outside the vocabulary")
    sigma0 = float(model.sigma[0]) if model.n_concepts else 0.0
    scored = ranking.reconstructed_scores(model.doc_vectors(), model.v[term_id], sigma0, "doc_id")
    top = ranking.top_scored(scored, n, "doc_id")
    return top.join(st.corpus().select("doc_id", "title"), "doc_id").select(
        "rank", "doc_id", "title", "score").orderBy("rank")


DEFAULT_DOC = (3271905, "air_and_weather")


def terms_for_doc(spark: SparkSession, data_dir: str, page_id: int = DEFAULT_DOC[0],
                  category: str = DEFAULT_DOC[1], n: int = 20) -> DataFrame:
    """Terms most tied to one document through the concept space."""
    st = _study(spark, data_dir)
    model = st.model()
    doc = st.find_doc(page_id, category)
    vec = model.doc_vectors().where(F.col("doc_id") == doc).first()["vector"]
    sigma0 = float(model.sigma[0]) if model.n_concepts else 0.0
    scored = ranking.reconstructed_scores(model.term_factors.select("term_id", "vector"), vec, sigma0, "term_id")
    top = ranking.top_scored(scored, n, "term_id")
    return top.join(model.vocabulary.select("term_id", "term"), "term_id").select(
        "rank", "term_id", "term", "score").orderBy("rank")


# -- term similarity ---------------------------------------------------------------------

def _term_names(model, side: str) -> DataFrame:
    return F.broadcast(model.vocabulary.select(F.col("term_id").alias(f"term_id_{side}"),
                                               F.col("term").alias(f"term_{side}")))


def term_similarity_matrix(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Cosines between every two of the first n vocabulary terms, both orders and the diagonal."""
    model = _study(spark, data_dir).model()
    vecs = model.term_vectors().where(F.col("term_id") < n).select(F.col("term_id").alias("id"), "vector")
    pairs = similarity.all_pairs(vecs)
    out = (pairs.select(F.col("id_a").cast("int").alias("term_id_a"), F.col("id_b").cast("int").alias("term_id_b"),
                        "score").join(_term_names(model, "a"), "term_id_a").join(_term_names(model, "b"), "term_id_b"))
    return out.select("term_id_a", "term_a", "term_id_b", "term_b", "score")


def _term_pairs(spark, data_dir, n, ascending):
    model = _study(spark, data_dir).model()
    vecs = model.term_vectors().select(F.col("term_id").cast("bigint").alias("id"), "vector")
    top = similarity.top_pairs(vecs, n, ascending)
    out = (top.select("rank", F.col("id_a").cast("int").alias("term_id_a"),
                      F.col("id_b").cast("int").alias("term_id_b"), "score")
           .join(_term_names(model, "a"), "term_id_a").join(_term_names(model, "b"), "term_id_b"))
    return out.select("rank", "term_id_a", "term_a", "term_id_b", "term_b", "score").orderBy("rank")


def term_pairs_most_similar(spark: SparkSession, data_dir: str, n: int | None = 200) -> DataFrame:
    """The most similar vocabulary term pairs."""
    return _term_pairs(spark, data_dir, n, False)


def term_pairs_least_similar(spark: SparkSession, data_dir: str, n: int | None = 200) -> DataFrame:
    """The least similar vocabulary term pairs, most negative first."""
    return _term_pairs(spark, data_dir, n, True)


def resolve_term_pairs(req: DataFrame, model) -> DataFrame:
    """Requests with both sides matched to vocabulary terms (trimmed, lower-cased, exact)."""
    vocab = model.vocabulary.select("term", "term_id")
    va = F.broadcast(vocab.select(F.col("term").alias("ka"), F.col("term_id").alias("term_id_a")))
    vb = F.broadcast(vocab.select(F.col("term").alias("kb"), F.col("term_id").alias("term_id_b")))
    r = req.select("request_id", "term_a", "term_b",
                   F.lower(unicode_trim(F.col("term_a"))).alias("ka"),
                   F.lower(unicode_trim(F.col("term_b"))).alias("kb"))
    r = r.join(va, "ka", "left").join(vb, "kb", "left")
    tv = model.term_vectors()
    ta = F.broadcast(tv.select(F.col("term_id").alias("term_id_a"), F.col("vector").alias("va")))
    tb = F.broadcast(tv.select(F.col("term_id").alias("term_id_b"), F.col("vector").alias("vb")))
    return r.join(ta, "term_id_a", "left").join(tb, "term_id_b", "left")


def score_term_pairs(req: DataFrame, model, metric="cosine") -> DataFrame:
    """(request_id, term_a, term_b, term_id_a, term_id_b, score) for a table of term-pair requests.

    ``metric`` is a name from ``functions.vectors.METRICS`` or a ``(Column, Column) -> Column``
    function of the two term vectors; unmatched sides score null.
    """
    r = resolve_term_pairs(req, model)
    same = F.col("term_id_a") == F.col("term_id_b")
    ok = F.col("va").isNotNull() & F.col("vb").isNotNull()
    score = (cosine_of_pair(F.col("va"), F.col("vb"), same) if metric == "cosine"
             else F.when(ok, metric_column(metric, F.col("va"), F.col("vb"))))
    return r.select("request_id", "term_a", "term_b", F.col("term_id_a").cast("int"),
                    F.col("term_id_b").cast("int"), score.alias("score"))


def _resolved_term_pairs(spark, data_dir):
    st = _study(spark, data_dir)
    return resolve_term_pairs(st.table("term_pair_requests"), st.model())


def term_pair_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept-space cosine of the two terms of each pair request."""
    st = _study(spark, data_dir)
    return score_term_pairs(st.table("term_pair_requests"), st.model())


def term_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine, Euclidean and Manhattan distance of the two terms of each pair request."""
    r = _resolved_term_pairs(spark, data_dir)
    ok = F.col("va").isNotNull() & F.col("vb").isNotNull()
    same = F.col("term_id_a") == F.col("term_id_b")
    return r.select("request_id", F.col("term_id_a").cast("int"), F.col("term_id_b").cast("int"),
                    cosine_of_pair(F.col("va"), F.col("vb"), same).alias("cosine"),
                    F.when(ok, euclidean(F.col("va"), F.col("vb"))).alias("euclidean"),
                    F.when(ok, manhattan(F.col("va"), F.col("vb"))).alias("manhattan"))


def term_neighbors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every vocabulary term's most similar other terms."""
    model = _study(spark, data_dir).model()
    vecs = model.term_vectors().select(F.col("term_id").cast("bigint").alias("id"), "vector")
    nb = similarity.neighbors(vecs, n)
    names = F.broadcast(model.vocabulary.select(F.col("term_id").alias("neighbor_id"), F.col("term").alias("neighbor")))
    return (nb.select(F.col("id").cast("int").alias("term_id"), "rank", F.col("neighbor_id").cast("int"), "score")
            .join(names, "neighbor_id").select("term_id", "rank", "neighbor_id", "neighbor", "score"))


def similarity_percentile_band(spark: SparkSession, data_dir: str, p_lo: float = 0.49,
                               p_hi: float = 0.51) -> DataFrame:
    """Term pairs whose cosine lies between two percentiles of all pair cosines."""
    model = _study(spark, data_dir).model()
    vecs = model.term_vectors().select(F.col("term_id").cast("bigint").alias("id"), "vector").persist()
    (_, lo), (_, hi) = similarity.pair_quantiles(vecs, [p_lo, p_hi], exact=True)
    vecs.unpersist()  # the band re-reads the stored term factors
    band = similarity.pairs_in_range(vecs, lo, hi)
    out = (band.select(F.col("id_a").cast("int").alias("term_id_a"), F.col("id_b").cast("int").alias("term_id_b"),
                       "score").join(_term_names(model, "a"), "term_id_a").join(_term_names(model, "b"), "term_id_b"))
    return out.select("term_id_a", "term_a", "term_id_b", "term_b", "score")


# -- document similarity -----------------------------------------------------------------

def _doc_vecs(spark, data_dir):
    return _study(spark, data_dir).model().doc_vectors().select(F.col("doc_id").alias("id"), "vector")


def _titles(st: Study, side: str) -> DataFrame:
    return st.corpus().select(F.col("doc_id").alias(f"doc_id_{side}"), F.col("title").alias(f"title_{side}"))


def doc_similarity_matrix(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Cosines between every two of the first n documents, both orders and the diagonal."""
    pairs = similarity.all_pairs(_doc_vecs(spark, data_dir).where(F.col("id") < n))
    return pairs.select(F.col("id_a").alias("doc_id_a"), F.col("id_b").alias("doc_id_b"), "score")


def _doc_pairs(spark, data_dir, n, ascending):
    st = _study(spark, data_dir)
    top = similarity.top_pairs(_doc_vecs(spark, data_dir), n, ascending)
    out = (top.select("rank", F.col("id_a").alias("doc_id_a"), F.col("id_b").alias("doc_id_b"), "score")
           .join(_titles(st, "a"), "doc_id_a").join(_titles(st, "b"), "doc_id_b"))
    return out.select("rank", "doc_id_a", "title_a", "doc_id_b", "title_b", "score").orderBy("rank")


def doc_pairs_most_similar(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The most similar document pairs of the whole corpus."""
    return _doc_pairs(spark, data_dir, n, False)


def doc_pairs_least_similar(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The least similar document pairs of the corpus, most negative first."""
    return _doc_pairs(spark, data_dir, n, True)


def _resolved_doc_pairs(st: Study) -> DataFrame:
    """Pair requests with the doc_id of both sides; only documents that are asked for leave the corpus scan."""
    req = st.table("doc_pair_requests")
    asked = (req.select(F.col("page_a").alias("page_id"), F.col("category_a").alias("category"))
             .union(req.select("page_b", "category_b")).distinct())
    keys = st.corpus().select("doc_id", "page_id", "category").join(
        broadcast_if_small(asked), ["page_id", "category"], "left_semi")
    ka = keys.select(F.col("doc_id").alias("doc_id_a"), F.col("page_id").alias("page_a"),
                     F.col("category").alias("category_a"))
    kb = keys.select(F.col("doc_id").alias("doc_id_b"), F.col("page_id").alias("page_b"),
                     F.col("category").alias("category_b"))
    checkpoint_root(req.sparkSession)
    return req.join(ka, ["page_a", "category_a"], "left").join(kb, ["page_b", "category_b"], "left").checkpoint()


def _with_both_docs(requests: DataFrame, docs: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of both documents of each resolved request as columns a and b."""
    wanted = (requests.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))
              .where("doc_id is not null").distinct())
    few = docs.join(broadcast_if_small(wanted), "doc_id", "left_semi")
    return (requests.join(few.select(F.col("doc_id").alias("doc_id_a"), F.col(value).alias("a")), "doc_id_a", "left")
            .join(few.select(F.col("doc_id").alias("doc_id_b"), F.col(value).alias("b")), "doc_id_b", "left"))


def doc_pair_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept-space cosine of the two documents of each pair request."""
    st = _study(spark, data_dir)
    r = _with_both_docs(_resolved_doc_pairs(st), st.model().doc_vectors(), "vector")
    same = F.col("doc_id_a") == F.col("doc_id_b")
    return r.select("request_id", "doc_id_a", "doc_id_b", cosine_of_pair(F.col("a"), F.col("b"), same).alias("score"))


def doc_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard overlap of the lemma sets of the two documents of each pair request."""
    st = _study(spark, data_dir)
    r = _with_both_docs(_resolved_doc_pairs(st), st.normalized(), "terms")
    ok = F.col("doc_id_a").isNotNull() & F.col("doc_id_b").isNotNull()
    inter = F.size(F.array_intersect("a", "b")).cast("bigint")
    union = F.size(F.array_union("a", "b"))
    return r.select("request_id", "doc_id_a", "doc_id_b", F.when(ok, inter).alias("shared"),
                    F.when(ok, F.coalesce(F.try_divide(inter.cast("double"), union), F.lit(0.0))).alias("jaccard"))


def doc_neighbors(spark: SparkSession, data_dir: str, page_id: int = DEFAULT_DOC[0],
                  category: str = DEFAULT_DOC[1]) -> DataFrame:
    """All other documents ranked by cosine to one chosen document."""
    st = _study(spark, data_dir)
    doc = st.find_doc(page_id, category)
    dv = st.model().doc_vectors()
    qvec = dv.where(F.col("doc_id") == doc).first()["vector"]
    lit = F.array(*[F.lit(float(x)) for x in qvec]).cast("array<double>")
    scored = dv.where(F.col("doc_id") != doc).select("doc_id", cosine(F.col("vector"), lit).alias("score"))
    ranked = dense_number(scored, [similarity.rank_key(F.col("score")).desc(), F.col("doc_id").asc()], "rank", 1)
    return ranked.join(st.corpus().select("doc_id", "title", "category"), "doc_id").select(
        "rank", "doc_id", "title", "category", "score")


def doc_knn_graph(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every document's most similar other documents (exact)."""
    nb = similarity.neighbors(_doc_vecs(spark, data_dir), n)
    return nb.select(F.col("id").alias("doc_id"), "rank", "neighbor_id", "score")


def category_relatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cosine over all cross-category document pairs, from per-category sums of unit vectors.

    mean_cos(A, B) = (sum of unit vectors of A) . (sum of unit vectors of B) / (|A| |B|), so no
    document pair is ever formed: one partial aggregation per category and concept.
    """
    st = _study(spark, data_dir)
    dv = st.titled_doc_vectors(st.model())
    long = dv.select("category", F.posexplode(unit(F.col("vector"))).alias("i", "x"))
    sums = long.groupBy("category", "i").agg(F.sum("x").alias("x"))
    counts = dv.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    # One row per (category pair, concept): categories are few, concepts are k.
    a = sums.select(F.col("category").alias("category_a"), "i", F.col("x").alias("xa"))
    b = sums.select(F.col("category").alias("category_b"), "i", F.col("x").alias("xb"))
    dots = (a.join(b, "i").where(F.col("category_a") < F.col("category_b"))
            .groupBy("category_a", "category_b").agg(F.sum(F.col("xa") * F.col("xb")).alias("dot")))
    ca = counts.select(F.col("category").alias("category_a"), F.col("n").alias("na"))
    cb = counts.select(F.col("category").alias("category_b"), F.col("n").alias("nb"))
    # Every category has a row per concept, so the concept-index join already yields every category pair.
    out = dots.join(ca, "category_a").join(cb, "category_b")
    total = (F.col("na") * F.col("nb")).cast("bigint")
    return out.select("category_a", "category_b", total.alias("pairs"),
                      F.coalesce(F.col("dot") / total, F.lit(0.0)).alias("mean_cosine"))


def cross_category_doc_pairs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """For every two categories, the most similar document pairs spanning them."""
    st = _study(spark, data_dir)
    dv = st.titled_doc_vectors(st.model()).select(F.col("doc_id").alias("id"), "vector",
                                                      F.col("category").alias("grp"))
    top = similarity.group_top_pairs(dv, n)
    return top.select(F.col("group_a").alias("category_a"), F.col("group_b").alias("category_b"), "rank",
                      F.col("id_a").alias("doc_id_a"), F.col("id_b").alias("doc_id_b"), "score")


# -- search ------------------------------------------------------------------------------

def request_terms(st: Study, requests: DataFrame, id_col: str = "request_id",
                  text_col: str = "query_text") -> DataFrame:
    """(request_id, terms): request texts normalized like documents, no title appended."""
    docs = requests.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return norm_ops.normalize_documents(docs, st.lexicons(), keep_columns=(), tag_map=st.term_rules()["tag_map"]).withColumnRenamed("doc_id", id_col)


def answer_search_requests(st: Study, requests: DataFrame, model, n: int) -> DataFrame:
    """(request_id, rank, doc_id, title, score): each request folded into the model and ranked."""
    q = request_terms(st, requests)
    hits = rank_documents(model, q, model.doc_vectors(), n, id_col="request_id")
    return hits.join(st.corpus().select("doc_id", "title"), "doc_id").select(
        "request_id", "rank", "doc_id", "title", "score")


def keyword_search_fold_in(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The best documents for every keyword request, folded into the saved model."""
    st = _study(spark, data_dir)
    return answer_search_requests(st, st.table("search_requests"), st.model(), n)


DEFAULT_WORDS = (56, 60, 700)


def own_words_search(spark: SparkSession, data_dir: str, words: str | None = None, n: int = 100,
                     explain: int = 5) -> DataFrame:
    """The best documents for free text, each with the terms that contribute most to its score.

    A document's score is a sum over its vocabulary terms: the term's weight in it times how close the term
    lies to the query. So terms that nobody asked for can explain a match; ``asked`` tells them apart.
    Without ``words``, a few vocabulary terms are searched for.
    """
    st = _study(spark, data_dir)
    model = st.model()
    if words is None:
        some = model.vocabulary.where(F.col("term_id").isin(*DEFAULT_WORDS)).orderBy("term_id")
        words = " ".join(r["term"] for r in some.select("term").collect())
    terms = request_terms(st, small_table(spark, [(0, words)], "request_id bigint, query_text string"))
    query = fold_in(model, terms, "request_id").first()
    vector = np.array(query["vector"]) if query else np.zeros(model.n_concepts)
    closeness = model.v @ vector / (np.linalg.norm(vector) or 1.0)
    near = small_table(spark, [(i, float(x)) for i, x in enumerate(closeness)], "term_id int, near double")
    hits = rank_documents(model, terms, model.doc_vectors(), n, id_col="request_id").drop("request_id").checkpoint()
    hits = (model.doc_vectors().join(F.broadcast(hits), "doc_id")
            .select("rank", "doc_id", "score", norm(F.col("vector")).alias("length")))
    weights = tfidf_op(st.counts().join(F.broadcast(hits.select("doc_id")), "doc_id", "left_semi"), model.vocabulary)
    part = F.when(F.col("length") > 0, F.col("weight") * F.col("near") / F.col("length")).otherwise(0.0)
    parts = (weights.join(F.broadcast(near), "term_id").join(F.broadcast(hits), "doc_id")
             .withColumn("contribution", part))
    best = Window.partitionBy("rank").orderBy(similarity.rank_key(F.col("contribution")).desc(), "term_id")
    parts = parts.withColumn("term_rank", F.row_number().over(best).cast("int")).where(F.col("term_rank") <= explain)
    asked = F.col("term").isin(terms.first()["terms"])
    return (parts.join(F.broadcast(model.vocabulary.select("term_id", "term")), "term_id")
            .join(st.corpus().select("doc_id", "title"), "doc_id")
            .select("rank", "doc_id", "title", "score", "term_rank", "term", "contribution", asked.alias("asked")))


def keyword_search_refit(spark: SparkSession, data_dir: str, request_id: int | None = None,
                         m: int | None = None, k: int | None = None) -> DataFrame:
    """Rank documents against one request by refitting a new model with the request as a document.

    The saved model is untouched: the request joins the corpus as document
    ``max(doc_id) + 1`` and vocabulary, weights and factorization are fitted
    again on the N + 1 documents, in memory.
    """
    from conceptspace.model import ConceptModel
    from conceptspace.operators.weighting import term_counts
    st = _study(spark, data_dir)
    req = st.table("search_requests")
    if request_id is None:
        request_id = req.agg(F.min("request_id")).first()[0]
    qrow = req.where(F.col("request_id") == request_id).select("query_text").first()
    if qrow is None:
        raise KeyError(f"no search request {request_id}")
    new_id = st.corpus().agg(F.max("doc_id")).first()[0] + 1
    qdoc = small_table(spark, [(int(new_id), qrow["query_text"] or "")], "doc_id bigint, text string")
    qnorm = norm_ops.normalize_documents(qdoc, st.lexicons(), keep_columns=(), tag_map=st.term_rules()["tag_map"])
    normalized = st.normalized().select("doc_id", "terms").unionByName(qnorm)
    counts = term_counts(normalized).persist()
    doc_ids = normalized.select("doc_id")
    model = ConceptModel.fit(counts, doc_ids, st.n_docs() + 1, m=m or st.settings.m, k=k or st.settings.k)
    # Project once: the query's vector and every document's score read the same checkpoint.
    dv = model.doc_vectors().checkpoint(eager=True)
    model.release()
    counts.unpersist()
    qvec = dv.where(F.col("doc_id") == new_id).first()["vector"]
    lit = F.array(*[F.lit(float(x)) for x in qvec]).cast("array<double>")
    scored = dv.where(F.col("doc_id") != new_id).select("doc_id", cosine(F.col("vector"), lit).alias("score"))
    ranked = dense_number(scored, [similarity.rank_key(F.col("score")).desc(), F.col("doc_id").asc()], "rank", 1)
    return ranked.join(st.corpus().select("doc_id", "title"), "doc_id").select(
        F.lit(int(request_id)).cast("bigint").alias("request_id"), "rank", "doc_id", "title", "score")


def doc_pairs_most_similar_approx(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Most similar document pairs from LSH buckets, with exact scores (approximate)."""
    top = similarity.approx_top_pairs(_doc_vecs(spark, data_dir), n)
    return top.select("rank", F.col("id_a").alias("doc_id_a"), F.col("id_b").alias("doc_id_b"), "score")


def doc_knn_graph_approx(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every document's most similar other documents, from LSH buckets (approximate)."""
    nb = similarity.approx_neighbors(_doc_vecs(spark, data_dir), n)
    return nb.select(F.col("id").alias("doc_id"), "rank", "neighbor_id", "score")


def doc_score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of all document-pair cosines, from random pairs where there are very many."""
    vecs = _doc_vecs(spark, data_dir).persist()
    ps = [round(i / 100, 2) for i in range(1, 100)]
    few = similarity.pair_count(vecs) <= similarity.SAMPLED_PAIRS
    qs = similarity.pair_quantiles(vecs, ps, exact=False) if few else similarity.sampled_quantiles(vecs, ps)
    vecs.unpersist()
    return small_table(spark, [(float(p), float(s)) for p, s in qs], "p double, score double")


def word2vec_vectors(spark: SparkSession, data_dir: str, size: int = 100, min_count: int = 5,
                     seed: int = 42, partitions: int = 8) -> DataFrame:
    """Learned term embeddings (Spark ML Word2Vec) from the lemma sequences: (term, vector).

    Partitions train side by side and are averaged, so their number is a setting of the model, not of the cluster.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array
    norm = _study(spark, data_dir).normalized().select("terms")
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="terms", outputCol="v",
                   maxIter=1, numPartitions=partitions).fit(norm)
    return w2v.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def word2vec_term_neighbors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each concept-model vocabulary term, its n nearest terms under Word2Vec embeddings."""
    model = _study(spark, data_dir).model()
    vocab = model.vocabulary.select("term_id", "term")
    vecs = word2vec_vectors(spark, data_dir).join(F.broadcast(vocab), "term")
    nb = similarity.neighbors(vecs.select(F.col("term_id").cast("bigint").alias("id"), "vector"), n)
    names = F.broadcast(vocab.select(F.col("term_id").alias("neighbor_id"), F.col("term").alias("neighbor")))
    own = F.broadcast(vocab)
    return (nb.select(F.col("id").cast("int").alias("term_id"), "rank", F.col("neighbor_id").cast("int"), "score")
            .join(own, "term_id").join(names, "neighbor_id")
            .select("term_id", "term", "rank", "neighbor_id", "neighbor", "score"))


def study_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's answers in one table: (section, rank, item, score)."""
    def sec(name, df, item, rank="rank", score="score"):
        return df.select(F.lit(name).alias("section"), F.col(rank).cast("bigint").alias("rank"),
                         item.alias("item"), F.col(score).cast("double").alias("score"))
    parts = [
        sec("important_terms", top_terms(spark, data_dir), F.col("term")),
        sec("important_docs", top_docs(spark, data_dir), F.col("title")),
        sec("similar_term_pairs", term_pairs_most_similar(spark, data_dir),
            F.concat_ws(" ~ ", "term_a", "term_b")),
        sec("similar_doc_pairs", doc_pairs_most_similar(spark, data_dir),
            F.concat_ws(" ~ ", "title_a", "title_b")),
        sec("term_pair_scores", term_pair_score(spark, data_dir), F.concat_ws(" ~ ", "term_a", "term_b"),
            rank="request_id"),
        sec("doc_pair_scores", doc_pair_score(spark, data_dir),
            F.concat_ws(" ~ ", F.col("doc_id_a").cast("string"), F.col("doc_id_b").cast("string")),
            rank="request_id"),
        sec("docs_for_term", docs_for_term(spark, data_dir), F.col("title")),
        sec("category_relatedness", category_relatedness(spark, data_dir).withColumn("rank", F.lit(0)),
            F.concat_ws(" ~ ", "category_a", "category_b"), score="mean_cosine"),
        sec("category_concepts", category_concepts(spark, data_dir),
            F.concat_ws(": ", "category", F.concat(F.lit("concept "), F.col("concept").cast("string")),
                        "top_term"), score="weight"),
        sec("keyword_search", keyword_search_fold_in(spark, data_dir, n=10),
            F.concat_ws(": ", F.col("request_id").cast("string"), "title")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def xml_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports as wiki XML (one folder per category) and read them back into page-revision rows."""
    from conceptspace.session import new_work_dir
    from conceptspace.sources.wiki_xml import page_revision_rows, read_exports, write_exports
    st = _study(spark, data_dir)
    path = new_work_dir(spark, "xml-exports")
    write_exports(st.table("wiki_pages"), st.table("wiki_revisions"), path)
    return page_revision_rows(read_exports(spark, path))


def category_concepts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per category, the n concepts its documents lean on most, with each concept's top term.

    weight is the mean, over the category's documents, of the concept's
    coordinate in the document's unit vector (zero vectors count as zeros).
    It is one partial aggregation per (category, concept) and a per-category
    group limit; no document pairs are formed.
    """
    st = _study(spark, data_dir)
    model = st.model()
    dv = st.titled_doc_vectors(model)
    long = dv.select("category", F.posexplode(unit(F.col("vector"))).alias("concept", "x"))
    means = long.groupBy("category", "concept").agg(F.avg("x").alias("weight"))
    w = Window.partitionBy("category").orderBy(similarity.rank_key(F.col("weight")).desc(), F.col("concept").asc())
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    top_term = concept_top_terms(spark, data_dir, n=1).select("concept", F.col("term").alias("top_term"))
    return ranked.join(F.broadcast(top_term), "concept", "left").select(
        "category", "rank", F.col("concept").cast("int"), "weight", "top_term")
