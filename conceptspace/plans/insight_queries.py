"""Jobs that look behind the study: noise in its terms, unseen relations, topics across categories, ageing models and bias.

Like all jobs, they take ``(spark, data_dir, ...)``, and a :class:`Study` can take the place of ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conceptspace.functions.text import token_array, without_tail
from conceptspace.functions.vectors import dot, norm, unit
from conceptspace.model import ConceptModel
from conceptspace.operators.corpus import distinct_pages
from conceptspace.operators.factorize import ROWS_PER_PRODUCT, exact_svd, sparse_product, task_inputs
from conceptspace.operators.normalize import normalize_documents, stop_list, token_lemmas
from conceptspace.operators.similarity import RANK_DECIMALS, unit_rows
from conceptspace.operators.weighting import sparse_rows, term_counts
from conceptspace.plans.relation_queries import utc_year, yearly_texts
from conceptspace.plans.study import Study, write_once
from conceptspace.session import broadcast_if_small, checkpoint_root, path_exists, small_table


# -- markup ------------------------------------------------------------------------------

def clean_text_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """What markup does to the study: each term's count and importance with and without it.

    A term with a rank only in the original model was noise. The model of the cleaned texts is saved beside the others, and
    ``Study.open(..., clean_markup=True)`` gives it to other jobs.
    """
    raw = Study.open(spark, data_dir, clean_markup=False)
    clean = Study.open(spark, raw, clean_markup=True)

    def ranked(st: Study, side: str) -> DataFrame:
        lengths = st.model().term_vectors().select("term", "term_id", F.round(norm(F.col("vector")), 6).alias("length"))
        # The window sees the m terms of the vocabulary
        return lengths.select("term", F.row_number().over(Window.orderBy(F.desc("length"), "term_id")).alias(f"{side}_rank"))

    terms = ranked(raw, "raw").join(ranked(clean, "clean"), "term", "full")
    for st, side in ((raw, "raw"), (clean, "clean")):
        counted = (st.counts().join(F.broadcast(terms.select("term")), "term", "left_semi")
                   .groupBy("term").agg(F.sum("tf").alias(f"{side}_count")))
        terms = terms.join(counted, "term", "left")
    count = lambda side: F.coalesce(f"{side}_count", F.lit(0)).cast("bigint").alias(f"{side}_count")
    return terms.select("term", count("raw"), count("clean"), "raw_rank", "clean_rank")


# -- unseen relations --------------------------------------------------------------------

def terms_that_meet(rows: DataFrame, m: int, n_rows: int) -> np.ndarray:
    """Which of m terms share a document, as an m x m table; its diagonal tells which terms occur at all.

    ``rows`` holds ``term_ids`` per document. Each task sends one bit per pair of terms, and Spark merges the bits.
    """
    if not m:
        return np.zeros((0, 0), bool)
    words = -(-m // 64)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met = np.zeros((m, 64 * words), bool)
        for pdf in batches:
            for start in range(0, len(pdf), 4096):
                ids = pdf["term_ids"].iloc[start:start + 4096].to_list()
                held = np.zeros((len(ids), m), np.float32)
                held[np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids)] = 1
                met[:, :m] |= held.T @ held > 0
        bits = np.packbits(met, axis=1, bitorder="little").view("<i8")
        term, word = np.nonzero(bits)
        yield pd.DataFrame({"term_id": term.astype(np.int32), "word": word.astype(np.int32), "bits": bits[term, word]})

    merged = (task_inputs(rows.select("term_ids"), n_rows)[0].mapInPandas(meet, "term_id int, word int, bits long")
              .groupBy("term_id", "word").agg(F.bit_or("bits").alias("bits")).toPandas())  # at most m * m / 64 rows
    bits = np.zeros((m, words), "<i8")
    bits[merged["term_id"], merged["word"]] = merged["bits"]
    return np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little")[:, :m].astype(bool)


def hidden_connections(spark: SparkSession, data_dir: str, n: int = 200, links: int = 5) -> DataFrame:
    """The n most related pairs of terms that no article uses together, with the terms that link them best.

    A linking term shares articles with both terms of the pair. Redirect pages are no articles.
    """
    st = Study.open(spark, data_dir)
    model = st.model()
    redirects = distinct_pages(st.table("wiki_pages")).where("redirect_title is not null").select("page_id", "category")
    articles = st.corpus().select("doc_id", "page_id", "category").join(redirects, ["page_id", "category"], "left_anti")
    ids = F.broadcast(model.vocabulary.select("term", "term_id"))
    rows = (st.counts().join(ids, "term").join(articles.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.collect_list("term_id").alias("term_ids")))
    m = len(model.v)
    met = terms_that_meet(rows, m, st.n_docs())
    names = [r["term"] for r in model.vocabulary.orderBy("term_id").select("term").collect()]  # m rows
    vectors = unit_rows(model.v * model.sigma).reshape(m, -1)
    score = np.round(vectors @ vectors.T, 6) + 0.0
    used = met.diagonal()
    a, b = np.nonzero(np.triu(~met & used & used[:, None], 1))
    best = np.lexsort((b, a, -score[a, b]))[:n]
    out = []
    for rank, (i, j) in enumerate(zip(a[best].tolist(), b[best].tolist()), 1):
        strength = np.where(met[i] & met[j], np.minimum(score[i], score[j]), 0.0)
        linking = [x for x in np.argsort(-strength, kind="stable")[:links].tolist() if strength[x] > 0]
        found = [(names[x], float(strength[x])) for x in linking] or [(None, None)]
        out += [(rank, names[i], names[j], float(score[i, j]), place, *link) for place, link in enumerate(found, 1)]
    return small_table(spark, out, "rank int, term_a string, term_b string, score double, link_rank int, link string, strength double")


# -- topics ------------------------------------------------------------------------------

def topic_centres(grouped: DataFrame) -> pd.DataFrame:
    """(found, documents, first_doc, centre) per topic of (doc_id, found, vector), largest topic first."""
    topics = grouped.groupBy("found").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_doc"),
                                          Summarizer.mean(F.col("vector")).alias("centre")).toPandas()  # one row per topic
    return topics.sort_values(["documents", "first_doc"], ascending=[False, True], ignore_index=True)


def group_by_direction(docs: DataFrame, model: ConceptModel, topics: int, n_words: int = 5, seed: int = 11) -> DataFrame:
    """(doc_id, title, category, topic, label, score): documents in at most ``topics`` groups by the direction of their vectors."""
    spark = docs.sparkSession
    unit_docs = docs.where(norm(F.col("vector")) > 0).withColumn("vector", array_to_vector(unit(F.col("vector"))))
    if unit_docs.isEmpty():
        return unit_docs.select("doc_id", "title", "category", F.lit(0).alias("topic"), F.lit("").alias("label"), F.lit(0.0).alias("score"))
    means = KMeans(k=topics, distanceMeasure="cosine", featuresCol="vector", predictionCol="found", maxIter=100, tol=1e-7, seed=seed)
    grouped = means.fit(unit_docs).transform(unit_docs)
    names = [r["term"] for r in model.vocabulary.orderBy("term_id").select("term").collect()]  # m rows
    rows = []
    for topic, t in topic_centres(grouped).iterrows():
        centre = t["centre"].toArray()
        words = np.argsort(-np.round(model.v @ centre, RANK_DECIMALS), kind="stable")[:n_words]
        rows.append((int(t["found"]), topic, ", ".join(names[i] for i in words), (centre / (np.linalg.norm(centre) or 1.0)).tolist()))
    about = F.broadcast(small_table(spark, rows, "found int, topic int, label string, centre array<double>"))
    return grouped.join(about, "found").select("doc_id", "title", "category", "topic", "label",
                                               dot(vector_to_array("vector"), F.col("centre")).alias("score"))


def discover_topics(spark: SparkSession, data_dir: str, topics: int = 20) -> DataFrame:
    """Every document's topic, found from the texts alone, with the terms that describe it.

    The topics are saved with the study: :func:`topics_by_category` counts their documents per category.
    """
    st = Study.open(spark, data_dir)
    path = f"{st.store}/topics-{topics}-m{st.settings.m}-k{st.settings.k}"
    if not path_exists(spark, f"{path}/documents"):
        write_once(group_by_direction(st.titled_doc_vectors(st.model()), st.model(), topics), f"{path}/documents")
    found = spark.read.parquet(f"{path}/documents")
    write_once(found.groupBy("topic", "label", "category").agg(F.count(F.lit(1)).alias("documents")), f"{path}/categories")
    return found


def topics_by_category(spark: SparkSession, data_dir: str, topics: int = 20) -> DataFrame:
    """(topic, label, category, documents): how the topics cut across the categories."""
    st = Study.open(spark, data_dir)
    discover_topics(spark, st, topics)
    return spark.read.parquet(f"{st.store}/topics-{topics}-m{st.settings.m}-k{st.settings.k}/categories")


# -- ageing ------------------------------------------------------------------------------

def yearly_vocabularies(stats: DataFrame, n_docs: dict[int, int], m: int) -> pd.DataFrame:
    """(year, term, term_id, idf): the m most frequent terms of each year's corpus, ties by term."""
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_count"), "term"))
    top = stats.withColumn("place", place).where(F.col("place") <= m).select("year", "term", "place", "doc_freq").toPandas()  # m rows a year
    top["term_id"] = top["place"] - 1
    top["idf"] = np.log((top["year"].map(n_docs).astype(float) + 1) / (top["doc_freq"] + 1))
    return top.sort_values(["year", "term_id"], ignore_index=True)


def flat_rows(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sizes of some sparse rows and all their ids and weights, one after the other."""
    size = pdf["term_ids"].map(len).to_numpy()
    return size, np.concatenate(pdf["term_ids"].to_list()), np.concatenate(pdf["weights"].to_list())


def model_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model fitted at the end of one year covers the corpus of that and each later year.

    ``term_share`` is the part of all term occurrences that its vocabulary knows, ``energy_share`` the part of the weighted
    documents that its concepts keep. A text that stands for several years is tokenized once and scored once per model.
    """
    st = Study.open(spark, data_dir)
    pages, revisions = st.table("wiki_pages"), st.table("wiki_revisions")
    if st.settings.categories is not None:
        pages = pages.where(F.col("category").isin(*st.settings.categories))
    checkpoint_root(spark)
    never = 1 << 30
    texts = (yearly_texts(pages, revisions).where("year is not null").withColumn("until", F.coalesce("until", F.lit(never)))
             .withColumn("doc_id", F.monotonically_increasing_id()).checkpoint())
    spans = texts.select("doc_id", F.col("year").alias("since"), "until")
    counts = term_counts(normalize_documents(texts.select("doc_id", "text"), st.lexicons(), keep_columns=(), **st.term_rules())).checkpoint()
    years = sorted(r[0] for r in revisions.where("rev_ts is not null").select(utc_year(F.col("rev_ts"))).distinct().collect())  # a few
    standing = F.explode(F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: (y >= F.col("since")) & (y < F.col("until")))).alias("year")
    n_docs = {r["year"]: r["count"] for r in spans.select(standing).groupBy("year").count().collect()}
    stats = (counts.join(spans, "doc_id").groupBy("term", "since", "until").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("docs"))
             .select("term", "tf", "docs", standing).groupBy("term", "year").agg(F.sum("tf").alias("total_count"), F.sum("docs").alias("doc_freq"))
             .checkpoint())
    vocabularies = yearly_vocabularies(stats, n_docs, st.settings.m)
    known = {term: i for i, term in enumerate(sorted(set(vocabularies["term"])))}
    ids = F.broadcast(small_table(spark, list(known.items()), "term string, term_id int"))
    rows = sparse_rows(counts.join(ids, "term"), "tf").join(spans, "doc_id").checkpoint()

    models: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for year, own in vocabularies.groupby("year"):
        # The last place stands for terms that the year's vocabulary lacks
        column, idf = np.full(len(known), len(own)), np.append(own["idf"].to_numpy(), 0.0)
        column[own["term"].map(known)] = own["term_id"]

        def weigh(batches: Iterator[pd.DataFrame], column: np.ndarray = column, idf: np.ndarray = idf) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                if len(pdf):
                    size, places, tf = flat_rows(pdf)
                    places, cuts = column[places], np.cumsum(size)[:-1]
                    inside = places < len(idf) - 1
                    yield pd.DataFrame({"term_ids": [x[i] for x, i in zip(np.split(places, cuts), np.split(inside, cuts))],
                                        "weights": [x[i] for x, i in zip(np.split(tf * idf[places], cuts), np.split(inside, cuts))]})

        corpus = rows.where((F.col("since") <= int(year)) & (F.col("until") > int(year))).select("term_ids", "weights")
        v = exact_svd(corpus.mapInPandas(weigh, "term_ids array<int>, weights array<double>"), len(own), min(st.settings.k, len(own)), n_docs[year]).v
        models[int(year)] = column, idf, np.vstack([v, np.zeros(v.shape[1])])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_PRODUCT):
                pdf = batch.iloc[start:start + ROWS_PER_PRODUCT]
                size, places, tf = flat_rows(pdf)
                for year, (column, idf, v) in models.items():
                    own = column[places]
                    weights = tf * idf[own]
                    found = pd.DataFrame({"model_year": year, "since": pdf["since"].to_numpy(), "until": pdf["until"].to_numpy(),
                                          "kept": (sparse_product(own, weights, size, v) ** 2).sum(1),
                                          "whole": np.add.reduceat(weights**2, np.cumsum(size) - size)})
                    yield found.groupby(["model_year", "since", "until"], as_index=False).sum()

    judged = (rows.select("since", "until", "term_ids", "weights").mapInPandas(judge, "model_year int, since int, until int, kept double, whole double")
              .groupBy("model_year", "since", "until").agg(F.sum("kept").alias("kept"), F.sum("whole").alias("whole"))
              .select("model_year", "kept", "whole", standing).groupBy("model_year", "year").agg(F.sum("kept"), F.sum("whole")))
    energy = {(r[0], r[1]): r[2] / r[3] for r in judged.collect() if r[3]}  # one row per pair of years
    vocabulary = F.broadcast(small_table(spark, vocabularies[["year", "term"]].rename(columns={"year": "model_year"}), "model_year int, term string"))
    covered = {(r[0], r[1]): r[2] for r in stats.join(vocabulary, "term").groupBy("model_year", "year").agg(F.sum("total_count")).collect()}
    total = {r[0]: r[1] for r in stats.groupBy("year").agg(F.sum("total_count")).collect()}
    out = [(a, b, n_docs[b], covered.get((a, b), 0) / total[b] if total.get(b) else None, energy.get((a, b)))
           for a in sorted(n_docs) for b in sorted(n_docs) if a <= b]
    return small_table(spark, out, "model_year int, corpus_year int, documents long, term_share double, energy_share double")


# -- editors -----------------------------------------------------------------------------

def revision_moment() -> Column:
    """``rev_ts`` and ``rev_id`` as one number that orders revisions; unlike a struct, hash aggregation can keep its extremes."""
    return (F.unix_micros("rev_ts").cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col("rev_id")).cast("decimal(38,0)")


def editor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each article's wording came from a single editor, and the mean of that in its category.

    A term is credited to the editor of the page's first revision that has it, so restoring a text earns nothing. One pass
    over the revisions keeps the first and last use of every token of a page; the last one tells whether it still stands.
    """
    st = Study.open(spark, data_dir)
    lex = st.lexicons()
    checkpoint_root(spark)
    revisions = st.table("wiki_revisions").where("page_id is not null and rev_ts is not null").withColumn("moment", revision_moment())
    text = F.col("text") if st.settings.keep_tail else without_tail(F.col("text"))
    uses = (revisions.select("page_id", "moment", F.explode(F.array_distinct(token_array(text))).alias("token"))
            .groupBy("page_id", "token").agg(F.min("moment").alias("first"), F.max("moment").alias("last"))
            .join(stop_list(lex.stop_words, lex.is_small("stop_words")), "token", "left_anti").checkpoint())
    lemmas = token_lemmas(uses.select("token").distinct(), lex, st.term_rules()["tag_map"]).select("token", "lemma").checkpoint()
    latest = revisions.groupBy("page_id").agg(F.max("moment").alias("last"))
    terms = (uses.join(broadcast_if_small(lemmas), "token").groupBy("page_id", "lemma").agg(F.min("first").alias("moment"), F.max("last").alias("last"))
             .join(latest, ["page_id", "last"], "left_semi"))
    name = F.when(F.col("contributor_id").isNull(), F.col("contributor_name"))
    editors = revisions.select("page_id", "moment", F.col("contributor_id").alias("id"), name.alias("name")).dropDuplicates(["page_id", "moment"])
    credited = (terms.groupBy("page_id", "moment").agg(F.count(F.lit(1)).alias("terms")).join(editors, ["page_id", "moment"])
                .groupBy("page_id", "id", "name").agg(F.sum("terms").alias("terms")))
    known = F.col("id").isNotNull() | F.col("name").isNotNull()
    shares = credited.groupBy("page_id").agg(F.sum("terms").alias("terms"), F.count_if(known).alias("editors"),
                                             (F.coalesce(F.max(F.when(known, F.col("terms"))), F.lit(0)) / F.sum("terms")).alias("top_share"))
    found = st.corpus().select("doc_id", "page_id", "title", "category").join(shares, "page_id").checkpoint()
    means = found.groupBy("category").agg(F.avg("top_share").alias("category_share"))
    return found.join(means, "category").select("doc_id", "title", "category", "terms", "editors", "top_share", "category_share")
