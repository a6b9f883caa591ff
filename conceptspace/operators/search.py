"""Keyword search in concept space by folding queries into a fitted model.

A query's vector is the sum over its vocabulary terms of tf x idf x the
term's unscaled factor row — the same map that takes a document's TF-IDF row
to its document vector — so queries and documents are compared by cosine
without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.functions.vectors import norm
from conceptspace.model import ConceptModel
from conceptspace.operators.factorize import project_rows
from conceptspace.operators.similarity import search
from conceptspace.operators.weighting import sparse_rows


def query_weights(query_terms: DataFrame, vocabulary: DataFrame, id_col: str = "qid") -> DataFrame:
    """(qid, term_id, weight): tf x idf of each vocabulary term of each query."""
    counts = (query_terms.select(F.col(id_col).alias("doc_id"), F.explode("terms").alias("term"))
              .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    v = F.broadcast(vocabulary.select("term", "term_id", "idf"))
    return counts.join(v, "term").select("doc_id", "term_id", (F.col("tf") * F.col("idf")).alias("weight"))


def fold_in(model: ConceptModel, query_terms: DataFrame, id_col: str = "qid") -> DataFrame:
    """(qid, vector): concept-space vectors of term lists; queries without vocabulary terms are absent."""
    rows = sparse_rows(query_weights(query_terms, model.vocabulary, id_col))
    return project_rows(rows, model.v).withColumnRenamed("doc_id", id_col)


def rank_documents(model: ConceptModel, query_terms: DataFrame, doc_vectors: DataFrame, n: int,
                   id_col: str = "qid") -> DataFrame:
    """(qid, rank, doc_id, score): the n best documents per query; zero queries give no rows."""
    qv = fold_in(model, query_terms, id_col).where(norm(F.col("vector")) > 0)
    hits = search(qv.select(F.col(id_col).alias("qid"), "vector"),
                  doc_vectors.select(F.col("doc_id").alias("id"), "vector"), n)
    return hits.select(F.col("qid").alias(id_col), "rank", F.col("id").alias("doc_id"), "score")
