"""The concept model: vocabulary, concept strengths and both factor matrices.

A model is a set of tables and is immutable once written: ``save`` publishes
it under a new folder name atomically and refuses to overwrite, and every
query reads it without changing it.  Only the m x k term factors and the k
singular values are held on the driver (bounded by the model parameters);
document factors stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.functions.vectors import first
from conceptspace.operators.factorize import Factorization, exact_svd, project_rows, randomized_svd
from conceptspace.operators.weighting import sparse_rows, tfidf_weights, vocabulary_top_n
from conceptspace.session import path_exists, rename_path, small_table


def _sigma_literal(sigma: np.ndarray) -> F.Column:
    return F.array(*[F.lit(float(x)) for x in sigma]).cast("array<double>")


@dataclass
class ConceptModel:
    vocabulary: DataFrame      # term_id, term, total_count, doc_freq, idf
    concepts: DataFrame        # concept, sigma, energy
    term_factors: DataFrame    # term_id, term, vector (unit right singular vectors)
    doc_factors: DataFrame     # doc_id, vector (unit left singular vectors)
    sigma: np.ndarray          # (k,) descending
    v: np.ndarray              # (m, k), row i is term_id i
    cached: tuple = ()         # fit intermediates held in memory until release()

    def release(self) -> None:
        """Unpersist the fit's cached intermediates (call after the model is saved)."""
        for df in self.cached:
            df.unpersist()

    @property
    def n_concepts(self) -> int:
        return int(self.sigma.size)

    def check_concepts(self, c: int | None) -> int:
        if c is None:
            return self.n_concepts
        if c > self.n_concepts:
            raise ValueError(f"c={c} exceeds the model's {self.n_concepts} concepts")
        if c < 0:
            raise ValueError("c must not be negative")
        return int(c)

    def term_vectors(self, c: int | None = None) -> DataFrame:
        """(term_id, term, vector): term factors scaled by concept strength, cut to c concepts."""
        c = self.check_concepts(c)
        vec = F.zip_with(F.col("vector"), _sigma_literal(self.sigma), lambda x, s: x * s)
        return self.term_factors.select("term_id", "term", first(vec, c).alias("vector") if c else
                                        F.array().cast("array<double>").alias("vector"))

    def doc_vectors(self, c: int | None = None) -> DataFrame:
        """(doc_id, vector): document factors scaled by concept strength, cut to c concepts."""
        c = self.check_concepts(c)
        vec = F.zip_with(F.col("vector"), _sigma_literal(self.sigma), lambda x, s: x * s)
        return self.doc_factors.select("doc_id", first(vec, c).alias("vector") if c else
                                       F.array().cast("array<double>").alias("vector"))

    # -- fitting -------------------------------------------------------------------------
    @classmethod
    def fit(cls, counts: DataFrame, doc_ids: DataFrame, n_docs: int, m: int = 1000, k: int = 100,
            method: str = "exact", vocabulary: DataFrame | None = None) -> "ConceptModel":
        """Fit on (doc_id, term, tf) counts over the documents in ``doc_ids``.

        Empty documents (no vocabulary term) are zero rows of the matrix:
        they count in N and get zero factor rows.
        """
        spark = counts.sparkSession
        vocab = vocabulary if vocabulary is not None else vocabulary_top_n(counts, n_docs, m)
        vocab = vocab.persist()
        m_eff = vocab.count()
        k_eff = min(k, m_eff)
        weights = tfidf_weights(counts, vocab)
        rows = sparse_rows(weights).persist()
        n_rows = rows.count()
        if k_eff == 0:
            fac = Factorization(np.zeros(0), np.zeros((m_eff, 0)), 0.0)
        elif method == "randomized":
            fac = randomized_svd(rows, m_eff, k_eff, n_rows=n_rows)
        else:
            fac = exact_svd(rows, m_eff, k_eff, n_rows=n_rows)
        sigma, v = fac.sigma, fac.v
        r = sigma.size
        concepts = small_table(
            spark, [(i, float(sigma[i]), float(sigma[i] ** 2 / fac.frob2) if fac.frob2 > 0 else 0.0) for i in range(r)],
            "concept int, sigma double, energy double")
        terms = vocab.select("term_id", "term").orderBy("term_id").collect()  # m rows
        tf_rows = [(int(t["term_id"]), t["term"], [float(x) for x in v[int(t["term_id"])]]) for t in terms]
        term_factors = small_table(spark, tf_rows, "term_id int, term string, vector array<double>")
        u = project_rows(rows, v, scale=sigma) if r else rows.select("doc_id", F.array().cast("array<double>").alias("vector"))
        zeros = F.array_repeat(F.lit(0.0), r).cast("array<double>")
        doc_factors = (doc_ids.select("doc_id").join(u, "doc_id", "left")
                       .select("doc_id", F.coalesce(F.col("vector"), zeros).alias("vector")))
        return cls(vocab, concepts, term_factors, doc_factors, sigma, v, (vocab, rows))

    # -- persistence ---------------------------------------------------------------------
    def save(self, path: str) -> "ConceptModel":
        """Write the model once under ``path``; an existing model is never modified."""
        spark = self.vocabulary.sparkSession
        if path_exists(spark, path):
            raise FileExistsError(f"a saved model already exists at {path}")
        tmp = f"{path}.writing-{np.random.default_rng().integers(1 << 40):x}"
        self.vocabulary.write.parquet(f"{tmp}/vocabulary")
        self.concepts.coalesce(1).write.parquet(f"{tmp}/concepts")
        self.term_factors.write.parquet(f"{tmp}/term_factors")
        self.doc_factors.write.parquet(f"{tmp}/doc_factors")
        if not rename_path(spark, tmp, path):
            if not path_exists(spark, path):
                raise OSError(f"could not publish model at {path}")
            return ConceptModel.load(spark, path)  # another writer published first; read its model
        # The saved tables with the singular values and term factors already in memory.
        return ConceptModel(*(spark.read.parquet(f"{path}/{name}") for name in
                              ("vocabulary", "concepts", "term_factors", "doc_factors")), self.sigma, self.v)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConceptModel":
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        concepts = spark.read.parquet(f"{path}/concepts")
        term_factors = spark.read.parquet(f"{path}/term_factors")
        doc_factors = spark.read.parquet(f"{path}/doc_factors")
        crow = concepts.orderBy("concept").collect()  # k rows
        sigma = np.array([r["sigma"] for r in crow], dtype=np.float64)
        trow = term_factors.orderBy("term_id").collect()  # m rows
        v = np.array([r["vector"] for r in trow], dtype=np.float64).reshape(len(trow), sigma.size)
        return cls(vocabulary, concepts, term_factors, doc_factors, sigma, v)
