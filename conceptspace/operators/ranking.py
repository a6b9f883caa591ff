"""Importance rankings in concept space: vector norms, per-concept loadings,
largest coordinates and reconstructed term weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conceptspace.functions.vectors import dot, norm
from conceptspace.operators.similarity import rank_key


def _top(scored: DataFrame, n: int, id_col: str, score_col: str = "score") -> DataFrame:
    order = [rank_key(F.col(score_col)).desc(), F.col(id_col).asc()]
    top = scored.orderBy(*order).limit(n)
    # The window below sees at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_norm(vecs: DataFrame, n: int, id_col: str) -> DataFrame:
    """The n rows with the longest vectors: (rank, id, score)."""
    scored = vecs.select(id_col, norm(F.col("vector")).alias("score"))
    return _top(scored, n, id_col).select("rank", id_col, "score")


def top_by_max(vecs: DataFrame, n: int, id_col: str) -> DataFrame:
    """The n rows with the largest single coordinate: (rank, id, score)."""
    scored = vecs.select(id_col, F.array_max("vector").alias("score")).where(F.col("score").isNotNull())
    return _top(scored, n, id_col).select("rank", id_col, "score")


def concept_top(factors: DataFrame, n: int, id_col: str) -> DataFrame:
    """Per concept, the n rows with the largest signed loading: (concept, rank, id, loading).

    Ranking is a per-concept ``row_number() <= n``, which Spark runs as a
    group limit on each map task before the shuffle, so each task sends at
    most n rows per concept.
    """
    long = factors.select(id_col, F.posexplode("vector").alias("concept", "loading"))
    w = Window.partitionBy("concept").orderBy(rank_key(F.col("loading")).desc(), F.col(id_col).asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("concept").cast("int"), F.col("rank").cast("int"), id_col, "loading")


def reconstructed_scores(vecs: DataFrame, direction: np.ndarray, sigma0: float, id_col: str) -> DataFrame:
    """(id, score): each vector dotted with ``direction`` and divided by the largest sigma."""
    lit = F.array(*[F.lit(float(x)) for x in direction]).cast("array<double>")
    scale = 1.0 / sigma0 if sigma0 > 0 else 0.0
    return vecs.select(id_col, (dot(F.col("vector"), lit) * F.lit(scale)).alias("score"))


def top_scored(scored: DataFrame, n: int, id_col: str) -> DataFrame:
    return _top(scored, n, id_col)
