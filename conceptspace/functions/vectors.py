"""Column expressions over dense vectors stored as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; 0.0 when either is all zeros, null when either is null."""
    score = F.try_divide(dot(a, b), norm(a) * norm(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(score, F.lit(0.0)))


def cosine_of_pair(a: Column, b: Column, same: Column) -> Column:
    """Cosine of two vectors, exactly 1.0 when both sides are the same nonzero item."""
    score = cosine(a, b)
    return F.when(same & (score != 0), F.lit(1.0)).otherwise(score)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                              lambda acc, x: acc + x))


def manhattan(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def scale_by(a: Column, s: Column) -> Column:
    """Element-wise product with a second vector (used for ``V·S``)."""
    return F.zip_with(a, s, lambda x, y: x * y)


def first(a: Column, c: int) -> Column:
    return F.slice(a, 1, c)


def unit(a: Column) -> Column:
    """``a / |a|``; a zero vector stays all zeros."""
    n = norm(a)
    return F.transform(a, lambda x: F.when(n > 0, x / n).otherwise(F.lit(0.0)))


# Named pair metrics over concept vectors.
METRICS = {"cosine": cosine, "euclidean": euclidean, "manhattan": manhattan, "dot": dot}


def metric_column(metric, a: Column, b: Column) -> Column:
    """Apply a metric given by name (see METRICS) or as a ``(Column, Column) -> Column`` function."""
    if callable(metric):
        return metric(a, b)
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {sorted(METRICS)} or a function")
    return METRICS[metric](a, b)
