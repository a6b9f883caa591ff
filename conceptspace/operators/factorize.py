"""Truncated SVD of a distributed sparse matrix given as sparse rows.

Exact fit (tall-skinny QR): every partition reduces its rows to an m x m
triangular factor R with NumPy; the factors are combined by repeated QR in a
tree of grouped stages (each group holds at most ``fan_in`` factors); only the
final m x m factor reaches the driver, where its SVD gives the singular values
and right singular vectors of the whole matrix.  The driver never holds more
than m x m numbers, whatever the number of rows.  This is as accurate as an
SVD of the matrix itself (no squaring of the condition number, unlike forming
AᵀA).

Randomized fit: subspace iteration with an m x l sketch (l = k + oversampling);
each pass is one distributed product ``Aᵀ(A Q)`` summed in the same tree, and
the driver holds m x l numbers. Products read only the entries that the sparse rows have.

Projection ``A·V`` (document vectors) runs per partition with the m x k
factor matrix shipped to the tasks; its size is bounded by m·k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.session import small_table

# Relative cut below which singular values are treated as zero.
RELATIVE_CUTOFF = 1e-6
ROWS_PER_CHUNK = 2048  # made dense together; a QR holds about four copies of them
ROWS_PER_PRODUCT = 512
ENTRIES_AT_ONCE = 100_000  # matrix entries that one sparse product takes
FAN_IN = 4  # m x m factors that a task merges
# Rows each task reduces to one R factor (or one partial product).  Fewer,
# fuller tasks mean fewer m x m factors to merge; at scale there are still
# as many tasks as the data needs.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Factorization:
    sigma: np.ndarray          # (r,) descending
    v: np.ndarray              # (m, r) orthonormal columns, signs fixed
    frob2: float               # squared Frobenius norm of the matrix


def fix_signs(v: np.ndarray) -> np.ndarray:
    """Make each column's largest-magnitude entry positive (first index on ties)."""
    if v.size == 0:
        return v
    idx = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[idx, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return v * signs


def dense_chunk(term_ids, weights, m: int) -> np.ndarray:
    out = np.zeros((len(term_ids), m))
    for i, (ids, ws) in enumerate(zip(term_ids, weights)):
        if ids is not None and len(ids):
            out[i, np.asarray(ids, dtype=np.int64)] = np.asarray(ws, dtype=np.float64)
    return out


def iter_dense(batches, m: int):
    for pdf in batches:
        for start in range(0, len(pdf), ROWS_PER_CHUNK):
            part = pdf.iloc[start:start + ROWS_PER_CHUNK]
            yield part, dense_chunk(part["term_ids"], part["weights"], m)


def _r_factor(stack: np.ndarray) -> np.ndarray:
    return np.linalg.qr(stack, mode="r")


def r_of_rows(batches, m: int) -> tuple[np.ndarray | None, float]:
    """The R factor of all sparse rows in ``batches`` (None without rows) and their squared norm, a few rows at a time."""
    r, frob2 = None, 0.0
    for _, block in iter_dense(batches, m):
        frob2 += float(np.vdot(block, block))
        r = _r_factor(block if r is None else np.vstack([r, block]))
    return r, frob2


def _partition_r(m: int):
    from pyspark import TaskContext

    def run(batches):
        r, frob2 = r_of_rows(batches, m)
        if r is not None:
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"grp": np.full(r.shape[0], part, dtype=np.int64),
                                "row": np.arange(r.shape[0], dtype=np.int64),
                                "vals": list(r), "frob2": np.full(r.shape[0], frob2)})
    return run


def _combine_r(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["src", "row"])
    r = np.zeros((0, len(pdf["vals"].iloc[0])))
    for _, own in pdf.groupby("src"):  # one after the other, since a QR holds copies of what it takes
        r = _r_factor(np.vstack([r, *own["vals"]]))
    frob2 = float(pdf.groupby("src")["frob2"].first().sum())
    grp = int(pdf["grp"].iloc[0])
    return pd.DataFrame({"grp": np.full(r.shape[0], grp, dtype=np.int64),
                         "row": np.arange(r.shape[0], dtype=np.int64),
                         "vals": list(r), "frob2": np.full(r.shape[0], frob2)})


FACTOR_SCHEMA = "grp bigint, row bigint, vals array<double>, frob2 double"


def _tree_reduce(level: DataFrame, n_groups: int, combine) -> DataFrame:
    """Combine per-partition factors in a tree; each group sees <= FAN_IN factors."""
    while n_groups > 1:
        level = level.select(F.col("grp").alias("src"), (F.col("grp") / FAN_IN).cast("bigint").alias("grp"),
                             "row", "vals", "frob2")
        level = level.groupBy("grp").applyInPandas(combine, FACTOR_SCHEMA)
        n_groups = (n_groups + FAN_IN - 1) // FAN_IN
    return level


def task_inputs(rows: DataFrame, n_rows: int | None) -> tuple[DataFrame, int]:
    """Merge small partitions (no shuffle) so each task reduces about ROWS_PER_TASK rows."""
    parts = max(1, rows.rdd.getNumPartitions())
    if n_rows is not None:
        want = max(1, -(-n_rows // ROWS_PER_TASK))
        if want < parts:
            return rows.coalesce(want), want
    return rows, parts


def tsqr(rows: DataFrame, m: int, n_rows: int | None = None) -> tuple[np.ndarray, float]:
    """The R factor (<= m x m) of the matrix given by sparse rows, and its squared norm."""
    rows, parts = task_inputs(rows.select("term_ids", "weights"), n_rows)
    level = rows.mapInPandas(_partition_r(m), FACTOR_SCHEMA)
    final = _tree_reduce(level, parts, _combine_r)
    pdf = final.toPandas()
    if pdf.empty:
        return np.zeros((0, m)), 0.0
    if pdf["grp"].nunique() > 1:
        pdf = _combine_r(pdf.assign(src=pdf["grp"], grp=0))
    pdf = pdf.sort_values("row")
    return np.vstack(pdf["vals"].to_numpy()), float(pdf["frob2"].iloc[0])


def keep_concepts(sigma: np.ndarray, k: int) -> int:
    if sigma.size == 0 or sigma[0] <= 0:
        return 0
    keep = int(np.sum(sigma >= RELATIVE_CUTOFF * sigma[0]))
    return min(k, keep)


def exact_svd(rows: DataFrame, m: int, k: int, n_rows: int | None = None) -> Factorization:
    """Top-k singular values and right singular vectors of the sparse-row matrix."""
    if k > m:
        raise ValueError(f"k={k} concepts exceed the m={m} columns of the matrix")
    r, frob2 = tsqr(rows, m, n_rows)
    if r.shape[0] == 0:
        return Factorization(np.zeros(0), np.zeros((m, 0)), frob2)
    _, s, vt = np.linalg.svd(r, full_matrices=False)
    keep = keep_concepts(s, k)
    return Factorization(s[:keep], fix_signs(vt[:keep].T.copy()), frob2)


def factor_sizes(r: np.ndarray, sizes: tuple[int, ...], k: int) -> dict[int, Factorization]:
    """Factorizations of the first m columns for each m in ``sizes``, from the R factor of the whole matrix.

    R is upper triangular, so its top left part is the R factor of those columns.
    """
    out = {}
    for m in sizes:
        part = r[:m, :m]
        _, s, vt = np.linalg.svd(part, full_matrices=False) if part.size else (None, np.zeros(0), np.zeros((0, part.shape[1])))
        keep = keep_concepts(s, k)
        out[m] = Factorization(s[:keep], fix_signs(vt[:keep].T.copy()), float((part**2).sum()))
    return out


def sparse_product(ids: np.ndarray, weights: np.ndarray, size: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``A Q`` for the rows of A that hold ``size`` entries each; only those entries are read."""
    out = np.zeros((len(size), q.shape[1]))
    first, held = np.cumsum(size) - size, size > 0
    if held.any():
        out[held] = np.add.reduceat(q[ids] * weights[:, None], first[held], axis=0)
    return out


def _gram_times(m: int, q: np.ndarray):
    """``Aᵀ (A Q)`` of each task's rows, as one row per column of A that they have."""
    from pyspark import TaskContext

    def run(batches):
        acc, frob2, columns = np.zeros((0, q.shape[1])), 0.0, np.zeros(0, np.int64)
        for pdf in batches:
            sizes = np.array([0 if x is None else len(x) for x in pdf["term_ids"]])
            for rows in np.split(np.arange(len(pdf)), np.flatnonzero(np.diff(np.cumsum(sizes) // ENTRIES_AT_ONCE)) + 1):
                size = sizes[rows]
                if not size.sum():
                    continue
                ids = np.concatenate([np.asarray(x, np.int64) for x in pdf["term_ids"].iloc[rows[size > 0]]])
                w = np.concatenate([np.asarray(x, np.float64) for x in pdf["weights"].iloc[rows[size > 0]]])
                frob2 += float(w @ w)
                back = sparse_product(ids, w, size, q)[np.repeat(np.arange(len(size)), size)] * w[:, None]
                order = np.argsort(ids, kind="stable")
                first = np.flatnonzero(np.diff(ids[order], prepend=-1))
                own = np.union1d(columns, ids)
                grown = np.zeros((len(own), q.shape[1]))
                grown[np.searchsorted(own, columns)] = acc
                grown[np.searchsorted(own, ids[order][first])] += np.add.reduceat(back[order], first, axis=0)
                columns, acc = own, grown
        if len(columns):
            yield pd.DataFrame({"grp": np.full(len(columns), TaskContext.get().partitionId(), dtype=np.int64), "row": columns,
                                "vals": list(acc), "frob2": np.full(len(columns), frob2)})
    return run


def _sum_factors(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["src", "row"])  # fixed summation order, so retries give the same bits
    grp = int(pdf["grp"].iloc[0])
    frob2 = float(pdf.groupby("src")["frob2"].first().sum())
    summed = pdf.groupby("row")["vals"].apply(lambda s: np.sum(np.vstack(s.to_numpy()), axis=0))
    return pd.DataFrame({"grp": np.full(len(summed), grp, dtype=np.int64),
                         "row": summed.index.to_numpy(dtype=np.int64),
                         "vals": list(summed.to_numpy()), "frob2": np.full(len(summed), frob2)})


def _distributed_gram_times(rows: DataFrame, m: int, q: np.ndarray,
                            n_rows: int | None = None) -> tuple[np.ndarray, float]:
    rows, parts = task_inputs(rows.select("term_ids", "weights"), n_rows)
    level = rows.mapInPandas(_gram_times(m, q), FACTOR_SCHEMA)
    pdf = _tree_reduce(level, parts, _sum_factors).toPandas()
    if pdf.empty:
        return np.zeros((m, q.shape[1])), 0.0
    if pdf["grp"].nunique() > 1:
        pdf = _sum_factors(pdf.assign(src=pdf["grp"], grp=0))
    out = np.zeros((m, q.shape[1]))
    out[pdf["row"]] = np.vstack(pdf["vals"].to_numpy())
    return out, float(pdf["frob2"].iloc[0])


def randomized_svd(rows: DataFrame, m: int, k: int, oversample: int | None = None,
                   power_iters: int = 4, seed: int = 7, n_rows: int | None = None) -> Factorization:
    """Approximate top-k SVD by randomized subspace iteration on ``AᵀA``.

    Each iteration is one distributed pass computing ``Aᵀ(A Q)`` (m x l);
    the driver orthonormalizes it.  The final Rayleigh-Ritz step takes the
    eigen-decomposition of the l x l matrix ``Qᵀ AᵀA Q``.
    """
    if k > m:
        raise ValueError(f"k={k} concepts exceed the m={m} columns of the matrix")
    l = min(m, k + (oversample if oversample is not None else max(10, k)))
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((m, l)))
    frob2 = 0.0
    for _ in range(power_iters):
        z, frob2 = _distributed_gram_times(rows, m, q, n_rows)
        q, _ = np.linalg.qr(z)
    z, frob2 = _distributed_gram_times(rows, m, q, n_rows)
    small = q.T @ z
    small = (small + small.T) / 2.0
    evals, evecs = np.linalg.eigh(small)
    order = np.argsort(evals)[::-1]
    evals = np.clip(evals[order], 0.0, None)
    s = np.sqrt(evals)
    v = q @ evecs[:, order]
    keep = keep_concepts(s, k)
    return Factorization(s[:keep], fix_signs(v[:, :keep].copy()), frob2)


def project_rows(rows: DataFrame, v: np.ndarray, scale: np.ndarray | None = None,
                 id_col: str = "doc_id") -> DataFrame:
    """(id, vector): each sparse row times ``v`` (m x r), optionally divided by ``scale``.

    ``v`` travels with the task closure; its size is m x r doubles, bounded by
    the model parameters, never by the number of rows.
    """
    m, r = v.shape
    inv = None if scale is None else np.where(scale > 0, 1.0 / np.where(scale > 0, scale, 1.0), 0.0)

    def project(part: pd.DataFrame) -> np.ndarray:
        size = np.array([0 if x is None else len(x) for x in part["term_ids"]])
        ids, w = (np.concatenate([np.zeros(0), *part[c][size > 0]]) for c in ("term_ids", "weights"))
        return sparse_product(ids.astype(np.int64), w, size, v)

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), ROWS_PER_PRODUCT):
                part = pdf.iloc[start:start + ROWS_PER_PRODUCT]
                out = project(part)
                if inv is not None:
                    out = out * inv
                yield pd.DataFrame({id_col: part[id_col].to_numpy(), "vector": list(out)})

    return rows.select(id_col, "term_ids", "weights").mapInPandas(
        run, f"{id_col} bigint, vector array<double>")


def spark_matrix(spark: SparkSession, v: np.ndarray, ids: list[int] | None = None) -> DataFrame:
    """Rows of a small dense matrix (bounded by model size) as (row, vector)."""
    ids = list(range(v.shape[0])) if ids is None else ids
    pdf = pd.DataFrame({"row": np.asarray(ids, dtype=np.int64), "vector": [list(map(float, x)) for x in v]})
    return small_table(spark, pdf, "row bigint, vector array<double>")
