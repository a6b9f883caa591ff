"""Term weighting: vocabulary, TF-IDF, hashed counts, co-occurrence and PPMI.

All inputs are long-form or array-form term tables keyed by ``doc_id``; the
vocabulary is m rows (a parameter), so joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCAB_COLUMNS = ["term_id", "term", "total_count", "doc_freq", "idf"]


def term_counts(normalized: DataFrame) -> DataFrame:
    """(doc_id, term, tf): occurrences of each term in each document."""
    return (normalized.select("doc_id", F.explode("terms").alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def term_stats(counts: DataFrame) -> DataFrame:
    """(term, total_count, doc_freq) over the corpus."""
    return counts.groupBy("term").agg(F.sum("tf").alias("total_count"),
                                      F.count(F.lit(1)).alias("doc_freq"))


def idf_column(n_docs: int, doc_freq: F.Column) -> F.Column:
    """``ln((N + 1) / (doc_freq + 1))``; N counts empty documents too."""
    return F.log((F.lit(float(n_docs)) + 1.0) / (doc_freq.cast("double") + 1.0))


def _number_top(stats: DataFrame, m: int, n_docs: int) -> DataFrame:
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(m)
    # The window runs over at most m rows (the vocabulary size), not the corpus.
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"), "term",
        F.col("total_count").cast("bigint"), F.col("doc_freq").cast("bigint"),
        idf_column(n_docs, F.col("doc_freq")).alias("idf"))


def vocabulary_top_n(counts: DataFrame, n_docs: int, m: int = 1000,
                     min_df: int | None = None, max_df: float | None = None) -> DataFrame:
    """The m most frequent terms, ties by term, numbered from 0.

    ``min_df`` / ``max_df`` (a fraction of N) first drop terms found in too few
    or too many documents.
    """
    stats = term_stats(counts)
    if min_df is not None:
        stats = stats.where(F.col("doc_freq") >= min_df)
    if max_df is not None:
        stats = stats.where(F.col("doc_freq") <= F.lit(float(max_df) * n_docs))
    return _number_top(stats, m, n_docs)


def vocabulary_top_n_approx(normalized: DataFrame, n_docs: int, m: int = 1000) -> DataFrame:
    """Approximate vocabulary without an exact count of every distinct term.

    A frequent-items sketch over all terms proposes ``3m`` candidates, and only those are counted exactly. It
    tracks 100 times m terms, so a term that makes up more than about 3 / (100 m) of the corpus can't be lost.
    """
    terms = normalized.select("doc_id", F.explode("terms").alias("term"))
    sketch = terms.agg(F.expr(f"approx_top_k(term, {3 * m}, {min(1_000_000, 100 * m)})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("term"))
    counts = (terms.join(F.broadcast(candidates), "term", "left_semi")
              .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    return _number_top(term_stats(counts), m, n_docs)


def tfidf_weights(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, term_id, tf, weight): weight = tf x idf, vocabulary terms only."""
    v = F.broadcast(vocab.select("term", "term_id", "idf"))
    return counts.join(v, "term").select(
        "doc_id", "term_id", F.col("tf").cast("bigint"), (F.col("tf") * F.col("idf")).alias("weight"))


def sparse_rows(weights: DataFrame, value: str = "weight") -> DataFrame:
    """(doc_id, term_ids, weights): one sparse row per document, at most m entries."""
    return (weights.groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("term_id").cast("int").alias("t"),
                                                      F.col(value).cast("double").alias("w")))).alias("e"))
            .select("doc_id", F.col("e.t").alias("term_ids"), F.col("e.w").alias("weights")))


def hashing_tf(normalized: DataFrame, buckets: int = 262144) -> DataFrame:
    """(doc_id, bucket, tf): terms counted in the hash buckets of Spark ML's ``HashingTF``, document by document."""
    hashed = HashingTF(numFeatures=buckets, inputCol="terms", outputCol="v").transform(normalized.select("doc_id", "terms"))
    vector = F.unwrap_udt("v")
    return (hashed.select("doc_id", F.explode(F.arrays_zip(vector.indices.alias("bucket"), vector["values"].alias("tf"))).alias("e"))
            .select("doc_id", F.col("e.bucket").alias("bucket"), F.col("e.tf").cast("bigint").alias("tf")))


def term_cooccurrence(normalized: DataFrame, vocab: DataFrame, window: int = 5) -> DataFrame:
    """(term_a, term_b, count): vocabulary term pairs within ``window`` positions.

    Positions index the full term list, so non-vocabulary terms still count in
    the distance.  Pairs are generated per document with array functions
    (at most ``window`` partners per position) and counted with a partial
    aggregation before the shuffle.
    """
    w = int(window)
    pairs = normalized.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("terms"), F.lit(1))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.lit(w)),
            lambda d: F.struct(F.try_element_at("terms", i).alias("a"),
                               F.try_element_at("terms", i + d).alias("b")))))).alias("p"))
    pairs = pairs.select(F.col("p.a").alias("a"), F.col("p.b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    vt = F.broadcast(vocab.select(F.col("term").alias("vt")))
    pairs = pairs.join(vt, F.col("a") == F.col("vt"), "left_semi")
    pairs = pairs.join(vt, F.col("b") == F.col("vt"), "left_semi")
    ordered = pairs.select(F.least("a", "b").alias("term_a"), F.greatest("a", "b").alias("term_b"))
    return ordered.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def ppmi(cooc: DataFrame) -> DataFrame:
    """(term_a, term_b, count, ppmi) with ``max(0, ln(p_ab / (p_a p_b)))``."""
    cooc = cooc.persist()
    total = cooc.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return cooc.select("term_a", "term_b", "count", F.lit(0.0).alias("ppmi"))
    marg = (cooc.select(F.col("term_a").alias("term"), "count")
            .unionByName(cooc.select(F.col("term_b").alias("term"), "count"))
            .groupBy("term").agg((F.sum("count") / F.lit(2.0 * total)).alias("p")))
    ma = F.broadcast(marg.select(F.col("term").alias("term_a"), F.col("p").alias("pa")))
    mb = F.broadcast(marg.select(F.col("term").alias("term_b"), F.col("p").alias("pb")))
    j = cooc.join(ma, "term_a").join(mb, "term_b")
    pab = F.col("count") / F.lit(float(total))
    return j.select("term_a", "term_b", "count",
                    F.greatest(F.lit(0.0), F.log(pab / (F.col("pa") * F.col("pb")))).alias("ppmi"))


def ppmi_rows(ppmi_df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Symmetric PPMI matrix as sparse rows keyed by term_id (diagonal zero)."""
    ids = F.broadcast(vocab.select("term", "term_id"))
    a = ppmi_df.join(ids.withColumnRenamed("term", "term_a").withColumnRenamed("term_id", "ia"), "term_a")
    ab = a.join(ids.withColumnRenamed("term", "term_b").withColumnRenamed("term_id", "ib"), "term_b")
    both = (ab.select(F.col("ia").alias("doc_id"), F.col("ib").alias("term_id"), F.col("ppmi").alias("weight"))
            .unionByName(ab.select(F.col("ib").alias("doc_id"), F.col("ia").alias("term_id"),
                                   F.col("ppmi").alias("weight")))
            .where(F.col("weight") != 0))
    return sparse_rows(both)
