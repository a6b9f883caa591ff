"""Keep the corpus current from the revision feed, and fold documents into a saved model.

Each micro-batch is reduced to its newest revision per document (page_id,
category) and written with ``foreachBatch`` to a folder named by the batch id.
A replayed batch after a restart overwrites its own folder, so no change is
applied twice, and no texts are kept in streaming state.  The table is the
newest row per document over all folders, so late or repeated revisions change
nothing and the result does not depend on batching.  ``compact`` writes it as a
snapshot, which later reads and runs start from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conceptspace.model import ConceptModel
from conceptspace.operators.corpus import compose_text, distinct_pages
from conceptspace.operators.normalize import normalize_documents
from conceptspace.operators.search import fold_in
from conceptspace.session import checkpoint_root, list_dirs, path_exists, rename_path
from conceptspace.sources.tables import Lexicons

CORPUS_COLUMNS = ["page_id", "category", "title", "rev_id", "body", "text"]


def latest_per_document(revisions: DataFrame, pages: DataFrame) -> DataFrame:
    """The newest revision of each (page_id, category) among ``revisions``."""
    p = distinct_pages(pages).select("page_id", "category", "title")
    joined = revisions.where(F.col("page_id").isNotNull()).join(p, "page_id")
    return (joined.groupBy("page_id", "category")
            .agg(F.max(F.struct("rev_ts", "rev_id", "text", "title")).alias("r"))
            .select("page_id", "category", F.col("r.rev_ts").alias("rev_ts"), F.col("r.rev_id").alias("rev_id"),
                    F.col("r.title").alias("title"), F.col("r.text").alias("body")))


def _write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def start_corpus_upsert(revisions: DataFrame, pages: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert of the revision stream into the corpus table at ``table_path``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_document(batch, pages).select("page_id", "category", "title", "rev_ts", "rev_id", "body")
        _write_batch(rows.withColumn("text", compose_text(F.col("body"), F.col("title"))), table_path, batch_id)

    writer = revisions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _snapshots(table_path: str) -> str:
    return table_path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    ids = [int(d.split("=", 1)[1]) for d in list_dirs(spark, _snapshots(table_path)) if d.startswith("upto=")]
    return max(ids) if ids else None


def _changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Change rows to merge: the latest snapshot plus every batch after it."""
    if not path_exists(spark, table_path):
        raise FileNotFoundError(table_path)
    batches = spark.read.parquet(table_path)
    upto = _latest_snapshot(spark, table_path)
    if upto is None:
        return batches.drop("batch")
    snap = spark.read.parquet(f"{_snapshots(table_path)}/upto={upto}")
    return batches.where(F.col("batch") > upto).drop("batch").unionByName(snap)


def _merge(changes: DataFrame, columns: list[str]) -> DataFrame:
    rest = [c for c in columns if c not in ("page_id", "category", "rev_id")]
    best = changes.groupBy("page_id", "category").agg(F.max(F.struct("rev_ts", "rev_id", *rest)).alias("r"))
    return best.select("page_id", "category", F.col("r.rev_ts").alias("rev_ts"),
                       *[F.col(f"r.{c}").alias(c) for c in columns if c not in ("page_id", "category")])


def read_upserted(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """Merge on read: the newest row per (page_id, category) over the snapshot and later batches."""
    return _merge(_changes(spark, table_path), columns).select(*columns)


def compact(spark: SparkSession, table_path: str, columns: list[str]) -> int:
    """Write the merged table up to the newest batch as a snapshot; returns that batch id.

    Later reads start from the snapshot and skip the batches it covers.  No
    batch folder is removed: dropping covered batches is a retention choice
    left to the owner of the table.
    """
    upto = spark.read.parquet(table_path).agg(F.max("batch")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, table_path):
        return upto
    merged = _merge(_changes(spark, table_path), columns)
    target = f"{_snapshots(table_path)}/upto={upto}"
    tmp = f"{target}.writing-{os.urandom(6).hex()}"
    merged.write.parquet(tmp)
    rename_path(spark, tmp, target)
    return upto


def read_corpus(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, CORPUS_COLUMNS)


def compact_corpus(spark: SparkSession, table_path: str) -> int:
    return compact(spark, table_path, CORPUS_COLUMNS)


def start_doc_fold_in(revisions: DataFrame, pages: DataFrame, model: ConceptModel, lex: Lexicons,
                      table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep document vectors current: each updated document's text folded into the frozen model.

    The vector is the sum over the document's vocabulary terms of
    tf x idf x the term's unscaled factor row; documents without vocabulary
    terms get zeros.  Rows are upserted by (page_id, category) like the corpus.
    """
    k = model.n_concepts
    checkpoint_root(revisions.sparkSession)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A reliable checkpoint fixes the per-batch ids, so recomputing a lost partition cannot renumber rows.
        docs = latest_per_document(batch, pages).select(F.monotonically_increasing_id().alias("doc_id"), "page_id", "category", "rev_ts",
                            "rev_id", compose_text(F.col("body"), F.col("title")).alias("text")).checkpoint(eager=True)
        terms = normalize_documents(docs.select("doc_id", "text"), lex, keep_columns=())
        vecs = fold_in(model, terms.withColumnRenamed("doc_id", "qid")).withColumnRenamed("qid", "doc_id")
        zeros = F.array_repeat(F.lit(0.0), k).cast("array<double>")
        out = docs.join(vecs, "doc_id", "left").select(
            "page_id", "category", "rev_ts", "rev_id", F.coalesce(F.col("vector"), zeros).alias("vector"))
        _write_batch(out, table_path, batch_id)

    writer = revisions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


VECTOR_COLUMNS = ["page_id", "category", "rev_id", "vector"]


def read_doc_vectors(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, VECTOR_COLUMNS)


def compact_doc_vectors(spark: SparkSession, table_path: str) -> int:
    return compact(spark, table_path, VECTOR_COLUMNS)
