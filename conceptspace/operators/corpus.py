"""Corpus assembly from category exports, validation reports and profiling.

A document is one page within one category export, holding the page's latest
revision.  Pages exported under two categories become two documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.functions.text import has_clause_delimiter, has_non_ascii, token_array
from conceptspace.operators.numbering import dense_number

CORPUS_COLUMNS = ["doc_id", "page_id", "category", "title", "rev_id", "body", "text"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (page_id, category); rows equal in that key are copies."""
    return (pages.select("page_id", "category", "title", "ns", "redirect_title")
            .where(F.col("page_id").isNotNull())
            .dropDuplicates(["page_id", "category"]))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The revision with the latest ``rev_ts`` per page, ties by larger ``rev_id``.

    ``max`` over a struct is a declarative aggregate, so each map task keeps
    one row per page before the shuffle; a page holding a large share of all
    revisions therefore sends one row per task, not all its revisions.
    Arrival order plays no part, so late rows replace nothing newer.
    """
    best = (revisions.where(F.col("page_id").isNotNull())
            .groupBy("page_id")
            .agg(F.max(F.struct("rev_ts", "rev_id", "text")).alias("r")))
    return best.select("page_id", F.col("r.rev_ts").alias("rev_ts"),
                       F.col("r.rev_id").alias("rev_id"), F.col("r.text").alias("body"))


def compose_text(body: F.Column, title: F.Column) -> F.Column:
    """Document text: body, one space, title; a null body counts as empty."""
    return F.concat(F.coalesce(body, F.lit("")), F.lit(" "), F.coalesce(title, F.lit("")))


def with_texts(pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Pages that have a revision, with ``rev_id``, ``body`` and ``text`` of their latest one."""
    docs = pages.join(latest_revisions(revisions), "page_id", "inner")
    return docs.withColumn("text", compose_text(F.col("body"), F.col("title")))


def assemble_corpus(pages: DataFrame, revisions: DataFrame,
                    categories: list[str] | None = None) -> DataFrame:
    """Corpus rows without ``doc_id``: latest revision of every exported page."""
    p = distinct_pages(pages)
    if categories is not None:
        p = p.where(F.col("category").isin(list(categories)))
    return with_texts(p, revisions).select("page_id", "category", "title", "rev_id", "body", "text")


def build_corpus(pages: DataFrame, revisions: DataFrame,
                 categories: list[str] | None = None) -> DataFrame:
    """The corpus, numbered 0..N-1 by (category, page_id), by code point.

    Only the pages' keys are sorted and numbered. Texts move once, to their pages.
    """
    keys = pages if categories is None else pages.where(F.col("category").isin(list(categories)))
    known = revisions.select("page_id").distinct()
    numbered = dense_number(distinct_pages(keys).join(known, "page_id", "left_semi"),
                            [F.col("category").asc(), F.col("page_id").asc()], "doc_id")
    return with_texts(numbered, revisions).select(*CORPUS_COLUMNS)


def export_id_check(pages: DataFrame) -> DataFrame:
    """Per category: page rows, distinct and null page ids, exact repeats, pass flag.

    Runs as two aggregations over the export; a failed check is reported as a
    value, never raised.
    """
    cols = pages.columns
    per_row = pages.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    dup = per_row.groupBy("category").agg(F.sum(F.col("_copies") - 1).alias("duplicate_rows"))
    stats = pages.groupBy("category").agg(
        F.count(F.lit(1)).alias("page_rows"),
        F.count_distinct("page_id").alias("distinct_page_ids"),
        F.count_if(F.col("page_id").isNull()).alias("null_page_ids"))
    out = stats.join(dup, stats["category"].eqNullSafe(dup["category"])).drop(dup["category"])
    return out.select(
        "category", F.col("page_rows").cast("bigint"), F.col("distinct_page_ids").cast("bigint"),
        F.col("null_page_ids").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
        ((F.col("page_rows") == F.col("distinct_page_ids")) & (F.col("null_page_ids") == 0)).alias("passed"))


def corpus_text_profile(corpus: DataFrame) -> DataFrame:
    """Per category: documents, null/empty bodies, token counts, delimiter-free and non-ASCII texts."""
    docs = corpus.select("doc_id", "category", "body", "text")
    doc_stats = docs.groupBy("category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
        F.count_if(F.col("body") == "").alias("empty_bodies"),
        F.sum(F.size(token_array(F.col("text")))).alias("tokens"),
        F.count_if(~has_clause_delimiter(F.col("text"))).alias("no_delimiter"),
        F.count_if(has_non_ascii(F.col("text"))).alias("non_ascii"),
        F.count_distinct("text").alias("distinct_texts"))
    toks = (docs.select("category", F.explode(token_array(F.col("text"))).alias("token"))
            .groupBy("category", "token").agg(F.lit(1).alias("_one"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("distinct_tokens")))
    out = doc_stats.join(toks, "category", "left")
    return out.select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("documents", "null_bodies", "empty_bodies", "tokens", "distinct_tokens",
           "no_delimiter", "non_ascii", "distinct_texts")])
