"""Build the corpus table from category exports in one call.

The exports are either the page and revision tables (parquet) or a folder of
wiki XML exports (one sub-folder per category).  The job reports, per
category, page rows against distinct page ids and null page ids, then
writes the numbered corpus to a new folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.operators.corpus import CORPUS_COLUMNS, build_corpus, export_id_check
from conceptspace.session import ship_package
from conceptspace.sources.tables import SCHEMAS
from conceptspace.sources.wiki_xml import read_exports, revision_text

log = logging.getLogger(__name__)


def tables_from_xml(spark: SparkSession, exports_path: str) -> tuple[DataFrame, DataFrame]:
    """(pages, revisions) in the table schemas, from wiki XML exports."""
    exports = read_exports(spark, exports_path)
    pages = exports.select(F.col("id").alias("page_id"), "ns", "title",
                           F.col("redirect._title").alias("redirect_title"), "category",
                           F.lit(None).cast("timestamp").alias("exported_at"))
    revs = exports.select(F.col("id").alias("page_id"), F.explode("revision").alias("r")).select(
        F.col("r.id").alias("rev_id"), "page_id", F.col("r.parentid").alias("parent_id"),
        F.col("r.timestamp").alias("rev_ts"), F.col("r.contributor.id").alias("contributor_id"),
        F.col("r.contributor.username").alias("contributor_name"), F.col("r.minor").alias("minor"),
        F.col("r.comment").alias("comment"), F.col("r.text._bytes").alias("text_bytes"),
        revision_text().alias("text"),
        F.lit(None).cast("timestamp").alias("loaded_at"))
    return pages, revs


def run_corpus_build(spark: SparkSession, out_path: str, pages_path: str | None = None,
                     revisions_path: str | None = None, xml_exports_path: str | None = None,
                     categories: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the exports, report the id checks, write the corpus; returns (report, corpus).

    Give either ``pages_path`` and ``revisions_path`` (parquet tables) or
    ``xml_exports_path``.  ``categories`` keeps only those exports.  The
    report never stops the job: a failed check is logged and returned.
    """
    ship_package(spark)
    if xml_exports_path is not None:
        pages, revisions = tables_from_xml(spark, xml_exports_path)
    elif pages_path is not None and revisions_path is not None:
        pages = spark.read.schema(SCHEMAS["wiki_pages"]).parquet(pages_path)
        revisions = spark.read.schema(SCHEMAS["wiki_revisions"]).parquet(revisions_path)
    else:
        raise ValueError("give pages_path and revisions_path, or xml_exports_path")
    if categories is not None:
        pages = pages.where(F.col("category").isin(list(categories)))
    report = export_id_check(pages)
    for row in report.collect():  # one row per category export
        level = logging.INFO if row["passed"] else logging.WARNING
        log.log(level, "export %s: %d page rows, %d distinct page ids, %d null page ids, %d repeated rows",
                row["category"], row["page_rows"], row["distinct_page_ids"], row["null_page_ids"],
                row["duplicate_rows"])
    build_corpus(pages, revisions, categories).select(*CORPUS_COLUMNS).write.mode("errorifexists").parquet(out_path)
    return report, spark.read.parquet(out_path)
