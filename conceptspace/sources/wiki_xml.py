"""Wiki XML exports: write page/revision tables as export files and read them back.

An export holds ``<page>`` elements (title, ns, id, optional redirect) with
their ``<revision>`` elements nested inside (id, parent id, timestamp,
contributor, minor flag, comment, text with its byte count), under a
``<mediawiki>`` root.  Spark's built-in XML source writes and reads them; the
reader uses a declared nested schema, so no inference pass runs.

Each category is written to its own export folder (``category=<name>``), and
the category of a read row comes from the file it was read from.  A page
with very many revisions is written as several ``<page>`` elements holding
at most about ``revisions_per_element`` revisions each, so no single row or
task has to hold a page's whole history; reading back yields the same
page-revision rows.

XML can't hold most control characters, and its readers turn carriage returns
into line feeds. A revision text with either is written in base64 and marked
``encoding="base64"``, so it comes back unchanged. In titles, names and
comments such characters become U+FFFD, as in a wiki's own exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.session import broadcast_if_small

REVISION_STRUCT = (
    "struct<id:bigint, parentid:bigint, timestamp:timestamp, "
    "contributor:struct<id:bigint, username:string>, minor:boolean, comment:string, "
    "text:struct<_VALUE:string, _bytes:bigint, _deleted:string, _encoding:string>>"
)
PAGE_SCHEMA = (
    "title string, ns int, id bigint, redirect struct<_title:string>, "
    f"revision array<{REVISION_STRUCT}>"
)
XML_OPTIONS = {"rowTag": "page", "rootTag": "mediawiki", "ignoreSurroundingSpaces": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}

NOT_IN_XML = r"[^\t\n\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def xml_safe(name: str) -> F.Column:
    """A short text column without characters that XML can't hold."""
    return F.regexp_replace(name, NOT_IN_XML, "\ufffd")


def export_pages(pages: DataFrame, revisions: DataFrame, revisions_per_element: int = 64) -> DataFrame:
    """Rows shaped as ``<page>`` elements, one or more per (category, page)."""
    p = pages.dropDuplicates(["category", "page_id"]).select(
        "category", "page_id", xml_safe("title").alias("title"), "ns", xml_safe("redirect_title").alias("redirect_title"))
    r = revisions.dropDuplicates(["rev_id"]).where(F.col("page_id").isNotNull())
    per_page = r.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    chunks = per_page.select("page_id", F.greatest(F.lit(1), F.ceil(F.col("n") / revisions_per_element))
                             .cast("int").alias("chunks"))
    r = r.join(broadcast_if_small(chunks), "page_id").withColumn(
        "chunk", F.pmod(F.xxhash64("rev_id"), F.col("chunks")).cast("int"))
    coded = F.col("text").rlike(NOT_IN_XML)
    rev = F.struct(
        F.col("rev_id").alias("id"), F.col("parent_id").alias("parentid"), F.col("rev_ts").alias("timestamp"),
        F.struct(F.col("contributor_id").alias("id"), xml_safe("contributor_name").alias("username")).alias("contributor"),
        F.col("minor").alias("minor"), xml_safe("comment").alias("comment"),
        # Suppressed (null) text is an empty element marked deleted="deleted", as in wiki exports.
        F.when(F.col("text").isNull(), F.struct(F.lit(None).cast("string").alias("_VALUE"),
                                                F.lit(0).cast("bigint").alias("_bytes"),
                                                F.lit("deleted").alias("_deleted"), F.lit(None).cast("string").alias("_encoding")))
         .otherwise(F.struct(F.when(coded, F.base64(F.encode("text", "UTF-8"))).otherwise(F.col("text")).alias("_VALUE"),
                             F.coalesce(F.col("text_bytes"), F.octet_length("text").cast("bigint")).alias("_bytes"),
                             F.lit(None).cast("string").alias("_deleted"), F.when(coded, "base64").alias("_encoding")))
         .alias("text"))
    nested = r.groupBy("page_id", "chunk").agg(F.array_sort(F.collect_list(rev)).alias("revision"))
    out = p.join(nested, "page_id", "left")
    return out.select(
        "category", "title", "ns", F.col("page_id").alias("id"),
        F.when(F.col("redirect_title").isNotNull(), F.struct(F.col("redirect_title").alias("_title")))
         .alias("redirect"),
        F.coalesce(F.col("revision"), F.array().cast(f"array<{REVISION_STRUCT}>")).alias("revision"))


def write_exports(pages: DataFrame, revisions: DataFrame, path: str, revisions_per_element: int = 64) -> None:
    """Write one export folder per category under ``path``."""
    (export_pages(pages, revisions, revisions_per_element).write.format("xml").options(**XML_OPTIONS)
     .partitionBy("category").mode("errorifexists").save(path))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Page elements read with the declared schema, with the category taken from the file path."""
    df = (spark.read.format("xml").options(**XML_OPTIONS).schema(PAGE_SCHEMA)
          .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"category=([^/]+)/", 1)
    for _ in range(2):  # the folder's name is encoded, and once more in the path; a plus sign is one
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return df.withColumn("category", name)


def revision_text() -> F.Column:
    """The text of the revision element ``r``; null if it was suppressed."""
    return (F.when(F.col("r.text._deleted").isNotNull() | F.col("r.text").isNull(), F.lit(None).cast("string"))
            .when(F.col("r.text._encoding") == "base64", F.decode(F.unbase64("r.text._VALUE"), "UTF-8"))
            .otherwise(F.coalesce(F.col("r.text._VALUE"), F.lit(""))))


def page_revision_rows(exports: DataFrame) -> DataFrame:
    """(category, page_id, title, redirect_title, rev_id, rev_ts, text): one row per page revision."""
    return exports.select("category", F.col("id").alias("page_id"), "title",
                          F.col("redirect._title").alias("redirect_title"),
                          F.explode("revision").alias("r")).select(
        "category", "page_id", "title", "redirect_title", F.col("r.id").alias("rev_id"),
        F.col("r.timestamp").alias("rev_ts"),
        revision_text().alias("text"))
