"""Turn a table of documents into packed training sequences.

``STAGES`` names the steps in order; each takes (spark, docs, data_dir) and
returns a DataFrame, which is written and read again before the next one. All but
the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.llm import jobs
from conceptspace.llm.common import free_name, prepare, row_hash
from conceptspace.llm.mixing import mixed_texts
from conceptspace.llm.packing import pack
from conceptspace.llm.quality_rules import passes, rule_ledger
from conceptspace.llm.repeats import kept_text, remove_repeats
from conceptspace.llm.simhash import near_duplicates
from conceptspace.session import new_work_dir


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, n_chars counted anew where there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    Null and empty texts have no words, so they go. Each row is judged by itself: repeated rows all stay or all go.
    """
    prepare(spark)
    ledger = free_name(docs, "ledger")
    return rule_ledger(docs, ledger=ledger).where(passes("prose", ledger)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id; a null one comes last.

    Documents whose doc_id is null or shared are told apart by their content. Texts without words (null too) are
    duplicates of each other, and of repeated rows one stays.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, row_hash(docs))
    texts = rows.select(F.col(row).alias("row"), "text", F.col("doc_id").alias("id"))
    found = near_duplicates(texts, "row", shingle=4, max_bits=4, also=("id",))
    smallest = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("doc_id").alias("row")))
    kept = found.groupBy("component_id").agg(smallest.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def passage_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 50 bytes or more that a document with a smaller doc_id has.

    A null text becomes empty; so does one that is nothing but such passages, and its row stays. Rows that share a
    doc_id don't cut each other; a null doc_id counts as the largest.
    """
    return _with_length(remove_repeats(docs, match=50).withColumn("text", kept_text()), docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source until its share of words meets its weight.

    Null and empty texts have no words to take, so they go. A null source counts as one of its own. Repeated rows
    are taken one by one, and reruns over the same rows agree.
    """
    return _with_length(mixed_texts(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of at most 1024 tokens; one row per piece of a document.

    A null or empty text is its end token alone. Repeated rows are each placed.
    """
    return pack(docs, jobs.tokenizer_file(), most=1024, end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each keeps is written to the shared checkpoint folder."""
    docs = jobs.documents(spark, data_dir)
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
