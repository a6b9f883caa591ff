"""The document operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the whole ``documents`` table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.llm.common import prepare


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    """Content of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, so that the sources meet their target weights."""
    from conceptspace.llm.mixing import mix, words_taken
    return words_taken(*mix(documents(spark, data_dir))).select("doc_id", "size", "source_size", "target", "taken", "n_shards")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents: fingerprint and the smallest doc_id that links lead to."""
    from conceptspace.llm.simhash import near_duplicates
    found = near_duplicates(documents(spark, data_dir), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the quality rules keep it."""
    from conceptspace.llm.quality_rules import MEASURES, passes, rule_ledger
    ledger = rule_ledger(documents(spark, data_dir).select("doc_id", "text"))
    return ledger.select("doc_id", *[F.col(f"ledger.{m}") for m in MEASURES[:5]], (~passes("base")).alias("base_failed"),
                         passes("prose").alias("kept"), F.col("ledger.failed").alias("failed_rules"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents that are close in source, language and size, so filters skip files."""
    from conceptspace.llm.hilbert import curve_shards
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                             F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    placed = curve_shards(rows, by=["source", "lang", "size"], shards=8, ties=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of at most 1024 tokens."""
    from conceptspace.llm.packing import pack
    return pack(documents(spark, data_dir), tokenizer_file(), most=1024, end_id=2)


def _fold(n: int):
    """Remainder of a hash of the document's id, which decides who may learn from its label."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "utf-8")) % n


def _labelled(docs: DataFrame, data_dir: str, label: str, learns, most: dict[str, int]) -> DataFrame:
    """(text, label) of the rows to learn from: of each condition in ``most`` so many texts, those with the smallest hash.

    Copies of a text count once, so that they can't fill the sample. Only ids and hashes are joined with the
    labels; the texts of the chosen rows are looked up after that.
    """
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    keys = (docs.where(learns).select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
            .join(labels.where("label is not null"), "doc_id").groupBy("_hash", "label").agg(F.min("doc_id").alias("doc_id")))
    chosen = reduce(DataFrame.union, [keys.where(which).orderBy("_hash", "label").limit(n) for which, n in most.items()])
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    from conceptspace.llm.boosted_trees import MOST_ROWS, fit_quality, quality_score
    docs = documents(spark, data_dir)
    held = _fold(5) == 0
    model = fit_quality(_labelled(docs, data_dir, "quality", ~held, {"true": MOST_ROWS}))
    return (docs.select("doc_id", held.alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of them."""
    from conceptspace.llm.toxicity import MOST_ROWS, fit_toxicity, toxicity_score
    docs = documents(spark, data_dir)
    held = _fold(4) == 2
    model = fit_toxicity(_labelled(docs, data_dir, "toxic", ~held, {"label = 1": MOST_ROWS, "label = 0": 2 * MOST_ROWS}))
    return (docs.select("doc_id", held.alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier document has."""
    from conceptspace.llm.repeats import remove_repeats
    found = remove_repeats(documents(spark, data_dir).select("doc_id", "text"), match=50)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    from conceptspace.llm.alignment import align
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return align(documents(spark, data_dir), tokenizer_file(), f.read())[0]


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    from conceptspace.llm.main_text import extract_text
    prepare(spark)
    pages = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def swap_second_half(text: str, following: str) -> str:
    """The text with its last floor(n / 2) characters replaced by the first as many of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to a half-changed copy and to the next document."""
    from conceptspace.llm.digests import compare_neighbours
    found = compare_neighbours(documents(spark, data_dir), swap_second_half)
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
                        F.base64("fingerprint").alias("fingerprint"), F.base64("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")
