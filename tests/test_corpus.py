"""Corpus assembly, export checks and dense numbering on small built tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conceptspace.operators.corpus import build_corpus, corpus_text_profile, export_id_check
from conceptspace.operators.numbering import dense_number

T = dt.datetime


@pytest.fixture(scope="module")
def exports(spark):
    # Pages and revisions made up for the test, with repeats, late rows and ties.
    pages = spark.createDataFrame([
        (1, 0, "Smog", None, "air", T(2025, 1, 1)),
        (1, 0, "Smog", None, "air", T(2025, 1, 1)),          # exact repeat
        (1, 0, "smog ", None, "health", T(2025, 1, 2)),      # second export, other spelling
        (2, 0, "1984", None, "air", T(2025, 1, 1)),
        (3, 0, "City", None, "air", T(2025, 1, 1)),
        (4, 0, "Town", "City", "air", T(2025, 1, 1)),
        (5, 0, "No revisions", None, "air", T(2025, 1, 1)),
        (None, 0, "Broken", None, "health", T(2025, 1, 2)),
    ], "page_id bigint, ns int, title string, redirect_title string, category string, exported_at timestamp")
    revs = spark.createDataFrame([
        (101, 1, None, T(2021, 1, 1), "Dust &nbsp; harms lungs", T(2021, 1, 1)),
        (102, 2, None, T(2021, 1, 1), None, T(2021, 1, 1)),
        (103, 3, None, T(2021, 1, 1), "Old.", T(2021, 1, 1)),
        (104, 3, 103, T(2021, 2, 1), "New.", T(2021, 2, 1)),
        (99, 3, None, T(2020, 1, 1), "Late and older.", T(2021, 3, 1)),   # arrives late, older
        (105, 4, None, T(2021, 1, 1), "#REDIRECT [[City]]", T(2021, 1, 1)),
        (106, 4, 105, T(2021, 1, 1), "Same second, larger id", T(2021, 1, 1)),
        (106, 4, 105, T(2021, 1, 1), "Same second, larger id", T(2021, 1, 1)),  # exact repeat
        (107, 9, None, T(2021, 1, 1), "Unknown page", T(2021, 1, 1)),
    ], "rev_id bigint, page_id bigint, parent_id bigint, rev_ts timestamp, text string, loaded_at timestamp")
    return pages, revs


def test_build_corpus(exports):
    pages, revs = exports
    rows = build_corpus(pages, revs).orderBy("doc_id").collect()
    got = [(r["doc_id"], r["page_id"], r["category"], r["rev_id"], r["body"], r["text"]) for r in rows]
    assert got == [
        (0, 1, "air", 101, "Dust &nbsp; harms lungs", "Dust &nbsp; harms lungs Smog"),
        (1, 2, "air", 102, None, " 1984"),
        (2, 3, "air", 104, "New.", "New. City"),
        (3, 4, "air", 106, "Same second, larger id", "Same second, larger id Town"),
        (4, 1, "health", 101, "Dust &nbsp; harms lungs", "Dust &nbsp; harms lungs smog "),
    ]


def test_export_check(exports):
    pages, _ = exports
    got = {r["category"]: tuple(r)[1:] for r in export_id_check(pages).collect()}
    assert got["air"] == (6, 5, 0, 1, False)
    assert got["health"] == (2, 1, 1, 0, False)


def test_profile(exports):
    pages, revs = exports
    prof = {r["category"]: r for r in corpus_text_profile(build_corpus(pages, revs)).collect()}
    air = prof["air"]
    assert (air["documents"], air["null_bodies"], air["empty_bodies"]) == (4, 1, 0)
    assert air["no_delimiter"] == 2  # " 1984" and the &nbsp; text
    assert air["tokens"] == 5 + 1 + 2 + 5


def test_dense_number_is_total_and_gapless(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = dense_number(df.repartition(7), [F.col("g").asc(), F.col("k").desc()], "n", num_ranges=5)
    rows = out.orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(5000))
    keys = [(r["g"], -r["k"]) for r in rows]
    assert keys == sorted(keys)


def test_changed_tables_are_noticed(spark, scratch, data_root):
    import shutil
    from conceptspace.plans import wiki_queries as wq
    names = ["wiki_pages", "wiki_revisions", "stop_words", "pos_lexicon", "lemma_exceptions", "suffix_rules", "lemma_dictionary"]
    counts = []
    for size in ("odd", "sf0.001"):
        for name in names:
            shutil.copyfile(os.path.join(data_root, size, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
        spark.catalog.clearCache()
        counts.append(wq.build_corpus(spark, scratch).count())
        assert counts[-1] == wq.build_corpus(spark, os.path.join(data_root, size)).count()
    assert counts[0] != counts[1]


def test_paths_on_another_default_file_system(spark, scratch, data_root):
    """A path without a scheme is read where Spark would read it."""
    from conceptspace.session import path_exists
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.tables.link./data", f"file://{os.path.realpath(data_root)}")
    conf.set("fs.defaultFS", "viewfs://tables/")
    try:
        assert path_exists(spark, "/data/odd/wiki_pages.parquet") and not path_exists(spark, data_root + "/odd")
    finally:
        conf.set("fs.defaultFS", before)
