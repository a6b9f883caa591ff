"""Streaming upserts and request answering: batching, restarts and replays."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptspace.operators.corpus import build_corpus
from conceptspace.plans import stream_queries as sq
from conceptspace.plans import wiki_queries as wq
from conceptspace.plans.study import Study
from conceptspace.sources.tables import SCHEMAS
from conceptspace.streaming import corpus_upsert as cu
from conceptspace.streaming.feeds import parquet_stream
from conceptspace.streaming.requests import read_answers, start_answering

T = dt.datetime


def _rev(rev_id, page_id, ts, text, loaded):
    return (rev_id, page_id, None, ts, None, None, False, None, None, text, loaded)


# Made up for the test.
REVISION_FILES = [
    [_rev(1, 10, T(2021, 1, 1), "first body", T(2021, 1, 1)), _rev(2, 11, T(2021, 1, 2), None, T(2021, 1, 2))],
    [_rev(3, 10, T(2021, 2, 1), "second body", T(2021, 2, 1)), _rev(3, 10, T(2021, 2, 1), "second body", T(2021, 2, 1))],
    [_rev(4, 10, T(2020, 6, 1), "older, arrives late", T(2021, 3, 1)), _rev(5, 12, T(2021, 3, 1), "x", T(2021, 3, 1)),
     _rev(6, 99, T(2021, 3, 1), "unknown page", T(2021, 3, 1))],
    [_rev(7, 11, T(2021, 4, 1), "same second a", T(2021, 4, 1)), _rev(8, 11, T(2021, 4, 1), "same second b", T(2021, 4, 1))],
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([
        (10, 0, "Ten", None, "a", T(2025, 1, 1)), (10, 0, "Ten", None, "b", T(2025, 1, 1)),
        (11, 0, "Eleven", None, "a", T(2025, 1, 1)), (12, 0, "Twelve", None, "b", T(2025, 1, 1)),
        (12, 0, "Twelve", None, "b", T(2025, 1, 1)), (13, 0, "No revisions", None, "a", T(2025, 1, 1)),
    ], SCHEMAS["wiki_pages"])


def _forget_last_commit(ckpt):
    """Remove the record that the last batch finished, so a restart replays it."""
    folder = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(folder) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def _write_feed(spark, folder, files, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in list(enumerate(files))[start:]:
        tmp = os.path.join(folder + "-staging", f"f{i}")
        spark.createDataFrame(rows, SCHEMAS["wiki_revisions"]).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"rev-{i:03d}.parquet"))
        ts = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"rev-{i:03d}.parquet"), (ts, ts))


def _corpus_rows(df):
    return sorted(tuple(r) for r in df.select(*cu.CORPUS_COLUMNS).collect())


def test_upsert_survives_restart_and_replay(spark, pages, scratch):
    feed = os.path.join(scratch, "feed")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write_feed(spark, feed, REVISION_FILES[:2])
    q = cu.start_corpus_upsert(parquet_stream(spark, feed, "wiki_revisions", 1), pages, table, ckpt)
    q.awaitTermination()
    _write_feed(spark, feed, REVISION_FILES, start=2)
    _forget_last_commit(ckpt)
    q = cu.start_corpus_upsert(parquet_stream(spark, feed, "wiki_revisions", 1), pages, table, ckpt)
    q.awaitTermination()
    got = _corpus_rows(cu.read_corpus(spark, table))
    all_revs = spark.createDataFrame([r for f in REVISION_FILES for r in f], SCHEMAS["wiki_revisions"])
    want = _corpus_rows(build_corpus(pages, all_revs))
    assert got == want
    assert [r[3] for r in got] == [3, 3, 8, 5]


def test_compaction_keeps_the_table(spark, pages, scratch):
    feed = os.path.join(scratch, "feed")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write_feed(spark, feed, REVISION_FILES[:3])
    cu.start_corpus_upsert(parquet_stream(spark, feed, "wiki_revisions", 1), pages, table, ckpt).awaitTermination()
    before = _corpus_rows(cu.read_corpus(spark, table))
    upto = cu.compact_corpus(spark, table)
    assert upto == 2
    assert _corpus_rows(cu.read_corpus(spark, table)) == before
    assert cu.compact_corpus(spark, table) == 2  # nothing new: no second snapshot
    _write_feed(spark, feed, REVISION_FILES, start=3)
    cu.start_corpus_upsert(parquet_stream(spark, feed, "wiki_revisions", 1), pages, table, ckpt).awaitTermination()
    all_revs = spark.createDataFrame([r for f in REVISION_FILES for r in f], SCHEMAS["wiki_revisions"])
    assert _corpus_rows(cu.read_corpus(spark, table)) == _corpus_rows(build_corpus(pages, all_revs))


def test_search_stream_answers_each_request_once(spark, scratch, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    st = Study.open(spark, data_dir)
    model = st.model()
    reqs = st.table("search_requests").orderBy("asked_at").collect()
    feed = os.path.join(scratch, "reqs")
    os.makedirs(feed)
    for i in range(0, len(reqs), 2):
        spark.createDataFrame(reqs[i:i + 2], SCHEMAS["search_requests"]).coalesce(1).write.parquet(
            os.path.join(feed, f"part{i:03d}"))
    out, ckpt = os.path.join(scratch, "answers"), os.path.join(scratch, "ckpt")

    def run():
        q = start_answering(parquet_stream(spark, feed + "/*", "search_requests", 1),
                            lambda b: wq.answer_search_requests(st, b, model, 100), out, ckpt)
        q.awaitTermination()

    run()
    _forget_last_commit(ckpt)
    run()
    cols = ["request_id", "rank", "doc_id", "title", "score"]
    got = sorted(tuple(r) for r in read_answers(spark, out, cols).collect())
    want = sorted(tuple(r) for r in wq.keyword_search_fold_in(spark, data_dir).select(*cols).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=0, atol=1e-12)


def test_fold_in_stream_equals_doc_vectors(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {(r["page_id"], r["category"]): (r["rev_id"], r["vector"])
           for r in sq.stream_doc_fold_in(spark, data_dir).collect()}
    st = Study.open(spark, data_dir)
    want = st.model().doc_vectors().join(st.corpus(), "doc_id").collect()
    assert len(got) == len(want)
    for r in want:
        rev, vec = got[(r["page_id"], r["category"])]
        assert rev == r["rev_id"]
        assert np.allclose(vec, r["vector"], rtol=1e-6, atol=1e-9)


def test_term_pair_stream_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in sq.stream_term_pair_scores(spark, data_dir).collect())
    want = sorted(tuple(r) for r in wq.term_pair_score(spark, data_dir).collect())
    assert got == want
    assert len({r[0] for r in got}) == len(got)


def test_jobs_go_on_in_their_folder(spark, data_root, scratch):
    """A second call reads only what is new in the feed and gives the same table as one run over all of it."""
    data_dir = os.path.join(data_root, "odd")
    revisions = spark.read.schema(SCHEMAS["wiki_revisions"]).parquet(os.path.join(data_dir, "wiki_revisions.parquet"))
    feed, key = os.path.join(scratch, "feed"), lambda df: sorted(str(tuple(r)) for r in df.drop("vector").collect())
    revisions.where("rev_id % 3 = 0").write.parquet(feed)
    run = {job: lambda job=job: job(spark, data_dir, feed=feed, work=os.path.join(scratch, job.__name__)) for job in (sq.incremental_corpus_upsert, sq.stream_doc_fold_in)}
    first = {job: key(start()) for job, start in run.items()}
    revisions.where("rev_id % 3 > 0").write.mode("append").parquet(feed)
    for job, start in run.items():
        after = key(start())
        assert after != first[job] and after == key(start()) == key(job(spark, data_dir))
    folders = os.listdir(os.path.join(scratch, "stream_doc_fold_in", "table"))
    assert sum(f.startswith("batch=") for f in folders) == 2
