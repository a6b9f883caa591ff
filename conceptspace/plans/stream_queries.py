"""Streaming jobs of the study, each run to the end of the available input.

A run reads its feed with ``trigger(availableNow=True)`` and returns the resulting
table.  Output and stream checkpoint lie in the folder ``work``: another run with
the same folder goes on where the last one stopped, also after a failure.  Without
it, a run starts anew in a folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.model import ConceptModel
from conceptspace.plans import wiki_queries as wq
from conceptspace.plans.study import Study
from conceptspace.session import new_work_dir, path_exists
from conceptspace.sources.tables import table_path
from conceptspace.streaming import corpus_upsert as cu
from conceptspace.streaming.feeds import parquet_stream
from conceptspace.streaming.requests import read_answers, start_answering


def incremental_corpus_upsert(spark: SparkSession, data_dir: str, feed: str | None = None,
                              max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """The corpus kept current from the revision feed (default: the revisions table)."""
    st = Study.open(spark, data_dir)
    work = work or new_work_dir(spark, "corpus-upsert")
    revs = parquet_stream(spark, feed or table_path(st.data_dir, "wiki_revisions"), "wiki_revisions",
                          max_files_per_trigger)
    q = cu.start_corpus_upsert(revs, st.table("wiki_pages"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    cu.compact_corpus(spark, f"{work}/table")
    return cu.read_corpus(spark, f"{work}/table")


def _first_model(spark: SparkSession, st: Study, work: str) -> ConceptModel:
    """The model that a stream began with. It is kept with the stream, since the study's own follows its tables."""
    path = f"{work}/model"
    return ConceptModel.load(spark, path) if path_exists(spark, path) else st.model().save(path)


def stream_doc_fold_in(spark: SparkSession, data_dir: str, feed: str | None = None,
                       max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """Document vectors kept current by folding each latest revision into the saved model."""
    st = Study.open(spark, data_dir)
    work = work or new_work_dir(spark, "doc-fold-in")
    model = _first_model(spark, st, work)
    revs = parquet_stream(spark, feed or table_path(st.data_dir, "wiki_revisions"), "wiki_revisions",
                          max_files_per_trigger)
    q = cu.start_doc_fold_in(revs, st.table("wiki_pages"), model, st.lexicons(), f"{work}/table",
                             f"{work}/checkpoint")
    q.awaitTermination()
    cu.compact_doc_vectors(spark, f"{work}/table")
    return cu.read_doc_vectors(spark, f"{work}/table")


def stream_search_fold_in(spark: SparkSession, data_dir: str, n: int = 100, feed: str | None = None,
                          max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """Keyword requests answered as they arrive against the saved model."""
    st = Study.open(spark, data_dir)
    model = st.model()
    work = work or new_work_dir(spark, "search-stream")
    reqs = parquet_stream(spark, feed or table_path(st.data_dir, "search_requests"), "search_requests",
                          max_files_per_trigger)
    q = start_answering(reqs, lambda batch: wq.answer_search_requests(st, batch, model, n),
                        f"{work}/answers", f"{work}/checkpoint")
    q.awaitTermination()
    return read_answers(spark, f"{work}/answers", ["request_id", "rank", "doc_id", "title", "score"])


def stream_term_pair_scores(spark: SparkSession, data_dir: str, feed: str | None = None,
                            max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """Term-pair requests scored as they arrive against the saved model."""
    st = Study.open(spark, data_dir)
    work = work or new_work_dir(spark, "term-pair-stream")
    model = _first_model(spark, st, work)
    reqs = parquet_stream(spark, feed or table_path(st.data_dir, "term_pair_requests"), "term_pair_requests",
                          max_files_per_trigger)
    q = start_answering(reqs, lambda batch: wq.score_term_pairs(batch, model), f"{work}/answers",
                        f"{work}/checkpoint")
    q.awaitTermination()
    return read_answers(spark, f"{work}/answers",
                        ["request_id", "term_a", "term_b", "term_id_a", "term_id_b", "score"]).select(
        "request_id", "term_a", "term_b", F.col("term_id_a").cast("int"), F.col("term_id_b").cast("int"), "score")
