"""Plan checks: vectorized Python only, map-side group limits, pushed-down scans."""

import os

import pytest
from conceptspace.plans import wiki_queries as wq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_concept_ranking_limits_before_shuffle(spark, data_root):
    plan = _plan(wq.concept_top_docs(spark, os.path.join(data_root, "odd")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_revision_scan_prunes_and_pushes(spark, data_root):
    from conceptspace.operators.corpus import latest_revisions
    from conceptspace.sources.tables import read_table
    df = latest_revisions(read_table(spark, os.path.join(data_root, "odd"), "wiki_revisions"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(page_id)]" in plan
    assert "ReadSchema: struct<rev_id:bigint,page_id:bigint,rev_ts:timestamp,text:string>" in plan


BATCH_JOBS = sorted(n for n in __import__("conceptspace.jobs", fromlist=["all_jobs"]).all_jobs()
                    if not n.startswith(("stream_", "incremental_", "xml_", "word2vec_")))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairwise_joins(spark, data_root, name):
    from conceptspace.jobs import all_jobs
    plan = _plan(all_jobs()[name](spark, os.path.join(data_root, "odd")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, node
