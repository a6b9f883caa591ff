"""The command-line runner and the job registry."""

import os

import pytest

from conceptspace.__main__ import main
from conceptspace.jobs import all_jobs


def test_registry_lists_documented_jobs():
    jobs = all_jobs()
    assert "top_terms" in jobs and "incremental_corpus_upsert" in jobs
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "result")
    assert main(["export_id_check", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
