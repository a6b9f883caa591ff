"""Registry of the runnable jobs, by name.

Each job is a function ``(spark, data_dir) -> DataFrame``; extra keyword
parameters keep their documented defaults.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from conceptspace.plans import insight_queries as iq
from conceptspace.plans import relation_queries as rq
from conceptspace.plans import stream_queries as sq
from conceptspace.plans import table_queries as tq
from conceptspace.plans import wiki_queries as wq

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (wq, rq, iq, tq, sq):
        for name in dir(module):
            fn = getattr(module, name)
            if (inspect.isfunction(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and _takes_spark_and_dir(fn)):
                jobs[name] = fn
    return jobs


def _takes_spark_and_dir(fn) -> bool:
    import inspect
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    if len(params) < 2 or [p.name for p in params[:2]] != ["spark", "data_dir"]:
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])
