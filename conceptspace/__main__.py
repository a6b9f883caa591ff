"""Run one job from the command line.

    python -m conceptspace <job> <data_dir> [--out <folder>] [--show N] [--set name=value ...]

With ``--out`` the result is written as parquet (the folder must not exist);
otherwise the first rows are printed.  ``python -m conceptspace --list``
lists the jobs.  ``--set`` gives the job's own parameters and the settings of the study:
``--set categories=lands_and_waters,health_and_illness --set m=500 --set k=50 --set keep_tail=false
--set tag_map=JJ=a,NN=n``.  The Spark session comes from the environment
(``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields


def parse_value(name: str, text: str):
    """A parameter's value: a number, true or false, text, a list with commas or pairs with equals signs."""
    if "," in text or name == "categories":
        return tuple(parse_value("", part) for part in text.split(","))
    if "=" in text:
        return tuple(text.split("=", 1))
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="conceptspace", description="Run a concept-space job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_terms")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job or a setting of the study")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    from conceptspace.jobs import all_jobs
    jobs = all_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    from conceptspace.plans.study import Settings, Study
    given = {name: parse_value(name, value) for name, _, value in (s.partition("=") for s in args.set)}
    if "tag_map" in given and isinstance(given["tag_map"][0], str):
        given["tag_map"] = (given["tag_map"],)
    own = {name: given.pop(name) for name in list(inspect.signature(jobs[args.job]).parameters)[2:] if name in given}
    unknown = set(given) - {f.name for f in fields(Settings)}
    if unknown or given and jobs[args.job].__module__.endswith("table_queries"):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown or given))}")

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"conceptspace-{args.job}").getOrCreate()
    df = jobs[args.job](spark, Study.open(spark, args.data_dir, **given) if given else args.data_dir, **own)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
