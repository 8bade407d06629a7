"""Run one job over a data folder from the command line.

    python -m hourglass JOB DATA_DIR [--output PATH] [--show N] [--checkpoint-dir PATH]

The result is written as Parquet to ``--output`` when given, otherwise its first
``--show`` rows are printed.  ``python -m hourglass --list`` names every job.
``--checkpoint-dir`` is a folder that all executors can reach; it is needed where the
session does not set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hourglass.plans import (
    activity,
    classification,
    deliveries,
    feed,
    neighbours,
    ranking,
    recommendation,
    regression,
    review_words,
    reviews,
    scores,
    trends,
    versions,
)
from hourglass.streaming import events
from hourglass.streaming import jobs as streaming_jobs

MODULES = (reviews, review_words, regression, classification, recommendation, ranking, scores, feed,
           activity, versions, deliveries, trends, neighbours, streaming_jobs, events)


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "data_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourglass", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = SparkSession.builder.appName(f"hourglass-{args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
