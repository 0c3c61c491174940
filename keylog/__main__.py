"""Run one job from the command line.

    python -m keylog enrich.reads_by_site_and_country /data/news --show 20
    python -m keylog reads.reads_per_reader /data/news --out /data/out/reads_per_reader
    python -m keylog streams.reads_per_reader_run /data/news --run /data/state/reads --every "5 seconds"

The job is ``<module>.<function>`` under ``keylog.plans``; its result is shown
or written as Parquet. Stream jobs named ``*_run`` keep their state in the ``--run``
folder and go on from there when started again.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from keylog.streaming.runner import INTERVAL_CONF


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m keylog", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function> under keylog.plans, e.g. enrich.reads_by_country")
    parser.add_argument("data_dir", help="folder holding one Parquet table per log")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--run", help="folder with the state of a *_run stream job, the same for every start")
    parser.add_argument("--every", help='keep a stream job running, with a batch that often, such as "5 seconds"')
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"keylog.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"keylog {args.job}").getOrCreate()
    if args.every:
        spark.conf.set(INTERVAL_CONF, args.every)
    result = job(spark, args.data_dir, *([args.run] if args.run else []))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
