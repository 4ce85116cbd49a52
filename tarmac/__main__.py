"""Run one job from the command line, e.g. from ``spark-submit`` on a daily schedule.

    spark-submit --py-files tarmac.zip -m tarmac flights_daily_refresh /data/raw
    python -m tarmac top_airlines /data/raw --show 20
    python -m tarmac departure_routes /data/raw --output /data/reports/departures
    python -m tarmac departure_routes stored
    python -m tarmac flights_refresh_from_files /data/published

The job's result is shown (``--show``) or written as Parquet (``--output``);
loads also write their warehouse tables as part of the job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tarmac.jobs import flight_days
from tarmac.jobs import flights as flight_jobs
from tarmac.jobs import rentals as rental_jobs
from tarmac.jobs import reports as report_jobs
from tarmac.streaming import flights as flight_streams
from tarmac.streaming import rentals as rental_streams

MODULES = (flight_jobs, flight_days, rental_jobs, report_jobs, flight_streams, rental_streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tarmac", description="Run one tarmac job over a folder of raw extracts.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding the raw extracts as <name>.parquet text tables, or 'stored': reports then read the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this path, replacing it")
    args = parser.parse_args(argv)

    # No web UI: the job is a batch step, its progress is in the logs and event log.
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
