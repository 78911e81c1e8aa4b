"""Command-line runner for the daily jobs.

    python -m reelflow.run daily_run --source /data/raw --sink /data/warehouse --run-date 2024-06-01

On a cluster, ship the package (``--py-files reelflow.zip``) and submit this
file with the same arguments.

The run date is required: jobs never read the clock, so any day can be
re-run or backfilled. Exit status is non-zero when a job fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from reelflow.plans import jobs

JOBS = {
    "stage_movies": jobs.stage_movies,
    "stage_tags": jobs.stage_tags,
    "stage_ratings": jobs.stage_ratings,
    "movie_genres": jobs.movie_genres,
    "top_rated": jobs.top_rated,
    "daily_run": jobs.daily_run,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a reelflow daily job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder holding movies, ratings and tags")
    parser.add_argument("--sink", required=True, help="folder the job writes its dataset below")
    parser.add_argument("--run-date", required=True, help="load date, YYYY-MM-DD")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the raw exports")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(f"reelflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source, args.sink, args.run_date, args.format)
    if args.job == "daily_run":
        for row in result.collect():
            logging.info("%s: %d rows", row.dataset, row.n_rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
