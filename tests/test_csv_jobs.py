"""The daily jobs give the same stored rows from CSV text exports as from Parquet."""

import glob

from reelflow.context import new_run_dir
from reelflow.plans import jobs
from reelflow.sources.files import read_csv_as_text, write_csv
from reelflow.sources.tables import read_table
from tests.helpers import spark_rows


def test_jobs_from_csv_match_parquet(spark, odd_dir):
    run = new_run_dir(spark, "csv-jobs")
    for name in ("movies", "ratings", "tags"):
        write_csv(jobs.load_input(spark, odd_dir, name), jobs.input_path(f"{run}/source", name, "csv"))
    from_parquet = jobs.daily_run(spark, odd_dir, f"{run}/parquet", jobs.FIRST_DAY)
    from_csv = jobs.daily_run(spark, f"{run}/source", f"{run}/csv", jobs.FIRST_DAY, fmt="csv")
    assert spark_rows(from_csv) == spark_rows(from_parquet)
    for dataset in ("stage_movies", "stage_tags", "ratings", "movie_genres"):
        assert spark_rows(read_table(spark, f"{run}/csv/{dataset}")) == spark_rows(read_table(spark, f"{run}/parquet/{dataset}"))
    reports = [read_csv_as_text(spark, f"{run}/{kind}/top_rated").collect() for kind in ("csv", "parquet")]
    assert [r.movieId for r in reports[0]] == [r.movieId for r in reports[1]]
    assert len(glob.glob(f"{run}/csv/top_rated/part-*".replace("file:", "", 1))) == 1


def test_a_failing_job_stops_the_daily_run(spark, odd_dir):
    import os

    import pytest

    run = new_run_dir(spark, "failing-run")
    # A source folder without the tag export: the second job cannot read its input.
    for name in ("movies", "ratings"):
        write_csv(jobs.load_input(spark, odd_dir, name), jobs.input_path(f"{run}/source", name, "csv"))
    with pytest.raises(Exception):
        jobs.daily_run(spark, f"{run}/source", f"{run}/sink", jobs.FIRST_DAY, fmt="csv")
    written = sorted(os.listdir(f"{run}/sink".replace("file:", "", 1)))
    assert written == ["stage_movies"]
