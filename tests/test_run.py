"""The command-line runner."""

import glob

from reelflow.context import new_run_dir
from reelflow.run import main


def test_daily_run_from_the_command_line(spark, data_dir):
    sink = new_run_dir(spark, "cli")
    assert main(["daily_run", "--source", f"{data_dir}/sf0.001", "--sink", sink, "--run-date", "2024-06-01"]) == 0
    written = sorted(p.rsplit("/", 1)[-1] for p in glob.glob(sink.replace("file:", "", 1) + "/*"))
    assert written == ["movie_genres", "ratings", "stage_movies", "stage_tags", "top_rated"]
