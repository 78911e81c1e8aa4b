"""End-to-end loads of the ratings table and the staging tables.

Each function takes (spark, source_dir), runs one or more jobs into a fresh
folder below the session's shared folder (``spark.checkpoint.dir``) and
returns what the stored table holds afterwards, read back from storage. They
are the day-one and day-two scenarios a data team replays to check a
deployment: first load, next-day merge, rerun after a restart, and the
failure cases that must leave the table intact.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.context import new_run_dir
from reelflow.operators.merge import MergeError
from reelflow.operators.ranking import mean_order, top_k
from reelflow.operators.stats import group_stats
from reelflow.plans import jobs
from reelflow.plans.reference_sql import clean_text_sql, lenient_int_sql, merged_sql, staged_ratings_sql
from reelflow.sources.files import write_csv
from reelflow.sources.tables import TableError, read_table, register_table, save_table, upsert_table

log = logging.getLogger(__name__)

FIRST_DAY = jobs.FIRST_DAY
NEXT_DAY = jobs.NEXT_DAY
RATINGS_TABLE = "default.ratings"


def first_load(spark: SparkSession, source_dir: str, sink_dir: str) -> str:
    """Create the keyed ratings table from the ratings export with the first run date."""
    return jobs.stage_ratings(spark, source_dir, sink_dir, FIRST_DAY)


def next_day_merge(spark: SparkSession, source_dir: str, sink_dir: str) -> str:
    """First load, then merge the next day's delivery on (userId, movieId).

    A delivery that would update one stored row from several batch rows is
    refused by the merge; the refusal is logged and the table stays as the
    first load left it.
    """
    path = first_load(spark, source_dir, sink_dir)
    try:
        jobs.stage_ratings(spark, source_dir, sink_dir, NEXT_DAY, name="rating_updates")
    except MergeError as err:
        log.warning("next-day merge refused, table unchanged: %s", err)
    return path


def staged_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage_movies table after one run."""
    sink = new_run_dir(spark, "stage-movies")
    return read_table(spark, jobs.stage_movies(spark, source_dir, sink, FIRST_DAY))


def staged_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage_tags table after one run, read back by folder in its stored order and types."""
    sink = new_run_dir(spark, "stage-tags")
    return read_table(spark, jobs.stage_tags(spark, source_dir, sink, FIRST_DAY))


def staged_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed ratings table after its first load."""
    sink = new_run_dir(spark, "stage-ratings")
    return read_table(spark, first_load(spark, source_dir, sink))


def ratings_after_next_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed ratings table after the first load and the next-day merge."""
    sink = new_run_dir(spark, "next-day")
    return read_table(spark, next_day_merge(spark, source_dir, sink))


def ratings_after_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the next-day delivery a second time, as after a restart.

    A rerun fails when a delivered key now matches several stored rows; the
    failure is logged and the table read afterwards is the one left by the
    first merge.
    """
    sink = new_run_dir(spark, "rerun")
    path = next_day_merge(spark, source_dir, sink)
    try:
        jobs.stage_ratings(spark, source_dir, sink, NEXT_DAY, name="rating_updates")
    except MergeError as err:
        log.warning("rerun of the next-day merge refused: %s", err)
    return read_table(spark, path)


def ratings_keyed_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two days loaded with (run_date, userId, movieId) as the merge key."""
    sink = new_run_dir(spark, "per-day-keys")
    keys = ("run_date", "userId", "movieId")
    jobs.stage_ratings(spark, source_dir, sink, FIRST_DAY, keys=keys)
    return read_table(spark, jobs.stage_ratings(spark, source_dir, sink, NEXT_DAY, name="rating_updates", keys=keys))


def genre_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie_genres dataset after one run."""
    sink = new_run_dir(spark, "movie-genres")
    return read_table(spark, jobs.movie_genres(spark, source_dir, sink, FIRST_DAY))


def top_rated_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the top-ten CSV report and return its ranked rows."""
    sink = new_run_dir(spark, "top-rated")
    _, ranked = jobs.top_rated(spark, source_dir, sink, FIRST_DAY)
    return ranked


def movies_staged_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the catalogue as CSV text, then stage it from that text file.

    Quoting, commas, line breaks and surrounding spaces survive the hop, so
    the staged rows equal those staged from the columnar export.
    """
    run = new_run_dir(spark, "movies-csv")
    write_csv(jobs.load_input(spark, source_dir, "movies"), jobs.input_path(run, "movies", "csv"))
    return read_table(spark, jobs.stage_movies(spark, run, f"{run}/sink", FIRST_DAY, fmt="csv"))


def top_rated_after_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten over the stored ratings table after the next-day merge."""
    stored = ratings_after_next_day(spark, source_dir)
    typed = stored.select(F.col("movieId").try_cast("bigint").alias("movieId"), F.col("rating").cast("double").alias("rating"))
    stats = group_stats(typed, ["movieId"]).where(F.col("cnt_ratings") > jobs.TOP_RATED_MIN_ROWS)
    return top_k(stats, mean_order(), jobs.TOP_RATED_K).withColumn("position", F.col("position").cast("int"))


def merge_with_insert_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day merge whose insert map leaves out ``timestamp`` (inserted rows get NULL)."""
    sink = new_run_dir(spark, "insert-map")
    path = first_load(spark, source_dir, sink)
    batch = jobs.clean_ratings(jobs.load_input(spark, source_dir, "rating_updates"), NEXT_DAY)
    every = {c: c for c in batch.columns}
    inserts = {c: c for c in ("userId", "movieId", "rating", "run_date")}
    try:
        upsert_table(batch, path, list(jobs.RATING_KEYS), every, inserts, table_name=RATINGS_TABLE)
    except MergeError as err:
        log.warning("merge refused, table unchanged: %s", err)
    return read_table(spark, path)


def reload_into_itself(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the ratings export into the table it created; repeated keys make it fail.

    The refusal is logged and the table read afterwards is returned.
    """
    sink = new_run_dir(spark, "self-reload")
    path = first_load(spark, source_dir, sink)
    try:
        jobs.stage_ratings(spark, source_dir, sink, NEXT_DAY)
    except MergeError as err:
        log.warning("reload refused: %s", err)
    return read_table(spark, path)


def write_only_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """An ignore-mode write leaves an existing table alone; an error-mode write fails."""
    sink = new_run_dir(spark, "if-absent")
    path = first_load(spark, source_dir, sink)
    batch = jobs.clean_ratings(jobs.load_input(spark, source_dir, "rating_updates"), NEXT_DAY)
    save_table(batch, path, jobs.PARTITION_BY, mode="ignore")
    try:
        save_table(batch, path, jobs.PARTITION_BY, mode="error")
    except Exception as err:  # Spark raises an AnalysisException subclass
        log.info("error-mode write refused as expected: %s", type(err).__name__)
    else:
        raise TableError("an error-mode write over existing data did not fail")
    return read_table(spark, path)


def ratings_by_catalog_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """After the next-day merge, read the table through ``default.ratings``."""
    path = next_day_merge(spark, source_dir, new_run_dir(spark, "by-name"))
    # Each run of this scenario has a folder of its own, and the name may still mean another.
    register_table(spark, RATINGS_TABLE, path, repoint=True)
    return spark.table(RATINGS_TABLE)


def ratings_changed_on_next_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the next day's partition of the merged table: rows the merge changed or added."""
    sink = new_run_dir(spark, "run-date")
    path = next_day_merge(spark, source_dir, sink)
    return read_table(spark, path).where(F.col("run_date") == F.lit(NEXT_DAY))


def ratings_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each day's cleaned delivery to a history table; day two adds ``source``."""
    sink = new_run_dir(spark, "history")
    path = f"{sink}/ratings_history"
    save_table(jobs.clean_ratings(jobs.load_input(spark, source_dir, "ratings"), FIRST_DAY), path, jobs.PARTITION_BY)
    day_two = jobs.clean_ratings(jobs.load_input(spark, source_dir, "rating_updates"), NEXT_DAY, keep=("source",))
    save_table(day_two, path, jobs.PARTITION_BY, mode="append")
    return read_table(spark, path)


def daily_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the five daily jobs into an empty sink folder; one row per dataset."""
    return jobs.daily_run(spark, source_dir, new_run_dir(spark, "daily-run"), FIRST_DAY)


# Reference statements (DuckDB) of the loads above, stating what each stored table holds.
STAGED_MOVIES_SQL = f"""
SELECT {lenient_int_sql('movieId')} AS movieId, {clean_text_sql('title')} AS title,
       {clean_text_sql('genres')} AS genres, '{FIRST_DAY}' AS run_date
FROM movies
"""
GENRE_DATASET_SQL = f"""
SELECT {lenient_int_sql('movieId')} AS movieId, {clean_text_sql('title')} AS title,
       {clean_text_sql('tok')} AS genres, '{FIRST_DAY}' AS run_date
FROM (SELECT movieId, title, unnest(string_split(genres, '|')) AS tok FROM movies WHERE genres IS NOT NULL)
"""
STAGED_RATINGS_SQL = staged_ratings_sql("ratings", FIRST_DAY)
_DELIVERY_SQL = staged_ratings_sql("rating_updates", NEXT_DAY)
RATINGS_AFTER_NEXT_DAY_SQL = merged_sql(STAGED_RATINGS_SQL, _DELIVERY_SQL)
RATINGS_KEYED_BY_DAY_SQL = f"{STAGED_RATINGS_SQL} UNION ALL {_DELIVERY_SQL}"
RATINGS_CHANGED_ON_NEXT_DAY_SQL = f"SELECT * FROM ({RATINGS_AFTER_NEXT_DAY_SQL}) WHERE run_date = '{NEXT_DAY}'"
MERGE_WITH_INSERT_MAP_SQL = merged_sql(
    STAGED_RATINGS_SQL, _DELIVERY_SQL, "b.userId, b.movieId, b.rating, CAST(NULL AS BIGINT), b.run_date"
)
TOP_RATED_AFTER_MERGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST) AS INTEGER) AS position,
       movieId, cnt_ratings, avg_rating
FROM (SELECT CAST(movieId AS BIGINT) AS movieId, count(*) AS cnt_ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating
      FROM ({RATINGS_AFTER_NEXT_DAY_SQL}) GROUP BY 1 HAVING count(*) > 10)
ORDER BY position LIMIT 10
"""
RATINGS_HISTORY_SQL = f"""
SELECT userId, movieId, rating, timestamp, CAST(NULL AS VARCHAR) AS source, run_date FROM ({STAGED_RATINGS_SQL})
UNION ALL
SELECT CAST(userId AS VARCHAR), CAST(movieId AS VARCHAR), CAST(rating AS FLOAT), timestamp, source, '{NEXT_DAY}'
FROM rating_updates
"""
