"""Keyed views of the ratings: latest rating per pair, current state, diffs, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.context import new_run_dir
from reelflow.functions.cleaning import id_text, to_float32, utc_day
from reelflow.operators.keyed import best_per_key, repeated_rows
from reelflow.plans.jobs import PARTITION_BY, read_export
from reelflow.sources.tables import read_table, save_table

KEYS = ("userId", "movieId")



def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())


def latest_rating_per_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (user, movie): latest timestamp, then highest rating, with the pair's row count."""
    ratings = _keyed(read_export(spark, source_dir, "ratings"))
    return best_per_key(ratings, KEYS, [("timestamp", "desc"), ("rating", "desc")], "n_rows")


def current_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current (user, movie) state: the delivery wins over the export.

    Within the winning table: latest timestamp, then highest rating, then the
    least source.
    """
    base = _keyed(read_export(spark, source_dir, "ratings")).select(
        *KEYS, "rating", "timestamp", F.lit(False).alias("updated"), F.lit(None).cast("string").alias("source")
    )
    delivered = _keyed(read_export(spark, source_dir, "rating_updates")).select(
        *KEYS, "rating", "timestamp", F.lit(True).alias("updated"), "source"
    )
    order = [("updated", "desc"), ("timestamp", "desc"), ("rating", "desc"), ("source", "asc")]
    return best_per_key(base.unionByName(delivered), KEYS, order)


def rating_update_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new values for every (export row, delivery row) pair on the same key."""
    old = _keyed(read_export(spark, source_dir, "ratings")).select(
        *KEYS, F.col("rating").alias("old_rating"), F.col("timestamp").alias("old_timestamp")
    )
    new = _keyed(read_export(spark, source_dir, "rating_updates")).select(
        *KEYS, F.col("rating").alias("new_rating"), F.col("timestamp").alias("new_timestamp")
    )
    return old.join(new, list(KEYS)).select(
        *KEYS,
        "old_rating",
        "new_rating",
        "old_timestamp",
        "new_timestamp",
        (F.col("new_timestamp") < F.col("old_timestamp")).alias("stale"),
    )


def rating_update_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie, how the next day's delivery re-rates it before the merge.

    Pairs are (export row, delivery row) on the same non-NULL user and movie,
    as in :func:`rating_update_diff`. n_pairs counts them; n_changed those
    whose ratings are both present and differ (NaN equals NaN, as in Spark SQL);
    n_cleared those whose new rating is NULL while the old one is not;
    n_stale those whose new time is older; mean_change is the mean of new
    minus old over pairs with both ratings present.
    """
    diff = rating_update_diff(spark, source_dir)
    both = F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull()
    delta = F.when(both, F.col("new_rating") - F.col("old_rating"))
    changed = both & ~(F.col("new_rating") == F.col("old_rating"))
    return diff.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(changed).alias("n_changed"),
        F.count_if(F.col("new_rating").isNull() & F.col("old_rating").isNotNull()).alias("n_cleared"),
        F.count_if(F.col("stale")).alias("n_stale"),
        F.avg(delta).alias("mean_change"),
    )


def delivery_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery channel (NULL is a channel): rows, re-ratings of known pairs, new pairs, NULL ratings.

    A delivery row re-rates when its non-NULL (user, movie) occurs in the
    export. The export's keys are reduced to distinct pairs first, so the
    join never multiplies delivery rows.
    """
    known = _keyed(read_export(spark, source_dir, "ratings")).select(*KEYS).distinct().withColumn("known", F.lit(True))
    delivered = read_export(spark, source_dir, "rating_updates")
    flagged = delivered.join(known, list(KEYS), "left")
    is_known = F.col("known").isNotNull()
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_known).alias("n_rerated"),
        F.count_if(~is_known & F.col("userId").isNotNull() & F.col("movieId").isNotNull()).alias("n_new_pairs"),
        F.count_if(F.col("userId").isNull() | F.col("movieId").isNull()).alias("n_unkeyed"),
        F.count_if(F.col("rating").isNull()).alias("n_null_ratings"),
    )


def duplicate_rating_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows delivered more than once, with their number of copies."""
    return repeated_rows(read_export(spark, source_dir, "ratings"))


def ratings_backfill_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the keyed ratings table as if the export were merged one UTC day at a time.

    Replaying day batches oldest first through the keyed merge leaves, for
    every (user, movie), the row of the latest day holding it; within a day
    the latest timestamp and then the highest rating win, and rows without a
    time count as older than any day. That end state is computed here in a
    single keyed pass instead of one merge per day (thousands of rewrites of
    the whole table). Rows with a NULL user or movie never match in a merge,
    so each is kept. ``run_date`` is the rating day that set the row.

    The result is stored clustered by run_date (range-partitioned and sorted,
    so file and row-group statistics prune date filters) rather than one
    folder per day: a backfill spans thousands of days, and that many
    folders would make every write and listing slow. It is read back.
    """
    ratings = read_export(spark, source_dir, "ratings")
    latest = best_per_key(_keyed(ratings), KEYS, [("timestamp", "desc"), ("rating", "desc")])
    unkeyed = ratings.where(F.col("userId").isNull() | F.col("movieId").isNull())
    table = latest.unionByName(unkeyed).select(
        id_text("userId").alias("userId"),
        id_text("movieId").alias("movieId"),
        to_float32("rating").alias("rating"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        F.date_format(utc_day("timestamp"), "yyyy-MM-dd").alias("run_date"),
    )
    path = f"{new_run_dir(spark, 'backfill')}/ratings"
    # Range bounds on (run_date, user, movie): a day holding many rows spans
    # several tasks instead of one.
    order = [*PARTITION_BY, "userId", "movieId"]
    clustered = table.repartitionByRange(*order).sortWithinPartitions(*order)
    save_table(clustered, path)
    return read_table(spark, path)


# Reference statements (DuckDB) of the keyed views above, stating what each returns.
LATEST_RATING_PER_PAIR_SQL = """
SELECT userId, movieId, rating, timestamp, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS pick,
         count(*) OVER (PARTITION BY userId, movieId) AS n_rows
  FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
) WHERE pick = 1
"""
CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp, updated, source FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
           ORDER BY updated DESC, timestamp DESC NULLS LAST, rating DESC NULLS LAST, source ASC NULLS LAST) AS pick
  FROM (SELECT userId, movieId, rating, timestamp, false AS updated, CAST(NULL AS VARCHAR) AS source FROM ratings
        UNION ALL
        SELECT userId, movieId, rating, timestamp, true AS updated, source FROM rating_updates)
  WHERE userId IS NOT NULL AND movieId IS NOT NULL
) WHERE pick = 1
"""
RATING_UPDATE_DIFF_SQL = """
SELECT o.userId, o.movieId, o.rating AS old_rating, n.rating AS new_rating,
       o.timestamp AS old_timestamp, n.timestamp AS new_timestamp, n.timestamp < o.timestamp AS stale
FROM ratings o JOIN rating_updates n ON o.userId = n.userId AND o.movieId = n.movieId
"""
DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS n_copies FROM ratings
GROUP BY ALL HAVING count(*) >= 2
"""
RATING_UPDATE_SUMMARY_SQL = f"""
SELECT movieId, count(*) AS n_pairs,
       count(*) FILTER (WHERE old_rating IS NOT NULL AND new_rating IS NOT NULL
                        AND NOT (new_rating = old_rating)) AS n_changed,
       count(*) FILTER (WHERE new_rating IS NULL AND old_rating IS NOT NULL) AS n_cleared,
       count(*) FILTER (WHERE stale) AS n_stale,
       avg(new_rating - old_rating) AS mean_change
FROM ({RATING_UPDATE_DIFF_SQL}) GROUP BY movieId
"""
DELIVERY_SOURCE_PROFILE_SQL = """
SELECT d.source, count(*) AS n_rows,
       count(*) FILTER (WHERE k.userId IS NOT NULL) AS n_rerated,
       count(*) FILTER (WHERE k.userId IS NULL AND d.userId IS NOT NULL AND d.movieId IS NOT NULL) AS n_new_pairs,
       count(*) FILTER (WHERE d.userId IS NULL OR d.movieId IS NULL) AS n_unkeyed,
       count(*) FILTER (WHERE d.rating IS NULL) AS n_null_ratings
FROM rating_updates d
LEFT JOIN (SELECT DISTINCT userId, movieId FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL) k
  ON d.userId = k.userId AND d.movieId = k.movieId
GROUP BY d.source
"""
