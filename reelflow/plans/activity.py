"""Reports on what happened when: rating histories, activity sessions, retention and features over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.cleaning import utc_day
from reelflow.operators.keyed import best_per_key
from reelflow.plans.jobs import read_export
from reelflow.plans.models import valid_ratings

#: A pause longer than this many seconds ends a session.
SESSION_GAP = 3600
_DAY = 86_400
#: Rows of one user or movie above which several tasks share them.
MANY_ROWS = 1_000_000


def rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that a user's rating of a movie had, and from when until when.

    Export and delivery are read together. Of several rows of one moment the delivered
    one counts, then the greatest rating. Repeating the same value continues its span.
    """
    moment = ["userId", "movieId", "timestamp"]
    rows = [
        read_export(spark, source_dir, name).select(*moment, "rating", F.lit(delivered).alias("delivered"))
        for name, delivered in (("ratings", False), ("rating_updates", True))
    ]
    known = rows[0].unionByName(rows[1]).dropna(subset=moment)
    values = best_per_key(known, moment, [("delivered", "desc"), ("rating", "desc")])
    in_time = Window.partitionBy("userId", "movieId").orderBy("timestamp")
    before = F.lag(F.struct("rating")).over(in_time)
    starts = values.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.rating").eqNullSafe(F.col("rating")))
    return starts.select(
        "userId",
        "movieId",
        "rating",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_time).alias("valid_to"),
    )


def _sessions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows (start, end, n, total, valued) of each key that follow within the session gap."""
    in_time = Window.partitionBy(*keys).orderBy("start")
    begins = F.col("start") - F.lag("end").over(in_time) > SESSION_GAP
    numbered = rows.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
    return (
        numbered.withColumn("session", F.sum("begins").over(in_time))
        .groupBy(*keys, "session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("n", "total", "valued")])
        .drop("session")
    )


def user_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's ratings in sessions, which end when more than an hour passes without one.

    Sessions are first formed within a user's day, so that a very active user's rows are
    split over many tasks. A day has at most 24 of them; those are then joined across midnight.
    """
    moment = F.col("timestamp")
    seconds = (
        read_export(spark, source_dir, "ratings")
        .where(moment.isNotNull())
        .groupBy("userId", moment.alias("start"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("valued"))
        .withColumn("end", F.col("start"))
        .withColumn("day", F.floor(F.col("start") / _DAY))
    )
    sessions = _sessions(_sessions(seconds, ["userId", "day"]), ["userId"])
    return sessions.select(
        "userId",
        F.col("start").alias("session_start"),
        (F.col("end") - F.col("start")).alias("length_seconds"),
        F.col("n").alias("n_ratings"),
        F.try_divide("total", "valued").alias("avg_rating"),
    )


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users who first rated in a month were active in each later month.

    A user's months are combined before they are shuffled and number a few hundred at most.
    """
    day = utc_day("timestamp")
    month = F.year(day) * 12 + F.month(day) - 1
    users = (
        read_export(spark, source_dir, "ratings")
        .where("timestamp IS NOT NULL")
        .groupBy("userId")
        .agg(F.collect_set(month).alias("months"))
        .withColumn("first", F.array_min("months"))
    )
    active = users.select("first", F.explode("months").alias("month")).groupBy("first", "month").count()
    since = F.col("month") - F.col("first")
    size = F.max(F.when(since == 0, F.col("count"))).over(Window.partitionBy("first"))
    return active.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        since.alias("months_since"),
        F.col("count").alias("n_users"),
        size.alias("cohort_size"),
    )


def _with_earlier(featured: DataFrame, rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """``featured`` with number, mean and latest moment of those ``rows`` of the same ``key`` that came before.

    All rows of a key are sorted in one task, except for keys with very many. Theirs are
    divided by day, and what came on earlier days is added from one row for each day.
    """
    before = F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("timestamp").alias("last")
    many = rows.groupBy(key).count().where(F.col("count") > MANY_ROWS).select(key, F.lit(True).alias("many"))

    def divided(part: DataFrame) -> DataFrame:
        day = F.when(F.col("many"), F.floor(F.col("timestamp") / _DAY))
        return part.join(F.broadcast(many), key, "left").withColumn("day", day).drop("many")

    in_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = divided(rows.join(F.broadcast(many.select(key)), key, "left_semi")).groupBy(key, "day").agg(*before)
    days = days.select(
        key, "day", *[f(c).over(in_days).alias(f"{c}_days") for f, c in ((F.sum, "n"), (F.sum, "total"), (F.max, "last"))]
    )
    in_time = Window.partitionBy(key, "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    inner = divided(featured).select(
        "*",
        F.count(F.lit(1)).over(in_time).alias("n"),
        F.sum("rating").over(in_time).alias("total"),
        F.max("timestamp").over(in_time).alias("last"),
    )
    number = F.col("n") + F.coalesce("n_days", F.lit(0))
    whole = F.coalesce("total", F.lit(0.0)) + F.coalesce("total_days", F.lit(0.0))
    return inner.join(days, [key, "day"], "left").select(
        *featured.columns,
        number.alias(f"{prefix}_n"),
        F.try_divide(whole, number).alias(f"{prefix}_avg"),
        F.coalesce("last", "last_days").alias(f"{prefix}_last"),
    )


def rating_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable rating with what was known of its user and its movie before that moment."""
    rows = valid_ratings(spark, source_dir).where("timestamp IS NOT NULL").select("userId", "movieId", "rating", "timestamp")
    featured = _with_earlier(_with_earlier(rows, rows, "userId", "user"), rows, "movieId", "movie")
    return featured.select(
        "userId", "movieId", "rating", "timestamp", "user_n", "user_avg", "movie_n", "movie_avg",
        (F.col("timestamp") - F.col("user_last")).alias("seconds_since_last"),
    )


# Reference statements (DuckDB) of the reports above.
RATING_HISTORY_SQL = """
WITH known AS (
  SELECT userId, movieId, timestamp, rating, false AS delivered FROM ratings
  UNION ALL SELECT userId, movieId, timestamp, rating, true FROM rating_updates),
moments AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, timestamp ORDER BY delivered DESC, rating DESC NULLS LAST) AS place
  FROM known WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL),
steps AS (
  SELECT *, lag(rating) OVER w AS before, row_number() OVER w AS step FROM moments WHERE place = 1
  WINDOW w AS (PARTITION BY userId, movieId ORDER BY timestamp))
SELECT userId, movieId, rating, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY userId, movieId ORDER BY timestamp) AS valid_to
FROM steps WHERE step = 1 OR rating IS DISTINCT FROM before
"""
USER_ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 3600, false) AS begins
  FROM ratings WHERE timestamp IS NOT NULL),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY timestamp) AS session FROM gaps)
SELECT userId, min(timestamp) AS session_start, max(timestamp) - min(timestamp) AS length_seconds,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM numbered GROUP BY userId, session
"""
USER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT userId, date_trunc('month', to_timestamp(timestamp) AT TIME ZONE 'UTC')::DATE AS month
  FROM ratings WHERE timestamp IS NOT NULL),
placed AS (SELECT *, min(month) OVER (PARTITION BY userId) AS cohort FROM active),
counted AS (
  SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS n_users FROM placed GROUP BY ALL)
SELECT *, max(n_users) FILTER (months_since = 0) OVER (PARTITION BY cohort) AS cohort_size FROM counted
"""
RATING_TRAINING_FEATURES_SQL = """
WITH counted AS (
  SELECT userId, movieId, rating, timestamp FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 0.5 AND 5)
SELECT *, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg, count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg,
       timestamp - max(timestamp) OVER u AS seconds_since_last
FROM counted
WINDOW u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
