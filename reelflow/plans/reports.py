"""Rating reports over the raw exports.

Every report is a function of (spark, source_dir) reading the Parquet exports
``ratings``, ``movies``, ``tags`` or ``rating_updates`` from ``source_dir`` and
returning a lazy DataFrame. Raw values are used as stored: ratings are neither
range-checked nor deduplicated unless a report says so.

Scale notes. The ratings table is the big one and one movie may hold a large
share of it. Where the grouping allows, reports aggregate ratings per movie
(or per movie and period, or per user and movie) *before* joining to the
catalogue or the tags, so joins see one row per key instead of one per
rating, and no report sends a hot key's rows to a single task: groupings combine partial results on the map side, top-k per
group uses Spark's partial WindowGroupLimit, and the full ranking numbers rows
through range partitions (see :mod:`reelflow.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.cleaning import lenient_int, null_if_sentinel, utc_day, utc_month, utc_year
from reelflow.functions.text import normalize_column_by_vocabulary
from reelflow.operators.ranking import count_order, mean_order, top_k, top_k_per_group, with_positions
from reelflow.operators.reshape import explode_delimited, genre_pairs
from reelflow.operators.stats import group_stats, with_group_stats
from reelflow.plans.reference_sql import (
    GENRE_PAIRS_SQL,
    MOVIE_STATS_SQL,
    TOP_RATED_SQL,
    clean_text_sql,
    lenient_int_sql,
    utc_day_sql,
)
from reelflow.plans.jobs import TOP_RATED_K, TOP_RATED_MIN_ROWS, read_export, top_rated_frame

# Relative standard deviation of the distinct-rater sketch (HyperLogLog++).
DISTINCT_RSD = 0.02
# Accuracy of the approximate median: rank error at most n / accuracy, a tenth of
# the 1% of n a median estimate may be off by.
MEDIAN_ACCURACY = 1_000



def ratings_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ratings export."""
    return read_export(spark, source_dir, "ratings")


def _movie_sums(ratings: DataFrame, *keys: str) -> DataFrame:
    """Per key: rows, sum of non-NULL ratings and their number (a mergeable mean)."""
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.count("rating").alias("v"),
    )


def _mean(total: Column, valued: Column) -> Column:
    """Mean from a sum and a count of values; NULL when there are none."""
    return F.when(valued > 0, total / valued)


def ratings_with_movie_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating row with its movie's row count and mean rating."""
    return with_group_stats(ratings_table(spark, source_dir), ["movieId"])


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and mean rating of every movieId (NULL included), no threshold."""
    return group_stats(ratings_table(spark, source_dir), ["movieId"])


def movie_rank_by_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movie with more than ten rows, numbered by mean rating (best = 1)."""
    stats = movie_rating_stats(spark, source_dir).where(F.col("cnt_ratings") > TOP_RATED_MIN_ROWS)
    return with_positions(stats, mean_order())


def most_rated_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten movies with the most rating rows."""
    stats = ratings_table(spark, source_dir).where(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("cnt_ratings")
    )
    return top_k(stats, count_order(), TOP_RATED_K).withColumn("position", F.col("position").cast("int"))


def top_rated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-rated movies among those with more than ten rows."""
    return top_rated_frame(ratings_table(spark, source_dir))


def user_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return ratings_table(spark, source_dir).groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movieId").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct raters per rating value; NULL and NaN are values too."""
    return ratings_table(spark, source_dir).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("userId").alias("n_users"),
    )


def ratings_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct users and mean rating per UTC day of the rating time."""
    return (
        ratings_table(spark, source_dir)
        .withColumn("day", utc_day("timestamp"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("userId").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def movie_monthly_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and mean rating per movie and UTC month of the rating time."""
    return (
        ratings_table(spark, source_dir)
        .withColumn("month", utc_month("timestamp"))
        .groupBy("movieId", "month")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def top_rated_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC year of rating time, the ten best movies with more than ten ratings that year."""
    yearly = (
        ratings_table(spark, source_dir)
        .where(F.col("timestamp").isNotNull())
        .withColumn("year", utc_year("timestamp"))
    )
    stats = group_stats(yearly, ["year", "movieId"]).where(F.col("cnt_ratings") > TOP_RATED_MIN_ROWS)
    ranked = top_k_per_group(stats, ["year"], mean_order(), TOP_RATED_K)
    return ranked.select("year", F.col("position").cast("int"), "movieId", "cnt_ratings", "avg_rating")


def catalogue_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (movieId, cleaned title) listings of the catalogue."""
    movies = read_export(spark, source_dir, "movies")
    return movies.select(
        lenient_int("movieId").cast("bigint").alias("listed_id"),
        null_if_sentinel("title").alias("title"),
    ).distinct()


def top_rated_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top ten with their catalogue titles: one row per movie and distinct title."""
    best = top_rated(spark, source_dir)
    titles = catalogue_titles(spark, source_dir)
    joined = best.join(titles, best["movieId"] == titles["listed_id"], "left")
    return joined.select("position", "movieId", "title", "cnt_ratings", "avg_rating")


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie: exact rows and a HyperLogLog estimate of distinct raters."""
    return (
        ratings_table(spark, source_dir)
        .where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.approx_count_distinct("userId", DISTINCT_RSD).alias("approx_users"),
        )
    )


def approx_median_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie: how many real ratings and an approximate median of them."""
    valued = ratings_table(spark, source_dir).where(
        F.col("movieId").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    return valued.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
    )


def movie_genre_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (movieId bigint, genre) pairs of the catalogue."""
    pairs = genre_pairs(read_export(spark, source_dir, "movies"))
    return pairs.select(F.col("movieId").cast("bigint").alias("movieId"), "genre")


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating rows, rated movies and mean rating per genre."""
    per_movie = _movie_sums(ratings_table(spark, source_dir), "movieId")
    joined = per_movie.join(movie_genre_pairs(spark, source_dir), "movieId")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        _mean(F.sum("s"), F.sum("v")).alias("avg_rating"),
    )


def top_rated_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, the ten best movies among those with more than ten rows."""
    stats = group_stats(ratings_table(spark, source_dir).where(F.col("movieId").isNotNull()), ["movieId"])
    qualified = stats.where(F.col("cnt_ratings") > TOP_RATED_MIN_ROWS)
    joined = qualified.join(movie_genre_pairs(spark, source_dir), "movieId")
    ranked = top_k_per_group(joined, ["genre"], mean_order(), TOP_RATED_K)
    return ranked.select("genre", F.col("position").cast("int"), "movieId", "cnt_ratings", "avg_rating")


def movies_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalogue ids and listings per cleaned genre token."""
    movies = read_export(spark, source_dir, "movies").select("movieId", "genres")
    tokens = explode_delimited(movies, "genres").select(
        lenient_int("movieId").alias("id"), null_if_sentinel("genres").alias("genre")
    )
    return (
        tokens.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.countDistinct("id").alias("n_movies"), F.count(F.lit(1)).alias("n_listings"))
    )


def genre_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two genres are listed together: distinct movies and listings per pair of genres.

    A listing with an unreadable id counts as a listing only.
    """
    movies = read_export(spark, source_dir, "movies")
    genres = F.array_compact(F.transform(F.split("genres", r"\|"), lambda genre: null_if_sentinel(genre)))
    listings = movies.select(lenient_int("movieId").alias("id"), F.array_sort(F.array_distinct(genres)).alias("genres"))
    first = listings.select("id", "genres", F.posexplode("genres").alias("at", "genre_a"))
    later = F.slice("genres", F.col("at") + 2, F.size("genres"))
    pairs = first.select("id", "genre_a", F.explode(later).alias("genre_b"))
    # One row per pair and movie first, so that a common pair is counted in several tasks.
    per_movie = pairs.groupBy("genre_a", "genre_b", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("genre_a", "genre_b").agg(
        F.count("id").alias("n_movies"), F.sum("n").alias("n_listings")
    )


def user_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and genre: joined rating rows and their mean."""
    ratings = ratings_table(spark, source_dir).select("userId", "movieId", "rating")
    joined = ratings.join(movie_genre_pairs(spark, source_dir), "movieId")
    return joined.groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def genre_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating rows and mean rating per genre and UTC year of the rating time."""
    dated = ratings_table(spark, source_dir).where(F.col("timestamp").isNotNull()).withColumn(
        "year", utc_year("timestamp")
    )
    per_movie_year = _movie_sums(dated, "movieId", "year")
    joined = per_movie_year.join(movie_genre_pairs(spark, source_dir), "movieId")
    return joined.groupBy("genre", "year").agg(
        F.sum("n").alias("n_ratings"), _mean(F.sum("s"), F.sum("v")).alias("avg_rating")
    )


def catalogue_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids listed in two or more catalogue rows, with listings and distinct titles."""
    movies = read_export(spark, source_dir, "movies")
    listed = movies.select(lenient_int("movieId").alias("id"), null_if_sentinel("title").alias("title"))
    return (
        listed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.countDistinct("title").alias("n_titles"))
        .where(F.col("n_listings") >= 2)
    )


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with rows and distinct users."""
    per_movie = (
        ratings_table(spark, source_dir)
        .where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("userId").alias("n_users"))
    )
    catalogue = read_export(spark, source_dir, "movies").select(lenient_int("movieId").cast("bigint").alias("movieId"))
    return per_movie.join(catalogue.where(F.col("movieId").isNotNull()), "movieId", "left_anti")


def movie_tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct users per movie and exact (sentinel-cleaned) tag."""
    tags = read_export(spark, source_dir, "tags").withColumn("tag", null_if_sentinel("tag"))
    return (
        tags.where(F.col("tag").isNotNull())
        .groupBy("movieId", "tag")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("userId").alias("n_users"))
    )


def normalized_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag rows with the tag normalized; empty and 'null' tags dropped."""
    tags = read_export(spark, source_dir, "tags").where(F.col("tag").isNotNull())
    normalized = normalize_column_by_vocabulary(tags, "tag", "__normalized")
    return normalized.select("userId", "movieId", F.col("__normalized").alias("tag"), "timestamp").where(
        ~F.col("tag").isin("", "null")
    )


def tag_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct movies and distinct users per normalized tag."""
    return normalized_tags(spark, source_dir).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movieId").alias("n_movies"),
        F.countDistinct("userId").alias("n_users"),
    )


def tagged_movie_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalized tag: (tag row, rating row) pairs on the same user and movie, and their mean.

    Both sides are first reduced to one row per (user, movie[, tag]) with
    counts and sums, so the join never multiplies rows: a pair count is the
    product of the two counts and the rating sum scales by the tag count.
    """
    tag_counts = (
        normalized_tags(spark, source_dir)
        .groupBy("userId", "movieId", "tag")
        .agg(F.count(F.lit(1)).alias("t"))
    )
    rated = _movie_sums(
        ratings_table(spark, source_dir).where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()),
        "userId",
        "movieId",
    )
    joined = tag_counts.join(rated, ["userId", "movieId"])
    return joined.groupBy("tag").agg(
        F.sum(F.col("t") * F.col("n")).alias("n_pairs"),
        _mean(F.sum(F.col("t") * F.col("s")), F.sum(F.col("t") * F.col("v"))).alias("avg_rating"),
    )


# Reference statements (DuckDB) of the reports above, stating what each returns.
RATINGS_WITH_MOVIE_STATS_SQL = f"""
SELECT r.userId, r.movieId, r.rating, r.timestamp, s.cnt_ratings, s.avg_rating
FROM ratings r JOIN ({MOVIE_STATS_SQL}) s ON r.movieId IS NOT DISTINCT FROM s.movieId
"""
MOVIE_RATING_STATS_SQL = MOVIE_STATS_SQL
TOP_RATED_REPORT_SQL = TOP_RATED_SQL
MOVIE_RANK_BY_MEAN_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST) AS position,
       movieId, cnt_ratings, avg_rating
FROM ({MOVIE_STATS_SQL}) WHERE cnt_ratings > 10
"""
MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt_ratings DESC, movieId) AS INTEGER) AS position, movieId, cnt_ratings
FROM (SELECT movieId, count(*) AS cnt_ratings FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId)
ORDER BY position LIMIT 10
"""
USER_RATING_STATS_SQL = """
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS avg_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings GROUP BY userId
"""
RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n_rows, count(DISTINCT userId) AS n_users FROM ratings GROUP BY rating"
RATINGS_PER_DAY_SQL = f"""
SELECT {utc_day_sql('timestamp')} AS day, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""
MOVIE_MONTHLY_RATINGS_SQL = f"""
SELECT movieId, CAST(date_trunc('month', {utc_day_sql('timestamp')}) AS DATE) AS month,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings GROUP BY 1, 2
"""
TOP_RATED_PER_YEAR_SQL = f"""
SELECT year, CAST(position AS INTEGER) AS position, movieId, cnt_ratings, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST) AS position
  FROM (SELECT CAST(year({utc_day_sql('timestamp')}) AS INTEGER) AS year, movieId, count(*) AS cnt_ratings,
               avg(rating) AS avg_rating
        FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 10)
) WHERE position <= 10
"""
TOP_RATED_TITLES_SQL = f"""
SELECT t.position, t.movieId, c.title, t.cnt_ratings, t.avg_rating
FROM ({TOP_RATED_SQL}) t
LEFT JOIN (SELECT DISTINCT CAST({lenient_int_sql('movieId')} AS BIGINT) AS id, {clean_text_sql('title')} AS title FROM movies) c
  ON t.movieId = c.id
"""
APPROX_MEDIAN_RATING_EXACT_SQL = """
SELECT movieId, count(*) AS n_rated, quantile_disc(rating, 0.5) AS median
FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movieId
"""
GENRE_RATING_STATS_SQL = f"""
SELECT p.genre, count(*) AS n_ratings, count(DISTINCT r.movieId) AS n_movies, avg(r.rating) AS avg_rating
FROM ratings r JOIN ({GENRE_PAIRS_SQL}) p ON r.movieId = p.movieId GROUP BY p.genre
"""
TOP_RATED_PER_GENRE_SQL = f"""
SELECT genre, CAST(position AS INTEGER) AS position, movieId, cnt_ratings, avg_rating FROM (
  SELECT p.genre, s.*, row_number() OVER (PARTITION BY p.genre ORDER BY s.avg_rating DESC NULLS LAST, s.movieId) AS position
  FROM ({MOVIE_STATS_SQL}) s JOIN ({GENRE_PAIRS_SQL}) p ON s.movieId = p.movieId
  WHERE s.cnt_ratings > 10
) WHERE position <= 10
"""
MOVIES_PER_GENRE_SQL = f"""
SELECT genre, count(DISTINCT id) AS n_movies, count(*) AS n_listings FROM (
  SELECT {lenient_int_sql('movieId')} AS id, {clean_text_sql('tok')} AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS tok FROM movies WHERE genres IS NOT NULL)
) WHERE genre IS NOT NULL GROUP BY genre
"""
USER_GENRE_PROFILE_SQL = f"""
SELECT r.userId, p.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN ({GENRE_PAIRS_SQL}) p ON r.movieId = p.movieId GROUP BY 1, 2
"""
GENRE_TREND_BY_YEAR_SQL = f"""
SELECT p.genre, CAST(year({utc_day_sql('r.timestamp')}) AS INTEGER) AS year, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN ({GENRE_PAIRS_SQL}) p ON r.movieId = p.movieId WHERE r.timestamp IS NOT NULL GROUP BY 1, 2
"""
CATALOGUE_DUPLICATE_IDS_SQL = f"""
SELECT id, count(*) AS n_listings, count(DISTINCT title) AS n_titles FROM (
  SELECT {lenient_int_sql('movieId')} AS id, {clean_text_sql('title')} AS title FROM movies
) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
ORPHAN_RATINGS_SQL = f"""
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users FROM ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (
  SELECT id FROM (SELECT CAST({lenient_int_sql('movieId')} AS BIGINT) AS id FROM movies) WHERE id IS NOT NULL)
GROUP BY movieId
"""
MOVIE_TAG_COUNTS_SQL = f"""
SELECT movieId, tag, count(*) AS n_rows, count(DISTINCT userId) AS n_users
FROM (SELECT movieId, userId, {clean_text_sql('tag')} AS tag FROM tags) WHERE tag IS NOT NULL GROUP BY 1, 2
"""
