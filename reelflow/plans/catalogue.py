"""One clean row per movie, films listed under several ids, and what sets a movie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.context import new_run_dir
from reelflow.functions.cleaning import lenient_int, null_if_sentinel
from reelflow.functions.text import normalize_column_by_vocabulary
from reelflow.operators.ranking import top_k_per_group
from reelflow.plans.jobs import read_export
from reelflow.plans.reference_sql import clean_text_sql, lenient_int_sql
from reelflow.plans.reports import normalized_tags
from reelflow.sources.tables import read_table, save_table

#: A release year at the end of a title.
YEAR = r"\(([0-9]{4})\)"
PROFILE_TAGS = 10


def movie_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per movie with its most frequent title, release year, all genres and number of listings.

    Listings are first counted per movie and title, so the row order does not matter.
    """
    genres = F.filter(F.split("genres", r"\|"), lambda genre: ~genre.isin("", " ", "null"))
    titled = (
        read_export(spark, source_dir, "movies")
        .select(lenient_int("movieId").alias("movieId"), null_if_sentinel("title").alias("title"), genres.alias("genres"))
        .where("movieId IS NOT NULL")
        .groupBy("movieId", "title")
        .agg(F.count(F.lit(1)).alias("n"), F.flatten(F.collect_set("genres")).alias("genres"))
    )
    # The least of these has a title, the most listings and comes first in order.
    preferred = F.min(F.struct(F.col("title").isNull(), -F.col("n"), "title"))["title"]
    movies = titled.groupBy("movieId").agg(
        preferred.alias("title"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres"),
        F.sum("n").alias("n_listings"),
    )
    year = F.try_element_at(F.regexp_extract_all("title", F.lit(YEAR), 1), F.lit(-1)).cast("int")
    return movies.select("movieId", "title", year.alias("year"), "genres", "n_listings")


def film_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """(movieId, kept): the lowest id of the film that each catalogue id belongs to.

    Ids that share a title with a release year are one film, also through further ids.
    Titles are compared without regard to case, spacing and accent form.
    """
    listed = read_export(spark, source_dir, "movies").select(lenient_int("movieId").alias("movieId"), "title")
    listed = normalize_column_by_vocabulary(listed.where("movieId IS NOT NULL"), "title", "film")
    run = new_run_dir(spark, "film-ids")
    links = listed.where(F.col("title").rlike(YEAR)).select("movieId", "film").distinct()
    save_table(links, f"{run}/links")
    save_table(listed.select("movieId", F.col("movieId").alias("kept")).distinct(), f"{run}/0")
    links, step, changed = read_table(spark, f"{run}/links"), 0, True
    while changed:
        kept = read_table(spark, f"{run}/{step}")
        # The lowest id under any of its titles, then that id's own lowest, which halves long chains.
        titled = links.join(kept, "movieId")
        lowest = titled.join(titled.groupBy("film").agg(F.min("kept").alias("low")), "film").groupBy("movieId").agg(F.min("low").alias("low"))
        lower = kept.join(lowest, "movieId", "left").select("movieId", F.coalesce("low", "kept").alias("via"))
        target = kept.select(F.col("movieId").alias("via"), F.col("kept").alias("end"))
        step += 1
        save_table(lower.join(target, "via").select("movieId", F.least("via", "end").alias("kept")), f"{run}/{step}")
        changed = read_table(spark, f"{run}/{step}").exceptAll(kept).limit(1).count() > 0
    return read_table(spark, f"{run}/{step}")


def merge_duplicate_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move the ratings and tags of films with several ids to the lowest, and report every film.

    Stores the table of replaced ids beside the moved ratings and tags, for later deliveries.
    """
    run = new_run_dir(spark, "merged-movies")
    films = film_ids(spark, source_dir)
    save_table(films.where("movieId <> kept"), f"{run}/replaced_ids")
    replaced = read_table(spark, f"{run}/replaced_ids")
    for name in ("ratings", "tags"):
        export = read_export(spark, source_dir, name)
        moved = export.join(replaced, "movieId", "left").withColumn("movieId", F.coalesce("kept", "movieId"))
        save_table(moved.select(*export.columns), f"{run}/{name}")
    by_user = read_table(spark, f"{run}/ratings").groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("n"))
    rated = by_user.groupBy("movieId").agg(F.sum("n").alias("n_ratings"), F.count("userId").alias("n_users"))
    tagged = read_table(spark, f"{run}/tags").groupBy("movieId").agg(F.count(F.lit(1)).alias("n_tags"))
    others = F.array_sort(F.collect_list(F.when(F.col("movieId") != F.col("kept"), F.col("movieId"))))
    merged = films.groupBy("kept").agg(others.alias("merged_ids")).withColumnRenamed("kept", "movieId")
    none = F.lit(0).cast("bigint")
    return merged.join(rated, "movieId", "left").join(tagged, "movieId", "left").select(
        "movieId", "merged_ids", *[F.coalesce(c, none).alias(c) for c in ("n_ratings", "n_users", "n_tags")]
    )


def movie_tag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten tags that set each movie apart: given by many of its users, and to few other movies."""
    tags = normalized_tags(spark, source_dir)
    users = tags.select("movieId", "tag", "userId").distinct().groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("n_users"))
    movies = users.select("movieId").distinct().agg(F.count(F.lit(1)).alias("movies"))
    spread = users.groupBy("tag").agg(F.count(F.lit(1)).alias("tagged"))
    score = F.round(F.col("n_users") * F.log(F.col("movies") / F.col("tagged")), 6)
    scored = users.join(spread, "tag").crossJoin(F.broadcast(movies)).select("movieId", "tag", "n_users", score.alias("score"))
    return top_k_per_group(scored, ["movieId"], [F.desc("score"), F.asc("tag")], PROFILE_TAGS).withColumn(
        "position", F.col("position").cast("int")
    )


# Reference statement (DuckDB) of the movie dimension.
MOVIE_DIMENSION_SQL = f"""
WITH listed AS (
  SELECT {lenient_int_sql('movieId')} AS movieId, {clean_text_sql('title')} AS title, genres FROM movies),
titles AS (
  SELECT movieId, title, row_number() OVER (PARTITION BY movieId ORDER BY count(*) DESC, title) AS place
  FROM listed WHERE title IS NOT NULL GROUP BY movieId, title),
tokens AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM listed),
grouped AS (
  SELECT movieId, list(genre ORDER BY genre) AS genres FROM tokens WHERE genre NOT IN ('', ' ', 'null') GROUP BY movieId)
SELECT m.movieId, title, TRY_CAST(regexp_extract_all(title, '\\(([0-9]{{4}})\\)', 1)[-1] AS INT) AS year,
       coalesce(genres, []) AS genres, n_listings
FROM (SELECT movieId, count(*) AS n_listings FROM listed WHERE movieId IS NOT NULL GROUP BY movieId) m
LEFT JOIN titles t ON t.movieId = m.movieId AND place = 1 LEFT JOIN grouped g ON g.movieId = m.movieId
"""
