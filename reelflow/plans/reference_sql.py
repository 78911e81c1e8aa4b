"""SQL fragments shared by the reference statements of the plans.

The reference statements state, in portable SQL over views named after the
raw exports (``movies``, ``ratings``, ``tags``, ``rating_updates``), what a
report returns. They are written for DuckDB, whose regular expressions (RE2)
read these patterns the same way Java does. Tests run them beside the Spark
plans and compare the rows.
"""

from __future__ import annotations

from reelflow.functions.cleaning import LENIENT_NUMBER_PATTERN


def lenient_int_sql(column: str) -> str:
    """SQL for :func:`reelflow.functions.cleaning.lenient_int` on ``column``."""
    p = LENIENT_NUMBER_PATTERN
    return (
        f"CASE WHEN regexp_matches({column}, '{p}') THEN TRY_CAST(regexp_extract({column}, '{p}', 1) "
        f"|| '0' || regexp_extract({column}, '{p}', 2) AS INTEGER) END"
    )


def clean_text_sql(column: str) -> str:
    """SQL for :func:`reelflow.functions.cleaning.null_if_sentinel` on ``column``."""
    return f"CASE WHEN {column} IN ('', ' ', 'null') THEN NULL ELSE {column} END"


def utc_day_sql(column: str) -> str:
    """UTC calendar date of an epoch-second column."""
    return f"(DATE '1970-01-01' + CAST(floor({column} / 86400) AS INTEGER))"


GENRE_PAIRS_SQL = f"""
SELECT DISTINCT CAST(id AS BIGINT) AS movieId, genre FROM (
  SELECT {lenient_int_sql('movieId')} AS id, {clean_text_sql('tok')} AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS tok FROM movies WHERE genres IS NOT NULL)
) WHERE id IS NOT NULL AND genre IS NOT NULL
"""

MOVIE_STATS_SQL = "SELECT movieId, count(*) AS cnt_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movieId"

TOP_RATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST) AS INTEGER) AS position,
       movieId, cnt_ratings, avg_rating
FROM ({MOVIE_STATS_SQL}) WHERE cnt_ratings > 10
ORDER BY position LIMIT 10
"""


def staged_ratings_sql(table: str, run_date: str) -> str:
    """Rows of a ratings table cleaned for the keyed ratings table."""
    return (
        f"SELECT CAST(userId AS VARCHAR) AS userId, CAST(movieId AS VARCHAR) AS movieId, "
        f"CAST(rating AS FLOAT) AS rating, CAST(timestamp AS BIGINT) AS timestamp, '{run_date}' AS run_date FROM {table}"
    )


def merged_sql(target: str, batch: str, insert_columns: str = "b.*") -> str:
    """SQL MERGE on (userId, movieId) of ``batch`` into ``target`` (both subqueries)."""
    return f"""
WITH t AS ({target}), b AS ({batch})
SELECT b.* FROM t JOIN b ON t.userId = b.userId AND t.movieId = b.movieId
UNION ALL
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.userId = t.userId AND b.movieId = t.movieId)
UNION ALL
SELECT {insert_columns} FROM b WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.userId = b.userId AND t.movieId = b.movieId)
"""
