"""Text and columnar interchange: exports that must read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.context import new_run_dir
from reelflow.functions.cleaning import parse_instant
from reelflow.plans.jobs import FIRST_DAY, clean_tags, load_input
from reelflow.sources.files import read_csv, read_csv_as_text, read_files, read_json, read_parquet, write_csv, write_files

RATING_COLUMNS = {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def ratings_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ratings as CSV with a header, read it back with inferred types."""
    folder = f"{new_run_dir(spark, 'ratings-csv')}/ratings"
    write_csv(load_input(spark, source_dir, "ratings"), folder)
    return _typed(read_csv(spark, folder), RATING_COLUMNS)


def read_csv_custom_separator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ratings with ';' between fields, read back passing only the separator."""
    folder = f"{new_run_dir(spark, 'ratings-semicolon')}/ratings"
    write_csv(load_input(spark, source_dir, "ratings"), folder, options={"sep": ";"})
    return _typed(read_csv(spark, folder, {"sep": ";"}), RATING_COLUMNS)


def tags_json_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw tags as JSON lines and read them back with inferred types."""
    folder = f"{new_run_dir(spark, 'tags-json')}/tags"
    write_files(load_input(spark, source_dir, "tags"), "json", folder)
    return read_json(spark, folder)


def ratings_merged_schema_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two deliveries with different columns in one folder, read as one table."""
    folder = f"{new_run_dir(spark, 'merged-schema')}/ratings"
    write_files(load_input(spark, source_dir, "ratings"), "parquet", folder, mode="overwrite")
    write_files(load_input(spark, source_dir, "rating_updates"), "parquet", folder, mode="append")
    return read_parquet(spark, folder).select("userId", "movieId", "rating", "timestamp", "source")


def ratings_in_every_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ratings as Parquet, CSV, JSON lines and a stored table, read each back.

    Returns the rows read back from every format, tagged with the format, in
    the original column types; each format must give back the same rows. Text is
    compressed, since ratings written out in JSON take several times their stored size.
    """
    run = new_run_dir(spark, "formats")
    ratings = load_input(spark, source_dir, "ratings")
    parts = []
    for fmt in ("parquet", "csv", "json", "table"):
        folder = f"{run}/{fmt}"
        write_files(ratings, fmt, folder, options={"compression": "gzip"} if fmt in ("csv", "json") else None)
        back = read_files(spark, fmt, folder)
        parts.append(_typed(back, RATING_COLUMNS).withColumn("format", F.lit(fmt)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Timestamps in the text export: UTC with microseconds and the zone offset.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stage_tags_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export staged tags as CSV text and read them back into the staged types.

    Values are written untrimmed and quoted when needed; line breaks inside
    tags need ``multiLine`` on the way back.
    """
    folder = f"{new_run_dir(spark, 'tags-csv')}/stage_tags"
    staged = clean_tags(load_input(spark, source_dir, "tags"), FIRST_DAY)
    write_csv(staged, folder, options={"timestampFormat": TIMESTAMP_TEXT, "timeZone": "UTC"})
    text = read_csv_as_text(spark, folder, {"multiLine": "true"})
    return text.select(
        F.col("userId").cast("int").alias("userId"),
        F.col("movieId").cast("int").alias("movieId"),
        F.col("tag"),
        parse_instant("timestamp").alias("timestamp"),
        F.col("run_date"),
    )


# Reference statements (DuckDB): every round trip returns its input unchanged.
RATINGS_ROUND_TRIP_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings"
TAGS_ROUND_TRIP_SQL = "SELECT movieId, tag, timestamp, userId FROM tags"
RATINGS_IN_EVERY_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT userId, movieId, rating, timestamp, '{fmt}' AS format FROM ratings" for fmt in ("parquet", "csv", "json", "table")
)
MERGED_DELIVERIES_SQL = """
SELECT userId, movieId, rating, timestamp, CAST(NULL AS VARCHAR) AS source FROM ratings
UNION ALL SELECT userId, movieId, rating, timestamp, source FROM rating_updates
"""
