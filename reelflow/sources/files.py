"""File readers and writers for Parquet, CSV, JSON lines and stored tables.

Caller options are laid over the format's defaults instead of replacing them,
so passing only ``sep`` keeps the header and type inference.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json", "table")

# Defaults per format. CSV quotes are escaped by doubling them, and values are
# written without trimming so leading and trailing spaces survive a round trip.
READ_DEFAULTS: dict[str, dict[str, str]] = {
    "parquet": {"mergeSchema": "true"},
    "csv": {"header": "true", "inferSchema": "true", "escape": '"'},
    "json": {},
}
WRITE_DEFAULTS: dict[str, dict[str, str]] = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "true"},
}
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _physical(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return "parquet" if fmt == "table" else fmt


def read_files(
    spark: SparkSession,
    fmt: str,
    path: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read ``path`` in ``fmt`` with the format's defaults under the caller's options.

    A missing path raises Spark's own error. With a schema, no inference pass
    is made.
    """
    physical = _physical(fmt)
    opts = {**READ_DEFAULTS[physical], **dict(options or {})}
    reader = spark.read.format(physical).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path if isinstance(path, str) else list(path))


def read_csv(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header and inferred types."""
    return read_files(spark, "csv", path, options)


def read_csv_as_text(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header, every column as text, bound by header name.

    This is how the staging jobs read their inputs: no inference pass, no
    silent type drift, and extra columns survive as text. ``multiLine`` is
    left to the caller, since it stops Spark splitting a file.
    """
    return read_files(spark, "csv", path, {"inferSchema": "false", **dict(options or {})})


def read_parquet(spark: SparkSession, path: str | Sequence[str], options: Mapping[str, str] | None = None) -> DataFrame:
    """Parquet files, their schemas merged."""
    return read_files(spark, "parquet", path, options)


def read_json(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """JSON lines with inferred types (columns come back sorted by name)."""
    return read_files(spark, "json", path, options)


def write_files(
    df: DataFrame,
    fmt: str,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path`` in ``fmt``; the mode defaults to overwrite.

    ``partition_by`` of None or [] writes no partition folders.
    """
    physical = _physical(fmt)
    mode = (mode or "overwrite").lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = df.write.format(physical).mode(mode).options(**{**WRITE_DEFAULTS[physical], **dict(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, mode: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """CSV with a header, quotes doubled, values untrimmed."""
    write_files(df, "csv", path, None, mode, options)


def write_single_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Write a small, already ordered result as one CSV part file with a header.

    Only for results of bounded size, such as a top-k report: the rows are
    gathered into one task so the file keeps their order.
    """
    write_files(df.coalesce(1), "csv", path, None, "overwrite", options)
