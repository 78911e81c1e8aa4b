"""Lenient, session-independent cleaning expressions.

Every function returns a plain ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation. None of them reads or depends on
``spark.sql.ansi.enabled`` or the session time zone: invalid input becomes
NULL under both ANSI settings, and all calendar arithmetic is done in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that the staging jobs treat as "no value". The match is exact:
# no trimming and case-sensitive, so "NULL" and two spaces are kept.
SENTINELS = ("", " ", "null")

# A number that truncates to an integer: optional sign, digits with an optional
# fraction (or a fraction alone), surrounded by ASCII blanks or control
# characters. Group 1 is the sign, group 2 the integral digits. `\z` rather
# than `$`, which would also accept a trailing Unicode line break.
LENIENT_NUMBER_PATTERN = r"^[\x00-\x20\x7F]*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d*)[\x00-\x20\x7F]*\z"

# A decimal number of epoch seconds: sign, fraction and exponent allowed.
_EPOCH_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# ISO 8601 text that names its own zone: `Z` or a numeric offset after a time.
_ZONED_PATTERN = r"[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c: str | Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """Text of ``c`` (cast to string first), NULL when it equals a sentinel."""
    text = _col(c).cast("string")
    return F.when(~text.isin(*sentinels), text).otherwise(F.lit(None).cast("string"))


def lenient_int(c: str | Column, data_type: str = "int") -> Column:
    """Read text as an integer the forgiving way.

    ``' 12'``, ``'12.9'``, ``'012'`` and ``'+12.'`` give 12; the fraction is
    truncated toward zero. Letters, exponents, commas, several dots, an empty
    or blank value and values outside ``data_type``'s range give NULL.
    """
    text = _col(c)
    digits = F.concat(
        F.regexp_extract(text, LENIENT_NUMBER_PATTERN, 1),
        F.lit("0"),
        F.regexp_extract(text, LENIENT_NUMBER_PATTERN, 2),
    )
    return F.when(text.rlike(LENIENT_NUMBER_PATTERN), digits.try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def lenient_number(c: str | Column, data_type: str, source_type: T.DataType | None = None) -> Column:
    """Convert a column to ``data_type``, giving NULL for anything unusable.

    Text headed for an integral type goes through :func:`lenient_int`; every
    other combination is a ``try_cast``, which never raises.
    """
    integral = data_type.lower() in ("tinyint", "byte", "smallint", "short", "int", "integer", "bigint", "long")
    if integral and (source_type is None or isinstance(source_type, T.StringType)):
        return lenient_int(c, data_type)
    return _col(c).try_cast(data_type)


def id_text(c: str | Column) -> Column:
    """Decimal text of a whole-number id; NULL stays NULL."""
    return _col(c).cast("bigint").cast("string")


def to_float32(c: str | Column) -> Column:
    """The value as a 32-bit float; NaN and out-of-range values are kept."""
    return _col(c).cast("float")


def epoch_seconds_text_to_instant(text: Column) -> Column:
    """Epoch-second text (fraction and exponent allowed) as a timestamp.

    The fraction is kept to the microsecond. Text that is no decimal number,
    or too large for a timestamp (beyond some 290,000 years), gives NULL.
    """
    seconds = text.try_cast("decimal(38,9)")
    micros = F.try_multiply(seconds, F.lit(1_000_000)).try_cast("bigint")
    return F.when(text.rlike(_EPOCH_NUMBER_PATTERN), F.timestamp_micros(micros))


def parse_instant(c: str | Column) -> Column:
    """Tag time text as a UTC instant.

    Surrounding spaces are ignored. A decimal number is epoch seconds; other
    text is read as an ISO 8601 date or date-time, in UTC when it names no
    zone. Anything else gives NULL. Numeric columns are taken as epoch seconds.
    """
    text = F.trim(_col(c).cast("string"))
    from_number = epoch_seconds_text_to_instant(text)
    zoned = text.try_cast("timestamp")
    wall_clock = text.try_cast("timestamp_ntz")
    as_utc = F.concat(F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")).try_cast("timestamp")
    return (
        F.when(text.rlike(_EPOCH_NUMBER_PATTERN), from_number)
        .when(text.rlike(_ZONED_PATTERN), zoned)
        .otherwise(as_utc)
    )


def utc_day(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-second count, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86400)).cast("int"))


def utc_month(epoch_seconds: str | Column) -> Column:
    """First day of the UTC calendar month of an epoch-second count."""
    return F.trunc(utc_day(epoch_seconds), "month")


def utc_year(epoch_seconds: str | Column) -> Column:
    """UTC calendar year of an epoch-second count."""
    return F.year(utc_day(epoch_seconds))


def stamp(df: DataFrame, run_date: str, column: str = "run_date") -> DataFrame:
    """Add the load date as a constant text column (``YYYY-MM-DD``)."""
    return df.withColumn(column, F.lit(run_date).cast("string"))


def conform(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with cleaned values of the given types.

    ``types`` maps a column name to a Spark type name. Text targets go through
    :func:`null_if_sentinel`, numeric targets through :func:`lenient_number`,
    timestamps through :func:`parse_instant`. Other columns, the column order
    and the row count are kept.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    replaced: dict[str, Column] = {}
    for name, data_type in types.items():
        if name not in source_types:
            raise ValueError(f"column {name!r} is not in the input ({', '.join(df.columns)})")
        target = data_type.lower()
        if target == "string":
            replaced[name] = null_if_sentinel(name)
        elif target == "timestamp":
            replaced[name] = parse_instant(name)
        else:
            replaced[name] = lenient_number(name, target, source_types[name])
    return df.withColumns(replaced)
