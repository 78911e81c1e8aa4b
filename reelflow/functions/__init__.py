"""Column expressions used by the staging jobs and reports."""

from reelflow.functions.cleaning import (
    LENIENT_NUMBER_PATTERN,
    SENTINELS,
    conform,
    epoch_seconds_text_to_instant,
    id_text,
    lenient_int,
    lenient_number,
    null_if_sentinel,
    parse_instant,
    stamp,
    to_float32,
    utc_day,
    utc_month,
    utc_year,
)
from reelflow.functions.text import normalize_tag

__all__ = [
    "LENIENT_NUMBER_PATTERN",
    "SENTINELS",
    "conform",
    "epoch_seconds_text_to_instant",
    "id_text",
    "lenient_int",
    "lenient_number",
    "normalize_tag",
    "null_if_sentinel",
    "parse_instant",
    "stamp",
    "to_float32",
    "utc_day",
    "utc_month",
    "utc_year",
]
