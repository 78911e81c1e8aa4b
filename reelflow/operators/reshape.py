"""Reshaping: one row per token of a delimited text column."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.cleaning import lenient_int, null_if_sentinel


def explode_delimited(df: DataFrame, column: str, delimiter: str = "|") -> DataFrame:
    """Replace ``column`` by one row per token, split at every literal ``delimiter``.

    Empty tokens before, between and after delimiters are kept, as are
    repeated tokens. A NULL value yields no row (``explode``, not
    ``explode_outer``). Other columns and their order are kept.
    """
    tokens = F.explode(F.split(F.col(column), re.escape(delimiter), -1))
    return df.select(*[tokens.alias(column) if c == column else F.col(c) for c in df.columns])


def genre_pairs(movies: DataFrame, id_column: str = "movieId", genres_column: str = "genres") -> DataFrame:
    """Distinct (movieId int, genre) pairs from a raw catalogue.

    The id is the lenient integer of the id text; each genre token is cleaned
    of sentinels but otherwise kept as written (case and spaces matter).
    Pairs with a NULL id or genre are dropped; repeated listings count once.
    """
    tokens = explode_delimited(movies.select(id_column, genres_column), genres_column)
    return (
        tokens.select(
            lenient_int(F.col(id_column)).alias("movieId"),
            null_if_sentinel(F.col(genres_column)).alias("genre"),
        )
        .where(F.col("movieId").isNotNull() & F.col("genre").isNotNull())
        .distinct()
    )
