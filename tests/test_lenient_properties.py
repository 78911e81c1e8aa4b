"""Differential tests of the lenient integer reader on generated text."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelflow.functions.cleaning import lenient_int
from reelflow.plans.reference_sql import lenient_int_sql

PIECES = st.sampled_from(["0", "1", "7", "9", "12", "007", "2147483647", "2147483648", "-", "+", ".", " ", "\t", "\x01", "e", "a", ",", " "])
TEXTS = st.lists(PIECES, min_size=0, max_size=6).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=200))
def test_matches_legacy_cast_and_sql(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = df.select(lenient_int(F.col("v")).alias("ours"), F.col("v").cast("int").alias("legacy")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r.ours for r in rows] == [r.legacy for r in rows]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
    sql_values = [r[0] for r in con.execute(f"SELECT {lenient_int_sql('v')} FROM t ORDER BY i").fetchall()]
    assert [r.ours for r in rows] == sql_values


GENRE_PIECES = st.sampled_from(["Drama", "drama", " Drama", "null", "NULL", " ", "", "|", "||", "Sci-Fi", "(no genres listed)"])
GENRES = st.one_of(st.none(), st.lists(GENRE_PIECES, max_size=5).map("".join))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", " 2", "3.0", "x"]), GENRES), min_size=1, max_size=40))
def test_genre_rows_match_split_then_clean(spark, rows):
    from reelflow.plans.jobs import genre_rows

    df = spark.createDataFrame([(m, "t", g) for m, g in rows], "movieId string, title string, genres string")
    got = sorted(((r.movieId, r.genres) for r in genre_rows(df, "2024-06-01").collect()), key=str)
    expected = []
    for movie, genres in rows:
        if genres is None:
            continue
        for token in genres.split("|"):
            expected.append(({"1": 1, " 2": 2, "3.0": 3}.get(movie), None if token in ("", " ", "null") else token))
    assert got == sorted(expected, key=str)
