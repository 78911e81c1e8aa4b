"""The stored-table upsert agrees with SQL MERGE INTO (DuckDB) on generated tables."""

from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.context import new_run_dir
from reelflow.operators.merge import MergeError
from reelflow.sources.tables import read_table, save_table, upsert_table

COLUMNS = ("userId", "movieId", "rating", "timestamp", "run_date")
SCHEMA = "userId string, movieId string, rating float, timestamp bigint, run_date string"
IDS = st.one_of(st.none(), st.sampled_from(["1", "2", "3"]))
RATINGS = st.one_of(st.none(), st.sampled_from([0.5, 3.0, 4.5]))
TARGET_ROW = st.tuples(IDS, IDS, RATINGS, st.integers(0, 9), st.sampled_from(["d0", "d1"]))
BATCH_ROW = st.tuples(IDS, IDS, RATINGS, st.integers(10, 19), st.just("d2"))

MERGE_SQL = (
    "MERGE INTO t USING b ON t.userId = b.userId AND t.movieId = b.movieId "
    "WHEN MATCHED THEN UPDATE SET userId = b.userId, movieId = b.movieId, rating = b.rating, "
    "timestamp = b.timestamp, run_date = b.run_date "
    "WHEN NOT MATCHED THEN INSERT (userId, movieId, rating, timestamp, run_date) "
    "VALUES (b.userId, b.movieId, b.rating, b.timestamp, b.run_date)"
)


def sql_merge(target, batch):
    con = duckdb.connect()
    for name, rows in (("t", target), ("b", batch)):
        con.execute(f"CREATE TABLE {name} (userId VARCHAR, movieId VARCHAR, rating FLOAT, timestamp BIGINT, run_date VARCHAR)")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES (?, ?, ?, ?, ?)", rows)
    try:
        con.execute(MERGE_SQL)
    except duckdb.InvalidInputException:
        return None
    return Counter(con.execute("SELECT * FROM t").fetchall())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TARGET_ROW, min_size=1, max_size=8), st.lists(BATCH_ROW, max_size=6))
def test_upsert_equals_merge_into(spark, target, batch):
    path = f"{new_run_dir(spark, 'differential')}/t"
    save_table(spark.createDataFrame(target, SCHEMA), path, ["run_date"])
    want = sql_merge(target, batch)
    try:
        upsert_table(spark.createDataFrame(batch, SCHEMA), path, ["userId", "movieId"])
    except MergeError:
        assert want is None
        assert Counter(tuple(r) for r in read_table(spark, path).select(*COLUMNS).collect()) == Counter(target)
        return
    assert want is not None
    assert Counter(tuple(r) for r in read_table(spark, path).select(*COLUMNS).collect()) == want
