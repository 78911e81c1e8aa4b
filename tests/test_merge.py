"""Keyed upsert: merge rules, first load, refusals that leave the table intact."""

import pytest
from pyspark.sql import functions as F

from reelflow.operators.merge import MergeError, batch_key_filter, merge_rows, split_by_batch_keys
from reelflow.sources import tables
from reelflow.sources.tables import TableError, read_table, save_table, upsert_table

SCHEMA = "run_date string, userId string, movieId string, rating float, timestamp bigint"
TARGET = [
    ("d1", "1", "10", 4.0, 100),
    ("d1", "1", "20", 3.0, 101),
    ("d1", "2", "10", 5.0, 102),
    ("d1", None, "30", 2.0, 103),
]


def batch_rows(day):
    return [
        (day, "1", "10", 4.5, 200),
        (day, "2", "10", None, 201),
        (day, "3", "10", 1.0, 202),
        (day, None, "30", 2.5, 203),
    ]


def stored(spark, path):
    return sorted(read_table(spark, path).select("run_date", "userId", "movieId", "rating", "timestamp").collect(), key=str)


def load(spark, path, keys, day, update=None, insert=None):
    batch = spark.createDataFrame(batch_rows(day), SCHEMA)
    upsert_table(batch, path, keys, update, insert, table_name="default.merge_test", partition_by=["run_date"])


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/ratings"
    save_table(spark.createDataFrame(TARGET, SCHEMA).select("userId", "movieId", "rating", "timestamp", "run_date"), path, ["run_date"])
    return path


def test_default_keys_update_insert_keep(spark, table):
    load(spark, table, ["userId", "movieId"], "d2")
    rows = stored(spark, table)
    assert [tuple(r) for r in rows] == sorted(
        [
            ("d2", "1", "10", 4.5, 200),
            ("d1", "1", "20", 3.0, 101),
            ("d2", "2", "10", None, 201),
            ("d2", "3", "10", 1.0, 202),
            ("d1", None, "30", 2.0, 103),
            ("d2", None, "30", 2.5, 203),
        ],
        key=str,
    )
    load(spark, table, ["userId", "movieId"], "d2")
    assert len(stored(spark, table)) == 7


def test_original_keys_same_day_and_next_day(spark, table):
    without_run_date = {c: c for c in ("userId", "movieId", "rating", "timestamp")}
    load(spark, table, ["run_date", "userId", "movieId"], "d1", without_run_date, without_run_date)
    assert len(stored(spark, table)) == 6
    load(spark, table, ["run_date", "userId", "movieId"], "d1", without_run_date, without_run_date)
    assert len(stored(spark, table)) == 8


def test_original_keys_next_day_never_match(spark, table):
    without_run_date = {c: c for c in ("userId", "movieId", "rating", "timestamp")}
    load(spark, table, ["run_date", "userId", "movieId"], "d2", without_run_date, without_run_date)
    assert len(stored(spark, table)) == 8
    load(spark, table, ["run_date", "userId", "movieId"], "d2", without_run_date, without_run_date)
    assert len(stored(spark, table)) == 12


def test_missing_target_creates_table(spark, scratch):
    path = f"{scratch}/fresh"
    assert upsert_table(spark.createDataFrame(batch_rows("d2"), SCHEMA), path, ["userId", "movieId"], table_name="default.fresh_test", partition_by=["run_date"])
    assert len(stored(spark, path)) == 4
    assert spark.table("default.fresh_test").count() == 4


def test_missing_target_without_name_raises(spark, scratch):
    with pytest.raises(MergeError):
        upsert_table(spark.createDataFrame(batch_rows("d2"), SCHEMA), f"{scratch}/none", ["userId", "movieId"])


def test_empty_batch_changes_nothing(spark, table):
    before = stored(spark, table)
    upsert_table(spark.createDataFrame([], SCHEMA), table, ["userId", "movieId"])
    assert stored(spark, table) == before


def test_renaming_map(spark, table):
    names = {"run_date": "load_date", "userId": "user_id", "movieId": "movie_id", "rating": "stars", "timestamp": "rated_at"}
    batch = spark.createDataFrame(batch_rows("d2"), SCHEMA)
    renamed = batch.select(*[F.col(c).alias(names[c]) for c in batch.columns])
    upsert_table(renamed, table, {"userId": "user_id", "movieId": "movie_id"}, names, names)
    assert len(stored(spark, table)) == 6
    assert read_table(spark, table).columns == ["userId", "movieId", "rating", "timestamp", "run_date"]


def test_two_batch_rows_for_one_stored_row_raise_and_keep_table(spark, table):
    before = stored(spark, table)
    twice = spark.createDataFrame([("d2", "1", "10", 1.0, 1), ("d2", "1", "10", 2.0, 2)], SCHEMA)
    with pytest.raises(MergeError):
        upsert_table(twice, table, ["userId", "movieId"])
    assert stored(spark, table) == before


def test_missing_batch_column_raises_naming_it_and_keeps_table(spark, table):
    before = stored(spark, table)
    batch = spark.createDataFrame(batch_rows("d2"), SCHEMA).drop("rating")
    with pytest.raises(MergeError, match="rating"):
        upsert_table(batch, table, ["userId", "movieId"], table_name="default.merge_test")
    assert stored(spark, table) == before


def test_insert_map_leaves_unlisted_columns_null(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(batch_rows("d2"), SCHEMA)
    every = {c: c for c in batch.columns}
    merged = merge_rows(target, batch, ["userId", "movieId"], every, {"userId": "userId", "movieId": "movieId"})
    inserted = merged.where(F.col("run_date").isNull()).collect()
    assert sorted(((r.userId, r.movieId) for r in inserted), key=str) == sorted([("3", "10"), (None, "30")], key=str)
    assert all(r.rating is None and r.timestamp is None for r in inserted)


def test_append_type_conflict_is_refused_before_writing(spark, table):
    before = stored(spark, table)
    text_rating = spark.createDataFrame(batch_rows("d2"), SCHEMA).withColumn("rating", F.col("rating").cast("string"))
    with pytest.raises(TableError, match="rating"):
        save_table(text_rating.select("userId", "movieId", "rating", "timestamp", "run_date"), table, ["run_date"], mode="append")
    assert stored(spark, table) == before


def test_append_may_add_a_column(spark, table):
    extra = spark.createDataFrame(batch_rows("d2"), SCHEMA).withColumn("source", F.lit("web"))
    save_table(extra.select("userId", "movieId", "rating", "timestamp", "source", "run_date"), table, ["run_date"], mode="append")
    rows = read_table(spark, table)
    assert "source" in rows.columns
    assert rows.where(F.col("source").isNull()).count() == 4 and rows.where(F.col("source") == "web").count() == 4


def test_ignore_and_error_modes(spark, table):
    before = stored(spark, table)
    batch = spark.createDataFrame(batch_rows("d2"), SCHEMA).select("userId", "movieId", "rating", "timestamp", "run_date")
    save_table(batch, table, ["run_date"], mode="ignore")
    assert stored(spark, table) == before
    with pytest.raises(Exception):
        save_table(batch, table, ["run_date"], mode="error")
    assert stored(spark, table) == before


def _files(path, partition):
    import glob

    return sorted(glob.glob(path.replace("file:", "", 1) + f"/run_date={partition}/*.parquet"))


def test_only_touched_partitions_are_rewritten(spark, table):
    untouched = spark.createDataFrame([("9", "90", 1.0, 9, "d0")], "userId string, movieId string, rating float, timestamp bigint, run_date string")
    save_table(untouched, table, ["run_date"], mode="append")
    before = _files(table, "d0")
    load(spark, table, ["userId", "movieId"], "d2")
    assert _files(table, "d0") == before
    assert len(stored(spark, table)) == 7


def test_emptied_partition_is_gone(spark, scratch):
    path = f"{scratch}/t"
    rows = [("d1", "1", "10", 4.0, 100), ("d0", "5", "50", 1.0, 1)]
    save_table(spark.createDataFrame(rows, SCHEMA).select("userId", "movieId", "rating", "timestamp", "run_date"), path, ["run_date"])
    batch = spark.createDataFrame([("d2", "1", "10", 4.5, 200)], SCHEMA)
    upsert_table(batch, path, ["userId", "movieId"])
    assert [tuple(r) for r in stored(spark, path)] == sorted([("d0", "5", "50", 1.0, 1), ("d2", "1", "10", 4.5, 200)], key=str)
    assert _files(path, "d1") == []


def test_reading_one_run_date_prunes_partitions(spark, sf001):
    from reelflow.plans.loads import ratings_changed_on_next_day

    plan = ratings_changed_on_next_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "= 2024-06-02)]" in plan


@pytest.mark.parametrize("maps", [(None, None), ({"rating": "rating"}, {"userId": "userId", "movieId": "movieId", "run_date": "run_date"})])
def test_large_batch_is_merged_in_one_pass_with_the_same_result(spark, scratch, monkeypatch, maps):
    first = spark.createDataFrame(TARGET, SCHEMA).select("userId", "movieId", "rating", "timestamp", "run_date")
    # Unmatched repeats are all inserted.
    batch = spark.createDataFrame([*batch_rows("d2"), ("d2", "9", "9", 1.0, 1), ("d2", "9", "9", 1.0, 1)], SCHEMA)
    results, joins = [], []
    merge = tables.merge_rows
    monkeypatch.setattr(tables, "merge_rows", lambda *a, **k: joins.append(k.get("large_batch", False)) or merge(*a, **k))
    for large in (1_000_000, 1):
        monkeypatch.setattr(tables, "LARGE_BATCH", large)
        for parts in (["run_date"], []):
            path = f"{scratch}/{large}-{len(parts)}"
            save_table(first, path, parts)
            upsert_table(batch, path, ["userId", "movieId"], *maps)
            results.append(stored(spark, path))
    assert joins == [False, False, True, True]
    assert len(results[0]) == 8 and all(result == results[0] for result in results)


def test_large_batch_with_ambiguous_match_is_refused(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_BATCH", 1)
    before = stored(spark, table)
    with pytest.raises(MergeError, match="several batch rows"):
        upsert_table(spark.createDataFrame(batch_rows("d2")[:1] * 2, SCHEMA), table, ["userId", "movieId"])
    assert stored(spark, table) == before


def test_rows_without_a_match_are_set_aside_without_a_shuffle(spark):
    target = spark.range(20_000).select(F.col("id").cast("string").alias("userId"), F.col("id").alias("movieId"))
    target = target.union(spark.createDataFrame([(None, 1), ("7", None)], "userId string, movieId bigint"))
    updates = target.where("movieId % 50 = 0").select(F.col("userId").alias("u"), F.col("movieId").alias("m"))
    on = {"userId": "u", "movieId": "m"}
    key_filter = batch_key_filter(target, updates, on, 400).checkpoint()
    possible, apart = split_by_batch_keys(target, on, key_filter, 400)
    assert possible.count() + apart.count() == 20_002
    assert possible.where("movieId % 50 = 0").count() == 400
    assert possible.count() < 4_000
    assert "Exchange hashpartitioning" not in apart._jdf.queryExecution().executedPlan().toString()


def test_keys_of_other_types_are_not_told_apart_by_hashes(spark):
    target, updates = spark.createDataFrame([("007",)], "k string"), spark.createDataFrame([(7,)], "k int")
    assert batch_key_filter(target, updates, ["k"], 1) is None


@pytest.mark.parametrize("large", [1_000_000, 1])
def test_most_of_many_partitions_are_replaced_together(spark, scratch, monkeypatch, large):
    first = spark.createDataFrame(TARGET, SCHEMA).select("userId", "movieId", "rating", "timestamp", "run_date")
    batch = spark.createDataFrame([*batch_rows("d2"), ("d2", "1", "20", 1.0, 204)], SCHEMA)
    monkeypatch.setattr(tables, "LARGE_BATCH", large)
    replaced, results = [], []
    replace = tables.replace_entries
    monkeypatch.setattr(tables, "replace_entries", lambda s, p, old, new: replaced.append(old) or replace(s, p, old, new))
    for many in (1_000, 1):
        monkeypatch.setattr(tables, "MANY_FOLDERS", many)
        path = f"{scratch}/{many}"
        save_table(first, path, ["run_date", "movieId"])
        replaced.clear()
        upsert_table(batch, path, ["userId", "movieId"])
        results.append(stored(spark, path))
        assert any("/" in entry for entry in replaced[0]) == (many > 1)
    assert results[0] == results[1]


@pytest.mark.parametrize("days", [["d1"], ["d1", "d0"]])
def test_rows_of_a_large_table_without_a_match_are_written_unsorted(spark, scratch, monkeypatch, days):
    # Made-up ratings: 500 on each day, of which the batch changes ten on the first one and adds one.
    rows = [(str(u), "10", 3.0, 100, day) for day in days for u in range(500 * days.index(day), 500 * days.index(day) + 500)]
    schema = "userId string, movieId string, rating float, timestamp bigint, run_date string"
    save_table(spark.createDataFrame(rows, schema), f"{scratch}/ratings", ["run_date"])
    batch = [(str(u), "10", 4.0, 200, "d2") for u in [*range(10), 5000]]
    written, write = [], tables.write_files

    def spy(df, fmt, path, parts, mode, options=None):
        plan = df.select("run_date")._jdf.queryExecution().optimizedPlan().toString()
        written.append((mode, df.count(), "d1 AS run_date" in plan))
        write(df, fmt, path, parts, mode, options)

    monkeypatch.setattr(tables, "write_files", spy)
    monkeypatch.setattr(tables, "LARGE_BATCH", 1)
    upsert_table(spark.createDataFrame(batch, schema), f"{scratch}/ratings", ["userId", "movieId"])
    got = [tuple(r) for r in read_table(spark, f"{scratch}/ratings").select("userId", "movieId", "rating", "timestamp", "run_date").collect()]
    assert sorted(got) == sorted([r for r in rows if int(r[0]) >= 10] + batch)
    # A day's value is a constant there, so that nothing has to be sorted by it.
    assert sum(n for mode, n, constant in written if mode == "append" and constant) > 250
