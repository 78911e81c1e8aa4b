"""Rows that must not get lost: large ids and times, empty loads, broken files, several streams."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelflow.context import list_files
from reelflow.functions.cleaning import epoch_seconds_text_to_instant
from reelflow.plans import jobs
from reelflow.sources.tables import read_table, save_table

RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_seconds_past_year_9999_are_kept(spark):
    rows = spark.createDataFrame([("1445714994000",), ("0",), ("9" * 30,)], "text string")
    micros = rows.select(F.unix_micros(epoch_seconds_text_to_instant(F.col("text"))).alias("m")).collect()
    assert [r.m for r in micros] == [1445714994000 * 10**6, 0, None]


def test_empty_partitioned_table_and_a_broken_other_partition(spark, scratch):
    rows = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], "id int, name string, day string")
    save_table(rows.limit(0), f"{scratch}/empty", ["day"])
    assert read_table(spark, f"{scratch}/empty").collect() == []
    save_table(rows, f"{scratch}/full", ["day"])
    path = list_files(spark, f"{scratch}/full/day=d1")[0].removeprefix("file:")
    with open(path, "wb") as file:
        file.write(b"deliberately corrupted for this test")
    assert [r.id for r in read_table(spark, f"{scratch}/full").where("day = 'd2'").collect()] == [2]


def test_a_day_without_tags_is_staged(spark, scratch):
    spark.createDataFrame([], "userId long, movieId long, tag string, timestamp string").write.parquet(f"{scratch}/in/tags.parquet")
    path = jobs.stage_tags(spark, f"{scratch}/in", f"{scratch}/out", "2024-06-01", table="default.no_tags")
    assert read_table(spark, path).count() == 0
    assert spark.table("default.no_tags").count() == 0


def test_a_failing_reload_keeps_the_stored_rows(spark, scratch):
    save_table(spark.range(5), f"{scratch}/t")
    failing = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        save_table(failing, f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 5
    save_table(spark.range(9), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 9
