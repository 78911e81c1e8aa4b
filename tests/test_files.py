"""Readers, writers and stored tables."""

import glob
import os

from pyspark.sql import functions as F

from reelflow.plans import interchange, jobs
from reelflow.sources.files import read_csv, read_csv_as_text, read_files, write_csv, write_single_csv
from reelflow.sources.tables import partition_columns, read_table, register_table, save_table


def local(path: str) -> str:
    return path.replace("file:", "", 1)


def test_csv_quotes_commas_and_spaces_round_trip(spark, scratch):
    # Made-up catalogue lines for the test.
    rows = [("2", 'say "hi", ok', " padded "), ("3", "line\nbreak", "  "), ("4", "", None)]
    df = spark.createDataFrame(rows, "movieId string, title string, genres string")
    write_csv(df, f"{scratch}/movies.csv")
    back = read_csv_as_text(spark, f"{scratch}/movies.csv", {"multiLine": "true"})
    # An empty text reads back as NULL, like an empty field of any CSV export.
    assert sorted(back.collect(), key=str) == sorted([("2", 'say "hi", ok', " padded "), ("3", "line\nbreak", "  "), ("4", None, None)], key=str)


def test_caller_options_overlay_defaults(spark, scratch):
    df = spark.createDataFrame([(1, 2.5)], "a int, b double")
    write_csv(df, f"{scratch}/semi", options={"sep": ";"})
    back = read_csv(spark, f"{scratch}/semi", {"sep": ";"})
    assert back.columns == ["a", "b"] and back.dtypes == [("a", "int"), ("b", "double")]


def test_single_file_report_with_header_in_order(spark, scratch):
    df = spark.createDataFrame([(3,), (1,), (2,)], "movieId bigint")
    write_single_csv(df, f"{scratch}/report")
    files = glob.glob(local(f"{scratch}/report") + "/part-*")
    assert len(files) == 1
    assert open(files[0]).read().split() == ["movieId", "3", "1", "2"]


def test_empty_report_holds_only_the_header(spark, scratch):
    write_single_csv(spark.createDataFrame([], "movieId bigint"), f"{scratch}/empty")
    files = glob.glob(local(f"{scratch}/empty") + "/part-*")
    assert len(files) == 1 and open(files[0]).read().split() == ["movieId"]


def test_top_rated_job_writes_one_ordered_csv(spark, sf001, scratch):
    path, ranked = jobs.top_rated(spark, sf001, scratch, jobs.FIRST_DAY)
    files = glob.glob(local(path) + "/part-*")
    assert len(files) == 1
    ids = open(files[0]).read().split()
    assert ids[0] == "movieId"
    assert ids[1:] == [str(r.movieId) for r in ranked.orderBy("position").collect()]


def test_partitioned_table_keeps_text_partition_values(spark, scratch):
    df = spark.createDataFrame([("007", "2024-06-01"), ("8", "2024-06-02")], "id string, run_date string")
    save_table(df, f"{scratch}/t", ["run_date"])
    assert partition_columns(spark, f"{scratch}/t") == ["run_date"]
    assert sorted(os.listdir(local(f"{scratch}/t")))[-2:] == ["run_date=2024-06-01", "run_date=2024-06-02"]
    back = read_table(spark, f"{scratch}/t")
    assert back.dtypes == [("id", "string"), ("run_date", "string")]
    assert sorted(back.collect()) == [("007", "2024-06-01"), ("8", "2024-06-02")]


def test_register_by_name_agrees_with_folder(spark, scratch):
    df = spark.createDataFrame([("1", "2024-06-01"), ("2", "2024-06-02")], "id string, run_date string")
    save_table(df, f"{scratch}/named", ["run_date"])
    register_table(spark, "default.named_test", f"{scratch}/named")
    register_table(spark, "default.named_test", f"{scratch}/named")
    assert sorted(spark.table("default.named_test").collect()) == sorted(read_table(spark, f"{scratch}/named").collect())
    save_table(df.withColumn("run_date", F.lit("2024-06-03")), f"{scratch}/named", ["run_date"], mode="append")
    register_table(spark, "default.named_test", f"{scratch}/named")
    assert spark.table("default.named_test").count() == 4
    assert spark.table("default.named_test").dtypes == [("id", "string"), ("run_date", "string")]


def test_json_keeps_text_exactly(spark, scratch):
    # Made-up tags with spaces, quotes, line breaks, accents in both Unicode forms and an emoji.
    texts = [" a ", 'say "hi"', "x\ny", "café", "café", "\U0001f3ac", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    df.write.json(f"{scratch}/tags")
    back = read_files(spark, "json", f"{scratch}/tags", schema="tag string")
    assert sorted(back.collect(), key=str) == sorted([(t,) for t in texts], key=str)


def test_ratings_in_text_formats_are_compressed(spark, sf001):
    files = interchange.ratings_in_every_format(spark, sf001).inputFiles()
    text = [name for name in files if "/csv/" in name or "/json/" in name]
    assert text and all(name.endswith(".gz") for name in text)
