"""Top-k, per-group top-k and global positions; plan shape of the top-ten report."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import mean_order, top_k, top_k_per_group, with_positions
from reelflow.operators.stats import group_stats, with_group_stats
from reelflow.plans.jobs import top_rated_frame
from reelflow.plans.reports import top_rated


def rows_for(spark):
    rows = [(1, 5.0)] * 10 + [(2, 4.0)] * 11 + [(3, 4.0)] * 11 + [(4, 4.5)] + [(4, None)] * 10 + [(5, None)] * 11
    return spark.createDataFrame(rows, "movieId bigint, rating double")


def test_top_rated_rules(spark):
    got = [(r.position, r.movieId) for r in top_rated_frame(rows_for(spark)).orderBy("position").collect()]
    assert got == [(1, 4), (2, 2), (3, 3), (4, 5)]


def test_nan_ranks_first_and_null_id_last(spark):
    rows = [(7, float("nan"))] * 11 + [(None, 3.0)] * 11 + [(8, 3.0)] * 11
    got = top_rated_frame(spark.createDataFrame(rows, "movieId bigint, rating double")).orderBy("position").collect()
    assert [r.movieId for r in got] == [7, 8, None]


def test_nothing_qualifies(spark):
    assert top_rated_frame(spark.createDataFrame([(1, 3.0)] * 10, "movieId bigint, rating double")).count() == 0


def test_with_group_stats_keeps_rows_and_null_group(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (None, 4.0), (None, 4.0)], "movieId bigint, rating double")
    got = sorted(with_group_stats(df, ["movieId"]).collect(), key=str)
    assert len(got) == 4
    assert {(r.movieId, r.cnt_ratings, r.avg_rating) for r in got} == {(1, 2, 2.0), (None, 2, 4.0)}


def test_positions_match_a_single_sorted_window(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("movieId"), ((F.col("id") * 7919) % 101).cast("double").alias("avg_rating"))
    ours = with_positions(df, mean_order(), partitions=7)
    reference = df.withColumn("position", F.row_number().over(Window.orderBy(*mean_order())))
    assert sorted(ours.select("position", "movieId").collect()) == sorted(reference.select("position", "movieId").collect())


def test_top_k_per_group(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("g"), F.col("id").alias("movieId"), (F.col("id") % 17).cast("double").alias("avg_rating"))
    got = top_k_per_group(df, ["g"], mean_order(), 5).collect()
    assert len(got) == 15 and {r.position for r in got} == {1, 2, 3, 4, 5}


def test_top_rated_plan_prunes_columns_and_takes_ordered(spark, sf001):
    plan = top_rated(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    from reelflow.plans.reports import top_rated_per_genre

    plan = top_rated_per_genre(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_keeps_order_columns(spark):
    df = group_stats(rows_for(spark), ["movieId"])
    assert top_k(df, mean_order(), 2).columns == ["position", "movieId", "cnt_ratings", "avg_rating"]
