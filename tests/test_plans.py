"""Physical plans: scans read only the columns a report needs, and aggregate map-side first."""

import re

import pytest

from reelflow.plans import activity, keyed, reports

READS = [
    (reports.movie_rating_stats, {"struct<movieId:bigint,rating:double>"}),
    (reports.top_rated, {"struct<movieId:bigint,rating:double>"}),
    (reports.genre_rating_stats, {"struct<movieId:bigint,rating:double>", "struct<movieId:string,genres:string>"}),
    (reports.tag_popularity, {"struct<userId:bigint,movieId:bigint,tag:string>", "struct<tag:string>"}),
    (reports.orphan_ratings, {"struct<userId:bigint,movieId:bigint>", "struct<movieId:string>"}),
    (reports.catalogue_duplicate_ids, {"struct<movieId:string,title:string>"}),
    (keyed.rating_update_diff, {"struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint>"}),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,schemas", READS, ids=[q.__name__ for q, _ in READS])
def test_scans_read_only_needed_columns(spark, sf001, query, schemas):
    found = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan_of(query(spark, sf001))))
    assert found == schemas


@pytest.mark.parametrize("query", [reports.movie_rating_stats, reports.user_rating_stats, reports.genre_rating_stats, keyed.current_ratings])
def test_aggregations_combine_before_the_shuffle(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "partial_" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.approx_median_rating(spark, sf001))
    assert "PushedFilters: [IsNotNull(movieId), IsNotNull(rating)" in plan


def test_tag_normalizer_runs_once_per_distinct_tag(spark, sf001):
    plan = plan_of(reports.tag_popularity(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_per_row_movie_stats_use_no_window(spark, sf001):
    plan = plan_of(reports.ratings_with_movie_stats(spark, sf001))
    assert "Window" not in plan and "partial_count" in plan


def test_training_features_shuffle_ratings_once_for_users_and_once_for_movies(spark, sf001):
    plan = plan_of(activity.rating_training_features(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    by_day = [keys for keys in exchanges if re.match(r"(userId|movieId)#\d+L?, day#", keys)]
    # The other exchanges are of counts or of the few keys with very many rows.
    assert len(by_day) == 4 and len(exchanges) <= 12 and not any("timestamp" in keys for keys in exchanges)
