"""Every report with a reference statement returns the same rows as DuckDB running it."""

import pytest

from reelflow.plans import activity, loads
from tests.helpers import assert_same, duck, spark_rows, sql_rows


def test_features_of_users_and_movies_with_many_rows_are_the_same(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(activity, "MANY_ROWS", 3)
    assert_same(spark_rows(activity.rating_training_features(spark, odd_dir)), sql_rows(duck(odd_dir), activity.RATING_TRAINING_FEATURES_SQL))
