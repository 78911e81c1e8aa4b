"""Load scenarios whose outcome depends on the data: reruns and refused merges."""

from collections import Counter

import pyarrow.parquet as pq

from reelflow.plans import loads
from tests.helpers import spark_rows


def _rows(df):
    return spark_rows(df)


def _has_repeated_keys(path, table):
    keys = Counter(
        (r["userId"], r["movieId"])
        for r in pq.read_table(f"{path}/{table}.parquet").to_pylist()
        if r["userId"] is not None and r["movieId"] is not None
    )
    return any(n > 1 for n in keys.values())


def test_rerun_fails_or_adds_only_unkeyed_copies(spark, sf001):
    after_first = _rows(loads.ratings_after_next_day(spark, sf001))
    after_rerun = _rows(loads.ratings_after_rerun(spark, sf001))
    if _has_repeated_keys(sf001, "rating_updates"):
        assert after_rerun == after_first
    else:
        extra = after_rerun - after_first
        assert all(r[0] is None or r[1] is None for r in extra.elements())


def test_reloading_the_export_into_itself(spark, odd_dir):
    staged = _rows(loads.staged_ratings(spark, odd_dir))
    reloaded = _rows(loads.reload_into_itself(spark, odd_dir))
    assert _has_repeated_keys(odd_dir, "ratings")
    assert reloaded == staged
