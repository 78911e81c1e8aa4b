"""Keyed rebuild of the ratings table against a Python replay of day-by-day merges."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from reelflow.plans.keyed import ratings_backfill_by_day


def _day(ts):
    return None if ts is None else (dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86400)).isoformat()


def _replay(rows):
    """Merge day batches oldest first (undated rows first); within a day the latest time, then highest rating wins."""
    def rank(r):
        rating = r["rating"]
        rating_rank = (0, 0.0) if rating is None else ((2, 0.0) if math.isnan(rating) else (1, rating))
        return (-1 if r["timestamp"] is None else r["timestamp"], rating_rank)

    table, loose = {}, []
    by_day = defaultdict(list)
    for r in rows:
        by_day[_day(r["timestamp"])].append(r)
    for day in sorted(by_day, key=lambda d: (d is not None, d or "")):
        best = {}
        for r in by_day[day]:
            if r["userId"] is None or r["movieId"] is None:
                loose.append(r)
                continue
            k = (r["userId"], r["movieId"])
            if k not in best or rank(r) > rank(best[k]):
                best[k] = r
        table.update(best)
    return list(table.values()) + loose


def _norm(userId, movieId, rating, timestamp, run_date):
    return (userId, movieId, "NaN" if rating is not None and math.isnan(rating) else rating, timestamp, run_date)


def test_backfill_equals_replay(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/ratings.parquet").to_pylist()
    want = sorted(
        (
            _norm(
                None if r["userId"] is None else str(r["userId"]),
                None if r["movieId"] is None else str(r["movieId"]),
                None if r["rating"] is None else float(np.float32(r["rating"])),
                r["timestamp"],
                _day(r["timestamp"]),
            )
            for r in _replay(rows)
        ),
        key=str,
    )
    got = sorted((_norm(*r) for r in ratings_backfill_by_day(spark, odd_dir).collect()), key=str)
    assert got == want
