"""Approximate statistics within their stated error, models against exact solutions."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelflow.plans.reports import approx_distinct_raters, approx_median_rating


def _ratings(path):
    return pq.read_table(f"{path}/ratings.parquet").to_pylist()


def test_approx_distinct_raters_error(spark, sf001):
    exact = defaultdict(set)
    for r in _ratings(sf001):
        if r["movieId"] is not None and r["userId"] is not None:
            exact[r["movieId"]].add(r["userId"])
    got = approx_distinct_raters(spark, sf001).collect()
    errors = [abs(r.approx_users - len(exact[r.movieId])) / max(len(exact[r.movieId]), 1) for r in got]
    assert max(errors) <= 0.30
    assert sum(e <= 0.15 for e in errors) >= 0.99 * len(errors)


def test_approx_median_rank_error(spark, odd_dir):
    values = defaultdict(list)
    for r in _ratings(odd_dir):
        if r["movieId"] is not None and r["rating"] is not None and not math.isnan(r["rating"]):
            values[r["movieId"]].append(r["rating"])
    got = approx_median_rating(spark, odd_dir).collect()
    assert {r.movieId for r in got} == set(values)
    for r in got:
        v = sorted(values[r.movieId])
        n = len(v)
        assert r.n_rated == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, x in enumerate(v) if x == r.approx_median]
        assert positions and any(abs(p - target) <= slack for p in positions)


def _exact_biases(rows, reg):
    u, ui = np.unique([r[0] for r in rows], return_inverse=True)
    m, mi = np.unique([r[1] for r in rows], return_inverse=True)
    r = np.array([x[2] for x in rows])
    mu = r.mean()
    nu, nm = np.bincount(ui), np.bincount(mi)
    n = len(u) + len(m)
    a = np.zeros((n, n))
    b = np.zeros(n)
    a[np.arange(len(u)), np.arange(len(u))] = nu + reg
    a[len(u) + np.arange(len(m)), len(u) + np.arange(len(m))] = nm + reg
    np.add.at(a, (ui, len(u) + mi), 1.0)
    np.add.at(a, (len(u) + mi, ui), 1.0)
    np.add.at(b, ui, r - mu)
    np.add.at(b, len(u) + mi, r - mu)
    x = np.linalg.solve(a, b)
    return {("user", int(k)): x[i] for i, k in enumerate(u)} | {("movie", int(k)): x[len(u) + i] for i, k in enumerate(m)}
