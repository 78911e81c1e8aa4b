"""Tag normalization and the tag reports against Python brute force."""

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelflow.functions.text import normalize_tag, normalize_tag_text
from reelflow.plans.reports import tag_popularity, tagged_movie_ratings


def test_normalize_tag(spark):
    # Made-up tags differing only in case, spacing and accent form.
    texts = ["Sci-Fi", " sci-fi ", "SCI-FI\xa0", "sci  fi", "sci\nfi", "café", "café", "CAFÉ", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_tag(F.col("t"))).collect()]
    assert got == ["sci-fi", "sci-fi", "sci-fi", "sci fi", "sci fi", "café", "café", "café", None]


def _brute_popularity(path):
    table = pq.read_table(f"{path}/tags.parquet").to_pylist()
    rows, movies, users = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in table:
        if r["tag"] is None:
            continue
        t = normalize_tag_text(r["tag"])
        if t in ("", "null"):
            continue
        rows[t] += 1
        movies[t].add(r["movieId"])
        users[t].add(r["userId"])
    return {t: (rows[t], len(movies[t]), len(users[t])) for t in rows}


def test_tag_popularity_brute_force(spark, odd_dir):
    got = {r.tag: (r.n_rows, r.n_movies, r.n_users) for r in tag_popularity(spark, odd_dir).collect()}
    assert got == _brute_popularity(odd_dir)
    assert all(unicodedata.is_normalized("NFC", t) for t in got)


def test_tagged_movie_ratings_brute_force(spark, odd_dir):
    tags = pq.read_table(f"{odd_dir}/tags.parquet").to_pylist()
    ratings = pq.read_table(f"{odd_dir}/ratings.parquet").to_pylist()
    by_key = defaultdict(list)
    for r in ratings:
        if r["userId"] is not None and r["movieId"] is not None:
            by_key[(r["userId"], r["movieId"])].append(r["rating"])
    pairs, total, valued = defaultdict(int), defaultdict(float), defaultdict(int)
    for t in tags:
        if t["tag"] is None:
            continue
        tag = normalize_tag_text(t["tag"])
        if tag in ("", "null"):
            continue
        for rating in by_key.get((t["userId"], t["movieId"]), []):
            pairs[tag] += 1
            if rating is not None:
                total[tag] += rating
                valued[tag] += 1
    want = {t: (pairs[t], round(total[t] / valued[t], 9) if valued[t] else None) for t in pairs}
    got = {r.tag: (r.n_pairs, None if r.avg_rating is None else round(r.avg_rating, 9)) for r in tagged_movie_ratings(spark, odd_dir).collect()}
    assert got == want
