"""Staging jobs against Python restatements of their rules on the odd tables."""

import datetime as dt
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq

from reelflow.plans import loads
from reelflow.plans.interchange import stage_tags_csv_export

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
LENIENT = re.compile(r"[\x00-\x20\x7f]*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d*)[\x00-\x20\x7f]*")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(text):
    if text is None:
        return None
    t = text.strip(" ")
    if NUMBER.fullmatch(t):
        micros = int(Decimal(t) * 1_000_000)
        return EPOCH + dt.timedelta(microseconds=micros)
    try:
        value = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if value.year < 1:
        return None
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def lenient(text):
    if text is None:
        return None
    m = LENIENT.fullmatch(text)
    if not m:
        return None
    value = int((m.group(1) or "") + "0" + (m.group(2) or ""))
    return value if -(2**31) <= value < 2**31 else None


def clean(text):
    return None if text in (None, "", " ", "null") else text


def int32(v):
    return v if v is not None and -(2**31) <= v < 2**31 else None


def staged_tag_rows(path):
    rows = pq.read_table(f"{path}/tags.parquet").to_pylist()
    return sorted(
        ((int32(r["userId"]), int32(r["movieId"]), clean(r["tag"]), instant(r["timestamp"])) for r in rows), key=str
    )


def as_utc(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def test_stage_tags_matches_rules(spark, odd_dir):
    got = sorted(((r.userId, r.movieId, r.tag, as_utc(r.timestamp)) for r in loads.staged_tags(spark, odd_dir).collect()), key=str)
    assert got == staged_tag_rows(odd_dir)


def test_stage_tags_csv_export_keeps_every_row(spark, odd_dir):
    exported = sorted(((r.userId, r.movieId, r.tag, as_utc(r.timestamp), r.run_date) for r in stage_tags_csv_export(spark, odd_dir).collect()), key=str)
    staged = sorted(((r.userId, r.movieId, r.tag, as_utc(r.timestamp), r.run_date) for r in loads.staged_tags(spark, odd_dir).collect()), key=str)
    assert exported == staged


def _profile(path):
    conversions = {
        "movies": {"movieId": lenient, "title": clean, "genres": clean},
        "ratings": {c: (lambda v: v) for c in ("userId", "movieId", "rating", "timestamp")},
        "rating_updates": {c: (lambda v: v) for c in ("userId", "movieId", "rating", "timestamp", "source")},
        "tags": {"userId": int32, "movieId": int32, "tag": clean, "timestamp": instant},
    }
    out = {}
    for table, convert in conversions.items():
        rows = pq.read_table(f"{path}/{table}.parquet").to_pylist()
        for column, fn in convert.items():
            values = [r[column] for r in rows]
            distinct = {("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None}
            out[(table, column)] = (
                len(rows),
                sum(v is None for v in values),
                sum(fn(v) is None for v in values),
                len(distinct),
            )
    return out


def test_daily_run_counts(spark, odd_dir):
    got = {r.dataset: r.n_rows for r in loads.daily_run_summary(spark, odd_dir).collect()}
    movies = pq.read_table(f"{odd_dir}/movies.parquet").to_pylist()
    tokens = sum(len(m["genres"].split("|")) for m in movies if m["genres"] is not None)
    assert got == {
        "stage_movies": len(movies),
        "stage_tags": pq.read_metadata(f"{odd_dir}/tags.parquet").num_rows,
        "ratings": pq.read_metadata(f"{odd_dir}/ratings.parquet").num_rows,
        "movie_genres": tokens,
        "top_rated": 10,
    }


def test_stored_column_order_and_types(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    assert loads.staged_movies(spark, path).dtypes == [
        ("movieId", "int"), ("title", "string"), ("genres", "string"), ("run_date", "string")
    ]
    assert loads.staged_tags(spark, path).dtypes == [
        ("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp", "timestamp"), ("run_date", "string")
    ]
    assert loads.staged_ratings(spark, path).dtypes == [
        ("userId", "string"), ("movieId", "string"), ("rating", "float"), ("timestamp", "bigint"), ("run_date", "string")
    ]
    assert loads.genre_dataset(spark, path).dtypes == loads.staged_movies(spark, path).dtypes
