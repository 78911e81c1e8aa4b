"""Keyed merge of a batch into a table, with SQL MERGE semantics, as plain joins.

* Keys match by plain equality, so a NULL key part never matches.
* A target row whose key equals a batch row's key takes the values named in
  the update map (a NULL in the batch overwrites); other columns keep theirs.
* A batch row that matches no target row is inserted through the insert map;
  target columns the insert map leaves out are NULL. Every copy of a repeated
  unmatched batch row is inserted.
* Target rows without a match are kept unchanged.
* A target row matching two or more batch rows is an error, as in SQL MERGE.

The merge is planned as a left join of the target to the batch plus the
batch's unmatched rows: the planner can then broadcast a small batch, while a
full outer join must shuffle the whole target. For a batch too large to be
broadcast the caller can ask for the full outer join, which shuffles the
target once instead of twice. :func:`split_by_batch_keys` first sets aside the target
rows that surely have no match, so that only the others are shuffled at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types whose equal values have equal hashes.
_HASHED = (T.StringType(), T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.DateType())
#: Bits of a key filter for each batch row, and the most that it has: about 50 MB when broadcast.
_BITS_PER_ROW, _MOST_BITS = 8, 1 << 28
#: 64-bit words in a row of the key filter.
_WORDS = 8


class MergeError(ValueError):
    """A merge that cannot be carried out; the target is left untouched."""


def _key_pairs(on: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def _check_columns(df: DataFrame, needed: Sequence[str], side: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MergeError(f"{side} lacks column(s) {', '.join(missing)} named by the merge")


def plan_maps(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    update_map: Mapping[str, str] | None = None,
    insert_map: Mapping[str, str] | None = None,
) -> tuple[list[tuple[str, str]], dict[str, str], dict[str, str]]:
    """Validate keys and maps; ``None`` maps every target column to its namesake."""
    pairs = _key_pairs(on)
    identity = {c: c for c in target.columns}
    update_map = dict(identity if update_map is None else update_map)
    insert_map = dict(identity if insert_map is None else insert_map)
    _check_columns(target, [t for t, _ in pairs] + list(update_map) + list(insert_map), "the target")
    _check_columns(updates, [s for _, s in pairs] + list(update_map.values()) + list(insert_map.values()), "the batch")
    return pairs, update_map, insert_map


def _all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def repeated_keys(updates: DataFrame, on: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keys without a NULL part that occur in two or more batch rows, under the target's names."""
    pairs = _key_pairs(on)
    return (
        updates.select(*[F.col(s).alias(t) for t, s in pairs])
        .where(_all_present([t for t, _ in pairs]))
        .groupBy(*[t for t, _ in pairs])
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )


def assert_unambiguous(
    target: DataFrame, updates: DataFrame, on: Sequence[str] | Mapping[str, str], repeated: DataFrame | None = None
) -> None:
    """Raise :class:`MergeError` when a target row would match several batch rows.

    Only batch keys occurring more than once are joined to the target, and only the target's
    key columns are read. ``repeated`` may hold the batch's ``repeated_keys``; from a stored
    table the planner knows their size and can broadcast them.
    """
    keys = [t for t, _ in _key_pairs(on)]
    repeated = repeated_keys(updates, on) if repeated is None else repeated
    clash = target.select(*keys).join(repeated, keys, "left_semi").limit(1).collect()
    if clash:
        raise MergeError(f"a target row matches several batch rows, for example key {clash[0].asDict()}")


def batch_key_filter(target: DataFrame, updates: DataFrame, on: Sequence[str] | Mapping[str, str], n_rows: int) -> DataFrame | None:
    """A small table of the bits that the keys of about ``n_rows`` batch rows hash to.

    None when a key has different types in target and batch, or one whose equal values may
    hash differently.
    """
    pairs = _key_pairs(on)
    if any(target.schema[t].dataType != updates.schema[s].dataType or target.schema[t].dataType not in _HASHED for t, s in pairs):
        return None
    n_bits = min(_MOST_BITS, max(1, n_rows) * _BITS_PER_ROW)
    place = F.pmod(F.xxhash64(*[F.col(s) for _, s in pairs]), F.lit(n_bits))
    bits = updates.select(place.alias("place")).select(*_places(F.col("place")))
    words = [
        F.bit_or(F.when(F.col("__word") == i, F.expr("shiftleft(1L, __bit)")).otherwise(F.lit(0).cast("bigint"))).alias(f"w{i}")
        for i in range(_WORDS)
    ]
    filled = bits.groupBy("__block").agg(*words)
    return filled.select("__block", F.array(*[f"w{i}" for i in range(_WORDS)]).alias("__words"))


def _places(place: Column) -> list[Column]:
    """Row, word and bit of the key filter that hold a place."""
    return [
        F.shiftright(place, 9).alias("__block"),
        F.shiftright(place, 6).bitwiseAND(_WORDS - 1).cast("int").alias("__word"),
        place.bitwiseAND(63).cast("int").alias("__bit"),
    ]


def split_by_batch_keys(
    target: DataFrame, on: Sequence[str] | Mapping[str, str], key_filter: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """The target rows that may match a batch row, and those that surely match none.

    ``key_filter`` and ``n_rows`` are those of :func:`batch_key_filter`. No row is shuffled.
    """
    n_bits = min(_MOST_BITS, max(1, n_rows) * _BITS_PER_ROW)
    place = F.pmod(F.xxhash64(*[F.col(t) for t, _ in _key_pairs(on)]), F.lit(n_bits))
    marked = target.select("*", place.alias("__place")).select(*target.columns, *_places(F.col("__place")))
    marked = marked.join(F.broadcast(key_filter), "__block", "left")
    possible = F.coalesce(F.expr("getbit(__words[__word], __bit) = 1"), F.lit(False))
    return marked.where(possible).select(*target.columns), marked.where(~possible).select(*target.columns)


def merge_rows(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    update_map: Mapping[str, str] | None = None,
    insert_map: Mapping[str, str] | None = None,
    changed_flag: str | None = None,
    matched_keys: DataFrame | None = None,
    large_batch: bool = False,
) -> DataFrame:
    """The target after merging ``updates`` (see the module notes for the rules).

    ``on`` is a list of shared key names or a ``{target: batch}`` name map.
    ``update_map`` and ``insert_map`` map target columns to batch columns.
    Values are cast to the target's types and the target's column order and
    names are kept. With ``changed_flag`` a boolean column of that name marks
    updated and inserted rows. ``matched_keys`` (target key columns) may
    replace the target's keys when finding unmatched batch rows; it must hold
    every target key that equals a batch key, and lets a caller who already
    joined the keys skip another pass over a large target. ``large_batch``
    merges by one full outer join, for a batch that cannot be broadcast. This function
    does not check for ambiguous matches; use :func:`assert_unambiguous`
    first (the stored-table upsert does).
    """
    pairs, update_map, insert_map = plan_maps(target, updates, on, update_map, insert_map)
    types = {f.name: f.dataType for f in target.schema.fields}
    prefix = "__src_"
    batch_cols = sorted({s for _, s in pairs} | set(update_map.values()) | set(insert_map.values()))
    batch = updates.select(*[F.col(c).alias(prefix + c) for c in batch_cols]).withColumn("__matched", F.lit(True))

    cond: Column | None = None
    for t, s in pairs:
        term = target[t] == batch[prefix + s]
        cond = term if cond is None else cond & term

    if large_batch:
        joined = target.withColumn("__stored", F.lit(True)).join(batch, cond, "full_outer")
        from_batch, fresh = F.col("__matched").isNotNull(), F.col("__stored").isNull()

        def merged(c: str) -> Column:
            updated = F.col(prefix + update_map[c]).cast(types[c]) if c in update_map else F.col(c)
            inserted = F.col(prefix + insert_map[c]).cast(types[c]) if c in insert_map else F.lit(None).cast(types[c])
            return F.when(fresh, inserted).when(from_batch, updated).otherwise(F.col(c)).alias(c)

        flag = [from_batch.alias(changed_flag)] if changed_flag else []
        return joined.select(*[merged(c) for c in target.columns], *flag)

    joined = target.join(batch, cond, "left")
    matched = F.col("__matched").isNotNull()
    kept = joined.select(
        *[
            (
                F.when(matched, F.col(prefix + update_map[c]).cast(types[c])).otherwise(target[c])
                if c in update_map
                else target[c]
            ).alias(c)
            for c in target.columns
        ],
        *([matched.alias(changed_flag)] if changed_flag else []),
    )

    key_source = target if matched_keys is None else matched_keys
    target_keys = key_source.select(*[F.col(t).alias(prefix + s) for t, s in pairs])
    fresh = updates.select(*[F.col(c).alias(prefix + c) for c in batch_cols]).join(
        target_keys, [prefix + s for _, s in pairs], "left_anti"
    )
    inserted = fresh.select(
        *[
            (F.col(prefix + insert_map[c]).cast(types[c]) if c in insert_map else F.lit(None).cast(types[c])).alias(c)
            for c in target.columns
        ],
        *([F.lit(True).alias(changed_flag)] if changed_flag else []),
    )
    return kept.unionByName(inserted)

