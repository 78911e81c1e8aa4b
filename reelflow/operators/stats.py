"""Grouped rating statistics.

Counts include every row of a group (NULL values and repeated rows too);
means skip NULLs, are NULL for a group without values and NaN as soon as one
value is NaN, which is what Spark's ``avg`` does. All statistics are grouped
aggregations, so Spark combines partial results on the map side and only one
row per group and partition crosses the shuffle, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "rating",
    count_name: str = "cnt_ratings",
    mean_name: str = "avg_rating",
) -> DataFrame:
    """One row per distinct key (NULL is a key): row count and mean of ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.col(value).cast("double")).alias(mean_name),
    )


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of ``left.a <=> right.b`` over the pairs, so NULL keys meet NULL keys."""
    cond = None
    for lname, rname in pairs:
        term = left[lname].eqNullSafe(right[rname])
        cond = term if cond is None else cond & term
    return cond


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "rating",
    count_name: str = "cnt_ratings",
    mean_name: str = "avg_rating",
) -> DataFrame:
    """Every row of ``df`` with its group's row count and mean attached.

    Written as an aggregation joined back on the key rather than as a window
    over the key: the window would send all rows of a hot key to one task,
    while the aggregation pre-combines on the map side and the join back
    either broadcasts the per-key table (when the planner finds it small) or
    lets adaptive execution split a skewed key.
    """
    aliases = [f"__key_{i}" for i in range(len(keys))]
    stats = group_stats(df, keys, value, count_name, mean_name).select(
        *[F.col(k).alias(a) for k, a in zip(keys, aliases)], count_name, mean_name
    )
    joined = df.join(stats, null_safe_join_condition(df, stats, list(zip(keys, aliases))), "left")
    return joined.select(*[df[c] for c in df.columns], stats[count_name], stats[mean_name])
