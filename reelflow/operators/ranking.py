"""Ordering, top-k and dense positions.

The ranking order used throughout: mean descending with NaN above every
number (Spark's ordering of NaN) and NULL below all, ties broken by the lower
id, a NULL id last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.context import shared_dir


def mean_order(mean: str = "avg_rating", key: str = "movieId") -> list[Column]:
    """Best mean first, NaN highest, NULL lowest; ties by ``key`` ascending, NULL last."""
    return [F.col(mean).desc_nulls_last(), F.col(key).asc_nulls_last()]


def count_order(count: str = "cnt_ratings", key: str = "movieId") -> list[Column]:
    """Largest count first, ties by ``key`` ascending, NULL last."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a single TakeOrderedAndProject: every task
    keeps its own best ``k`` and only those reach the final merge, so there is
    no global sort. The position is numbered over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int = 10,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group.

    Spark recognises ``row_number() <= k`` and inserts a partial
    WindowGroupLimit before the shuffle, so each task forwards at most ``k``
    rows per group; a huge group never lands whole on one task.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(window))
        .where(F.col(position) <= k)
        .select(*groups, position, *[c for c in df.columns if c not in groups])
    )


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, 3... in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted within each partition; each row
    gets its index inside its partition, and a table of partition sizes (one
    row per partition, so it is always small enough to broadcast) turns that
    into a global position. The sorted rows are checkpointed to the shared
    folder first, so both passes see the same partitions even if an executor
    is lost in between. ``order`` must be a total order for positions to be
    reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return ordered.join(F.broadcast(offsets), "__part").select(
        (F.col("__offset") + F.col("__row") - F.col("__first") + F.lit(1)).alias(position), *columns
    )
