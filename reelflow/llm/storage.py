"""Intermediate tables in the session's shared folder.

A table written here is committed once, whatever executors are lost later, and
is read back with its schema and size known to the planner.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelflow.context import new_run_dir, remove_own_dir

#: Spark's setting to delete a query's shuffle files once it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SavedTable:
    """A DataFrame written to a fresh folder of its own.

    Nothing reads the shuffle files of the write again, so they go at once instead of
    filling the executors' disks until Spark's garbage collection.
    """

    def __init__(self, rows: DataFrame, label: str) -> None:
        self._spark: SparkSession = rows.sparkSession
        self._path = new_run_dir(self._spark, label)
        before = self._spark.conf.get(_CLEAN_UP, "false")
        self._spark.conf.set(_CLEAN_UP, "true")
        try:
            rows.write.parquet(self._path)
        finally:
            self._spark.conf.set(_CLEAN_UP, before)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)
        if _scopes:
            _scopes[-1].append(self)

    def remove(self) -> None:
        """Delete the folder once nothing reads it any more."""
        remove_own_dir(self._spark, self._path)


#: Tables saved inside each open ``scratch_tables`` block.
_scopes: list[list[SavedTable]] = []


@contextmanager
def scratch_tables() -> Iterator[list[SavedTable]]:
    """Delete the tables saved inside the block when it ends, but for those taken off the list."""
    tables: list[SavedTable] = []
    _scopes.append(tables)
    try:
        yield tables
    finally:
        _scopes.remove(tables)
        for table in tables:
            table.remove()


def saved(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written to the shared folder and read back."""
    return SavedTable(rows, label).rows


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt over all shuffle partitions by ``keys``.

    For few rows that each take long: with a stated number of partitions, Spark does
    not merge those that hold little data.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
