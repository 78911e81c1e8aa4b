"""Stored tables: Parquet folders, optionally partitioned and catalog-registered.

A table is a folder of Parquet files. Reads restore the stored column types
(partition values come back as text, never re-inferred as dates or numbers).
Writes overwrite by default, appends check column types first, and the keyed
upsert rewrites only the partitions that it changes.

Overwriting and merging write all new files first and then put them in the place of
the old ones by moving folders (see :mod:`reelflow.sources.replacing`), so a write that
fails leaves the table as it was, and :func:`undo_last_write` can take back one that
succeeded.

The schema and partition columns are kept in the file ``_table.json``, so that
opening a table reads no data file and an empty table can be read.

Guarantee: one writer at a time. A reader that lists the folder while files are being
moved can miss some; there is no transaction log.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.context import list_dirs, new_run_dir, path_exists, qualified, read_text, remove_own_dir, write_text
from reelflow.operators.merge import (
    MergeError,
    assert_unambiguous,
    batch_key_filter,
    merge_rows,
    plan_maps,
    repeated_keys,
    split_by_batch_keys,
)
from reelflow.sources.files import SAVE_MODES, write_files
from reelflow.sources.replacing import (
    LAYOUT,
    NEXT,
    PREVIOUS,
    finish_taking_back,
    forget_previous,
    replace_entries,
    table_entries,
    take_back,
)


#: Rows from which on a batch is taken to be too large for a broadcast.
LARGE_BATCH = 100_000
#: Partitions up to which rows without a match are written by a job for each partition.
FEW_FOLDERS = 16
#: Partition folders from which on moving them one by one takes longer than writing all of them anew.
MANY_FOLDERS = 1_000


class TableError(ValueError):
    """A table operation refused before anything was written."""


def _describe_layout(
    spark: SparkSession, folder: str, schema: T.StructType, parts: Sequence[str], merged: Mapping[str, int] | None = None
) -> None:
    """Record a table's columns, partition columns last and as text, and the last batch merged from each source."""
    data = [T.StructField(f.name, f.dataType, True) for f in schema.fields if f.name not in parts]
    columns = T.StructType(data + [T.StructField(p, T.StringType(), True) for p in parts])
    layout = {"schema": columns.jsonValue(), "partition_by": list(parts), "merged": dict(merged or {})}
    write_text(spark, f"{folder}/{LAYOUT}", json.dumps(layout))


def _layout(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, f"{path.rstrip('/')}/{LAYOUT}")
    return json.loads(text) if text else None


def _holds_data(spark: SparkSession, path: str) -> bool:
    return any(entry != LAYOUT for entry in table_entries(spark, path))


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition column names of a stored table, as recorded or else read from its folder layout."""
    if known := _layout(spark, path):
        return known["partition_by"]
    names: list[str] = []
    current = path.rstrip("/")
    while True:
        parts = [d for d in list_dirs(spark, current) if "=" in d and not d.startswith(("_", "."))]
        if not parts:
            return names
        names.append(parts[0].split("=", 1)[0])
        current = f"{current}/{parts[0]}"


def stored_schema(spark: SparkSession, path: str, merge_schema: bool = True) -> T.StructType:
    """Schema of a stored table with its partition columns as text, as recorded or else read from its files."""
    if known := _layout(spark, path):
        return T.StructType.fromJson(known["schema"])
    parts = set(partition_columns(spark, path))
    found = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path).schema
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in parts else f.dataType, True) for f in found.fields]
    )


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Current contents of the table stored at ``path``.

    Column types are the stored ones and partition columns come back as text,
    last, in folder order. Filters on partition columns prune folders.
    """
    schema = stored_schema(spark, path, merge_schema)
    return spark.read.schema(schema).option("mergeSchema", str(merge_schema).lower()).parquet(path)


def check_append_types(existing: T.StructType, incoming: T.StructType) -> None:
    """Raise :class:`TableError` naming every column whose type would change."""
    stored = {f.name: f.dataType for f in existing.fields}
    conflicts = [
        f"{f.name} ({stored[f.name].simpleString()} stored, {f.dataType.simpleString()} given)"
        for f in incoming.fields
        if f.name in stored and stored[f.name] != f.dataType and not isinstance(f.dataType, T.NullType)
    ]
    if conflicts:
        raise TableError(f"column type conflict: {', '.join(conflicts)}")


def check_batch_writable(spark: SparkSession, path: str) -> None:
    """Refuse batch writes into a folder kept by a streaming file sink.

    Readers of such a folder trust the sink's commit log (``_spark_metadata``)
    and would not see files a batch job adds, so a batch write there would
    silently lose or hide rows.
    """
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise TableError(f"{path} is written by a streaming query; write batches to another table")


def save_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str | None = None,
    options: Mapping[str, str] | None = None,
    merged: Mapping[str, int] | None = None,
) -> None:
    """Store ``df`` as a Parquet table at ``path``.

    Modes: overwrite (default), append, ignore (do nothing if data exists) and
    error (fail if data exists). An append may add columns, which older rows
    read as NULL, but may not change a stored column's type or the
    partitioning; both are checked before any file is written. ``merged`` is the last
    batch that the rows hold from each source of later merges.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    mode, parts = (mode or "overwrite").lower(), list(partition_by or [])
    check_batch_writable(spark, path)
    finish_taking_back(spark, path)
    filled = _holds_data(spark, path)
    if filled and mode == "ignore":
        return
    if filled and mode in ("error", "errorifexists"):
        raise TableError(f"{path} already holds data")
    if filled and mode == "append":
        stored, schema = stored_schema(spark, path), df.schema
        check_append_types(stored, schema)
        stored_parts = partition_columns(spark, path)
        if parts != stored_parts:
            raise TableError(f"table is partitioned by {stored_parts}, append asked for {parts}")
        merged = (_layout(spark, path) or {}).get("merged")
        if path_exists(spark, f"{path}/{PREVIOUS}"):
            forget_previous(spark, path)
        write_files(_clustered(df, parts), "table", path, parts, mode, options)
        schema = T.StructType(stored.fields + [f for f in schema.fields if f.name not in stored.names])
        _describe_layout(spark, path, schema, parts, merged)
        return
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    _write_next(df, path, parts, df.schema, merged, options)
    replace_entries(spark, path, table_entries(spark, path), table_entries(spark, f"{path}/{NEXT}"))


def _clustered(rows: DataFrame, parts: Sequence[str]) -> DataFrame:
    """``rows`` with those of a partition together, so that a table of many partitions gets few files.

    Spark splits large partitions again. One partition column is taken to have few values.
    """
    return rows.hint("rebalance", *parts) if len(parts) > 1 else rows


def _write_next(
    rows: DataFrame,
    path: str,
    parts: Sequence[str],
    schema: T.StructType,
    merged: Mapping[str, int] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write rows that are to become part of the table."""
    write_files(_clustered(rows, parts), "table", f"{path}/{NEXT}", parts, "overwrite", options)
    _describe_layout(rows.sparkSession, f"{path}/{NEXT}", schema, parts, merged)


def _write_next_parts(
    rows: DataFrame,
    kept: Mapping[str, DataFrame],
    path: str,
    parts: Sequence[str],
    schema: T.StructType,
    merged: Mapping[str, int] | None = None,
) -> None:
    """``_write_next`` for merged rows and the ``kept`` rows of each partition folder.

    Spark sorts rows by their partition before it writes them. Those of a known partition need
    no sorting, which would not fit into memory for most of a large table.
    """
    _write_next(rows, path, parts, schema, merged)
    for spec, own in kept.items():
        values = {p: F.lit(value).cast("string") for p, value in zip(parts, _partition_values(spec), strict=True)}
        write_files(own.withColumns(values), "table", f"{path}/{NEXT}", parts, "append")


def undo_last_write(spark: SparkSession, path: str, table_name: str | None = None) -> bool:
    """Take back the last overwrite or merge of a table; False if there is none to take back.

    The files that it replaced are still there and are moved back, whatever the table's
    size. Breaking off leaves a readable table, and calling it again finishes the undo. An
    append cannot be taken back, but ends the chance to undo the write before it.
    """
    undone = take_back(spark, path.rstrip("/"))
    if table_name:
        register_table(spark, table_name, path)
    return undone


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Bring a registered table's partitions and cached metadata up to date.

    New partition folders are added to the catalog and entries whose folder
    is gone are dropped (only catalog entries change, never files).
    """
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    if any(r["col_name"] == "# Partition Information" for r in info):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        location = {r["col_name"]: r["data_type"] for r in info}["Location"]
        listed = [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        gone = set(listed) - set(_partition_specs(spark, location, listed[0].count("/") + 1 if listed else 1))
        clauses = [
            ", ".join(f"`{k}` = '{v}'" for k, v in (kv.split("=", 1) for kv in spec.split("/"))) for spec in sorted(gone)
        ]
        if clauses:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(f'PARTITION ({clause})' for clause in clauses)}")
    spark.catalog.refreshTable(name)


def _partition_specs(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folder specs (``a=1/b=2``) of ``depth`` columns below a table folder, from one listing per folder."""
    specs = [""]
    for _ in range(depth):
        specs = [f"{spec}{name}/" for spec in specs for name in list_dirs(spark, f"{path}/{spec}") if "=" in name]
    return [spec.rstrip("/") for spec in specs]


def _partition_values(spec: str) -> tuple[str | None, ...]:
    """Values in a partition folder spec."""
    values = [unquote(part.split("=", 1)[1]) for part in spec.split("/")]
    return tuple(None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values)


def _entry_fits(spark: SparkSession, name: str, path: str) -> bool:
    """Whether a catalog entry has the columns and partition columns of the table at ``path``."""
    columns = [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    stored = [(f.name, f.dataType.simpleString()) for f in stored_schema(spark, path).fields]
    return sorted(columns) == sorted(stored) and parts == partition_columns(spark, path)


def register_table(spark: SparkSession, name: str, path: str, repoint: bool = False) -> None:
    """Register the table stored at ``path`` as ``name`` (``db.table``) if the name is free.

    An existing name keeps its entry, which is brought up to date. It is made anew when the
    table at this folder has got other columns or partition columns. Only with ``repoint``
    does the name of an external table at another folder move here; its files stay as
    they are. A managed table is never re-pointed.
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(name):
        info = _describe(spark, name)
        here = qualified(spark, info.get("Location", "")) == qualified(spark, path)
        if (here and _entry_fits(spark, name, path)) or not (here or repoint):
            refresh_table(spark, name)
            return
        if info.get("Type", "").upper() != "EXTERNAL":
            raise TableError(f"{name} is a managed table at {info.get('Location')}; not re-pointing it")
        spark.sql(f"DROP TABLE {name}")
    schema = stored_schema(spark, path)
    parts = partition_columns(spark, path)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    location = qualified(spark, path).replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING parquet{partitioned} LOCATION '{location}'")
    refresh_table(spark, name)


def save_and_register(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """:func:`save_table`, then :func:`register_table`."""
    save_table(df, path, partition_by, mode, options)
    register_table(df.sparkSession, name, path)


def upsert_table(
    updates: DataFrame,
    path: str,
    on: Sequence[str] | Mapping[str, str],
    update_map: Mapping[str, str] | None = None,
    insert_map: Mapping[str, str] | None = None,
    table_name: str | None = None,
    partition_by: Sequence[str] | None = None,
    mode: str | None = None,
    options: Mapping[str, str] | None = None,
    batch: tuple[str, int] | None = None,
) -> bool:
    """Merge ``updates`` into the table at ``path``; returns True if it created the table.

    When no table exists at ``path`` the whole batch becomes the table (maps
    ignored) with ``partition_by``, ``mode`` and ``options``, and is registered
    as ``table_name``, which is then required. Otherwise the stored rows are
    merged with :func:`reelflow.operators.merge.merge_rows`:

    1. keys and maps are checked against both schemas (a missing column raises
       :class:`MergeError` naming it);
    2. a stored row matching several batch rows raises :class:`MergeError`;
    3. the partitions that hold a matched row or receive a changed or inserted
       one are read, merged and written anew; a table without partitions is one, and a
       large batch does not look for matches first in a table with a single partition;
    4. the new partitions take the place of the old ones, and a partition that
       lost all its rows is gone;
    5. a registered name gets its partitions brought up to date.

    Steps 1-3 never touch the stored table. The merge adds no columns.

    ``batch`` names the source of the rows and their number there. The number is stored
    in the same step as the rows, and a batch whose number is not greater than the last
    one merged from its source is left out, so repeating a merge changes nothing.
    """
    spark, path = updates.sparkSession, path.rstrip("/")
    check_batch_writable(spark, path)
    finish_taking_back(spark, path)
    merged = dict((_layout(spark, path) or {}).get("merged") or {})
    if batch and merged.get(batch[0], -1) >= batch[1]:
        return False
    merged |= dict([batch] if batch else [])
    if not table_entries(spark, path):
        if not table_name:
            raise MergeError(f"no table at {path}; a table name is needed to create it")
        save_table(updates, path, partition_by, mode, options, merged)
        register_table(spark, table_name, path)
        return True

    target = read_table(spark, path)
    plan_maps(target, updates, on, update_map, insert_map)
    parts = partition_columns(spark, path)
    n_rows = updates.count()
    large = n_rows >= LARGE_BATCH
    key_filter = batch_key_filter(target, updates, on, n_rows) if large else None
    if key_filter is not None:
        key_filter = key_filter.checkpoint(eager=True)

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Rows that may match the batch, and the others if they can be told apart."""
        return (rows, None) if key_filter is None else split_by_batch_keys(rows, on, key_filter, n_rows)

    specs = _partition_specs(spark, path, len(parts)) if parts and large else []
    if parts and len(specs) != 1:
        _merge_touched_partitions(target, updates, path, parts, on, update_map, insert_map, merged, split)
    else:
        # All rows are in one place and written anew, so nothing is gained from finding the matches first.
        possible, apart = split(target)
        _assert_unambiguous(possible, updates, on)
        rows = merge_rows(possible, updates, on, update_map, insert_map, large_batch=large)
        if apart is not None and specs:
            _write_next_parts(rows, {specs[0]: apart}, path, parts, target.schema, merged)
        else:
            _write_next(rows if apart is None else rows.unionByName(apart), path, parts, target.schema, merged)
        replace_entries(spark, path, table_entries(spark, path), table_entries(spark, f"{path}/{NEXT}"))
    if table_name:
        register_table(spark, table_name, path)
    return False


def _assert_unambiguous(target: DataFrame, updates: DataFrame, on: Sequence[str] | Mapping[str, str]) -> None:
    """``assert_unambiguous`` with the batch's repeated keys stored, so that the target need not be shuffled."""
    spark = target.sparkSession
    folder = new_run_dir(spark, "repeated-keys")
    try:
        repeated = repeated_keys(updates, on)
        repeated.write.parquet(folder)
        assert_unambiguous(target, updates, on, spark.read.schema(repeated.schema).parquet(folder))
    finally:
        remove_own_dir(spark, folder)


def _merge_touched_partitions(
    target: DataFrame,
    updates: DataFrame,
    path: str,
    parts: Sequence[str],
    on: Sequence[str] | Mapping[str, str],
    update_map: Mapping[str, str] | None,
    insert_map: Mapping[str, str] | None,
    merged: Mapping[str, int],
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
) -> None:
    """Merge and rewrite only the partitions the merge changes.

    One join of the stored keys (and partition values) with the batch's key
    counts finds the matched stored rows: it serves both the check for
    ambiguous matches and the list of partitions holding matched rows.
    Touched partitions are those plus the partitions the batch's rows are
    mapped into. Every key matched anywhere lives in a touched partition, so
    merging the touched partitions alone gives the same rows there. Only their
    folders are read, and the files of other partitions are left alone. If these are the
    smaller part of very many partitions, they are written anew as well, so that the
    folders above them can be moved as a whole. ``split`` sets rows without a match aside.
    """
    spark = target.sparkSession
    pairs, update_map, insert_map = plan_maps(target, updates, on, update_map, insert_map)
    keys = [t for t, _ in pairs]
    batch_keys = (
        updates.select(*[F.col(s_).alias(t) for t, s_ in pairs])
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    hits = split(target)[0].select(*keys, *[p for p in parts if p not in keys]).join(batch_keys, keys).checkpoint(eager=True)
    clash = hits.where(F.col("__copies") > 1).select(*keys).limit(1).collect()
    if clash:
        raise MergeError(f"a target row matches several batch rows, for example key {clash[0].asDict()}")

    types = {f.name: f.dataType for f in target.schema.fields}
    touched = hits.select(*parts)
    for mapping in (update_map, insert_map):
        touched = touched.unionByName(
            updates.select(
                *[(F.col(mapping[p]) if p in mapping else F.lit(None)).cast(types[p]).alias(p) for p in parts]
            )
        )
    # At most one row per partition, whose folders the driver lists anyway. An empty text
    # is stored as a null.
    values = {tuple(value or None for value in row) for row in touched.distinct().collect()}
    stored = _partition_specs(spark, path, len(parts))
    folders = [spec for spec in stored if _partition_values(spec) in values]
    whole = len(folders) >= MANY_FOLDERS and 2 * len(folders) > len(stored)
    reader = spark.read.schema(target.schema).option("basePath", path)
    if whole:
        scope = target
    else:
        scope = reader.parquet(*[f"{path}/{spec}" for spec in folders]) if folders else target.limit(0)
    possible, apart = split(scope.select(*target.columns))
    rows = merge_rows(possible, updates, on, update_map, insert_map, matched_keys=hits.select(*keys))
    if apart is not None and len(folders) <= FEW_FOLDERS:
        kept = {spec: split(reader.parquet(f"{path}/{spec}").select(*target.columns))[1] for spec in folders}
        _write_next_parts(rows, kept, path, parts, target.schema, merged)
    else:
        _write_next(rows if apart is None else rows.unionByName(apart), path, parts, target.schema, merged)
    if whole:
        replace_entries(spark, path, table_entries(spark, path), table_entries(spark, f"{path}/{NEXT}"))
        return
    written = _partition_specs(spark, f"{path}/{NEXT}", len(parts))
    known = [LAYOUT] if path_exists(spark, f"{path}/{LAYOUT}") else []
    replace_entries(spark, path, [*folders, *known], [*written, LAYOUT])
