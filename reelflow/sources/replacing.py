"""Replace files of a stored table by moving them, so that a write that breaks off loses no row.

New files are written to the folder ``_next`` inside the table folder, which readers
ignore. Only when all are there, those that they replace are moved to ``_previous`` and
the new ones take their place. The moves are listed in ``_moves.json`` first; until that
file itself is moved to ``_previous``, the write has not happened and can be taken back.
Afterwards ``_previous`` still holds what was replaced, up to the table's next write.

Both folders are emptied by overwriting them, like any Spark output.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from reelflow.context import list_names, make_dir, move, path_exists, read_text, write_text

NEXT, PREVIOUS, MOVES = "_next", "_previous", "_moves.json"
LAYOUT = "_table.json"


def table_entries(spark: SparkSession, path: str) -> list[str]:
    """Files and partition folders directly below a table folder that belong to the table."""
    return [n for n in list_names(spark, path) if n == LAYOUT or "=" in n or not n.startswith(("_", "."))]


def _parents(entries: Iterable[str]) -> set[str]:
    return {entry.rsplit("/", 1)[0] for entry in entries if "/" in entry}


def forget_previous(spark: SparkSession, path: str) -> None:
    """Delete for good what the last write replaced; it can then no longer be taken back."""
    spark.range(0).write.mode("overwrite").parquet(f"{path}/{PREVIOUS}")


def replace_entries(spark: SparkSession, path: str, old: list[str], new: list[str]) -> None:
    """Put the entries ``new`` of ``_next`` in the place of the table's entries ``old``.

    Entries are files or folders, named relative to the table folder.
    """
    forget_previous(spark, path)
    write_text(spark, f"{path}/{MOVES}", json.dumps({"old": old, "new": new}))
    try:
        for parent in _parents(old):
            make_dir(spark, f"{path}/{PREVIOUS}/{parent}")
        for entry in old:
            move(spark, f"{path}/{entry}", f"{path}/{PREVIOUS}/{entry}")
        for parent in _parents(new):
            make_dir(spark, f"{path}/{parent}")
        for entry in new:
            move(spark, f"{path}/{NEXT}/{entry}", f"{path}/{entry}")
        move(spark, f"{path}/{MOVES}", f"{path}/{PREVIOUS}/{MOVES}")
    except Exception:
        finish_taking_back(spark, path)
        raise


def finish_taking_back(spark: SparkSession, path: str) -> None:
    """Take back a write that broke off between its moves; do nothing if there is none.

    Every write does this first. It may itself break off and be repeated. Only call it
    while no other job writes to the table.
    """
    text = read_text(spark, f"{path}/{MOVES}")
    if text is None:
        return
    moves = json.loads(text)
    for entry in moves["new"]:
        if not path_exists(spark, f"{path}/{NEXT}/{entry}") and path_exists(spark, f"{path}/{entry}"):
            make_dir(spark, f"{path}/{NEXT}/{entry}".rsplit("/", 1)[0])
            move(spark, f"{path}/{entry}", f"{path}/{NEXT}/{entry}")
    for entry in moves["old"]:
        if path_exists(spark, f"{path}/{PREVIOUS}/{entry}"):
            make_dir(spark, f"{path}/{entry}".rsplit("/", 1)[0])
            move(spark, f"{path}/{PREVIOUS}/{entry}", f"{path}/{entry}")
    move(spark, f"{path}/{MOVES}", f"{path}/{NEXT}/{MOVES}")


def take_back(spark: SparkSession, path: str) -> bool:
    """Bring back the rows that the last write replaced; False if there is nothing to take back."""
    finish_taking_back(spark, path)
    if not path_exists(spark, f"{path}/{PREVIOUS}/{MOVES}"):
        return False
    move(spark, f"{path}/{PREVIOUS}/{MOVES}", f"{path}/{MOVES}")
    finish_taking_back(spark, path)
    return True
