"""Find equal texts by exchanging compressed fingerprints before any text moves.

Each sender (a block of documents) sorts its fingerprints and sends them, Golomb
coded, to the owners of their value ranges. An owner answers each sender with a
bitmap of the fingerprints that others hold too. Only documents marked there, or
repeated within their sender, are suspects; their texts are shuffled and compared
byte by byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import saved

#: Bits of a fingerprint. Wrong suspects only cost a comparison.
BITS = 48
#: Most documents of one sender, and about the most fingerprints of one owner.
SENDER_ROWS, OWNER_ROWS = 1 << 20, 1 << 22


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-coded gaps (with a power of two as divisor).

    The unary quotients come first and the fixed-width remainders after them.
    """
    gaps = np.diff(values, prepend=0).astype(np.int64)
    width = max(int(gaps.mean()).bit_length() - 1, 0) if len(gaps) else 0
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(gaps), width, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, width, length = np.frombuffer(code[:24], np.int64)
    split = 24 + (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[24:split], np.uint8), count=length))
    quotients = np.diff(ends, prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[split:], np.uint8), count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + (rest.astype(np.int64) << np.arange(width)).sum(axis=1))


def _letters(owners: int):
    """For each sender and owner: the coded fingerprints, and the rows they stand for."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            prints, rows = block.column("fingerprint").to_numpy(), block.column("row_key").to_numpy()
            order = np.argsort(prints, kind="stable")
            prints, rows, sender = prints[order], rows[order], uuid.uuid4().hex
            bounds = np.searchsorted(prints, [(o << BITS) // owners for o in range(owners + 1)])
            letters = []
            for owner, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if start < end:
                    distinct, counts = np.unique(prints[start:end], return_counts=True)
                    letters.append((owner, sender, golomb_encode(distinct), counts, rows[start:end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*letters, strict=True), _LETTER.types, strict=True)],
                schema=_LETTER,
            )

    return send


_LETTER = pa.schema(
    [
        ("owner", pa.int64()),
        ("sender", pa.string()),
        ("code", pa.binary()),
        ("counts", pa.list_(pa.int32())),
        ("row_keys", pa.list_(pa.int64())),
    ]
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= SENDER_ROWS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _answer(letters: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmaps: which of a sender's fingerprints other senders hold too."""
    lists = [golomb_decode(code) for code in letters["code"]]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(values, shared, assume_unique=True)).tobytes() for values in lists]
    return letters[["owner", "sender"]].assign(bitmap=bitmaps)


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row keys of the fingerprints that are marked in the bitmap or repeated within the sender."""
    for batch in batches:
        for letter in batch.to_pylist():
            counts = np.array(letter["counts"])
            marked = np.unpackbits(np.frombuffer(letter["bitmap"], np.uint8), count=len(counts)).astype(bool)
            keys = np.array(letter["row_keys"])[np.repeat(marked | (counts > 1), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], names=["row_key"])


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document the one that stands for its group of equal texts.

    Returns (id, keep_id, group_size, kept, text_sha256), one row per row of
    ``documents``. Texts are equal when they are identical without ASCII white
    space; a null text is empty. Of equal texts the one with the most characters
    stays, then the one with the smallest id. Null ids come last; where a group has
    only null ids, or the staying row itself is repeated, all those rows are kept,
    as nothing tells them apart. ``text_sha256`` is the digest of the text without
    white space. Other columns are not read.
    """
    bare = F.translate(F.coalesce(F.col(text_col), F.lit("")), " \t\n\x0b\f\r", "")
    source = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        bare.alias("bare"),
    )
    # A row is found again by the digest of its id and text, so that recomputed tasks agree on it.
    hashed = source.withColumn("text_hash", F.xxhash64("bare")).withColumn("row_key", F.xxhash64("id", "text_hash"))
    prints = saved(
        hashed.select("id", "n_chars", "row_key", "text_hash", F.sha2("bare", 256).alias("text_sha256")), "fingerprints"
    )

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = max(partitions, prints.count() // OWNER_ROWS)
    sent = prints.select("row_key", F.expr(f"shiftrightunsigned(text_hash, {64 - BITS})").alias("fingerprint"))
    letters = saved(
        sent.mapInArrow(
            _letters(owners),
            "owner bigint, sender string, code binary, counts array<int>, row_keys array<bigint>",
        ),
        "letters",
    )
    answers = (
        letters.select("owner", "sender", "code")
        .groupBy("owner")
        .applyInPandas(_answer, "owner bigint, sender string, bitmap binary")
    )
    suspects = saved(
        letters.join(answers, ["owner", "sender"])
        .select("counts", "row_keys", "bitmap")
        .mapInArrow(_suspects, "row_key bigint")
        .distinct(),
        "suspects",
    )

    first = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")
    groups = (
        hashed.join(suspects, "row_key", "left_semi")
        .groupBy("bare")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(first).alias("first"))
        .where("group_size > 1")
        .select(F.sha2("bare", 256).alias("text_sha256"), "group_size", "first")
    )
    own = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")
    return prints.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("first").isNull() | own.eqNullSafe(F.col("first"))).alias("kept"),
        "text_sha256",
    )
