"""Pack tokenized documents into training sequences by vector best fit.

Every sequence holds a limited number of tokens and documents and a limited
attention cost (the sum of squared lengths). The longest pieces are placed first, each
into the sequence that it leaves with the least weighted room among those where it fits
under every limit.

Pieces of one length ask for the same room, so the plan is made from the number of
pieces of each length, however many there are. Each piece then finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelflow.llm.storage import SavedTable
from reelflow.llm.text import blocks

#: Pre-tokens of a byte-level BPE vocabulary.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the faster encoder cannot take.
_LONG_GAP = re.compile(r"\s{2000}")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024**2

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


@lru_cache(maxsize=2)
def _encoders(definition: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """A fast and a patient encoder for the same byte-level BPE vocabulary."""
    # The vocabulary spells printable bytes as themselves and the others, in order, as
    # the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    spelled = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    described = json.loads(definition)
    special = {token["content"] for token in described["added_tokens"]}
    ranks = {
        bytes(map(spelled.__getitem__, piece)): number
        for piece, number in described["model"]["vocab"].items()
        if piece not in special
    }
    patient = Tokenizer.from_str(definition)
    patient.encode_special_tokens = True
    return tiktoken.Encoding("pieces", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}), patient


def encode(text: str, definition: str) -> list[int]:
    """Token ids of a text. The names of special tokens are ordinary text."""
    fast, patient = _encoders(definition)
    if _LONG_GAP.search(text):
        return patient.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def tokenized_pieces(
    documents: DataFrame,
    definition: str,
    longest: int = 1024,
    end: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's token ids, followed by the id ``end``, in pieces of at most ``longest``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Only documents longer
    than ``longest`` are cut, and of their pieces only the first may be shorter. Returns
    the id column, piece (from 0), start (tokens before it), length and ids (unsigned
    32-bit integers, lowest byte first).

    A null text is empty: its only token is ``end``. Repeated rows and rows without an
    id are kept; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                owner, rows = [], []
                for number, text in enumerate(block, done):
                    ids = np.array([*encode(text.decode(), shared.value), end], "<u4")
                    start, stop = 0, (len(ids) - 1) % longest + 1
                    while start < len(ids):
                        owner.append(number)
                        rows.append((start, ids[start:stop].tobytes()))
                        start, stop = stop, stop + longest
                done += len(block)
                starts = np.array([start for start, _ in rows], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner, pa.int64())),
                        pa.array(-(-starts // longest), pa.int32()),
                        pa.array(starts),
                        pa.array([len(ids) // 4 for _, ids in rows], pa.int64()),
                        pa.array([ids for _, ids in rows], pa.binary()),
                    ],
                    names,
                )

    texts = documents.select(id_col, text_col)
    schema = (
        T.StructType([texts.schema[0]])
        .add("piece", T.IntegerType())
        .add("start", T.LongType())
        .add("length", T.LongType())
        .add("ids", T.BinaryType())
    )
    names = schema.names
    return texts.mapInArrow(cut, schema)


@dataclass
class Places:
    """Where pieces go. All pieces are numbered in order of their length.

    Those of length ``lengths[i]`` begin at the number ``begins[i]``. From the number
    ``first[r]`` on, pieces fill sequences from ``sequence[r]`` on, ``copies[r]`` of them
    in each and the first at ``offset[r]``.
    """

    lengths: np.ndarray
    begins: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of a length, for arrays of both."""
        number = self.begins[np.searchsorted(self.lengths, length)] + nth
        run = np.searchsorted(self.first, number, side="right") - 1
        within, copies = number - self.first[run], self.copies[run]
        return self.sequence[run] + within // copies, self.offset[run] + within % copies * length


def plan(counts: dict[int, int], limits: Limits) -> Places:
    """Places for ``counts[length]`` pieces of each length, none longer than a sequence.

    Sequences with the same contents are planned together: each entry of ``room`` and
    ``alike`` is what so many of them have left, and ``contents`` the lengths in each.
    """
    whole = limits.room()
    lengths = np.array(sorted(counts), np.int64)
    amounts = np.array([counts[length] for length in lengths.tolist()], np.int64)
    demand = np.array([amounts @ lengths, amounts.sum(), amounts @ lengths**2]) / whole
    # Room that runs out first counts most: what is plentiful may be left over.
    weights = (demand / max(demand.max(initial=0), 1e-300)) ** 8 / whole.astype(float) ** 2
    room, alike = np.empty((0, 3), np.int64), np.empty(0, np.int64)
    contents: list[list[tuple[int, int]]] = []

    def split_off(source: np.ndarray, inside: list, item: np.ndarray, copies: int, number: int) -> None:
        """Plan ``number`` sequences like the source with ``copies`` pieces more."""
        nonlocal room, alike
        if number and copies:
            room = np.vstack([room, source - copies * item])
            alike = np.append(alike, number)
            contents.append([*inside, (int(item[0]), copies)])

    for length in lengths[::-1].tolist():
        item, left = np.array([length, 1, length**2], np.int64), counts[length]
        while left:
            fitting = np.flatnonzero((room >= item).all(axis=1) & (alike > 0))
            if len(fitting):
                spare = room[fitting] - item
                best = fitting[np.argmin((weights * spare.astype(float) ** 2).sum(axis=1))]
                source, inside, number = room[best], contents[best], int(alike[best])
            else:
                best, source, inside, number = None, whole, [], left
            copies = int((source // item).min())
            filled = min(number, left // copies)
            rest = left - filled * copies if filled < number else 0
            split_off(source, inside, item, copies, filled)
            split_off(source, inside, item, rest, 1)
            if best is not None:
                alike[best] -= filled + (rest > 0)
            left -= filled * copies + rest

    runs, sequence = [], 0
    for inside, number in zip(contents, alike.tolist(), strict=True):
        offset = 0
        for length, copies in inside if number else []:
            runs.append((length, copies, number, sequence, offset))
            offset += length * copies
        sequence += number
    runs.sort()
    length, copies, number, sequences, offsets = np.array(runs, np.int64).reshape(-1, 5).T
    return Places(
        lengths, np.cumsum(amounts) - amounts, np.cumsum(copies * number) - copies * number, copies, sequences, offsets
    )


def pack(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``pieces`` with the sequence that each is packed in (``sequence_id``) and its ``offset`` there.

    Offsets follow on each other from 0 without gaps. Of ``pieces`` only the column
    ``length`` is read and the others are passed on, save that columns named like the new
    ones are replaced. A piece without a length, or one that no sequence can hold, gets nulls.

    The number of pieces of each length reaches the driver; their plan goes to all tasks.
    Neither grows with the number of pieces.
    """
    spark = pieces.sparkSession
    held = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"), F.col("length").cast("bigint"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task."""
        seen: dict[int | None, int] = {}
        for batch in batches:
            nth = []
            for length in batch.column(1).to_pylist():
                nth.append(seen.get(length, 0))
                seen[length] = nth[-1] + 1
            task = pa.array([TaskContext.get().partitionId()] * len(nth), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, task, pa.array(nth, pa.int64())], names)

    schema = T.StructType([*held.schema.fields]).add("task", T.IntegerType()).add("nth", T.LongType())
    names = schema.names
    stored = SavedTable(held.mapInArrow(numbered, schema), "pieces").rows
    # A piece of ``length`` tokens needs length**2 of the attention limit, too.
    fits = (F.col("length") >= 1) & (F.col("length") <= min(limits.tokens, math.isqrt(limits.attention)))
    counted = stored.where(fits).groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counted.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    totals = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(plan(totals, limits))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        known = nth.is_valid().to_numpy(zero_copy_only=False)
        found = np.zeros((2, len(nth)), np.int64)
        found[:, known] = places.value.find(length.filter(nth.is_valid()).to_numpy(), nth.drop_null().to_numpy())
        columns = [pa.array(column, mask=~known) for column in found]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    nth = F.col("begin") + F.col("nth")
    return stored.join(begins, ["task", "length"], "left").select("row", place("length", nth).alias("place")).select("row.*", "place.*")
