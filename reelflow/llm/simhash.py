"""SimHash near-duplicates by exact comparison of all fingerprints in tiles.

Fingerprints are sorted into cells by the population counts of their two halves.
Two fingerprints within a radius of r bits lie in cells whose counts differ by at
most r together, so all other pairs of tiles are skipped. The remaining pairs are
compared completely, with exclusive-or and bit counts on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.storage import saved, spread
from reelflow.llm.text import spaced_words, texts

#: About the most fingerprints of one tile.
TILE = 16_384
_CHUNK = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text (repeats included), as a signed 64-bit integer."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-size])) if len(words) > size else np.array([0])
    stops = ends[size - 1 :] - 1
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), stops[at : at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The SimHash of every text; a null text is empty and has the fingerprint zero."""

    @F.arrow_udf("bigint")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in texts(column)], pa.int64())

    return hashed(text)


def spanning_links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same of ``nodes`` as the index pairs ``a``, ``b`` do."""
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label, before):
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            return linked, label[linked]


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of two tiles (as one array) as all pairs within ``radius`` bits do."""
    nodes = np.concatenate((left, right))
    kept_a, kept_b = np.empty(0, np.int64), np.empty(0, np.int64)
    rows = max(1, (1 << 17) // max(len(right), 1))
    differing = np.empty((rows, len(right)), np.uint64)
    for at in range(0, len(left), rows):
        block = left[at : at + rows]
        out = differing[: len(block)]
        np.bitwise_xor(block[:, None], right[None, :], out=out)
        near = np.flatnonzero(np.bitwise_count(out) <= radius)
        if len(near):
            kept_a = np.concatenate((kept_a, near // len(right) + at))
            kept_b = np.concatenate((kept_b, near % len(right) + len(left)))
            if len(kept_a) > 4 * len(nodes):
                kept_a, kept_b = spanning_links(nodes, kept_a, kept_b)
    a, b = spanning_links(nodes, kept_a, kept_b)
    return nodes[a], nodes[b]


def _comparer(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = close_pairs(*(x.values.to_numpy().view(np.uint64) for x in (left, right)), radius)
                differ = a != b
                links = [pa.array(x[differ].view(np.int64)) for x in (a, b)]
                yield pa.RecordBatch.from_arrays(links, names=["a", "b"])

    return compare


def close_links(values: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values as all pairs within ``radius`` bits do."""
    cells = values.select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    # At most 33 x 33 rows, whatever the input.
    parts = cells.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts"))
    tiles = saved(
        cells.join(F.broadcast(parts), ["high", "low"])
        .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .groupBy("high", "low", "part")
        .agg(F.collect_list("fingerprint").alias("tile")),
        "tiles",
    )
    steps = [
        (high, low)
        for high in range(radius + 1)
        for low in range(high - radius, radius - high + 1)
        if (high, low) >= (0, 0)
    ]
    offsets = F.array(*[F.struct(F.lit(h).alias("high"), F.lit(w).alias("low")) for h, w in steps])
    left = tiles.select(
        F.col("high").alias("own_high"),
        F.col("low").alias("own_low"),
        F.col("part").alias("own_part"),
        F.col("tile").alias("left"),
        F.explode(offsets).alias("step"),
    ).select(
        "own_high", "own_low", "own_part", "left",
        (F.col("own_high") + F.col("step.high")).alias("high"),
        (F.col("own_low") + F.col("step.low")).alias("low"),
    )
    same_cell = (F.col("own_high") == F.col("high")) & (F.col("own_low") == F.col("low"))
    pairs = left.join(tiles.withColumnRenamed("tile", "right"), ["high", "low"]).where(
        ~same_cell | (F.col("own_part") <= F.col("part"))
    )
    return (
        spread(pairs, "own_high", "own_low", "own_part", "high", "low", "part")
        .select("left", "right")
        .mapInArrow(_comparer(radius), "a bigint, b bigint")
    )


def near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that can be reached over links, the row's
    own included. Every pair of different fingerprints is compared unless their
    population counts rule a link out, so no link is missed; the work still grows
    with the square of the number of different fingerprints.

    A text with fewer words than ``shingle`` is one shingle; a null text or one
    without words has the fingerprint zero and is linked like any other. Null ids
    are passed over when a component has other ids. Other columns are not read.
    """
    hashed = saved(
        documents.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fingerprint")),
        "simhash",
    )
    values = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-values")
    members = connected_components(close_links(values, radius))
    grouped = values.join(members, values["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
