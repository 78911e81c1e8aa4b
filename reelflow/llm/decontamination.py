"""Find benchmark passages in documents by multi-pattern search over words.

A benchmark item is cut into windows of consecutive words. The windows are
searched together with Wu and Manber's method, with words as the alphabet: a
table tells for each block of two words how far the search may jump, blocks that
can end a window lead to a bucket of candidates, and candidates are compared word
by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import saved
from reelflow.llm.text import plain_words, texts

_FOUND = "struct<n_words: bigint, spans: array<int>, items: array<string>>"
_FOUND_ARROW = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)


class PatternSearch:
    """Multi-pattern search for word sequences of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]) -> None:
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.jump = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.jump), self.length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence, in order."""
        end, total, shifts, width, jump = self.length, len(words), self.shifts, self.block, self.jump
        while end <= total:
            block = tuple(words[end - width : end])
            shift = shifts.get(block, jump)
            if not shift:
                start = end - self.length
                items = self.buckets[block].get(tuple(words[start:end]))
                if items is not None:
                    yield start, items
                shift = 1
            end += shift


def _searches(slice_: list[tuple[str, list[bytes]]], window: int) -> list[PatternSearch]:
    """One search for each length of window: the full one, and those of shorter items."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for item, words in slice_:
        size = min(window, len(words))
        for start in range(len(words) - size + 1):
            items = by_length[size][tuple(words[start : start + size])]
            if item not in items[-1:]:
                items.append(item)
    return [PatternSearch(dict(patterns)) for patterns in by_length.values()]


def _slices(benchmark: DataFrame, id_col: str, text_col: str, most_words: int) -> Iterator[list]:
    """The benchmark's items with their words, in lists of about ``most_words`` words."""
    kept, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if words := plain_words((text or "").encode()):
            kept.append((item or "", words))
            size += len(words)
        if size >= most_words:
            yield kept
            kept, size = [], 0
    yield kept


def _finder(searches):
    @F.arrow_udf(_FOUND)
    def find(text: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for words, before in zip(map(plain_words, texts(text)), earlier.to_pylist(), strict=True):
            spans = [] if before is None else list(zip(before["spans"][::2], before["spans"][1::2], strict=True))
            items = set() if before is None else set(before["items"])
            for search in searches.value:
                for start, found in search.occurrences(words):
                    items.update(found)
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], start + search.length))
                    else:
                        spans.append((start, start + search.length))
            rows.append({"n_words": len(words), "spans": _merged(spans), "items": sorted(items)})
        return pa.array(rows, _FOUND_ARROW)

    return find


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Start and end of each stretch that the spans cover, one after the other."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    slice_words: int = 400_000,
) -> DataFrame:
    """``documents`` with a column ``passages``: n_words, spans (start, end, start, end, ...) and items.

    A span is a stretch of document words inside occurrences of benchmark windows;
    an item with fewer words than ``window`` is one window of all its words. Words
    are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

    Executors hold the tables for at most about ``slice_words`` benchmark words
    (one item may exceed it), some 0.3 GB in each worker. A larger benchmark is searched slice by slice, and
    each document carries its findings along.

    A null or empty text has no words and no spans; an item without words occurs
    nowhere. Rows of one item id count as one item, a null id as an empty one.
    Other columns are passed on; one named ``passages`` is replaced.
    """
    marked = documents.withColumn("passages", F.lit(None).cast(_FOUND))
    slices = _slices(benchmark, item_id_col, item_text_col, slice_words)
    current = next(slices)
    while current is not None:
        searches = documents.sparkSession.sparkContext.broadcast(_searches(current, window))
        marked = marked.withColumn("passages", _finder(searches)(F.col(text_col), F.col("passages")))
        current = next(slices, None)
        if current is not None:
            marked = saved(marked, "passages")
    return marked
