"""Number of tokens of each text, without writing the tokens down.

The distinct words of a batch form a trie. Walking it in sorted order, the best
unigram score of a prefix is computed once for all words that begin with it, and
the token count found at a word's last letter is stored for the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.llm.pieces import REMEMBERED, Pieces, split_words
from reelflow.llm.text import blocks


def count_words(words: list[bytes], pieces: Pieces) -> dict[bytes, int]:
    """Number of pieces in the most likely segmentation of every word."""
    base, check, piece, score = pieces.base, pieces.check, pieces.piece, pieces.score
    # For each prefix of the current word: its best score and count, and the trie nodes of
    # the pieces that are still open at its end, by where they begin.
    path: list[tuple[float, int, list[tuple[int, int]]]] = [(0.0, 0, [])]
    counts, before = {}, b""
    for word in sorted(words):
        shared = 0
        for old, new in zip(before, word, strict=False):
            if old != new:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(shared, len(word)):
            byte, best, count, still_open = word[end], float("-inf"), 0, []
            for start, node in [*path[end][2], (end, 0)]:
                following = base[node] + byte
                if check[following] == node:
                    still_open.append((start, following))
                    if piece[following] >= 0 and path[start][0] + score[following] > best:
                        best, count = path[start][0] + score[following], path[start][1] + 1
            if path[end][0] + pieces.byte_score > best:
                best, count = path[end][0] + pieces.byte_score, path[end][1] + 1
            path.append((best, count, still_open))
        counts[word] = path[-1][1]
        before = word
    return counts


def token_count(text: Column, pieces: Broadcast) -> Column:
    """The number of pieces that each text is encoded in; 0 for a null or empty text."""

    @F.arrow_udf("bigint")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, int] = {}
        for column in columns:
            totals = []
            for block in blocks(column):
                split = [split_words(text) for text in block]
                if len(known) > REMEMBERED:
                    known = {}
                known |= count_words(list(set().union(*split) - known.keys()), pieces.value)
                totals += [sum(map(known.__getitem__, words)) for words in split]
            yield pa.array(totals, pa.int64())

    return counted(text)
