"""Unigram piece tokenizer: Viterbi segmentation over a double-array trie.

The vocabulary is read from a SentencePiece model file. Spaces are written as a
marker that begins the next piece; bytes that no piece covers are encoded one by
one, so every text can be decoded again exactly.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.text import blocks

MARKER = "▁"
#: Score of a single byte below that of the least likely piece.
BYTE_PENALTY = 10.0
#: Bytes of a word above which it is segmented alone.
LONG_WORD = 40
#: Words segmented together, so that their tables stay small.
TOGETHER = 20_000
#: Segmented words that a task remembers, and how many of them with their ids.
REMEMBERED, WITH_IDS = 300_000, 100_000
#: Bytes of text that are encoded, and documents that are decoded, at once.
ENCODED, DECODED = 1 << 20, 500
#: No piece reaches over a space that follows another character, or over a line end. So each
#: match can be segmented by itself.
_WORDS = re.compile(rb" *[^ \n]+| +|\n")


@dataclass
class Pieces:
    """Pieces with their log scores, in a double-array trie over bytes.

    From node ``s`` the byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``.
    ``piece[t]`` is the id of the piece that ends there, or -1, and ``score[t]`` its log score.
    """

    base: array
    check: array
    piece: array
    score: array
    spelled: list[bytes]
    byte_ids: list[int]
    byte_score: float
    longest: int

    @cached_property
    def arrays(self) -> tuple[np.ndarray, ...]:
        """base, check, piece and score as arrays of numpy, which share their memory."""
        return tuple(np.frombuffer(column, column.typecode) for column in (self.base, self.check, self.piece, self.score))

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of the most likely segmentation; of equally likely ones, that with the longest last piece."""
        base, check, piece, score = self.base, self.check, self.piece, self.score
        size = len(word)
        best = [0.0] + [-math.inf] * size
        last = [(0, 0)] * (size + 1)
        for start in range(size):
            here, node, end = best[start], 0, start
            for byte in word[start : start + self.longest]:
                following = base[node] + byte
                if check[following] != node:
                    break
                node, end = following, end + 1
                if piece[node] >= 0 and here + score[node] > best[end]:
                    best[end], last[end] = here + score[node], (start, piece[node])
            if here + self.byte_score > best[start + 1]:
                best[start + 1], last[start + 1] = here + self.byte_score, (start, self.byte_ids[word[start]])
        ids = []
        while size:
            size, found = last[size]
            ids.append(found)
        return ids[::-1]


def encode_words(words: list[bytes], pieces: Pieces) -> list[bytes]:
    """Like ``encode_word`` for many words at once; each word's ids as the bytes of 32-bit integers.

    All words advance through the trie together, one letter at a time.
    """
    long = {i: pieces.encode_word(word) for i, word in enumerate(words) if len(word) > LONG_WORD}
    sizes = np.array([0 if i in long else len(word) for i, word in enumerate(words)], np.int64)
    width = max(1, int(sizes.max(initial=0)))
    padded = b"".join([(b"" if i in long else word).ljust(width) for i, word in enumerate(words)])
    letters = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, width).T)
    base, check, piece, score = pieces.arrays
    byte_ids = np.array(pieces.byte_ids)
    best = np.full((width + 1, len(words)), -np.inf)
    best[0] = 0.0
    came, last = np.zeros(best.shape, np.int16), np.zeros(best.shape, np.int32)

    def improve(end: int, start: int, who: np.ndarray, total: np.ndarray, found: np.ndarray) -> None:
        better = total > best[end, who]
        who = who[better]
        best[end, who], came[end, who], last[end, who] = total[better], start, found[better]

    for start in range(width):
        everyone = who = np.flatnonzero(sizes > start)
        node = np.zeros(len(who), np.int64)
        for end in range(start, width):
            following = base[node] + letters[end, who]
            on = (check[following] == node) & (sizes[who] > end)
            who, node = who[on], following[on]
            if not len(who):
                break
            ends = piece[node] >= 0
            improve(end + 1, start, who[ends], best[start, who[ends]] + score[node[ends]], piece[node[ends]])
        total = best[start, everyone] + pieces.byte_score
        improve(start + 1, start, everyone, total, byte_ids[letters[start, everyone]])

    ids = np.zeros((len(words), width), np.int32)
    counts, at, who = np.zeros(len(words), np.int64), sizes.copy(), np.flatnonzero(sizes)
    while len(who):
        counts[who] += 1
        ids[who, width - counts[who]] = last[at[who], who]
        at[who] = came[at[who], who]
        who = who[at[who] > 0]
    data, row = ids.tobytes(), 4 * width
    encoded = [data[row * (i + 1) - 4 * n : row * (i + 1)] for i, n in enumerate(counts.tolist())]
    for i, found in long.items():
        encoded[i] = np.array(found, np.int32).tobytes()
    return encoded


def split_words(text: bytes) -> list[bytes]:
    """Parts that are segmented separately; the text is taken to begin with a space."""
    return _WORDS.findall(b" " + text) if text else []


def _double_array(pieces: dict[bytes, tuple[int, float]]) -> tuple[array, array, array, array]:
    children: dict[bytes, set[int]] = {b"": set()}
    for spelled in pieces:
        for end in range(len(spelled)):
            children.setdefault(spelled[:end], set()).add(spelled[end])
    cells = 256 * 4 + 2 * sum(map(len, children.values()))
    base, check, piece, score = [0] * cells, [-1] * cells, [-1] * cells, [0.0] * cells
    check[0] = -2
    free, roomy, waiting = 256, 256, [(b"", 0)]
    while waiting:
        prefix, node = waiting.pop()
        if prefix in pieces:
            piece[node], score[node] = pieces[prefix]
        if not (own := sorted(children.get(prefix, ()))):
            continue
        while check[free] != -1:
            free += 1
        # One child fits into the first free cell; more of them are tried from where there was room last.
        first = at = (free if len(own) == 1 else roomy) - own[0]
        while any(check[at + byte] != -1 for byte in own):
            at += 1
            if at + 512 > len(check):
                for column, empty in ((base, 0), (check, -1), (piece, -1), (score, 0.0)):
                    column += [empty] * 65_536
        if at > first + 32:
            roomy = at
        base[node] = at
        for byte in own:
            check[at + byte] = node
            waiting.append((prefix + bytes([byte]), at + byte))
    # A childless node must not lead anywhere: its base points behind every used cell.
    end = max(i for i, owner in enumerate(check) if owner != -1) + 1
    parents = set(check)
    for node, owner in enumerate(check[:end]):
        if owner != -1 and node not in parents:
            base[node] = end
    size = end + 256
    columns = (("i", base, 0), ("i", check, -1), ("i", piece, -1), ("d", score, 0.0))
    return tuple(array(code, column[:size] + [empty] * (size - len(column))) for code, column, empty in columns)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model file that has byte pieces.

    A unigram model's log scores are used as they are. A merge-based model stores
    only the order of its pieces; they then get the log probabilities of Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    byte_ids = [i for i in every if model.is_byte(i)]
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    normal = [i for i in every if not any(test(i) for test in special)]
    scores = [model.get_score(i) for i in normal]
    if all(score == int(score) for score in scores):
        total = math.log(sum(1 / rank for rank in range(1, len(normal) + 1)))
        scores = [-math.log(rank) - total for rank in range(1, len(normal) + 1)]
    spelled = [b""] * len(every)
    for i in normal:
        spelled[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    for i in byte_ids:
        spelled[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no piece for every byte")
    if any(b" " in spelled[i].lstrip(b" ") or b"\n" in spelled[i] for i in normal):
        raise ValueError(f"{model_file} has pieces that reach over a space or a line end")
    trie = _double_array({spelled[i]: (i, score) for i, score in zip(normal, scores, strict=True)})
    by_byte = sorted(byte_ids, key=spelled.__getitem__)
    return Pieces(*trie, spelled, by_byte, min(scores) - BYTE_PENALTY, max(map(len, spelled)))


def shared_pieces(spark: SparkSession, model_file: str) -> Broadcast:
    """The pieces of a model file (some ten thousand), for use in all tasks."""
    return spark.sparkContext.broadcast(load_pieces(model_file))


def encode(text: Column, pieces: Broadcast) -> Column:
    """The piece ids of every text; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, bytes] = {}
        for column in columns:
            for block in blocks(column, ENCODED):
                split = [split_words(text) for text in block]
                if len(known) > WITH_IDS:
                    known = {}
                new = sorted(set().union(*split) - known.keys(), key=len)
                for at in range(0, len(new), TOGETHER):
                    words = new[at : at + TOGETHER]
                    known.update(zip(words, encode_words(words, pieces.value), strict=True))
                rows = [b"".join(map(known.__getitem__, words)) for words in split]
                offsets = pa.array([0, *accumulate(len(x) // 4 for x in rows)], pa.int32())
                yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encoded(text)


def decode(ids: Column, pieces: Broadcast) -> Column:
    """The text of every list of piece ids; null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = pieces.value.spelled.__getitem__
        for column in columns:
            for at in range(0, len(column), DECODED):
                rows = [b"".join(map(spelled, row.values.to_pylist() if row.is_valid else ())) for row in column.slice(at, DECODED)]
                yield pa.array([row[1:].decode(errors="replace") for row in rows], pa.string())

    return decoded(ids)
