"""Score texts with a class-based bigram language model.

The probability of a word is that of its class after the class of the word before
it, times that of the word within its class. Frequent words are assigned to classes by
the exchange algorithm: each word in turn joins the class that makes the corpus most
likely. Words seen too rarely to tell what surrounds them form a class of their own.

Rare words may be too many for a broadcast table, so they meet their corpus counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import saved
from reelflow.llm.text import blocks, spaced_words, texts

#: A word with at least this share of all training tokens is frequent: a million words at most.
FREQUENT_SHARE, FREQUENT_COUNT = 1e-6, 10
#: Classes of the exchange, and its rounds.
CLASSES, ROUNDS = 64, 8
#: The token after the last word of every text. No word is empty.
END = b""
_HELD = 500_000
#: Pairs of neighbouring words that a task counts together, at most.
_PAIRS = 4_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in texts(batch.column(0)):
            counts.update(spaced_words(text))
            counts[END] += 1
            if len(counts) > _HELD:
                yield _as_batch(counts)
                counts = Counter()
    yield _as_batch(counts)


def _as_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
    )


@dataclass
class Vocabulary:
    """Frequent words with their counts and classes. The last class is that of all rare words."""

    index: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_words: int
    discount: float

    @property
    def rare(self) -> int:
        """Index that stands for every word that is not frequent."""
        return len(self.counts)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    tokens, distinct, n1, n2 = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), once, twice).first()
    least = max(FREQUENT_COUNT, tokens * FREQUENT_SHARE)
    frequent = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(END))).toArrow()
    words, n = frequent.column("word").to_pylist(), frequent.column("n").to_numpy()
    order = sorted(range(len(words)), key=lambda i: (words[i] != END, -n[i], words[i]))
    n = n[order].astype(np.int64)
    # Class 0 is the end's, then come those of the exchange and the rare one.
    classes = 1 + np.arange(len(n)) % CLASSES
    classes[:1] = 0
    return Vocabulary(
        {words[i]: at for at, i in enumerate(order)}, n, np.append(classes, CLASSES + 1), tokens, distinct,
        tokens - int(n.sum()), distinct - len(n), n1 / (n1 + 2 * n2) if n1 else 0.5,
    )


def _pair_counter(shared):
    """Counts of neighbouring tokens, by their indexes in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: Vocabulary = shared.value
        find, rare, size = vocabulary.index.get, vocabulary.rare, vocabulary.rare + 1

        def counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (keys // size, keys % size, counts)]
            return pa.RecordBatch.from_arrays(columns, names=["earlier", "later", "n"])

        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in chain.from_iterable(blocks(batch.column(0)) for batch in batches):
            ids = [0]
            for text in block:
                ids += [find(word, rare) for word in spaced_words(text)]
                ids.append(0)
            row = np.array(ids)
            keys = np.concatenate((keys, row[:-1] * size + row[1:]))
            counts = np.concatenate((counts, np.ones(len(row) - 1, np.int64)))
            if len(keys) > _PAIRS:
                keys, counts = _summed(keys, counts)
                if len(keys) > _PAIRS // 2:
                    yield counted(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        yield counted(*_summed(keys, counts))

    return count


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys with the sums of their counts."""
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def _class_matrix(contexts: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each other one."""
    shared = contexts.sparkSession.sparkContext.broadcast(classes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for word, others, counts in zip(*map(batch.column, ("word", "later", "n_later")), strict=True):
                row = shared.value[word.as_py()] * size
                total += np.bincount(row + shared.value[others.values.to_numpy()], counts.values.to_numpy(), size**2)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    cells = contexts.mapInArrow(add, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return matrix.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def likelihood(matrix: np.ndarray) -> float:
    """What the classes add to the corpus log-likelihood."""
    return float(_xlogx(matrix).sum() - _xlogx(matrix.sum(0)).sum() - _xlogx(matrix.sum(1)).sum())


def best_class(own: int, left: np.ndarray, right: np.ndarray, matrix: np.ndarray) -> int:
    """The exchange class in which a word makes the corpus most likely, all other words staying.

    ``left`` and ``right`` count the classes before and after the word.
    """
    rest = matrix.copy()
    rest[:, own] -= left
    rest[own, :] -= right
    rest = np.maximum(rest, 0)
    chosen = slice(1, CLASSES + 1)
    gain = (_xlogx(rest[chosen] + right) - _xlogx(rest[chosen])).sum(1)
    gain += (_xlogx(rest[:, chosen] + left[:, None]) - _xlogx(rest[:, chosen])).sum(0)
    for total, more in ((rest.sum(1)[chosen], right.sum()), (rest.sum(0)[chosen], left.sum())):
        gain -= _xlogx(total + more) - _xlogx(total)
    return int(gain.argmax()) + 1


def _exchange(contexts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Improve the frequent words' classes round by round; returns the final class matrix.

    A round moves every third word at once, so that words which belong together do
    not swap places for ever. A round that makes the corpus less likely is the last.
    """
    size, classes = CLASSES + 2, vocabulary.classes
    matrix = _class_matrix(contexts, classes, size)
    for turn in range(ROUNDS):
        state = contexts.sparkSession.sparkContext.broadcast((classes, matrix))

        def move(batches: Iterator[pa.RecordBatch], turn=turn, state=state) -> Iterator[pa.RecordBatch]:
            classes, matrix = state.value
            for batch in batches:
                words, moved = batch.column("word").to_numpy(), []
                sides = [batch.column(name) for name in ("earlier", "n_earlier", "later", "n_later")]
                for word, *side in zip(words, *sides, strict=True):
                    a, n, b, m = (x.values.to_numpy() for x in side)
                    left, right = np.bincount(classes[a], n, size), np.bincount(classes[b], m, size)
                    moved.append(best_class(classes[word], left, right, matrix))
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(moved, pa.int64())], names=["word", "to"])

        taking_turns = contexts.where((F.col("word") > 0) & (F.col("word") < vocabulary.rare))
        moves = taking_turns.where(F.col("word") % 3 == turn % 3).mapInArrow(move, "word bigint, to bigint").toArrow()
        changed = classes.copy()
        changed[moves.column("word").to_numpy()] = moves.column("to").to_numpy()
        following = _class_matrix(contexts, changed, size)
        if likelihood(following) < likelihood(matrix):
            break
        classes, matrix = changed, following
    vocabulary.classes = classes
    return matrix


def _contexts(pairs: DataFrame) -> DataFrame:
    """For every word the words before and after it; at most as many as are frequent."""
    def neighbours(word: str, other: str) -> DataFrame:
        lists = [F.collect_list(other).alias(other), F.collect_list("n").alias(f"n_{other}")]
        return pairs.groupBy(F.col(word).alias("word")).agg(*lists)

    empty = F.array().cast("array<bigint>")
    both = neighbours("later", "earlier").join(neighbours("earlier", "later"), "word", "full")
    return both.select("word", *[F.coalesce(c, empty).alias(c) for c in ("earlier", "n_earlier", "later", "n_later")])


def score_texts(
    documents: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learns`` holds.

    Returns one row per row of ``documents``: id, learned, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (add-one unigram model) and score
    (class-based model). The model's perplexity on a text is ``10 ** (-score / n_tokens)``.

    Tokens are the words between white space, A-Z lower-cased, and one end. All
    unknown words together are one token, for both models. A null text is empty and
    has the end only. Other columns are not read. Without training texts every
    token is unknown and both scores are 0.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learned")
    )
    training = rows.where("learned").select("text")
    counts = saved(
        training.mapInArrow(_count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    vocabulary = _vocabulary(counts)
    context = documents.sparkSession.sparkContext
    pairs = training.mapInArrow(
        _pair_counter(context.broadcast(vocabulary)), "earlier bigint, later bigint, n bigint"
    )
    pairs = pairs.groupBy("earlier", "later").agg(F.sum("n").alias("n"))
    matrix = _exchange(saved(_contexts(pairs), "word-contexts"), vocabulary)
    model = context.broadcast(_Scorer.of(vocabulary, matrix))

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<binary>>")
    def score(column: pa.Array) -> pa.Array:
        return model.value.score(texts(column))

    numbered = rows.select("id", "learned", score("text").alias("s"), F.monotonically_increasing_id().alias("row"))
    scored = saved(numbered.select("id", "learned", "row", "s.*"), "text-scores")

    # Rare words: their count decides their share of the rare class.
    v = vocabulary
    seen, unseen = F.col("n").isNotNull(), v.discount * v.rare_words + 1
    known = counts.where(F.col("n") < max(FREQUENT_COUNT, v.tokens * FREQUENT_SHARE)).where(F.col("word") != F.lit(END))
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(known, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(v.tokens + v.distinct + 1)))).alias("rare_base"),
            F.sum(F.log10(F.when(seen, F.col("n") - v.discount).otherwise(unseen) / F.lit(v.rare_tokens + 1.0))).alias(
                "rare_score"
            ),
        )
    )
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


@dataclass
class _Scorer:
    """Everything a text's score needs but the counts of its rare words."""

    index: dict[bytes, int]
    classes: np.ndarray
    base: np.ndarray
    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, matrix: np.ndarray) -> _Scorer:
        v, size = vocabulary, len(matrix)
        totals = np.bincount(v.classes[:-1], v.counts, size)
        base = np.log10((v.counts + 1) / (v.tokens + v.distinct + 1))
        emission = np.log10(v.counts / totals[v.classes[:-1]])
        follows = matrix.sum(0) + 1
        transition = np.log10((matrix + follows / follows.sum()) / (matrix.sum(1, keepdims=True) + 1))
        # The rare words' own terms are added after the join.
        return cls(v.index, v.classes, np.append(base, 0.0), np.append(emission, 0.0), transition)

    def score(self, documents: list[bytes]) -> pa.Array:
        find, rare_index = self.index.get, len(self.base) - 1
        rows: list[tuple] = []
        for text in documents:
            words = [*spaced_words(text), END]
            ids = np.array([find(word, rare_index) for word in words])
            of_class = self.classes[ids]
            before = np.concatenate((self.classes[:1], of_class[:-1]))
            rare = np.flatnonzero(ids == rare_index).tolist()
            score = self.emission[ids].sum() + self.transition[before, of_class].sum()
            rows.append((len(ids), len(ids) - len(rare), self.base[ids].sum(), score, [words[i] for i in rare]))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "n_known", "base", "score", "rare"])
