"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models spell words byte by byte, so they also know the stem of a word form that
was never labelled. Each class has counts of its own for the longest contexts. Both
back off to one Kneser-Ney model of all texts, so an expression too rare to tell the
classes apart speaks for neither. A text is scored by the difference of its two
log-likelihoods per word, turned into a probability by a logistic curve.

The classes rarely hold the same mix of languages and topics, which makes every usual
word lean a little to one side. Summed over a text, this would outweigh a few clear
expressions. So a word counts only by how far it goes beyond a usual leaning.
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

from reelflow.llm.text import blocks, plain_words

#: Labelled texts of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 4_000
#: Bytes of a gram: one byte and those before it in its word. Eight fit into an integer.
ORDER = 6
DISCOUNT = 0.75
#: What the model of all texts says of a gram weighs as much as so many occurrences in a class.
SHARED_WEIGHT = 50.0
#: Log-likelihood ratio up to which a word may lean to a class without counting.
LEANING = 2.0
#: Mean evidence beyond this comes from a few words repeated over and over, and counts no further.
MOST_EVIDENCE = 1.0
#: Bytes of text judged together; their distinct words take about fifty times the memory.
JUDGED = 1 << 19
#: One in so many sampled texts sets the logistic curve instead of the counts.
CALIBRATION_SHARE = 4


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every gram of the words as an integer, and the index of its word.

    A word ends with a space, and begins after zero bytes.
    """
    pad = bytes(ORDER - 1)
    data = np.frombuffer(b"".join([pad + word + b" " for word in words]), np.uint8)
    keys = np.zeros(len(data), np.uint64)
    for back in range(ORDER):
        keys[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    lengths = np.array([len(word) + 1 for word in words], np.int64)
    return keys[data > 0], np.repeat(np.arange(len(words)), lengths)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) of all seen grams, under sorted ``keys``.

    An unseen gram speaks for neither class.
    """

    keys: np.ndarray
    ratios: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        """How far the log-likelihood ratio of each word goes beyond ``LEANING``."""
        keys, owner = grams(words)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ratios = np.bincount(owner, np.where(self.keys[at] == keys, self.ratios[at], 0.0), len(words))
        return np.sign(ratios) * np.maximum(np.abs(ratios) - LEANING, 0.0)

    def evidence(self, documents: list[bytes]) -> np.ndarray:
        """Mean evidence per word of each text; not a number without words."""
        split = [plain_words(text) for text in documents]
        distinct = list(set().union(*split))
        if not distinct:
            return np.full(len(split), np.nan)
        of_word = dict(zip(distinct, self.word_evidence(distinct).tolist(), strict=True))
        means = [sum(map(of_word.__getitem__, words)) / len(words) if words else np.nan for words in split]
        return np.clip(means, -MOST_EVIDENCE, MOST_EVIDENCE)

    def scores(self, documents: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic if half of all texts are; 0 without words."""
        evidence = self.evidence(documents)
        chance = 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))
        return np.where(np.isnan(evidence), 0.0, chance)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of each class have each gram."""
    for batch in batches:
        is_toxic = np.array(batch.column("toxic").to_pylist(), bool)
        for toxic in (False, True):
            for block in blocks(batch.column("text").filter(pa.array(is_toxic == toxic))):
                words = Counter(chain.from_iterable(map(plain_words, block)))
                every, owner = grams(list(words))
                keys, where = np.unique(every, return_inverse=True)
                n = np.bincount(where, np.array([*words.values()], float)[owner], len(keys))
                columns = [pa.array(np.full(len(keys), toxic)), pa.array(keys.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["toxic", "gram", "n"])


def _shared_backoff(keys: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each gram without its first byte, from the counts of both classes.

    ``keys`` are distinct grams. A shorter gram counts once for every longer one that it ends.
    """
    chain = []
    for length in range(ORDER - 1, 0, -1):
        keys, where, counts = np.unique(
            keys & np.uint64((1 << 8 * length) - 1), return_inverse=True, return_counts=True
        )
        chain.append((keys, where, counts))
    chance = np.full(len(keys), 1 / 256)
    for keys, where, counts in reversed(chain):
        _, context = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(context, counts)[context], np.bincount(context)[context]
        chance = ((counts - DISCOUNT) + DISCOUNT * kinds * chance) / total
        chance = chance[where]
    return chance


def _model(toxic: np.ndarray, grams_: np.ndarray, n: np.ndarray) -> ToxicityModel:
    """The two models' log-likelihood ratios, from how often each class has each gram."""
    keys, where = np.unique(grams_, return_inverse=True)
    _, context = np.unique(keys >> np.uint64(8), return_inverse=True)
    of_class = [np.bincount(where, np.where(own, n, 0), len(keys)) for own in (toxic, ~toxic)]
    both = sum(of_class)
    freed = DISCOUNT * np.bincount(context)[context]
    shared = (both - DISCOUNT + freed * _shared_backoff(keys)) / np.bincount(context, both)[context]
    of_toxic, of_ordinary = (
        (counts + SHARED_WEIGHT * shared) / (np.bincount(context, counts)[context] + SHARED_WEIGHT) for counts in of_class
    )
    return ToxicityModel(keys, np.log(of_toxic / of_ordinary))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``y`` over ``x``, lightly regularized, by Newton's method.

    Both classes weigh the same, however many texts each has, so that a score means
    the same on tables with few and with many toxic texts.
    """
    share = np.where(y > 0, y.mean(), 1 - y.mean()) if len(y) else y
    weight = 0.5 / share
    scale = x.std() or 1.0
    features = np.column_stack((x / scale, np.ones_like(x)))
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -500, 500)))
        gradient = features.T @ (weight * (chance - y)) + 0.1 * weights
        hessian = (features * (weight * chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return weights[0] / scale, weights[1]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel | None:
    """Fit a model on texts labelled 1 (toxic) or 0.

    At most ``sample_per_class`` labelled texts of each class are used, picked by a
    hash of their id; null labels and ids are ignored. Without texts of both
    classes there is nothing to compare and the result is None.
    """
    picked = None
    for toxic in (0, 1):
        ids = (
            labels.where(F.col(label_col) == toxic)
            .select(F.col(id_col).alias("id"), F.lit(toxic).alias("toxic"))
            .dropna()
            .orderBy(F.xxhash64("id"), "id")
            .limit(sample_per_class)
        )
        picked = ids if picked is None else picked.union(ids)
    sample = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(picked), "id")
        .withColumn("calibrates", F.expr(f"pmod(xxhash64(id, 1), {CALIBRATION_SHARE}) = 0"))
    )
    counted = (
        sample.where("not calibrates")
        .select("toxic", "text")
        .mapInArrow(_count, "toxic boolean, gram bigint, n double")
        .groupBy("toxic", "gram")
        .agg(F.sum("n").alias("n"))
    )
    known = counted.toArrow()
    toxic = known.column("toxic").to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return None
    model = _model(toxic, known.column("gram").to_numpy().view(np.uint64), known.column("n").to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def evidence(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.evidence(block) for block in blocks(text, JUDGED)]))

    curve = sample.where("calibrates").select("toxic", evidence("text").alias("evidence")).toPandas().dropna()
    model.slope, model.offset = _logistic(curve["evidence"].to_numpy(float), curve["toxic"].to_numpy(float))
    return model


def toxicity_score(documents: DataFrame, text: Column, model: ToxicityModel | None) -> Column:
    """A column with the probability (0 to 1) that each text is toxic.

    A null text, or one without words, scores 0. So does every text when there is
    no model.
    """
    if model is None:
        return F.lit(0.0)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.scores(block) for block in blocks(column, JUDGED)]))

    return score(text)
