"""Ranked search for words over a length-stratified index.

Documents of about equal length share the length normaliser of their scores and form a
stratum. Within it the impact of a word depends on its frequency alone, so each impact
is computed once per frequency, and the highest frequencies bound the score that any
document of the stratum can reach. Strata are visited in order of these bounds, and a
query skips those that cannot change its results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.storage import SavedTable, saved
from reelflow.llm.text import blocks, plain_words

#: Postings that a task searches together.
TOGETHER = 2_000_000
#: Scores added up at once.
_AT_ONCE = 1 << 20
#: Documents that one visit scores, at least; small strata are visited together.
_VISIT = 512
_INDEX = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """Some queries, numbered from 0, and how often each holds which term."""

    ids: list
    vocabulary: dict[bytes, int]
    #: Rows of term, query and times, in this order.
    pairs: np.ndarray


def _slices(queries: DataFrame, id_col: str, text_col: str, most_terms: int) -> Iterator[Queries]:
    """The queries, some at a time: as many as hold about ``most_terms`` terms."""
    ids, pairs, vocabulary = [], [], {}
    for number, text in queries.select(id_col, F.col(text_col).alias("text")).toLocalIterator():
        for word, times in Counter(plain_words((text or "").encode())).items():
            pairs.append((vocabulary.setdefault(word, len(vocabulary)), len(ids), times))
        ids.append(number)
        if len(pairs) >= most_terms:
            yield Queries(ids, vocabulary, np.array(sorted(pairs), np.int64).reshape(-1, 3))
            ids, pairs, vocabulary = [], [], {}
    yield Queries(ids, vocabulary, np.array(sorted(pairs), np.int64).reshape(-1, 3))


def _index(documents: DataFrame, id_col: str, text_col: str, terms: Broadcast) -> DataFrame:
    """Length of every document with words, and how often it holds each of the ``terms``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                rows, lengths, held, counts, ends = [], [], [], [], [0]
                for row, text in enumerate(block, done):
                    words = plain_words(text)
                    if words:
                        found = Counter(map(terms.value.get, words))
                        found.pop(None, None)
                        rows.append(row)
                        lengths.append(len(words))
                        held += found.keys()
                        counts += found.values()
                        ends.append(len(held))
                done += len(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held, pa.int32())),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int32())),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return documents.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(index, _INDEX)


@dataclass
class Weights:
    """What a unit of impact of each term adds to each query's score.

    All values are whole numbers below 2**53, which doubles hold exactly.
    """

    term: np.ndarray
    query: np.ndarray
    weight: np.ndarray
    n_terms: int
    n_queries: int

    def scores(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_rows: int, wanted: np.ndarray) -> np.ndarray:
        """Score of every row for every wanted query, from impacts of terms in rows."""
        column = np.cumsum(wanted) - 1
        kept = wanted[self.query]
        query, weight = column[self.query[kept]], self.weight[kept]
        uses = np.bincount(self.term[kept], minlength=self.n_terms)
        begins = np.cumsum(uses) - uses
        width = int(wanted.sum())
        total = np.zeros(n_rows * width)
        pairs = np.cumsum(uses[term])
        at = 0
        while at < len(term):
            stop = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + _AT_ONCE)))
            repeats = uses[term[at:stop]]
            posting = np.repeat(np.arange(at, stop), repeats)
            pair = np.arange(len(posting)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + begins[term[posting]]
            total += np.bincount(row[posting] * width + query[pair], impact[posting] * weight[pair], len(total))
            at = stop
        return total.reshape(n_rows, width)


class Best:
    """The ``k`` best documents of every query so far; of equal scores, the smallest ids."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.query, self.doc, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        #: Score below which a document cannot be among the best any more.
        self.least = np.zeros(n_queries)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc = np.append(self.query, query), np.append(self.doc, doc)
        score = np.append(self.score, score)
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = order[place < self.k], query[place < self.k], place[place < self.k]
        self.query, self.doc, self.score = query, doc[order], score[order]
        full = place == self.k - 1
        self.least[query[full]] = self.score[full]


def _search(doc: np.ndarray, norm: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, weights: Weights, best: Best) -> None:
    """Add the best of these documents, given their normalisers and postings (row, term, count)."""
    norms, stratum = np.unique(norm, return_inverse=True)
    # Postings in order of stratum and frequency, with one impact for each pair of both.
    order = np.lexsort((row, count, stratum[row]))
    row, term, count = row[order], term[order], count[order]
    level = np.flatnonzero(np.diff(stratum[row], prepend=-1) | np.diff(count, prepend=-1))
    frequency = count[level].astype(np.int64)
    impacts = (10**9 * frequency) // (1000 * frequency + 12 * norms[stratum[row[level]]])
    impact = np.repeat(impacts, np.diff(level, append=len(row))).astype(float)
    # The last posting of a term in a stratum has its greatest impact there.
    cell = stratum[row] * weights.n_terms + term
    last = len(cell) - 1 - np.unique(cell[::-1], return_index=True)[1]
    every = np.ones(weights.n_queries, bool)
    bounds = weights.scores(stratum[row[last]], term[last], impact[last], len(norms), every)

    visits = np.argsort(-bounds.max(axis=1, initial=0), kind="stable")
    sizes, ends = np.bincount(stratum, minlength=len(norms)), np.searchsorted(stratum[row], np.arange(len(norms) + 1))
    members = np.split(np.argsort(stratum, kind="stable"), np.cumsum(sizes)[:-1])
    group = np.cumsum(sizes[visits]) // _VISIT
    for together in np.split(visits, np.flatnonzero(np.diff(group)) + 1):
        highest = bounds[together].max(axis=0)
        wanted = (highest >= best.least) & (highest > 0)
        if not wanted.any():
            continue
        inside = np.concatenate([members[s] for s in together])
        postings = np.concatenate([np.arange(ends[s], ends[s + 1]) for s in together])
        local = np.empty(len(doc), np.int64)
        local[inside] = np.arange(len(inside))
        scores = weights.scores(local[row[postings]], term[postings], impact[postings], len(inside), wanted)
        queries = np.flatnonzero(wanted)
        hit, column = np.nonzero((scores > 0) & (scores >= best.least[queries]))
        best.add(queries[column], doc[inside[hit]], scores[hit, column])


def _candidates(index: DataFrame, weights: Broadcast, documents: int, words: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(weights.value.n_queries, k)
        for table in _gathered(batches):
            doc, length = table["doc_id"].to_numpy(), table["n"].to_numpy()
            terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
            row = np.repeat(np.arange(len(doc)), terms.value_lengths().to_numpy())
            if len(row):
                norm = 75 + 25 * length * documents // words
                term = terms.flatten().to_numpy().astype(np.int64)
                _search(doc, norm, row, term, counts.flatten().to_numpy(), weights.value, best)
        columns = [pa.array(best.query), pa.array(best.doc), pa.array(best.score.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold ``TOGETHER`` postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= TOGETHER:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    slice_terms: int = 200_000,
) -> DataFrame:
    """The ``k`` documents with the highest positive scores for every query.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A
    term weighs floor(1000 * ln((2N + 2) / (2 df + 1))), for N documents with words of
    which df hold it. In a document of n terms, where the average is a, one that occurs
    tf times adds its weight times 10**9 tf / (1000 tf + 12 m), with m = 75 + 25 n / a;
    all divisions round down. A term counts as often as the query repeats it.

    Returns the query's id column, rank (from 1), doc_id and score; of equal scores the
    smallest id comes first. Ids of documents are whole numbers. Null and empty texts have
    no terms. A document without an id counts in all statistics but cannot be found.
    Repeated rows are ranked one by one, and a repeated query is answered as often.

    Tasks hold the terms of at most about ``slice_terms`` query words; more queries are
    searched slice by slice.
    """
    spark, answers = documents.sparkSession, None
    id_type = queries.schema[query_id_col].dataType
    for part in _slices(queries, query_id_col, query_text_col, slice_terms):
        index = SavedTable(_index(documents, id_col, text_col, spark.sparkContext.broadcast(part.vocabulary)), "index")
        total = index.rows.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("words")).first()
        holders = index.rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        rarity = np.zeros(len(part.vocabulary))
        for term, held_by in holders:
            rarity[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * held_by + 1)))
        term, query, times = part.pairs.T
        weights = Weights(term, query, rarity[term] * times, len(rarity), len(part.ids))
        found = _candidates(
            index.rows, spark.sparkContext.broadcast(weights), total["documents"], total["words"] or 1, k
        )
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        names = T.StructType([T.StructField("query", T.LongType()), T.StructField(query_id_col, id_type)])
        named = spark.createDataFrame(list(enumerate(part.ids)), names)
        answer = saved(ranked.join(F.broadcast(named), "query").select(query_id_col, "rank", "doc_id", "score"), "answers")
        index.remove()
        answers = answer if answers is None else answers.unionByName(answer)
    return answers
