"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from reelflow.llm import lexical_search

_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def _split(text):
    return Counter(_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(documents, items, k):
    """Every query's k best (score, id), by brute force."""
    terms = [(number, _split(text)) for number, text in documents]
    holding = [(number, found) for number, found in terms if found]
    total = sum(sum(found.values()) for _, found in holding)
    answers = []
    for item, text in items:
        scored = []
        for number, found in holding:
            norm = 100 - 25 + 25 * sum(found.values()) * len(holding) // total
            score = 0
            for word, times in _split(text).items():
                df = sum(word in other for _, other in holding)
                if df and found[word]:
                    weight = math.floor(1000 * math.log((2 * len(holding) + 2) / (2 * df + 1)))
                    score += times * weight * (10**9 * found[word] // (1000 * found[word] + 12 * norm))
            if score and number is not None:
                scored.append((-score, number))
        answers += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(answers, key=str)


def test_odd_documents(spark, odd_documents, no_documents):
    items = [(1, "The lazy DOG, the river"), (2, None), (3, "..."), (4, "again again and"), (5, "nowhere"), (None, "é 中文 word7")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = _ranked([(r.doc_id, r.text) for r in odd_documents.collect()], items, 20)
    assert sorted(map(tuple, lexical_search.best_documents(odd_documents, queries).collect()), key=str) == want
    in_slices = lexical_search.best_documents(odd_documents, queries, slice_terms=2)
    assert sorted(map(tuple, in_slices.collect()), key=str) == want
    assert lexical_search.best_documents(no_documents, queries).count() == 0
    assert lexical_search.best_documents(odd_documents, queries.limit(0)).count() == 0


def test_skipped_strata_change_nothing(spark, monkeypatch):
    # Made-up texts of very different lengths with many equal scores.
    rng, words = random.Random(4), [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[int(40 * rng.random() ** 3)] for _ in range(rng.choice([3, 3, 8, 40, 200])))) for i in range(1500)]
    items = [(str(i), " ".join(rng.sample(words, 4))) for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(lexical_search, "_VISIT", 16)
    monkeypatch.setattr(lexical_search, "TOGETHER", 900)
    got = lexical_search.best_documents(documents, queries, k=5).collect()
    assert sorted(map(tuple, got), key=str) == _ranked(rows, items, 5)
