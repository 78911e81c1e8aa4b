"""Toxicity, decontamination, licenses, URLs, tokenizing and language model on small made-up rows."""

import math
import os
import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import decontamination, language_model, licenses, pieces, token_counts, toxicity, url_filter


@pytest.fixture(scope="module")
def vocabulary(spark):
    return pieces.shared_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_decodes_exactly(odd_documents, vocabulary):
    ids = odd_documents.withColumn("ids", pieces.encode(F.col("text"), vocabulary))
    rows = ids.select("text", "ids", pieces.decode(F.col("ids"), vocabulary).alias("back"),
                      token_counts.token_count(F.col("text"), vocabulary).alias("n")).collect()
    assert all(row.back == (row.text or "") and row.n == len(row.ids) for row in rows)


def test_segmentation_is_the_most_likely(vocabulary):
    p = vocabulary.value
    scores = {p.spelled[i]: s for i, s in zip(p.piece, p.score, strict=True) if i >= 0}
    for word in (b" therefore", b"\xc3\xa9t\xc3\xa9", b" zqxj", b"   indented", b" " + b"x" * 60):
        best = [0.0]
        for end in range(1, len(word) + 1):
            options = [best[end - 1] + p.byte_score]
            options += [best[i] + scores[word[i:end]] for i in range(end) if word[i:end] in scores]
            best.append(max(options))
        ids = p.encode_word(word)
        assert sum(scores.get(p.spelled[i], p.byte_score) if i not in p.byte_ids else p.byte_score for i in ids) == pytest.approx(best[-1])
        assert pieces.encode_words([word], p)[0] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_passages(spark, odd_documents, no_documents):
    items = [(1, "quick BROWN fox, jumps over the lazy dog near the river"), (2, "some more"), (2, "some more"), (3, None), (4, "..."), (5, "again and again and again and again and again and")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    windows = {(tuple(w[i : i + 10]), str(item)) for item, t in items if (w := split(t)) for i in range(max(1, len(w) - 9))}
    for size in (2_000_000, 3):
        for row in decontamination.find_passages(odd_documents, benchmark, slice_words=size).collect():
            words, hit, found = split(row.text), set(), set()
            for window, item in windows:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
            spans = row.passages.spans
            assert (row.passages.n_words, row.passages["items"]) == (len(words), sorted(found))
            assert {i for a, b in zip(spans[::2], spans[1::2], strict=True) for i in range(a, b)} == hit
    assert decontamination.find_passages(no_documents, benchmark.limit(0)).count() == 0


def test_licenses(spark, no_documents):
    notice = licenses.NOTICES["GPL-3.0"][1]
    filler = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"{filler} Released under the MIT License. {filler}"), (2, f"{filler}\n{notice.upper()} {filler}"),
            (3, notice.replace("redistribute", "share", 1)), (4, None), (5, "MIT License"), (6, filler), (6, filler), (7, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.license): r for r in licenses.find_licenses(documents, licenses.notices(spark)).collect()}
    assert set(got) == {(1, "MIT"), (2, "GPL-3.0"), (3, "GPL-3.0")}
    assert got[1, "MIT"].containment == 1 and 0.8 <= got[3, "GPL-3.0"].containment < 1
    assert licenses.find_licenses(no_documents, licenses.notices(spark)).count() == 0


def test_every_notice_is_found_in_any_surroundings(spark):
    rng = np.random.default_rng(8)
    rows = []
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            for _ in range(20):
                before, after = (" ".join(f"w{n}" for n in rng.integers(0, 10**6, rng.integers(0, 60))) for _ in range(2))
                rows.append((name, f"{before} {text} {after}"))
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(documents, licenses.notices(spark)).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_each_license_is_told_from_its_relatives(spark):
    filler = " ".join(f"w{i}" for i in range(30))
    rows = [(name, f"{filler} {text} {filler}") for name, texts in licenses.NOTICES.items() for text in texts]
    rows.append(("MIT", "Released under the MIT License. Licensed under the Apache License, Version 2.0."))
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(documents, licenses.notices(spark)).collect())
    assert got == sorted([*((i, name) for i, (name, _) in enumerate(rows)), (len(rows) - 1, "Apache-2.0")])


def test_urls(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/de/", "allow"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = {"https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en#es/": ("example.org", "/en", "org/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i // 2, url, "x") for i, url in enumerate([u for u in urls for _ in (0, 1)])], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)


def _labelled(spark, start):
    # Made-up texts: the toxic ones use words from a list of mild insults.
    insults, plain = ["dunderhead", "nincompoop", "blockhead"], ["river", "window", "garden", "yellow", "market", "letter", "silver"]
    rows = []
    for i in range(start, start + 400):
        words = [plain[(i * 7 + k * k) % 7] for k in range(20)]
        if i % 4 == 0:
            words[i % 20] = words[(i + 5) % 20] = insults[i // 4 % 3]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(spark, odd_documents, no_documents):
    known, unseen = _labelled(spark, 0), _labelled(spark, 1000)
    model = toxicity.fit(known.drop("toxic"), known.select("doc_id", "toxic"))
    scored = unseen.select("toxic", toxicity.toxicity_score(unseen, F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.7) == r.toxic for r in scored) >= 0.95 * len(scored)
    odd = odd_documents.select("text", toxicity.toxicity_score(odd_documents, F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s == 0 or (r.text or "").strip()) for r in odd)
    nothing = toxicity.fit(no_documents, known.select("doc_id", "toxic"))
    assert nothing is None and odd_documents.where(toxicity.toxicity_score(odd_documents, F.col("text"), nothing) > 0).count() == 0


def test_toxicity_does_not_follow_the_language(spark):
    # Made-up texts in two vocabularies. Insults are frequent in the first and rare in the second.
    vocabularies = [[x + y for x in a.split() for y in b.split()] for a, b in (("br gl st", "own ass orm"), ("qu ñe lo", "isto ira ezo"))]
    rng, rows = np.random.default_rng(7), []
    for i in range(1_600):
        other = i % 2
        words = rng.choice(vocabularies[other], 150).tolist()
        toxic = int(i % (40 if other else 6) < 2)
        if toxic:
            words[rng.integers(150)] = "dunderhead"
        rows.append((i, other, " ".join(words), toxic))
    every = spark.createDataFrame(rows, "doc_id long, other int, text string, toxic int")
    model = toxicity.fit(every.where("doc_id < 1000"), every.select("doc_id", "toxic"))
    unseen = every.where("doc_id >= 1000")
    scored = unseen.select("toxic", "other", toxicity.toxicity_score(unseen, F.col("text"), model).alias("s")).collect()
    assert all((row.s >= 0.7) == row.toxic for row in scored)


def test_toxicity_scores_do_not_depend_on_the_class_ratio():
    rng = np.random.default_rng(3)
    toxic, ordinary = rng.normal(0.3, 0.3, 400), rng.normal(-0.3, 0.3, 400)
    curves = [
        toxicity._logistic(np.concatenate((toxic, np.tile(ordinary, n))), np.repeat([1.0, 0.0], [400, 400 * n])) for n in (1, 8)
    ]
    assert curves[0] == pytest.approx(curves[1], rel=0.02, abs=0.05)


def test_language_model(spark, odd_documents, no_documents):
    # Made-up sentences in which an animal always follows an article.
    rows = [(i, f"the {a} sees a {b} ." if i % 2 else f"a {a} hears the {b} .") for i, (a, b) in enumerate(
        (("cat", "dog", "bird", "fish")[i % 4], ("dog", "fish", "cat", "bird")[i // 3 % 4]) for i in range(900))]
    texts = spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    got = language_model.score_texts(texts, F.col("doc_id") % 5 != 0).collect()
    counts = Counter(w for i, t in map(tuple, texts.collect()) if i is not None and i % 5 for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""])
    total = sum(counts.values())
    assert len(got) == texts.count() and {r.train_tokens for r in got} == {total}
    one = next(r for r in got if r.doc_id == 10 and r.n_tokens == 7)
    words = [*rows[10][1].split(), ""]
    assert one.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held_out = [r for r in got if r.doc_id and r.doc_id > 9 and not r.learned]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert language_model.score_texts(no_documents, F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(odd_documents, F.lit(False)).collect()} == {0}


def test_language_model_clusters_words_of_medium_frequency(spark):
    # Made-up texts of 80 words, each seen about 40 times and always followed by the same other word.
    rows = []
    for i in range(500):
        words = [i % 80]
        while len(words) < 8:
            words.append((7 * words[-1] + 3) % 80)
        rows.append((i, " ".join(f"w{word}" for word in words)))
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 0)
    held_out = got.where("not learned").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held_out[0] - held_out[1]) / held_out[2] > 0.3


def test_vocabulary_takes_little_memory_in_every_task():
    from reelflow.llm.queries import piece_file

    sent = pickle.dumps(pieces.load_pieces(piece_file()))
    tracemalloc.start()
    try:
        received = pickle.loads(sent)
        assert received.spelled
        assert tracemalloc.get_traced_memory()[0] < 5_000_000
    finally:
        tracemalloc.stop()
