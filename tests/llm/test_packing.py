"""Token pieces against the tokenizer itself, and packing against its limits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelflow.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_join_to_the_tokens_of_a_text(spark, odd_documents, no_documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    gaps = spark.createDataFrame([(20, "a" + " " * 5000 + "b\n\n"), (21, "<|endoftext|> 'll 12³٣")], "doc_id long, text string")
    texts = odd_documents.select("doc_id", "text").union(gaps)
    pieces = packing.tokenized_pieces(texts, definition, longest=100).collect()
    for doc_id, text in {tuple(row) for row in texts.collect()}:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        copies = texts.where(F.col("doc_id").eqNullSafe(doc_id)).count()
        found = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)[::copies]
        assert [p.piece for p in found] == list(range(-(-len(want) // 100)))
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == want
        assert [p.start for p in found] == [0, *np.cumsum([p.length for p in found])[:-1].tolist()]
        assert all(p.length == 100 for p in found[1:])
    assert packing.pack(packing.tokenized_pieces(no_documents, definition)).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(1000, 3, 10**6), packing.Limits(1024, 50, 400_000)])
def test_no_sequence_exceeds_a_limit(spark, limits):
    rng = np.random.default_rng(2)
    lengths = [*rng.integers(1, 600, 3000).tolist(), *[7] * 2000, None, 0, 5000]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length int, offset string").repartition(5)
    packed = packing.pack(rows, limits).toPandas()
    assert sorted(packed.id) == list(range(len(lengths)))
    assert sorted(packed[packed.sequence_id.isna()].id) == [5000, 5001, 5002]
    packed = packed.dropna().sort_values(["sequence_id", "offset"])
    sequences = packed.groupby("sequence_id").length
    assert (sequences.cumsum() - packed.length == packed.offset).all()
    cost = (packed.length**2).groupby(packed.sequence_id).sum()
    assert sequences.sum().max() <= limits.tokens and sequences.size().max() <= limits.documents and cost.max() <= limits.attention
    fewest = max(packed.length.sum() / limits.tokens, len(packed) / limits.documents, (packed.length**2).sum() / limits.attention)
    assert sequences.ngroups <= 1.1 * fewest + 1


def test_sequences_are_as_few_as_can_be():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(np.clip(rng.lognormal(5.3, 1, 200_000).astype(int), 1, 1024), return_counts=True)
    places = packing.plan(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), packing.Limits())
    used = {s for length, count in zip(lengths, counts, strict=True) for s in places.find(np.full(count, length), np.arange(count))[0]}
    assert len(used) <= 1.001 * (lengths @ counts) / 1024 + 1
