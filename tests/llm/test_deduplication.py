"""Line, exact and near deduplication against plain restatements."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from reelflow.llm import components, exact_dedup, simhash


def _groups(nodes, linked):
    """Smallest member of each node's group, by brute force."""
    nodes = sorted(set(nodes))
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (201, 200), (200, 202)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}, **{i: 200 for i in range(200, 203)}}


@pytest.mark.parametrize("values", [[], [0], [5], [1, 2, 3], [3, 9, 2**47, 2**48 - 1], list(range(0, 90_000, 7))])
def test_golomb_round_trip(values):
    assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(np.array(values, np.int64))).tolist() == values


def test_exact_duplicates(odd_documents):
    rows = odd_documents.collect()
    bare = lambda row: re.sub(r"[\x20\x09-\x0D]", "", row.text or "")
    order = lambda row: (-len(row.text or ""), row.doc_id is None, row.doc_id or 0)
    want = []
    for row in rows:
        group = [other for other in rows if bare(other) == bare(row)]
        first = min(group, key=order)
        digest = hashlib.sha256(bare(row).encode()).hexdigest()
        want.append((row.doc_id, first.doc_id, len(group), order(first) == order(row), digest))
    got = exact_dedup.exact_duplicates(odd_documents).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd_documents):
    rows = [row for row in odd_documents.collect() if row.doc_id is not None]
    hashes = {row.doc_id: _simhash(row.text) for row in rows}
    group = _groups(hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 4)
    got = simhash.near_duplicates(odd_documents).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == sorted((r.doc_id, f"{hashes[r.doc_id]:016x}", group[r.doc_id]) for r in rows)


def test_tiles_miss_no_link(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in values[:30]:
        for _ in range(4):
            values.append(value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_links(frame, 4, tile=3)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    want = _groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: found.get(v, v) for v in signed} == want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
