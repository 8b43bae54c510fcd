import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

from runqc.llm import sharding


def runs_of(sizes):
    kinds, counts = np.unique(sizes, return_counts=True)
    return sharding.GroupRuns(kinds[::-1].copy(), np.ones(len(kinds), int), counts[::-1].copy())


def test_capacity_is_the_least_possible():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sizes = sorted(rng.integers(1, 20, rng.integers(1, 9)).tolist(), reverse=True)
        cuts = combinations_with_replacement(range(len(sizes) + 1), 2)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)
        assert sharding.smallest_capacity(runs_of(sizes), (0, 0), 3) == best


def test_one_huge_group_leaves_the_rest_even():
    assert sharding.cut_rows(runs_of([100, *[1] * 30]), 4) == [0, 1, 11, 21]


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(documents, rows, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 10)
    found = sharding.shard(documents, 8).collect()
    expected = [(str(d), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in rows]
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found) == sorted(expected)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r["size"], r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert set(slots) <= set(range(8))


def test_empty_table(no_documents):
    assert sharding.shard(no_documents, 8).count() == 0
