import re
from collections import defaultdict

import pytest
import xxhash

from runqc.llm import exact_dedup, simhash
from runqc.llm.components import components
from runqc.llm.tasks import keep_rows


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("block_bytes", [exact_dedup.BLOCK_BYTES, 50])
def test_exact_groups_match_brute_force(documents, rows, block_bytes, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", block_bytes)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = sorted(
        (str(doc_id), min(group)[2], len(group)) for group in groups.values() for _, null, doc_id in group
        for doc_id in [None if null else doc_id]
    )
    found = exact_dedup.exact_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_kept_rows_are_one_of_each_text(documents, rows):
    found = keep_rows(documents, exact_dedup.exact_duplicates(documents))
    assert found.columns == documents.columns
    assert sorted(plain(r.text) for r in found.collect()) == sorted({plain(t) for _, t, *_ in rows})


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_simhash_components_match_brute_force(documents, rows):
    prints = {(d, t): brute_fingerprint(t) for d, t, *_ in rows}
    root = smallest_reachable(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    first = defaultdict(list)
    for (doc_id, _), value in prints.items():
        first[root[value]] += [] if doc_id is None else [doc_id]
    expected = {(d, f"{v:016x}", min(first[root[v]], default=None)) for (d, _), v in prints.items()}
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == expected


def test_near_links_join_all_fingerprints_within_two_bits(spark):
    values = [0, 3, 5, 1 << 63, (1 << 63) | 1, 7 << 20, 0xF0F0, 0xF0F3, 0xF0FF, 1 << 31 | 1 << 32]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.high: r.low for r in components(links).collect()}
    root = smallest_reachable(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == root
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([], "fingerprint long"), 3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)]
    found = {r.high: r.low for r in components(spark.createDataFrame(links, "high long, low long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_empty_tables_have_no_duplicates(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
