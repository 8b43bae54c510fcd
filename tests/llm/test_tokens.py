import heapq
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from runqc.llm import packing, token_files
from runqc.llm.tokens import encoder, tokenizer_json


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(data):
    return np.frombuffer(data, "<u4").tolist()


def test_pieces_have_the_ids_of_the_whole_text(plain_ids):
    texts = [
        "I'll don't 'tis it's  two  spaces \n\n lines\t\ttabs ",
        "a\x1cb !\x1f! x\u00a0y \u2003z 12ab ab12, naïve façade… „Zitat“",
        "日本語 テキスト, emoji 🙂🙂 <|endoftext|>x", " ", "\n", "", None, "x" * 200, "word.Word|word ?! a.b",
    ]
    encode = encoder(tokenizer_json())
    for _ in range(2):
        assert [unpacked(encode(t)) for t in texts] == [plain_ids(t) for t in texts]


def test_word_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some Words, and more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpacked(encoder(tokenizer_json(path))(text)) == expected


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([5, 9, 12, 13, 16, 45, 1, 1])
    heap = [int(c) for c in counts]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (token_files.code_lengths(counts) * counts).sum() == cost
    steep = token_files.code_lengths(2 ** np.arange(30), 8)
    assert steep.max() == 8 and (0.5**steep).sum() <= 1
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(300, int), 8)


def test_token_files_round_trip(documents, rows, plain_ids, scratch, spark, monkeypatch):
    monkeypatch.setattr(token_files, "PART_BYTES", 20_000)
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 700)
    token_files.write_tokens(documents, scratch + "/t", tokenizer_json(), 2)
    found = token_files.read_tokens(spark, scratch + "/t").collect()
    found.sort(key=lambda r: r.start)
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    start = 0
    for row in found:
        assert row.start == start
        start += len(row.ids) // 4
    assert sorted((str(r.doc_id), unpacked(r.ids)) for r in found) == sorted(
        (str(d), [*plain_ids(t), 2]) for d, t, *_ in rows
    )


def test_packing_places_every_id_once(documents, rows, plain_ids):
    found = packing.pack(documents, tokenizer_json(), 1, window=256, shard_tokens=10_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id, r.text_key].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in found)
    assert total == sum(len(plain_ids(t)) + 1 for _, t, *_ in rows)
    assert 256 * len(sequences) - total <= 0.03 * total
    once = {d: [*plain_ids(t), 1] for d, t, *_ in rows if d not in (0, 3, None)}
    for (doc_id, _), parts in pieces.items():
        if doc_id in once:
            parts.sort(key=lambda r: r.start)
            assert [i for r in parts for i in unpacked(r.ids)] == once[doc_id]


def test_neighbours_are_ranked_by_bm25():
    pieces = [np.array([1, 2, 3]), np.array([7, 8]), np.array([1, 2, 9]), np.array([1, 5, 5])]
    index = packing.InvertedIndex(pieces, np.ones(10, np.float32), 3.0)
    assert index.neighbours(0).tolist() == [0, 2, 3, 1]


def test_neighbours_equal_a_direct_bm25_ranking():
    rng = np.random.default_rng(1)
    pieces = [rng.integers(0, 30, rng.integers(1, 40)) for _ in range(50)]
    weights = rng.integers(0, 4, 30).astype(np.float32)
    mean = float(np.mean([len(p) for p in pieces]))
    index = packing.InvertedIndex(pieces, weights, mean)

    def score(seed, ids):
        n = np.array([(ids == token).sum() for token in set(seed.tolist())])
        norm = packing.K1 * (1 - packing.B + packing.B * len(ids) / mean)
        return float((weights[list(set(seed.tolist()))] * n * (packing.K1 + 1) / (n + norm)).sum())

    for i, seed in enumerate(pieces):
        scores = np.array([score(seed, ids) for ids in pieces])
        assert np.allclose(scores[index.neighbours(i)], np.sort(scores)[::-1], rtol=1e-5)


def test_neighbours_come_from_the_whole_corpus(spark, plain_ids):
    """Made-up texts of equal length on 40 subjects, four of each, in sequences of two."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [w for a in letters for b in letters if len(plain_ids(w := f" {a}{b}")) == 1]
    texts = [(i, "".join(words[i % 40 * 4 :][:4])) for i in range(160)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = packing.pack(documents, tokenizer_json(), 1, window=10, shard_tokens=50).collect()
    subjects = defaultdict(list)
    for r in found:
        subjects[r.sequence_id].append(r.doc_id % 40)
    assert len(subjects) == 80
    assert all(len(s) == 2 and s[0] == s[1] for s in subjects.values())


def test_empty_tables(no_documents, scratch, spark):
    token_files.write_tokens(no_documents, scratch + "/t", tokenizer_json(), 2)
    assert token_files.read_tokens(spark, scratch + "/t").count() == 0
    assert packing.pack(no_documents, tokenizer_json(), 1).count() == 0
