"""Aligned tokens of two tokenizers against a comparison of all their byte ranges."""

import re
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from runqc.llm.token_alignment import align, piece_model, with_link_counts
from runqc.llm.tokens import token_bytes, tokenizer_json


def _expected(texts):
    content = tokenizer_json()
    first, second = Tokenizer.from_str(content), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    first.encode_special_tokens = True
    table = token_bytes(content)

    def piece(i):
        text = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", text)
        return bytes([int(byte[1], 16)]) if byte else text.replace("▁", " ").encode()

    def ranges(ids, to_bytes):
        end, found = 0, []
        for i in ids:
            found.append((i, end, end + len(to_bytes(i))))
            end = found[-1][2]
        return found

    rows = []
    for text in texts:
        if not text or "▁" in text:
            rows.append((0, 0, "", []))
            continue
        a = ranges(first.encode(" " + text, add_special_tokens=False).ids, table.__getitem__)
        b = ranges(second.encode(text), piece)
        shared = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = []
        for start, end in zip([0, *shared], shared, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (*row, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)) for *row, links in rows
    ]


def test_groups_links_and_counts(spark):
    texts = ["Plain words, plain words", "  two  blanks\n\tand <|endoftext|> </s> ", "naïve Übermut 漢字🙂", "xyzzy" * 40, None, "", " "]
    texts += [texts[0], "a ▁ piece mark", "plain"]
    documents = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = with_link_counts(align(documents.repartition(3), tokenizer_json(), piece_model())).collect()
    found = Counter((r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got)
    assert found == Counter(_expected(texts))
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in got)
    assert Counter(r.doc_id for r in got) == Counter(i // 2 for i in range(len(texts)))


def test_odd_rows_and_no_documents(spark, documents, no_documents, rows):
    model = piece_model()
    assert with_link_counts(align(documents, tokenizer_json(), model)).count() == len(rows)
    assert with_link_counts(align(no_documents, tokenizer_json(), model)).count() == 0
