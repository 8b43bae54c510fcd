"""Personal data, plain and disguised.  All addresses and numbers here are made up for the test."""

import random
import re

import pytest

from runqc.llm.personal_data import KINDS, find_disguised, find_identifiers, find_plain


def _luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def test_plain_identifiers_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(30_000):
        text = "".join(rng.choices("a@.@.1204+- ()_%b5", k=rng.randint(1, 40)))
        expected = {(*m.span(), kind) for kind, (p, ok) in enumerate(PATTERNS) for m in re.finditer(p, text) if ok(m[0])}
        assert find_plain(text) == expected, text


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to jane.roe (at) example [dot] org now", "email", "jane.roe (at) example [dot] org"),
        ("jane at example dot org", "email", "jane at example dot org"),
        ("(jаne@exаmple.org)", "email", "jаne@exаmple.org"),  # Cyrillic letters
        ("x ja​ne@example.o​rg", "email", "ja​ne@example.o​rg"),
        ("call plus one five five five, zero one two three four five six", "phone", "plus one five five five, zero one two three four five six"),
        ("Karte ４９２９ ３４８３ ８５１４ ６３０６.", "card", "４９２９ ３４８３ ８５１４ ６３０６"),
        ("at one nine two dot zero dot two dot seven", "ip", "one nine two dot zero dot two dot seven"),
    ],
)
def test_disguised_identifiers_are_found_where_they_stand(text, kind, found):
    start = text.index(found)
    assert find_disguised(text) == {(start, start + len(found), KINDS.index(kind))}


@pytest.mark.parametrize(
    "text", ["Look at this dot and at one or two of three.", "one two three four", "Привет, мир", "meet me at example.org (at noon)"]
)
def test_prose_holds_no_identifier(text):
    assert not find_plain(text) | find_disguised(text)


def test_whole_texts_and_odd_rows(spark, documents, no_documents, rows):
    assert find_identifiers(documents).count() == len(rows)
    assert find_identifiers(no_documents).count() == 0
    text = "word " * 200_000 + "jane@example.org and joe (at) example.org"
    spans = find_identifiers(spark.createDataFrame([(1, text, 0), (2, None, 0)], "doc_id int, text string, spans int")).collect()
    assert {r.doc_id: [(s.kind, text[s.start : s.end], s.disguised) for s in r.spans] for r in spans} == {
        1: [("email", "jane@example.org", False), ("email", "joe (at) example.org", True)],
        2: [],
    }


@pytest.mark.parametrize("part", ["1", "1.", "a", "a@", "+1", "+1)", "one ", " at a", "1 "])
def test_long_runs_take_time_in_proportion(part):
    # A search that starts anew at every character of a run would not end.
    text = part * 200_000
    assert not find_plain(text[:-1] + "x") & {(0, len(text), 0)}
    find_disguised(text)
