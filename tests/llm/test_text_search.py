import itertools
import re

from runqc.llm import decontamination, license_scan

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew strong coffee at dawn"
FILLER = " ".join(f"filler{i}" for i in range(40))


def test_overlaps_tolerate_substitutions(spark):
    words = ITEM.split()
    changed = [w if i not in (4, 9) else "XXX" for i, w in enumerate(words[:13])]
    short = words[:12]
    documents = [
        (1, f"{FILLER} {ITEM.upper()}, {FILLER}"),
        (2, f"{FILLER} {' '.join(changed)} {FILLER}"),
        (3, f"{FILLER} {' '.join(short)} {FILLER}"),
        (4, " ".join(w if i % 3 else "no" for i, w in enumerate(words))),
        (5, None), (6, ""), (7, "dawn"), (1, f"{FILLER} {ITEM.upper()}, {FILLER}"), (None, ITEM),
    ]
    docs = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, ITEM), (11, None), (12, "dawn"), (13, FILLER[:60])], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench).collect()
    assert sorted((str(r.doc_id), r.item_id, r.first_word, r.n_equal) for r in found) == [
        ("1", 10, 40, 18), ("2", 10, 40, 11), ("3", 10, 40, 12), ("None", 10, 0, 18),
    ]
    assert decontamination.benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_masks_find_any_two_substitutions():
    for a in range(decontamination.WINDOW):
        for b in range(a):
            assert any(
                not {a, b} & {start + o for o in mask}
                for mask in decontamination.MASKS
                for start in range(decontamination.WINDOW - max(mask))
            )


def test_overlaps_are_found_up_to_the_ends(spark):
    """Whole items of up to 13 made-up words, as documents of their own, with every choice of changed words."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 14)}
    allowed = {n: 2 if n >= 10 else 1 if n >= 5 else 0 for n in items}
    cases = [(n, c) for n in items for k in range(allowed[n] + 2) for c in itertools.combinations(range(n), k)]
    texts = [(i, " ".join("no" if j in c else w for j, w in enumerate(items[n]))) for i, (n, c) in enumerate(cases)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    for settings, least in (({}, 9), ({"min_words": 1}, 1)):
        found = decontamination.benchmark_overlaps(docs, bench, **settings).collect()
        wanted = {(i, n) for i, (n, c) in enumerate(cases) if n >= least and len(c) <= allowed[n]}
        assert {(r.doc_id, r.item_id) for r in found} == wanted


def brute_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in license_scan.PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    at = [p for p, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({l for _, l in places}))


def test_license_places_match_brute_force(spark, rows):
    long = " ".join(f"{'word ' * n}MIT\nLicense" for n in range(70))
    texts = [
        "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", long, None, "",
        "This work is licensed under the GNU General Public License, version 3.", "cc cc by BY cc-by", "license apache",
        "mit license mit license", *[r[1] for r in rows],
    ]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, no int")
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute_phrases(text)
    assert found[0].labels == "apache,apache-2.0" and found[0].score == 1
    assert found[1].labels == "cc-by,cc-by-nc-4.0"
    assert (found[7].labels, found[7].score) == ("", 0)
    assert license_scan.scan_licenses(documents.limit(0)).count() == 0


def test_block_matches_equal_full_comparison(spark, rows):
    """Pruning loses no template that a block contains to the wanted share."""
    notice = "aa bb cc dd ee ff"
    texts = ["aa bb cc dd x y", "ff ee dd cc bb", "aa aa aa bb cc dd", "aa bb cc", "x " * 31 + "aa bb cc dd ee", *["ee ff"] * 9]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.license_matches(documents, {}, {"n": notice}, 4 / 6)
    contained = {i for i, t in enumerate(texts) if len(set(t.split()) & set(notice.split())) >= 4}
    assert {r.doc_id for r in found.collect()} == contained


def test_similar_notices_are_told_apart(spark):
    """Made-up uses of license notices, and the permission text of a license without its name."""
    permission = license_scan.NOTICES["mit-text"]
    filler = "some words before the text " * 37
    labels = {
        "Released under the GNU General Public License": "gpl",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Released in May. Under the terms of our driving license": "",
        "Released under the MIT License.": "mit,mit-notice",
        "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa-4.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        permission: "mit-text",
        f"{filler}{permission.replace('AUTHORS', 'WRITERS')} {filler}": "mit-text",
        permission[:400]: "",
        license_scan.NOTICES["isc-text"]: "isc-text",
        filler: "",
    }
    documents = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents).collect()}
    assert [found[i] for i in range(len(labels))] == list(labels.values())
