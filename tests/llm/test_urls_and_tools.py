import json

from runqc.llm import tool_calls, url_filter
from runqc.llm.queries import URL_RULES


def test_digest_array_confirms_strings(tmp_path, monkeypatch):
    """All digests collide; only equal strings are found."""
    monkeypatch.setattr(url_filter, "digest", lambda entry: 5)
    url_filter.DigestArray.write([(5, "a"), (5, "bé"), (5, "c")], str(tmp_path / "x"))
    assert url_filter.DigestArray(str(tmp_path / "x")).find(["c", "bé", "d", "a"]).tolist() == [2, 1, -1, 0]
    url_filter.DigestArray.write([], str(tmp_path / "none"))
    assert url_filter.DigestArray(str(tmp_path / "none")).find(["c"]).tolist() == [-1]


def test_url_verdicts(spark):
    cases = {
        "https://a.example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://b.com/de/?q=/": ("b.com", "/de/", "com/de/", "block"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://www.adult-x.example.net/a": ("www.adult-x.example.net", "/a", None, "block"),
        "http://adult-x.com/fr/": ("adult-x.com", "/fr/", "com/fr/", "allow"),
        "x.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b?c://d/": ("b", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    names = spark.createDataFrame([("adult-x",), (None,), ("adult-x",)], "entry string")
    found = url_filter.judge_urls(pages, URL_RULES, names).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())
    assert url_filter.judge_urls(pages.limit(0), URL_RULES, names.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls of two tools."""
    calls = [
        (1, "a", 1, "add", '{"y": 2, "x": {"b": 1, "a": [1, 2]}}', None),
        (1, "b", 2, "add", '{"x": 1}', ["a"]),
        (1, "c", 3, "ping", "{}", ["b", "a"]),
        (1, "c", 9, "add", "{}", []),
        (1, "d", 4, "ping", "not json", ["e"]),
        (1, "e", 5, "ping", '{"z": 1}', ["d"]),
        (2, "a", 1, "none", "{}", ["missing"]),
        (None, "a", 1, "ping", "{}", None),
    ]
    results = [(1, "a", 2, "three"), (1, "a", 7, "late"), (1, "c", 1, None), (2, "z", 3, "lost"), (1, None, 3, "x")]
    schemas = [("add", "x", "object", True), ("add", "y", "integer", True), ("ping", None, None, None)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(schemas, "tool string, name string, type string, required boolean"),
    )
    found = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert {k: (r.step, r.errors, r.valid) for k, r in found.items()} == {
        (1, "a"): (0, [], True),
        (1, "b"): (1, ["missing y", "type of x"], False),
        (1, "c"): (2, [], False),
        (1, "d"): (None, ["no JSON object"], False),
        (1, "e"): (None, ["unknown z"], False),
        (2, "a"): (None, ["unknown tool"], False),
        (2, "z"): (None, None, False),
    }
    assert found[1, "a"].message == json.dumps(
        {"arguments": {"x": {"a": [1, 2], "b": 1}, "y": 2}, "call_id": "a", "result": "three", "tool": "add"},
        separators=(",", ":"),
    )
