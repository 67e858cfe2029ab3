"""Archives, neighbours and tool calls against plain versions of the same rules."""

from __future__ import annotations

import json
import random

import pytest

from cradle.llm import chat, neighbors, warc
from cradle.session import shared_path


def test_archives_round_trip(spark):
    """Pages made up for the test; some repeat, and one is null."""
    bodies = [b"", None, b"x" * 100, b"x" * 100, b"x" * 99, b"x" * 99, bytes(range(256)) * 40, b"P*M\x18\0\0\0\0" * 30] + [
        f"<p>{i % 50} {'text ' * 40}</p>".encode() for i in range(300)]
    rows = [(i, None if i == 3 else f"http://a/{i}\r\nX: y", b, "clash") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html binary, refers_to string").repartition(3)
    for name, words in (("plain", b""), ("trained", warc.train_dictionary(pages, "html"))):
        path = shared_path(spark, "archive-test", name)
        warc.write_archives(warc.link_copies(pages, "page_id", "html"), path, "page_id", "url", "html", "2026-01-01T00:00:00Z", words)
        got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
        assert len(got) == len(bodies) and all(r.problem is None for r in got.values())
        first = {}
        for i, body in enumerate(bodies):
            body = body or b""
            lead = first.setdefault(body, i) if len(body) >= 100 else i
            want = ("response", None, body) if lead == i else ("revisit", str(lead), None)
            assert (got[i].record_type, got[i].refers_to, got[i].payload) == want
            assert got[i].payload_bytes == len(body)
    nothing = shared_path(spark, "archive-test", "nothing")
    warc.write_archives(warc.link_copies(pages.limit(0), "page_id", "html"), nothing, "page_id", "url", "html", "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, nothing).count() == 0


def test_damaged_records_are_reported():
    """Records damaged on purpose."""
    import hashlib

    import zstandard

    body = b"hello"
    good = warc.format_record("1", "u", body, hashlib.sha256(body).hexdigest(), None, "d")
    assert warc.parse_record(good)["problem"] is None
    assert "digest" in warc.parse_record(good.replace(b"hello", b"jello"))["problem"]
    assert "Content-Length" in warc.parse_record(good[:-1])["problem"]
    assert "warc-date" in warc.parse_record(good.replace(b"WARC-Date", b"Other"))["problem"]
    assert warc.parse_record(b"")["problem"] == "no record header"
    frame = zstandard.compress(good)
    found = [x for _, x in warc.split_frames(memoryview(frame + frame[:-3]))]
    assert found == [good, None]


@pytest.mark.parametrize("cells,group", [(64, 2048), (5, 3), (1, 1)])
def test_neighbours_against_brute_force(spark, cells, group):
    pick = random.Random(2)
    rows = [(i, [pick.gauss(i % 3, 0.3) for _ in range(6)]) for i in range(240)]
    rows += [(240 + i, rows[i][1]) for i in range(30)] + [(300, None), (301, [float("nan")] * 6), (302, [1.0, None]), (303, []), (304, [0.5]), (305, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    scaled = neighbors.scaled_vectors(table, "vec_id", "embedding", 256)
    held = {r.vec_id: r.v for r in scaled.collect()}
    assert set(held) == set(range(270)) | {303, 304}
    want = set()
    for q in (i for i in held if i % 10 == 0 or i > 300):
        scores = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    queries = scaled.filter("vec_id % 10 = 0 or vec_id > 300")
    got = neighbors.nearest(queries, scaled, 5, cells, group, 40).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert neighbors.nearest(queries, scaled.limit(0), 5).count() == 0
    assert neighbors.nearest(scaled.filter("vec_id < 3"), scaled.filter("vec_id < 3"), 5).count() == 6


TOOLS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "number", "minimum": 0}}}}


def test_tool_calls_are_ordered_and_checked(spark):
    """A conversation made up for the test, with most things that can go wrong."""
    call = lambda i, a, name="add": (i, name, a)
    uses = lambda i: json.dumps({"a": {"$result": i}})
    rows = [
        (1, 0, "user", "go", None, None),
        (1, 1, "assistant", None, [call("c", uses("b")), call("b", uses("a")), call("a", '{"b": 1.0, "a": 2}'), call("bad", '{"a": -1}'), call("no", "{")], None),
        (1, 2, "tool", "A", None, "a"), (1, 3, "tool", "B", None, "b"), (1, 4, "tool", "again", None, "a"), (1, 5, "tool", "?", None, "zz"), (1, 6, "tool", "?", None, None),
        (1, 7, "assistant", "x", [call("p", uses("q")), call("q", uses("p")), call("a", "{}", "other"), call("late", uses("never"))], None),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    got = sorted(chat.link_tool_calls(df, TOOLS).collect(), key=lambda r: (r.conv_id, r.turn, r.step, r.place))
    lines = [json.loads(r.line) for r in got]
    first = [x.get("id") or x.get("tool_call_id") for x, r in zip(lines, got) if r.turn == 1 and r.conv_id == 1]
    assert first == [None, "a", "a", "bad", "no", "b", "b", "c"]
    assert '"arguments":{"a":2,"b":1}' in next(r.line for r, x in zip(got, lines) if x.get("id") == "a")
    problems = {(r.turn, x.get("id") or x.get("tool_call_id"), r.kind): set(r.problems) for r, x in zip(got, lines)}
    assert problems[1, "bad", "call"] == {"a: out of range", "no result"}
    assert problems[1, "no", "call"] == {"arguments are no JSON", "no result"}
    assert problems[1, "a", "call"] == {"more than one result"} and problems[4, "a", "result"] == {"the call has another result"}
    assert problems[5, "zz", "result"] == problems[6, None, "result"] == {"result without a call"}
    assert "circular references" in problems[7, "p", "call"] and "repeated id" in problems[7, "a", "call"]
    assert "refers to an unknown or later call" in problems[7, "late", "call"]
    assert len(got) == 4 + 9 + 2 + 3 and chat.link_tool_calls(df.limit(0), TOOLS).count() == 0


def test_odd_arguments_and_schemas(spark):
    """Arguments made up for the test: half an emoji, huge numbers, and several allowed types."""
    tools = {"say": {"type": "object", "properties": {"a": {"type": ["string", "null"]}, "n": {"type": "integer"}}}}
    given = {"half": '{"a": "\\ud83d"}', "big": '{"n": 1' + "0" * 400 + "}", "bigger": '{"n": 1' + "0" * 5000 + "}", "null": '{"a": null}', "bad": '{"a": 1, "n": 1e999}'}
    rows = [(1, 1, "assistant", None, [(i, "say", a) for i, a in given.items()], None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    got = {json.loads(r.line).get("id"): r for r in chat.link_tool_calls(df, tools).collect()}
    wrong = {i: [p for p in got[i].problems if p != "no result"] for i in given}
    assert wrong["half"] == wrong["big"] == wrong["null"] == [] and wrong["bad"] and wrong["bigger"] == ["arguments are no JSON"]
    assert json.loads(got["half"].line)["arguments"] == {"a": "\ud83d"} and "\\ud83d" in got["half"].line
    for schema in ({"pattern": "x"}, {"properties": {"a": {"type": "text"}}}, {"items": {"maxLength": 3}}):
        with pytest.raises(ValueError):
            chat.link_tool_calls(df, {"say": schema})


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [1.0, 2.0]), (1, [70000.0, -3.0]), (2, [8e6, 8e6]), (3, [-8e6, 0.5]), (4, [0.25, float("-inf")])]
    scaled = neighbors.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 256)
    held = {r.vec_id: r.v for r in scaled.collect()}
    assert set(held) == {0, 1, 2, 3}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbors.nearest(scaled.filter("vec_id < 4"), scaled, 3).collect()}
    for q in held:
        scores = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)
        assert [got[q, n + 1] for n in range(3)] == [(i, -s) for s, i in scores]
    with pytest.raises(Exception, match="too large"):
        neighbors.scaled_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"), "vec_id", "embedding", 256).collect()


def test_canonical_json():
    assert chat.canonical({"b": [1.0, 2.5], "a": "é"}) == '{"a":"é","b":[1,2.5]}'
