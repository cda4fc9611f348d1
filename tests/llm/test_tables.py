"""Archives, articles, quality, vector search and tool calls.  All rows are made up for the tests."""

import base64
import gzip
import hashlib
import json
import time

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import archives, products, quality
from marquee.llm.articles import main_text
from marquee.llm.tool_calls import link_tool_calls


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>é</p>\r\n\r\n"), (2, None, None), (3, "http://b/ x", "<p>é</p>\r\n\r\n"), (4, "", ""), (None, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives.write_archives(pages, f"{tmp_path}/in", "page_id", "url", "html")
    assert archives.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out") == 5
    found = {r.id: r for r in archives.read_archives(spark, f"{tmp_path}/out").collect()}
    assert {r.id: r for r in archives.read_archives(spark, f"{tmp_path}/out", batch_bytes=10).collect()} == found
    latest = {"1": "3", "2": "4"}
    for i, _, html in rows:
        row, payload = found[None if i is None else str(i)], (html or "").encode()
        assert row.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert row.refers_to == latest.get(row.id) and (row.type == "revisit") == (row.id in latest)
        assert row.payload == (None if row.id in latest else html or "")
    for name in (tmp_path / "out").glob("*.index.json"):  # every record is a gzip member of its own
        data = name.with_name(name.name.replace(".index.json", ".warc.gz")).read_bytes()
        for entry in map(json.loads, name.read_text().splitlines()):
            assert gzip.decompress(data[entry["offset"]:entry["offset"] + entry["length"]]).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain  text", "plain text"), ("<nav><a href=x>Home</a></nav>", ""),
    ("<body><header>Site</header><article><h1>T &amp; U</h1><p>One, <b>t</b>wo<br>three<p>Four<ul><li>five</ul></article>"
     "<div class='comments'><p>Nice, very nice, really nice indeed.</p></div>", "T & U One, two three Four five"),
    ("<div><div class=sidebar>Links</div><div><p>Long text, with commas, here.</p><p>Short</p></div></div></b></p>",
     "Long text, with commas, here. Short"),
    ("<article><p>a<script>if (1 < 2) x='</p>'</script>b<!-- c --></p>", "ab"),
    ("<div class='layout has-sidebar'><article><p>One, two.</p></article><div class=sidebar><p>Links</p></div></div>", "One, two."),
    ("<div class='elementor-widget'><p>One, two.</p></div><div class='elementor-widget'><p>Three, four.</p></div>",
     "One, two. Three, four."),
    ("<div class=widget><main><p>One, two.</p></main></div><div class=widget><p>Three</p></div>", "One, two."),
    ("<form id=page><div class=banner><p>One, two, three.</p></div><div class=menu><p>Menu</p></div></form>", "One, two, three."),
    ("<div><p>One, two.</p></div><div id=comments><p>A comment, longer than the text.</p></div>", "One, two."),
    ("<article><h1>One</h1><div class=notice><p>Two, three.</p></div></article>", "One Two, three."),
    ("<div><ul><li><a href=x>Home</a></ul><div><div><p>One, two.</p></div></div><div><div><p>Three, four.</p></div></div>"
     "<div><div><p>Five, six.</p></div></div></div>", "One, two. Three, four. Five, six."),
    ("<div><div><div><p>One, two, three, four.</p><p>Five.</p></div></div><div><a href=x>A list of many links</a><div><p>Six.</p>"
     "</div></div></div>", "One, two, three, four. Five. Six."),
    ("<div class=ad>Buy</div><footer><p>Some site</p></footer>", "")])
def test_main_text(page, text):
    assert main_text(page) == text


def test_broken_markup_takes_linear_time():
    start = time.monotonic()
    for part in ('<p class="', '<p class="><', "<!", "<p>x, y", "<a "):
        main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30


def test_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-40, 40, 8).tolist()) for i in range(300)] + [(300, None), (301, [1, None]), (None, [1] * 8)]
    rows += [(302, rows[0][1]), (0, rows[0][1]), (320, [1] * 7), (303, [])]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = [tuple(r) for r in products.top_products(table.where("id % 20 = 0"), table, "id", "v", k=7, leading=3, shard_rows=50)
             .orderBy("query_id", "rank").collect()]
    good = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and len(v) == 8}
    expected = []
    for q, v in sorted(good):
        if q % 20 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in good if i != q)[:7]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected


def test_quality_of_held_out_texts(spark):
    good = [(f"The {a} saw a {b} near the old mill, and went home.", 1) for a in ("cat", "man", "girl") for b in ("dog", "bird", "cow", "hat")]
    bad = [(f"{t[0].replace(' ', '$$$ ')} | | |", 0) for t in good]
    rows = spark.createDataFrame(good + bad + [(None, None)], "text string, label int")
    voters = quality.fit(rows, "text", "label", neighbours=3)
    asked = spark.createDataFrame([("A small boat came over the lake, slowly.",), ("Buy$$$ now$$$ | | cheap$$$ |",), ("",), (None,)], "text string")
    scores = [r.score for r in quality.score(asked, voters).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality.score(asked, quality.fit(rows.where("false"), "text", "label")).collect()} == {0.5}


def test_quality_tells_words_apart(spark):
    def texts(words):
        return [f"The {a} {b} the {c} today." for a in words for b in words for c in words if a != b != c]

    # Made-up spam and prose of the same character pattern.
    good, bad = texts(["river", "stone", "cloud", "field"]), texts(["cheap", "pills", "order", "bonus"])
    rows = [(t, 1) for t in good[1:]] + [(t, 0) for t in bad[1:]]
    voters = quality.fit(spark.createDataFrame(rows, "text string, label int"), "text", "label", neighbours=5)
    scores = voters.score(pa.array([good[0], bad[0]]))
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_tool_calls(spark):
    call = lambda i, name, arguments: {"id": i, "name": name, "arguments": arguments}
    calls = [call("b", "add", '{"y": 2, "x": "${a}"}'), call("a", "add", '{"x": "1"}'), call("c", "add", '{"x": 1}'),
             call("d", "add", '{"x": "1"} tail'), call("e", "none", "{}"), call("f", "add", '{"x": "${g}"}'),
             call("g", "add", '{"x": "${f}"}'), call("h", "add", '{"x": "1"}'), call("i", "add", '{"x": "1", "z": 1}'),
             call(None, "add", '{"x": "1"}')]
    rows = [(1, 1, "assistant", None, calls, None)] + [(1, 2 + k, "tool", f"result {i}", None, i) for k, i in enumerate("abcdefgiz")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, "
                                           "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    schemas = spark.createDataFrame([("add", "x", "string", True), ("add", "y", "integer", False)],
                                    "name string, field string, type string, required boolean")
    found = {r.call_id: r for r in link_tool_calls(messages, schemas).collect()}
    assert {i: r.status for i, r in found.items()} == {
        "a": "linked", "b": "linked", "c": "bad_arguments", "d": "bad_json", "e": "unknown_tool", "f": "circular", "g": "circular",
        "h": "no_result", "i": "bad_arguments", "z": "no_call", None: "no_result"}
    assert (found["a"].step, found["b"].step, found["c"].problem, found["i"].problem) == (0, 1, "x", "z")
    assert found["b"].json == '{"arguments":{"x":"${a}","y":2},"id":"b","name":"add","result":"result b"}'
