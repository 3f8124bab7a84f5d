"""Chat formatting, web archives and code search: round trips and brute force on made-up rows."""

from __future__ import annotations

import glob
import hashlib
import re

import numpy as np

from tidewell.llm import chat, hamming_search, warc
from tidewell.llm.store import saved


def test_conversations_come_back_exactly(spark):
    # Made-up turns full of the template's own marks and backslashes.
    texts = ["plain", "</turn>", "\\</turn>", "\\\\<text>\\", "a\n</turn>\n<turn>assistant\n<text>b", "", None, "é</turn", "\\", "\n", "$1 \\1"]
    rows = [(i % 3, i, ["user", "assistant", None, "<text>odd\n"][i % 4], t, "x") for i, t in enumerate(texts * 2)]
    rows += [(7, None, "assistant", "same", "x"), (7, None, "assistant", "same", "x")]
    got = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    got = got.withColumn("turns", chat.parsed(got.formatted)).collect()
    assert {r.conv_id for r in got} == {0, 1, 2, 7}
    for r in got:
        own = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == r.conv_id]
        assert r.round_trip and [tuple(t) for t in r.turns] == own
        spans = [r.formatted[s.start : s.start + s.length] for s in r.loss_spans]
        assert len(spans) == sum(role == "assistant" for role, _ in own)
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_marks_inside_a_line_are_escaped(spark):
    # Made-up turns with the template's own marks in mid-line.
    texts = ["say </turn> ok", "a <turn>b", "a <text> b </turn>", r"\### Assistant: </turn> ok", "no mark"]
    rows = [(i, 0, "user", t) for i, t in enumerate(texts)]
    got = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(texts) and all(r.round_trip for r in got)
    for r in got:
        assert re.findall(r"(?<!\\)</?t(?:urn|ext)>", r.formatted) == ["<turn>", "<text>", "</turn>"]


def test_archives_round_trip_and_repeat(spark, tmp_path):
    """Many small shards and files; the same pages give the same bytes."""
    pages = [(i, f"http://host/{i} ä", f"<p>page {i % 40} é</p>" * 30) for i in range(120)]
    pages += [(200, None, None), (201, "http://x", ""), (202, "a\nb", "x" * 200_000), (3, "http://again", pages[3][2]), (None, "http://no-id", "only")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to int")
    names = []
    for run in ("one", "two"):
        folder = str(tmp_path / run)
        manifest = warc.write_archives(table, folder, shard_bytes=60_000, file_bytes=1_000)
        files = sorted(glob.glob(f"{folder}/*.warc.gz"))
        names.append([(f.rsplit("/", 1)[1], hashlib.sha1(open(f, "rb").read()).hexdigest()) for f in files])
        assert len(files) == manifest.count() > 3
    assert names[0] == names[1]
    got = warc.read_archives(manifest, folder).collect()
    assert len(got) == len(pages)
    smallest = {}
    for i, _, html in pages:
        if i is not None:
            smallest[html or ""] = min(i, smallest.get(html or "", i))
    stored = {r.page_id: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    source = {i: html or "" for i, _, html in pages}
    for r in got:
        html = source[r.page_id]
        assert r.payload_bytes == len(html.encode())
        assert stored[r.page_id if r.refers_to is None else r.refers_to] == html
        assert r.page_id is None or (r.page_id if r.refers_to is None else r.refers_to) == smallest[html]
    assert sum(r.record_type == "response" for r in got) == len(smallest) + 1
    empty = warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(150)] + [(2000, None), (2001, []), (2002, [float("nan")] * 16), (None, [1.0])]
    codes = saved(hamming_search.binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")), "codes")
    rows = codes.collect()
    ids, values = np.array([r.vec_id for r in rows]), np.array([r.code for r in rows]).view(np.uint64)
    got = {}
    for r in hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"), 10).collect():
        got.setdefault(r.vec_id, []).append((r["rank"], r.neighbour_id, r.distance))
    assert set(got) == {i for i in ids.tolist() if i % 50 == 0}
    for query, found in got.items():
        far = np.bitwise_count(values ^ values[ids == query][0]).astype(int)
        order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:10]
        assert sorted(found) == [(n + 1, ids[i], far[i]) for n, i in enumerate(order)]
    few = codes.where("vec_id < 3")
    assert hamming_search.nearest_codes(few, few, 10).count() == 6
    assert hamming_search.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0
