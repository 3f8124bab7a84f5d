"""Operators on small hand-written rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewell.functions import (
    crc32_partition,
    decode_utf8,
    draw_number,
    int32_key,
    normalise_uuid,
    time_uuid,
    uuid_time,
    uuid_version,
)
from tidewell.operators import keyed, lists, logs, records
from tidewell.operators.sequences import next_value, offset_bucket, ranked, running_max_before
from tidewell.sources.tables import MESSAGES, USER_CHANGES, USERS, stream_folder
from tidewell.streaming import jobs

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def _messages(spark, payloads, topic="app-logs"):
    """Log records with hand-written payloads: (second, bytes or None)."""
    rows = [
        (None, p, topic, 0, i, _at(sec), 0) for i, (sec, p) in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGES)


# Payloads written for these tests: field splitting, quotes, invalid bytes.
HAND_LINES = [
    (0, b"t0,INFO,start"),
    (3, b"t0,INFO,a,b"),
    (4, b"t0, INFO"),
    (5, b"heartbeat"),
    (6, b"t0,"),
    (7, b","),
    (8, None),
    (9, b'"a,b",c'),
    (10, b"t0,INFO"),
    (11, b"t\xff,WARN"),
]


def test_hand_written_lines_tumbling(spark):
    report = logs.log_level_report(_messages(spark, HAND_LINES))
    got = {(int(r.window_start.timestamp()), r.line) for r in report.collect()}
    assert got == {
        (0, "t0,INFO,2"),
        (0, "t0, INFO,1"),
        (0, "t0,,1"),
        (0, ",,1"),
        (0, '"a,b",1'),
        (10, "t0,INFO,1"),
        (10, "t�,WARN,1"),
    }


def test_hand_written_lines_sliding(spark):
    report = logs.log_level_report(_messages(spark, HAND_LINES), length="20 seconds", slide="10 seconds")
    rows = report.collect()
    assert len(rows) == 13
    t0 = {int(r.window_start.timestamp()): r.n for r in rows if (r.log_time, r.level) == ("t0", "INFO")}
    assert t0 == {-10: 2, 0: 3, 10: 1}


def test_split_keeps_empty_and_trailing_fields(spark):
    lines = spark.createDataFrame(
        [("a", 0, 0, "x,"), ("a", 0, 1, ",,"), ("a", 0, 2, "x,y\r")], "topic string, partition int, offset bigint, line string"
    )
    got = {r.offset: (r.field0, r.field1, r.n_fields) for r in logs.split_fields(lines).collect()}
    assert got == {0: ("x", "", 2), 1: ("", "", 3), 2: ("x", "y\r", 2)}


def test_decode_repairs_each_bad_sequence(spark):
    samples = [b"ok", b"\xff", b"a\xe2\x82b", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r.line for r in df.select(decode_utf8(F.col("v")).alias("line")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]


def test_restart_with_late_rows(spark):
    """Three runs on one checkpoint; a row far behind the others still counts."""
    staging = tempfile.mkdtemp(prefix="tidewell-late-")
    folder = tempfile.mkdtemp(prefix="tidewell-late-run-")
    offset = 0
    results = []
    for seconds in ([1, 2, 12], [13, 40], [3, 100]):
        rows = []
        for s in seconds:
            rows.append((None, b"t0,INFO", "app-logs", 0, offset, _at(s), 0))
            offset += 1
        spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(staging)
        out = jobs.log_level_report(stream_folder(spark, staging), folder)
        results.append({int(r.window_start.timestamp()): r.n for r in out.collect()})
    assert results[0] == {0: 2, 10: 1}
    assert results[1] == {0: 2, 10: 2, 40: 1}
    assert results[2] == {0: 3, 10: 2, 40: 1, 100: 1}


def test_routing_vectors(spark):
    keys = [0, 1, 2, 9999, -1, None]
    df = spark.createDataFrame([(k,) for k in keys], "k int").select(
        "k", int32_key(F.col("k")).alias("key")
    )
    got = {r.k: (bytes(r.key).hex() if r.key is not None else None, r.p, r.c)
           for r in df.select("k", "key", crc32_partition(F.col("key"), 6).alias("p"),
                              F.crc32("key").alias("c")).collect()}
    assert got[0] == ("00000000", 4, 558161692)
    assert got[1] == ("00000001", 2, 1447292810)
    assert got[2] == ("00000002", 0, 3477782064)
    assert got[9999] == ("0000270f", 0, 1799254248)
    assert got[-1] == ("ffffffff", 3, 4294967295)
    assert got[None][0] is None and got[None][1] == 0


def test_routing_spread(spark):
    keys = spark.range(10000).select(int32_key(F.col("id")).alias("key"))
    for n, spread in ((6, [1717, 1637, 1628, 1649, 1655, 1714]), (5, [1970, 1973, 2064, 1997, 1996])):
        counts = {r.p: r["count"] for r in keys.groupBy(crc32_partition(F.col("key"), n).alias("p")).count().collect()}
        assert [counts[p] for p in range(n)] == spread
    empty = spark.createDataFrame([(bytearray(b""),)], "key binary")
    assert empty.select(crc32_partition(F.col("key"), 6)).first()[0] == 0
    assert zlib.crc32(b"") == 0


def test_time_ids_and_draws(spark):
    df = spark.createDataFrame([(0,), (1,)], "k long").select(
        "k", F.timestamp_seconds(F.lit(1704067200) + F.col("k")).alias("ts")
    )
    got = df.select(
        "k",
        time_uuid(F.col("ts"), F.col("k")).alias("u"),
        draw_number(42, F.col("k")).alias("n"),
    ).collect()
    by_key = {r.k: (r.u, r.n) for r in got}
    assert by_key[0] == ("b4cc8000-a838-11ee-8000-000000000000", 2659)
    assert by_key[1] == ("b5651680-a838-11ee-8000-000000000001", 7291)
    back = spark.createDataFrame([(by_key[1][0].upper(),)], "raw string").select(
        uuid_version(normalise_uuid(F.col("raw"))).alias("v"),
        uuid_time(normalise_uuid(F.col("raw"))).alias("t"),
    ).first()
    assert back.v == 1 and back.t.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)


def test_parse_ids_edge_cases(spark):
    # Ids made up for the test: upper case, malformed, padded, version 4, null.
    raw = [
        "B4CC8000-A838-11EE-8000-000000000000",
        "not-a-uuid",
        " b4cc8000-a838-11ee-8000-000000000000",
        "b4cc8000-a838-11ee-8000-000000000000\n",
        "5d6e5f70-1c2b-4a3e-9f10-123456789abc",
        None,
    ]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = df.select(normalise_uuid(F.col("raw")).alias("n")).select(
        "n", uuid_version(F.col("n")).alias("v"), uuid_time(F.col("n")).alias("t")
    ).collect()
    assert got[0].n == raw[0].lower() and got[0].v == 1 and got[0].t is not None
    assert [r.n for r in got[1:4]] == [None, None, None]
    assert got[4].v == 4 and got[4].t is None
    assert got[5].n is None


# User ids made up for the test.
A = "b4cc8000-a838-11ee-8000-000000000000"
B = "b5651680-a838-11ee-8000-000000000001"


def _base(spark, rows=((A, "f 1", "l 1"),)):
    return spark.createDataFrame(list(rows), USERS)


def _changes(spark, changes):
    rows = [
        (i, k, op, f, l, assigned, seq, _at(seq))
        for i, (k, op, f, l, assigned, seq) in enumerate(changes)
    ]
    return spark.createDataFrame(rows, USER_CHANGES)


def _apply(spark, base, changes):
    valid = keyed.valid_changes(_changes(spark, changes))
    return {r.id: (r.firstname, r.lastname) for r in keyed.merge_changes(base, valid).collect()}


def test_keyed_mutations(spark):
    base = _base(spark)
    both = ["firstname", "lastname"]
    assert _apply(spark, base, [(A, "insert", "f 2", "l 2", both, 1), (A, "insert", "f 2", "l 2", both, 2)]) == {A: ("f 2", "l 2")}
    assert _apply(spark, base, [(A, "insert", "f 3", "l 3", both, 2), (A, "insert", "f 2", "l 2", both, 1)]) == {A: ("f 3", "l 3")}
    assert _apply(spark, base, [(A, "update", "xyz", None, ["firstname"], 1)]) == {A: ("xyz", "l 1")}
    assert _apply(spark, base, [(B, "update", "xyz", None, ["firstname"], 1)]) == {A: ("f 1", "l 1"), B: ("xyz", None)}
    assert _apply(spark, base, [(A, "update", None, None, ["lastname"], 1)]) == {A: ("f 1", None)}
    assert _apply(spark, base, [(None, "insert", "f", "l", both, 1)]) == {A: ("f 1", "l 1")}
    assert _apply(spark, base, [(A.upper(), "update", "up", None, ["firstname"], 1)]) == {A: ("up", "l 1")}
    unchanged = keyed.update_where(base, F.col("firstname") == "xyz", {"lastname": F.lit("abc")})
    assert [(r.lastname, r.changed) for r in unchanged.collect()] == [("l 1", False)]
    with pytest.raises(ValueError):
        keyed.update_where(base, F.lit(True), {"id": F.lit("x")})


def test_merge_names_the_kind_of_change(spark):
    base = _base(spark, [(A, "f 1", "l 1")])
    same = keyed.valid_changes(_changes(spark, [(A, "update", "f 1", None, ["firstname"], 1)]))
    assert [r.kind for r in keyed.merge_changes(base, same, change="kind").collect()] == [None]
    other = [(A, "update", None, None, ["firstname"], 1), (B, "insert", None, None, ["firstname"], 2)]
    merged = keyed.merge_changes(base, keyed.valid_changes(_changes(spark, other)), change="kind")
    assert {r.id: r.kind for r in merged.collect()} == {A: "modified", B: "inserted"}


def test_column_history_across_buckets(spark):
    changes = [
        (A, "update", None, "l 2", ["lastname"], 5),
        (A, "update", None, "l 2", ["lastname"], 6),
        (A, "update", None, None, ["lastname"], 30),
        (A, "update", None, "l 1", ["lastname"], 31),
        (B, "update", None, "x", ["lastname"], 7),
        (B, "update", None, None, ["firstname"], 50),
        (B, "update", "f", None, ["firstname"], 51),
    ]
    valid = keyed.valid_changes(_changes(spark, changes))
    expected = {
        (A, "firstname"): ["f 1"],
        (A, "lastname"): ["l 1", "l 2", None, "l 1"],
        (B, "firstname"): [None, "f"],
        (B, "lastname"): ["x"],
    }
    for width, whole in ((1, 0), (10, 0), (1000, 0), (1, 3), (1, 1 << 16)):
        got = {}
        history = keyed.column_history(_base(spark), valid, bucket_width=width, whole=whole)
        for r in sorted(history.collect(), key=lambda r: r.step):
            assert r.step == len(got.setdefault((r.id, r.column_name), []))
            got[r.id, r.column_name].append(r.value)
        assert got == expected


def test_column_history_of_copies_and_odd_rows(spark):
    # Rows made up for the test: copies, a repeated and a null id, a change without seq.
    both = ["firstname", "lastname"]
    changes = _changes(spark, [
        (A, "insert", "f 2", None, both, 5),
        (A.upper(), "update", "f 3", None, ["firstname"], 6),
        (B, "update", "f 9", None, ["firstname"], 8),
        (None, "insert", "f", "l", both, 7),
    ]).withColumn("seq", F.nullif("seq", F.lit(8)))
    copied = changes.unionByName(changes).unionByName(changes)
    base = spark.createDataFrame([(A, "f 1", None), (A, "f 1", None), (None, "f", "l")], "id string, firstname string, lastname string")
    expected = {
        (A, "firstname", 0, "f 1"), (A, "firstname", 1, "f 2"), (A, "firstname", 2, "f 3"), (A, "lastname", 0, None),
        (B, "firstname", 0, "f 9"), (B, "lastname", 0, None),
    }
    for whole in (0, 1 << 16):
        rows = keyed.column_history(base, keyed.valid_changes(copied, copies=True), whole=whole).collect()
        assert {(r.id, r.column_name, r.step, r.value) for r in rows} == expected and len(rows) == len(expected)


def test_change_reasons(spark):
    # A change log made up for the test: one change per rejection reason.
    changes = _changes(
        spark,
        [
            (None, "insert", "f", "l", ["firstname"], 1),
            (" " + A, "insert", "f", "l", ["firstname"], 2),
            (A, "delete", "f", "l", ["firstname"], 3),
            (A, "update", "f", "l", ["id"], 4),
            (A, "update", "f", "l", [], 5),
            (A, "update", "f", "l", ["nickname"], 6),
            (A, "update", "f", "l", ["lastname"], 7),
        ],
    )
    got = [r.reason for r in keyed.validate_changes(changes).orderBy("change_id").collect()]
    assert got == ["null_id", "malformed_id", "bad_op", "key_assigned", "empty_assignment", "unknown_column", None]


def test_empty_table(spark):
    empty = spark.createDataFrame([], USERS)
    assert keyed.first_row(empty).count() == 0
    assert empty.agg(F.count(F.lit(1))).first()[0] == 0


def _brute_rank(rows, descending):
    order = sorted(rows, key=lambda r: (r[0], r[1]), reverse=descending)
    return {r: i for i, r in enumerate(order)}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3)), min_size=1, max_size=60, unique=True),
    st.sampled_from([1, 2, 7, 64]),
)
def test_ranked_matches_brute_force_for_any_bucket(spark, pushes, width):
    df = spark.createDataFrame([("k", s, w) for s, w in pushes], "list_key string, seq long, writer int")
    for descending in (False, True):
        got = ranked(df, ["list_key"], ["seq", "writer"], offset_bucket("seq", width), descending=descending)
        expected = _brute_rank(pushes, descending)
        assert {(r.seq, r.writer): r.pos for r in got.collect()} == expected


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(0, 200), min_size=1, max_size=60), st.sampled_from([1, 3, 16, 1024]))
def test_next_and_running_max_match_brute_force(spark, offsets, width):
    offsets = sorted(offsets)
    rng = random.Random(len(offsets))
    stamps = {o: rng.randint(0, 1000) for o in offsets}
    df = spark.createDataFrame([("t", 0, o, stamps[o]) for o in offsets], "topic string, partition int, offset long, v long")
    nxt = next_value(df, ["topic", "partition"], "offset", offset_bucket("offset", width))
    assert {r.offset: r.next for r in nxt.collect()} == {o: (offsets[i + 1] if i + 1 < len(offsets) else None) for i, o in enumerate(offsets)}
    seen = running_max_before(df, ["topic", "partition"], "offset", "v", offset_bucket("offset", width))
    expected = {o: (max(stamps[p] for p in offsets[:i]) if i else None) for i, o in enumerate(offsets)}
    assert {r.offset: r.seen for r in seen.collect()} == expected


def test_list_positions_shift_on_push_and_keep_duplicates(spark):
    rows = [("L", 1, 0, "ping"), ("L", 2, 0, "ping"), ("L", 1, 1, "v.1.1"), ("M", 1, 0, "x")]
    df = spark.createDataFrame(rows, "list_key string, writer int, seq long, value string")
    first = {(r.list_key, r.writer, r.seq): r.position for r in lists.list_positions(df, bucket_width=1).collect()}
    assert first == {("L", 1, 1): 0, ("L", 2, 0): 1, ("L", 1, 0): 2, ("M", 1, 0): 0}
    more = df.unionByName(spark.createDataFrame([("L", 2, 1, "ping")], df.schema))
    second = {(r.list_key, r.writer, r.seq): r.position for r in lists.list_positions(more, bucket_width=1).collect()}
    assert second[("L", 2, 1)] == 0
    assert all(second[k] == v + 1 for k, v in first.items() if k[0] == "L")
    head = lists.list_head_range(more, 0, 1).collect()
    assert sorted((r.list_key, r.position) for r in head) == [("L", 0), ("L", 1), ("M", 0)]


def test_gaps_and_late_rows_across_buckets(spark):
    offs = [3, 4, 7, 8, 9, 15, 20]
    times = [10, 11, 12, 2, 13, 1, 30]
    rows = [(None, None, "t", 0, o, _at(s), 0) for o, s in zip(offs, times)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, MESSAGES)
    gaps = records.offset_gaps(df, bucket_width=2).collect()
    assert sorted((r.gap_start, r.gap_end, r.size) for r in gaps) == [(5, 6, 2), (10, 14, 5), (16, 19, 4)]
    late = records.late_records(df, delay_seconds=5, bucket_width=2).collect()
    assert sorted((r.offset, r.lateness_s) for r in late) == [(8, 10.0), (15, 12.0)]


def test_kafka_starting_offsets(spark):
    import json

    from tidewell.sources import kafka_starting_offsets

    starts = spark.createDataFrame([("a", 0, 23), ("a", 1, 7)], "topic string, partition int, start long")
    parts = spark.createDataFrame([("a", 0), ("a", 1), ("a", 2), ("b", 0)], "topic string, partition int")
    assert json.loads(kafka_starting_offsets(starts)) == {"a": {"0": 23, "1": 7}}
    assert json.loads(kafka_starting_offsets(starts, parts)) == {"a": {"0": 23, "1": 7, "2": -2}, "b": {"0": -2}}


def test_replaying_the_change_log_changes_nothing(spark):
    from tests.conftest import bag, data_dir
    from tidewell.sources.tables import read_table

    users = read_table(spark, data_dir("odd"), "app_users")
    valid = keyed.valid_changes(read_table(spark, data_dir("odd"), "user_changes"))
    once = keyed.merge_changes(users, valid)
    twice = keyed.merge_changes(once, valid)
    cols = ["id", "firstname", "lastname"]
    assert bag(once.collect(), cols) == bag(twice.collect(), cols)


# User ids made up for the test.
KEYS = [
    "00000000-0000-1000-8000-000000000001",
    "00000000-0000-1000-8000-000000000002",
    "00000000-0000-1000-8000-000000000003",
]
change_strategy = st.tuples(
    st.sampled_from(KEYS),
    st.sampled_from(["insert", "update"]),
    st.sampled_from(["f a", "f b", None]),
    st.sampled_from(["l a", "l b", None]),
    st.sampled_from([["firstname"], ["lastname"], ["firstname", "lastname"]]),
    st.integers(0, 4),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(change_strategy, max_size=12))
def test_merge_equals_applying_changes_one_by_one(spark, changes):
    base_rows = [(KEYS[0], "f 0", "l 0")]
    table = {k: {"firstname": f, "lastname": l} for k, f, l in base_rows}
    ordered = sorted(enumerate(changes), key=lambda ic: (ic[1][5], ic[0]))
    for _, (k, op, f, l, assigned, _) in ordered:
        row = dict(table.get(k, {"firstname": None, "lastname": None}))
        for col in ("firstname", "lastname") if op == "insert" else assigned:
            row[col] = {"firstname": f, "lastname": l}[col]
        table[k] = row
    got = _apply(spark, _base(spark, base_rows), changes)
    assert got == {k: (v["firstname"], v["lastname"]) for k, v in table.items()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=12), min_size=1, max_size=40), st.integers(1, 12))
def test_crc32_routing_matches_zlib_for_any_key(spark, keys, partitions):
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "key binary")
    got = [r.p for r in df.select(crc32_partition(F.col("key"), partitions).alias("p")).collect()]
    assert got == [zlib.crc32(k) % partitions if k else 0 for k in keys]


def test_hot_keys_break_ties_by_unsigned_key_bytes(spark):
    keys = [b"\x80", b"\x7f", b"", b"\x7f\x00", b"\xff\xff\xff\xff", b"\x00\x00\x00\x01", None]
    rows = [(bytearray(k) if k is not None else None, b"v", "t", 0, i, _at(i), 0) for i, k in enumerate(keys)]
    top = records.hot_keys_top(spark.createDataFrame(rows, MESSAGES), k=3).orderBy("rank").collect()
    assert [(r.rank, r.key_hex, r.n) for r in top] == [(1, "", 1), (2, "00000001", 1), (3, "7F", 1)]
    assert all(abs(r.share - 1 / 7) < 1e-12 for r in top)


def test_partition_values_keep_their_type(spark):
    from tidewell.sources.writers import write_version

    df = spark.createDataFrame([("2024", 1), ("2025", 2)], "topic string, n int")
    stored = write_version(df, tempfile.mkdtemp(prefix="tidewell-version-") + "/v", ["topic"])
    assert sorted(map(tuple, stored.collect())) == [("2024", 1), ("2025", 2)]


def test_ids_are_found_in_any_spelling(spark):
    low, other = "00ab12cd-0000-1000-8000-00000000beef", "f0ab12cd-0000-1000-8000-00000000beef"
    stored = [low, low.upper(), low.replace("ab", "aB"), other, low + " ", "", None, low.replace("ab", "ac")]
    base = spark.createDataFrame([(i, n) for n, i in enumerate(stored)], "id string, n int")

    def found(*ids):
        return sorted(r.n for r in keyed.filter_by_keys(base, ids).collect())

    assert found(low) == found(low.upper(), low, None) == [0, 1, 2]
    assert found(low.replace("cd", "Cd"), other) == [0, 1, 2, 3]
    assert found() == found(None, "", low + "\n", "x") == []
