"""Queries without a SQL statement, checked against plain Python over the same rows.

The odd tables carry nulls, repeated rows, repeated keys, invalid UTF-8 and
lagging timestamps, so every rule of the jobs is exercised.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import bag, data_dir
from tidewell.plans import logs, publishing, readers, users

HOUR_US = 3_600_000_000


def _table(name: str, dataset: str = "odd"):
    return pq.read_table(f"{data_dir(dataset)}/{name}.parquet").to_pylist()


def _us(ts) -> int:
    return round(ts.timestamp() * 1_000_000)


@pytest.fixture(scope="module")
def records():
    """Distinct message records of the odd tables, as dicts."""
    seen = {}
    for r in _table("topic_messages"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _parsed(records):
    out = []
    for r in records:
        if r["topic"] != "app-logs":
            continue
        line = _decode(r["value"])
        if line is None or "," not in line:
            continue
        f = line.split(",")
        out.append((r, f[0], f[1]))
    return out


def test_decode_payloads(spark):
    got = logs.decode_payloads(spark, data_dir("odd"))
    expected = Counter()
    for r in _table("topic_messages"):
        v = r["value"]
        line = _decode(v)
        bad = None
        if v is not None:
            try:
                bytes(v).decode("utf-8")
                bad = False
            except UnicodeDecodeError:
                bad = True
        expected[(r["topic"], r["partition"], r["offset"], line, bad)] += 1
    assert bag(got.collect(), got.columns) == expected


def test_filter_and_split(spark, records):
    kept = {(r["topic"], r["partition"], r["offset"]): _decode(r["value"]) for r, _, _ in _parsed(records)}
    got = logs.filter_contains(spark, data_dir("odd"))
    assert bag(got.collect(), got.columns) == Counter((*k, v) for k, v in kept.items())
    split = logs.split_fields(spark, data_dir("odd"))
    expected = Counter()
    for k, line in kept.items():
        f = line.split(",")
        expected[(*k, f[0], f[1], len(f))] += 1
    assert bag(split.collect(), split.columns) == expected


def test_count_by_key(spark, records):
    expected = Counter((a, b) for _, a, b in _parsed(records))
    got = logs.count_by_key(spark, data_dir("odd"))
    assert {(r.log_time, r.level): r.n for r in got.collect()} == dict(expected)


def test_flagship_stream_equals_batch_and_brute_force(spark, records):
    expected = Counter()
    for r, a, b in _parsed(records):
        expected[(_us(r["timestamp"]) // 10_000_000 * 10_000_000, a, b)] += 1
    for job in (logs.log_level_report, logs.log_level_report_batch):
        got = job(spark, data_dir("odd"))
        rows = got.collect()
        assert {(_us(r.window_start), r.log_time, r.level): r.n for r in rows} == dict(expected)
        for r in rows:
            assert _us(r.window_end) - _us(r.window_start) == 10_000_000
            assert r.line == f"{r.log_time},{r.level},{r.n}"


def test_tumbling_and_sliding(spark, records):
    tumbling = Counter()
    sliding = Counter()
    for r, a, b in _parsed(records):
        t = _us(r["timestamp"])
        start = t // HOUR_US * HOUR_US
        tumbling[(start, a, b)] += 1
        for k in range(3):
            sliding[(start - k * HOUR_US, a, b)] += 1
    got = logs.tumbling_count(spark, data_dir("odd"))
    assert {(_us(r.window_start), r.log_time, r.level): r.n for r in got.collect()} == dict(tumbling)
    got = logs.sliding_sum(spark, data_dir("odd"))
    rows = got.collect()
    assert {(_us(r.window_start), r.log_time, r.level): r.total for r in rows} == dict(sliding)
    assert all(_us(r.window_end) - _us(r.window_start) == 3 * HOUR_US for r in rows)


def test_error_rate_and_level_share(spark, records):
    per_minute = defaultdict(lambda: [0, 0])
    per_hour = Counter()
    hour_total = Counter()
    for r, _, level in _parsed(records):
        t = _us(r["timestamp"])
        m = per_minute[t // 60_000_000 * 60_000_000]
        m[0] += 1
        m[1] += level in ("ERROR", "FATAL")
        per_hour[(t // HOUR_US * HOUR_US, level)] += 1
        hour_total[t // HOUR_US * HOUR_US] += 1
    got = logs.stream_error_rate(spark, data_dir("odd")).collect()
    assert {_us(r.window_start): (r.n_lines, r.n_error) for r in got} == {
        k: tuple(v) for k, v in per_minute.items()
    }
    assert all(abs(r.rate - r.n_error / r.n_lines) < 1e-12 for r in got)
    shares = logs.level_share_by_hour(spark, data_dir("odd")).collect()
    assert {(_us(r.hour), r.level): r.n for r in shares} == dict(per_hour)
    for r in shares:
        assert abs(r.share - r.n / hour_total[_us(r.hour)]) < 1e-12


def _crc_route(key, n):
    if key is None or len(key) == 0:
        return 0
    return zlib.crc32(bytes(key)) % n


def _specs():
    return {s["topic"]: s for s in _table("topic_specs")}


def _count_at(spec, ts):
    if spec["grown_at"] is not None and spec["grown_to"] is not None and ts >= spec["grown_at"]:
        return spec["grown_to"]
    return spec["partitions"]


def _known_requests():
    specs = _specs()
    once = {}
    for r in _table("publish_requests"):
        once.setdefault(r["request_id"], r)
    return specs, [r for r in once.values() if r["topic"] in specs]


def _int32(k):
    return None if k is None else (k & 0xFFFFFFFF).to_bytes(4, "big")


def _numbered(rows, partition_of, start=lambda t, p: 0):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["topic"], partition_of(r))].append(r)
    out = {}
    for (t, p), rs in groups.items():
        rs.sort(key=lambda r: (r["requested_at"], r["request_id"]))
        for i, r in enumerate(rs):
            out[r["request_id"]] = (t, p, start(t, p) + i)
    return out


def test_publish_keyed_and_numbering(spark):
    specs, known = _known_requests()

    def part(r):
        return _crc_route(_int32(r["msg_key"]), _count_at(specs[r["topic"]], r["requested_at"]))

    numbered = _numbered(known, part)
    got = publishing.publish_keyed(spark, data_dir("odd")).collect()
    assert len(got) == len(known)
    by_id = {r["request_id"]: r for r in known}
    for g in got:
        r = by_id[g.request_id]
        t, p, o = numbered[g.request_id]
        assert (g.topic, g.partition, g.offset) == (t, p, o)
        assert (bytes(g.key) if g.key is not None else None) == _int32(r["msg_key"])
        payload = r["payload"]
        assert (bytes(g.value) if g.value is not None else None) == (
            None if payload is None else payload.encode("utf-8")
        )
        assert g.report == f"Delivered '{payload or ''}' to '{t} [[{p}]] @{o}'"
    pos = publishing.number_per_partition(spark, data_dir("odd")).collect()
    assert {r.request_id: (r.topic, r.partition, r.pos) for r in pos} == numbered


def test_publish_to_partition(spark):
    specs, known = _known_requests()
    delivered = [r for r in known if r["request_id"] % 5 < _count_at(specs[r["topic"]], r["requested_at"])]
    numbered = _numbered(delivered, lambda r: r["request_id"] % 5)
    got = publishing.publish_to_partition(spark, data_dir("odd")).collect()
    assert len(got) == len(known)
    for g in got:
        if g.request_id in numbered:
            assert (g.status, (g.topic, g.partition, g.offset)) == ("delivered", numbered[g.request_id])
            assert g.report.startswith("Delivered '")
        else:
            assert (g.status, g.offset, g.report) == ("failed", None, "Delivery failed: unknown partition")
            assert g.partition == g.request_id % 5


def test_append_publish(spark, records):
    specs, known = _known_requests()
    ends = Counter()
    for r in records:
        key = (r["topic"], r["partition"])
        ends[key] = max(ends[key], r["offset"] + 1)

    def part(r):
        return _crc_route(_int32(r["msg_key"]), _count_at(specs[r["topic"]], r["requested_at"]))

    numbered = _numbered(known, part, start=lambda t, p: ends.get((t, p), 0))
    got = publishing.append_publish(spark, data_dir("odd")).collect()
    assert {r.request_id: (r.topic, r.partition, r.offset) for r in got} == numbered


def _valid_changes():
    import re

    pattern = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
    once = {}
    for c in _table("user_changes"):
        once.setdefault(c["change_id"], c)
    valid = []
    for c in once.values():
        a = c["assigned"] or []
        if (
            c["id"] is not None
            and pattern.fullmatch(c["id"])
            and c["op"] in ("insert", "update")
            and "id" not in a
            and a
            and all(x in ("firstname", "lastname") for x in a)
        ):
            valid.append(dict(c, norm=c["id"].lower()))
    return valid


def _fold(table, changes):
    for c in sorted(changes, key=lambda c: (c["seq"], c["change_id"])):
        row = dict(table.get(c["norm"], {"firstname": None, "lastname": None}))
        cols = ("firstname", "lastname") if c["op"] == "insert" else c["assigned"]
        for col in cols:
            row[col] = c[col]
        table[c["norm"]] = row
    return table


def test_apply_change_batches(spark):
    table = {u["id"]: {"firstname": u["firstname"], "lastname": u["lastname"]} for u in _table("app_users")}
    by_day = defaultdict(list)
    for c in _valid_changes():
        by_day[c["changed_at"].date().isoformat()].append(c)
    expected = {}
    for day in sorted(by_day):
        before = {k: dict(v) for k, v in table.items()}
        table = _fold(table, by_day[day])
        inserted = len(set(table) - set(before))
        modified = sum(1 for k in before if table[k] != before[k])
        expected[day] = (len(table), inserted, modified)
    got = users.apply_change_batches(spark, data_dir("odd")).collect()
    assert {r.day.isoformat(): (r.rows_after, r.inserted, r.modified) for r in got} == expected
    final = users.apply_user_changes(spark, data_dir("odd")).collect()
    assert {r.id: {"firstname": r.firstname, "lastname": r.lastname} for r in final} == table


def test_generate_users(spark):
    import datetime as dt
    import uuid

    n = len(_table("app_users"))
    got = users.generate_users(spark, data_dir("odd")).collect()
    assert len(got) == n
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for r in got[:50]:
        t = round((start + dt.timedelta(seconds=r.row_key)).timestamp() * 1_000_000) * 10 + 122192928000000000
        expected = uuid.UUID(fields=(t & 0xFFFFFFFF, (t >> 32) & 0xFFFF, 0x1000 | (t >> 48), 0x80, 0x00, r.row_key))
        assert r.id == str(expected)
        k = 1 + int(hashlib.md5(f"42:{r.row_key}".encode()).hexdigest()[:8], 16) % 9999
        assert (r.firstname, r.lastname) == (f"f {k}", f"l {k}")


def test_approx_distinct_lines_per_hour(spark):
    lines = defaultdict(set)
    for r in _table("topic_messages"):
        if r["topic"] == "app-logs" and r["value"] is not None:
            lines[_us(r["timestamp"]) // HOUR_US * HOUR_US].add(_decode(r["value"]))
    got = {_us(r.hour): r.approx_lines for r in logs.approx_distinct_lines_per_hour(spark, data_dir("odd")).collect()}
    assert set(got) == set(lines)
    for hour, exact in lines.items():
        assert abs(got[hour] - len(exact)) <= 0.05 * len(exact)


def test_bounded_runs(spark, records):
    app = {(r["topic"], r["partition"], r["offset"]) for r in records if r["topic"] == "app-logs"}
    got = readers.pause_resume(spark, data_dir("odd")).collect()
    assert Counter((r.topic, r.partition, r.offset) for r in got) == Counter(app)
    assert all(r.run == (2 if r.partition == 1 else 1) for r in got)

    got = readers.incremental_consume_runs(spark, data_dir("odd")).collect()
    everything = {(r["topic"], r["partition"], r["offset"]) for r in records}
    assert Counter((r.topic, r.partition, r.offset) for r in got) == Counter(everything)
    last = {}
    for r in sorted(got, key=lambda r: (r.topic, r.partition, r.offset)):
        assert r.run >= last.get((r.topic, r.partition), 0)
        last[(r.topic, r.partition)] = r.run
    assert len({r.run for r in got}) >= 2
