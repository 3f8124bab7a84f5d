"""Log entries, incidents, wordings, keyed tables, sessions and rebuilt topics against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import bag, data_dir
from tidewell.operators import entries as entry_ops
from tidewell.plans import entries, publishing
from tidewell.sources.tables import MESSAGES, stream_folder
from tidewell.streaming import feeds

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    return request.param


def _records(dataset):
    rows = pq.read_table(f"{data_dir(dataset)}/topic_messages.parquet").to_pylist()
    return list({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values())


def _entries(records):
    out = []
    for r in records:
        if r["topic"] != "app-logs" or r["value"] is None:
            continue
        parts = [p.strip(" \t\r\n") or None for p in r["value"].decode("utf-8", "replace").split(",", 3)]
        time, level, service, message = parts + [None] * (4 - len(parts))
        if not level or not time or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", time):
            continue
        try:
            at = dt.datetime.strptime(time, "%Y-%m-%d %H:%M")
        except ValueError:
            continue
        out.append((r["topic"], r["partition"], r["offset"], at, level.upper(), service, message, at.date()))
    return out


def _rows(columns, tuples):
    return bag([dict(zip(columns, t)) for t in tuples], columns)


def test_log_archive(spark, dataset):
    folder = tempfile.mkdtemp(prefix="tidewell-archive-")
    got = entries.log_archive(spark, data_dir(dataset), folder)
    records = _records(dataset)
    assert bag(got.collect(), got.columns) == _rows(got.columns, _entries(records))
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert rejected.where("error is null").isEmpty()
    assert rejected.count() + got.count() == sum(r["topic"] == "app-logs" for r in records)


def test_log_message_shapes(spark, dataset):
    seen = defaultdict(list)
    for *_, at, level, service, message, _day in _entries(_records(dataset)):
        if service and message:
            seen[service, level, re.sub("[0-9]+", "#", message)].append(at)
    got = entries.log_message_shapes(spark, data_dir(dataset))
    assert bag(got.collect(), got.columns) == _rows(got.columns, [(*k, len(v), min(v), max(v)) for k, v in seen.items()])


def _incidents(found):
    minutes = defaultdict(lambda: defaultdict(list))
    for *_, at, level, service, _message, _day in found:
        if service:
            minutes[service][at].append(level in ("ERROR", "FATAL"))
    out = []
    for service, by_minute in minutes.items():
        bad = sorted(t for t, e in by_minute.items() if sum(e) >= 2 and 5 * sum(e) >= len(e))
        runs = []
        for t in bad:
            if runs and t - runs[-1][-1] <= 5 * MINUTE:
                runs[-1].append(t)
            else:
                runs.append([t])
        for run in runs:
            inside = [e for t, e in by_minute.items() if run[0] <= t <= run[-1]]
            errors = [sum(e) for e in inside]
            out.append((service, run[0], run[-1] + MINUTE, sum(map(len, inside)), sum(errors), max(errors)))
    return out


def test_service_incidents(spark, dataset):
    got = entries.service_incidents(spark, data_dir(dataset))
    assert bag(got.collect(), got.columns) == _rows(got.columns, _incidents(_entries(_records(dataset))))


def test_incidents_join_and_part(spark):
    # Log lines made up for the test: minute, level, how many.
    lines = [(0, "ERROR", 2), (2, "INFO", 9), (5, "FATAL", 3), (8, "ERROR", 1), (11, "ERROR", 2), (30, "ERROR", 2), (30, "INFO", 9)]
    payloads = [f"2026-03-02 10:{m:02d},{level},api,x".encode() for m, level, n in lines for _ in range(n)]
    t = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame([(None, bytearray(p), "app-logs", 0, i, t, 0) for i, p in enumerate(payloads)], MESSAGES)
    got = entry_ops.service_incidents(entry_ops.log_entries(log)).collect()
    shown = sorted((r.started_at.minute, r.ended_at.minute, r.n_entries, r.n_errors, r.peak_errors) for r in got)
    assert shown == [(0, 6, 14, 5, 3), (11, 12, 2, 2, 2)]


def _newest(records):
    newest = {}
    for r in records:
        if r["key"] is not None:
            order = (r["timestamp"], r["partition"], r["offset"])
            newest[r["topic"], r["key"]] = max(newest.get((r["topic"], r["key"]), (order, r)), (order, r), key=lambda x: x[0])
    return [
        (topic, key.hex().upper(), r["value"], r["partition"], r["offset"], r["timestamp"])
        for (topic, key), (_, r) in newest.items()
        if r["value"] is not None
    ]


def _sessions(records):
    times = defaultdict(list)
    for r in records:
        if r["topic"] == "app-logs" and r["key"] is not None:
            times[r["key"].hex().upper()].append(r["timestamp"])
    out = []
    for key, stamps in times.items():
        runs = []
        for t in sorted(stamps):
            if runs and t - runs[-1][-1] <= 30 * MINUTE:
                runs[-1].append(t)
            else:
                runs.append([t])
        out += [(key, run[0], run[-1], len(run)) for run in runs]
    return out


def test_feeds_resume_whatever_the_order_of_arrival(spark):
    rows = pq.read_table(f"{data_dir('odd')}/topic_messages.parquet").to_pylist()
    rows.sort(key=lambda r: (r["offset"] % 2, r["offset"]), reverse=True)
    half = len(rows) // 2
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    folders = {name: tempfile.mkdtemp(prefix="tidewell-feed-") for name in ("keyed", "sessions", "archive")}
    for part in (rows[:half], rows[half:], rows[:5]):
        tuples = [tuple(r[c] for c in MESSAGES.names) for r in part]
        spark.createDataFrame(tuples, MESSAGES).write.mode("append").parquet(staging)
        keyed = feeds.keyed_table(stream_folder(spark, staging), folders["keyed"])
        found = feeds.key_sessions(stream_folder(spark, staging), folders["sessions"])
        stored = feeds.log_archive(stream_folder(spark, staging), folders["archive"])
    records = _records("odd")
    assert bag(keyed.collect(), keyed.columns) == _rows(keyed.columns, _newest(records))
    assert bag(found.collect(), found.columns) == _rows(found.columns, _sessions(records))
    assert bag(stored.collect(), stored.columns) == _rows(stored.columns, _entries(records))


def test_rebuild_topic(spark, dataset):
    own = [r for r in _records(dataset) if r["topic"] == "app-logs"]
    peaks, order = {}, []
    for r in sorted(own, key=lambda r: (r["partition"], r["offset"])):
        peaks[r["partition"]] = max(peaks.get(r["partition"], r["timestamp"]), r["timestamp"])
        order.append((peaks[r["partition"]], r["partition"], r["offset"], r))
    counts, expected = Counter(), []
    for _, partition, offset, r in sorted(order, key=lambda x: x[:3]):
        to = zlib.crc32(r["key"]) % 6 if r["key"] else 0
        expected.append((partition, offset, "app-logs-v2", to, counts[to], r["key"], r["value"], r["timestamp"]))
        counts[to] += 1
    sent = []
    got = publishing.rebuild_topic(spark, data_dir(dataset), send=lambda log: sent.append(log.count()))
    assert bag(got.collect(), got.columns) == _rows(got.columns, expected)
    assert sent == [len(own)]


def _templates(found, least=10, percent=1):
    groups, used = defaultdict(list), defaultdict(list)
    for *_, at, _level, service, message, _day in found:
        if message:
            words = re.split(" +", message)
            groups[len(words)].append((words, service, at))
    for group in groups.values():
        seen = Counter((i, word) for words, *_ in group for i, word in enumerate(words))
        for words, service, at in group:
            shown = []
            for i, word in enumerate(words):
                n = seen[i, word]
                word = word if n >= least and 100 * n >= percent * len(group) else "*"
                if word != "*" or shown[-1:] != ["*"]:
                    shown.append(word)
            used[" ".join(shown)].append((at, service))
    return [
        (t, len(rows), len({s for _, s in rows if s}), min(rows)[0], max(r[0] for r in rows)) for t, rows in used.items()
    ]


def test_log_templates(spark, dataset):
    found = [(*e[:5], e[5] or "", *e[6:]) for e in _entries(_records(dataset))]
    got = entries.log_templates(spark, data_dir(dataset))
    assert bag(got.collect(), got.columns) == _rows(got.columns, _templates(found))


def _log(spark, lines):
    """Records of made-up log lines, each one twice."""
    t = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(None, bytearray(line.encode()), "app-logs", 0, i, t, 0) for i, line in enumerate(lines)] * 2, MESSAGES
    )


def test_templates_are_found_again(spark):
    # Log lines made up for the test; names and ids have no digits.
    names = [a + b for a in "abcdefgh" for b in "uvwxyz"]
    lines = [f"2026-03-02 10:00,INFO,api,user {n} {n[::-1]} signed  in" for n in names]
    lines += [f"2026-03-02 10:01,INFO,web,user {n} of {m} left" for n, m in zip(names, reversed(names))]
    lines += ["2026-03-02 10:02,INFO,,* * done", "2026-03-02 10:03,INFO,web, ", "2026-03-02 10:03,INFO,web"]
    worded = entry_ops.message_words(entry_ops.log_entries(_log(spark, lines)))
    got = entry_ops.message_templates(worded, entry_ops.usual_words(worded)).collect()
    assert {(r.template, r.n, r.n_services) for r in got} == {
        ("user * signed in", 48, 1), ("user * of * left", 48, 1), ("*", 1, 0)
    }


@pytest.mark.parametrize("hours", [24, 1, 24 * 14])
def test_error_budget(spark, dataset, hours):
    every, errors = defaultdict(list), defaultdict(list)
    for *_, at, level, service, _message, _day in sorted(_entries(_records(dataset)), key=lambda e: e[3]):
        if service:
            every[service].append(at)
            if level in ("ERROR", "FATAL"):
                errors[service].append(at)
    expected = []
    for service, times in every.items():
        for minute in set(times):
            start = minute - hours * 60 * MINUTE
            n, bad = (bisect_right(t, minute) - bisect_right(t, start) for t in (times, errors[service]))
            expected.append((service, minute, n, bad, bad / (0.05 * n)))
    got = entries.error_budget(spark, data_dir(dataset), hours)
    assert bag(got.collect(), got.columns) == _rows(got.columns, expected)


def test_templates_leave_the_messages_in_place(spark):
    plan = entries.log_templates(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(n_words" not in plan
