"""Hourly figures of metric readings against plain Python, also over a restart."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tidewell.sources.tables import MESSAGES, stream_folder
from tidewell.streaming import metrics


def _expected(records):
    series, rejected = defaultdict(list), set()
    for r in records:
        try:
            host, metric, number = r["value"].decode().split(",")
            assert host and metric and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", number)
        except (AttributeError, ValueError, AssertionError):
            rejected.add((r["partition"], r["offset"]))
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        series[host, metric, hour].append((r["timestamp"], r["partition"], r["offset"], float(number)))
    rows = []
    for key, found in series.items():
        numbers = [f[3] for f in found]
        rows.append((*key, len(found), min(numbers), max(numbers), sum(numbers) / len(found), max(found)[3]))
    return rows, rejected


def _same(got, expected):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(got) == len(expected)
    for row in expected:
        assert got[tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row[:3])] == pytest.approx(row[3:])


def test_late_readings_and_copies_over_a_restart(spark):
    # Readings made up for the test.
    values = [b"h,cpu,1", b"h,cpu,-2.5", b"h,cpu,4", b"h,cpu,1e3", b"h,cpu,", b"h,,1", b"h,cpu,1,", b"H,cpu,07", b"\xff,cpu,1", None]
    t = dt.datetime(2026, 3, 2, 10, 30)
    rows = [
        (None, v if v is None else bytearray(v), "metrics-raw", 0, i, t - dt.timedelta(minutes=i), 0)
        for i, v in enumerate(values)
    ]
    source, folder = tempfile.mkdtemp(prefix="tidewell-in-"), tempfile.mkdtemp(prefix="tidewell-metrics-")
    for part in (rows[1:6], rows):
        spark.createDataFrame(part, MESSAGES).coalesce(1).write.mode("append").parquet(source)
        got = metrics.metric_rollup(stream_folder(spark, source), folder)
    expected, _ = _expected([dict(zip(MESSAGES.names, r)) for r in rows])
    assert len(expected) == 2
    _same(got, expected)
    assert spark.read.parquet(f"{folder}/rejected").count() == 6
