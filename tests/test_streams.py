"""Streaming jobs over input that arrives in two parts, restarted on one checkpoint.

The odd message table is split the way a live log arrives: each partition
is cut where its running maximum timestamp crosses a common instant, and
every redelivered copy is held back to the second arrival so that copies
cross a restart.
"""

from __future__ import annotations

import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from tidewell.operators import logs, records
from tidewell.sources.tables import MESSAGES, read_table, stream_folder
from tidewell.streaming import jobs
from tidewell.streaming.sinks import read_batches, table_writer

COLUMNS = MESSAGES.fieldNames()


@pytest.fixture(scope="module")
def arrivals():
    rows = pq.read_table(f"{data_dir('odd')}/topic_messages.parquet").to_pylist()
    by_partition = {}
    for r in rows:
        by_partition.setdefault((r["topic"], r["partition"]), []).append(r)
    stamps = sorted(r["timestamp"] for r in rows)
    cut = stamps[len(stamps) // 2]
    first, second, seen = [], [], set()
    for part in by_partition.values():
        part.sort(key=lambda r: r["offset"])
        peak = None
        for r in part:
            peak = r["timestamp"] if peak is None else max(peak, r["timestamp"])
            address = (r["topic"], r["partition"], r["offset"])
            if address in seen or peak >= cut:
                second.append(r)
            else:
                first.append(r)
            seen.add(address)
    return [[tuple(r[c] for c in COLUMNS) for r in part] for part in (first, second)]


def _run_twice(spark, arrivals, job):
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    folder = tempfile.mkdtemp(prefix="tidewell-stream-")
    out = None
    for part in arrivals:
        spark.createDataFrame(part, MESSAGES).write.mode("append").parquet(staging)
        out = job(stream_folder(spark, staging), folder)
    return out


def test_arrivals_carry_copies_across_restart(arrivals):
    first = {r[2:5] for r in arrivals[0]}
    assert any(r[2:5] in first for r in arrivals[1])


def test_windows_across_restart(spark, arrivals):
    batch = read_table(spark, data_dir("odd"), "topic_messages")
    parsed = logs.once_per_record(logs.parsed_lines(batch))
    expected = logs.window_counts(parsed, "1 hour")
    got = _run_twice(spark, arrivals, lambda s, f: jobs.window_totals(s, f, "1 hour"))
    cols = ["window_start", "window_end", "log_time", "level", "n"]
    assert bag(got.collect(), cols) == bag(expected.collect(), cols)

    expected = logs.error_rate(parsed)
    got = _run_twice(spark, arrivals, jobs.stream_error_rate)
    cols = ["window_start", "n_lines", "n_error", "rate"]
    assert bag(got.collect(), cols) == bag(expected.collect(), cols)


def test_dedupe_and_positions_across_restart(spark, arrivals):
    batch = read_table(spark, data_dir("odd"), "topic_messages")
    got = _run_twice(spark, arrivals, jobs.deduplicate)
    assert bag(got.collect(), COLUMNS) == bag(batch.distinct().collect(), COLUMNS)

    got = _run_twice(spark, arrivals, jobs.stream_read_positions)
    ends = records.partition_end_offsets(batch)
    assert {(r.topic, r.partition): r.position for r in got.collect()} == {
        (r.topic, r.partition): r.end_offset for r in ends.collect()
    }


def test_quarantine_and_subscribe_across_restart(spark, arrivals):
    distinct = {r[2:5] for part in arrivals for r in part}
    got = _run_twice(spark, arrivals, jobs.quarantine)
    assert Counter((r.topic, r.partition, r.offset) for r in got.collect()) == Counter(distinct)
    got = _run_twice(spark, arrivals, jobs.subscribe)
    app = {a for a in distinct if a[0] == "app-logs"}
    assert Counter((r.topic, r.partition, r.offset) for r in got.collect()) == Counter(app)


def test_from_offsets_keeps_first_starts(spark, arrivals):
    starts = spark.createDataFrame([("app-logs", 0, 50)], "topic string, partition int, start long")
    later = spark.createDataFrame([("app-logs", 0, 10_000_000)], "topic string, partition int, start long")
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    folder = tempfile.mkdtemp(prefix="tidewell-stream-")
    for part, s in zip(arrivals, (starts, later)):
        spark.createDataFrame(part, MESSAGES).write.mode("append").parquet(staging)
        got = jobs.from_offsets(stream_folder(spark, staging), s, folder)
    expected = {
        r[2:5] for part in arrivals for r in part if not (r[2] == "app-logs" and r[3] == 0 and r[4] < 50)
    }
    assert Counter((r.topic, r.partition, r.offset) for r in got.collect()) == Counter(expected)


def test_replayed_batch_replaces_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="tidewell-sink-")
    batch = spark.range(5).withColumn("v", F.col("id") * 2)
    write = table_writer(f"{folder}/sink")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("id < 2"), 1)
    stored = read_batches(spark, f"{folder}/sink", batch)
    assert sorted((r.id, r.batch_id) for r in stored.collect()) == sorted(
        [(i, 0) for i in range(5)] + [(0, 1), (1, 1)]
    )


def test_flagship_from_start_offsets(spark):
    from tidewell.plans import logs as log_jobs

    starts = spark.createDataFrame([("app-logs", 1, 100)], "topic string, partition int, start long")
    got = log_jobs.log_level_report(spark, data_dir("odd"), starts=starts)
    batch = read_table(spark, data_dir("odd"), "topic_messages").where(
        (F.col("partition") != 1) | (F.col("topic") != "app-logs") | (F.col("offset") >= 100)
    )
    expected = logs.log_level_report(batch)
    assert bag(got.collect(), got.columns) == bag(expected.collect(), got.columns)


def test_windows_by_arrival_time(spark):
    import datetime as dt

    before = dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=5)
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    rows = [
        (None, b"t0,INFO", "app-logs", 0, i, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 0)
        for i in range(5)
    ]
    spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(staging)
    folder = tempfile.mkdtemp(prefix="tidewell-stream-")
    got = jobs.log_level_report(stream_folder(spark, staging), folder, length="1 hour", by_arrival=True).collect()
    assert sum(r.n for r in got) == 5
    assert all(r.window_end.replace(tzinfo=dt.timezone.utc) > before for r in got)


def test_sources_without_copies_skip_the_dedupe_state(spark):
    batch = read_table(spark, data_dir("odd"), "topic_messages").distinct()
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    batch.write.mode("append").parquet(staging)
    folder = tempfile.mkdtemp(prefix="tidewell-stream-")
    got = jobs.log_level_report(stream_folder(spark, staging), folder, copies=False)
    expected = logs.log_level_report(batch)
    assert bag(got.collect(), got.columns) == bag(expected.collect(), got.columns)


def test_state_partitions_follow_the_session_or_the_argument(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    spark.createDataFrame([(None, b"a,b", "app-logs", 0, 0, None, 0)], MESSAGES).write.mode("append").parquet(staging)
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        for asked, fixed in ((None, "400"), (3, "3")):
            folder = tempfile.mkdtemp(prefix="tidewell-stream-")
            jobs.stream_read_positions(stream_folder(spark, staging), folder, partitions=asked)
            stored = spark.read.text(f"{folder}/checkpoint/offsets/0").collect()
            assert any(f'"spark.sql.shuffle.partitions":"{fixed}"' in r.value for r in stored)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "400"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _splits():
    """The odd message table cut in three ways: at the middle offset, one partition at a time, copies last."""
    rows = [tuple(r[c] for c in COLUMNS) for r in pq.read_table(f"{data_dir('odd')}/topic_messages.parquet").to_pylist()]
    offsets = {}
    for r in rows:
        offsets.setdefault(r[2:4], []).append(r[4])
    middle = {k: sorted(v)[len(v) // 2] for k, v in offsets.items()}
    halves = [[r for r in rows if (r[4] < middle[r[2:4]]) == first] for first in (True, False)]
    singles = [[r for r in rows if r[2:4] == k] for k in sorted(offsets, reverse=True)]
    seen, once, copies = set(), [], []
    for r in rows:
        (copies if r[2:5] in seen else once).append(r)
        seen.add(r[2:5])
    return {"halves": halves, "singles": singles, "copies last": [once, copies]}


@pytest.mark.parametrize("split", ["halves", "singles", "copies last"])
def test_no_line_is_lost_in_any_order_of_arrival(spark, split):
    parts = _splits()[split]
    batch = read_table(spark, data_dir("odd"), "topic_messages")
    expected = logs.log_level_report(batch)
    got = _run_twice(spark, parts, jobs.log_level_report)
    assert bag(got.collect(), expected.columns) == bag(expected.collect(), expected.columns)
    got = _run_twice(spark, parts, jobs.deduplicate)
    assert bag(got.collect(), COLUMNS) == bag(batch.distinct().collect(), COLUMNS)


def test_lag_follows_new_commits_and_starts_yield_to_a_checkpoint(spark, arrivals):
    staging = tempfile.mkdtemp(prefix="tidewell-arrivals-")
    folder, other = (tempfile.mkdtemp(prefix="tidewell-stream-") for _ in range(2))
    spark.createDataFrame(arrivals[0], MESSAGES).write.mode("append").parquet(staging)
    shape = "group_id string, topic string, partition int, position long"
    lags = [
        jobs.stream_consumer_lag(
            stream_folder(spark, staging), spark.createDataFrame([("g", "app-logs", 0, at)], shape), folder
        ).first().lag
        for at in (10, 110)
    ]
    assert lags[0] - lags[1] == 100

    jobs.log_level_report(stream_folder(spark, staging), other)
    spark.createDataFrame(arrivals[1], MESSAGES).write.mode("append").parquet(staging)
    late = spark.createDataFrame([("app-logs", p, 10**9) for p in range(6)], "topic string, partition int, start long")
    got = jobs.log_level_report(stream_folder(spark, staging), other, starts=late)
    expected = logs.log_level_report(read_table(spark, data_dir("odd"), "topic_messages"))
    assert bag(got.collect(), expected.columns) == bag(expected.collect(), expected.columns)
