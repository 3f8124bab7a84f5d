"""Reports of what is missing, lookups by key and paced reading, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir, plain
from tidewell.operators import routing
from tidewell.sources.lookup import records_of_keys, store_by_key
from tidewell.sources.tables import MESSAGES, PUBLISH_REQUESTS, read_table, stream_folder
from tidewell.streaming import watch

HOUR = 3_600_000_000
START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def _minutes(value):
    return None if value is None else (plain(value) - plain(START)) / 60_000_000


def test_silences_whatever_the_order_of_arrival(spark):
    rng = random.Random(7)
    log = [(None, b"2026-03-02 08:00,INFO,%c,m" % rng.choice(b"ABC"), "app-logs", 0, i, _at(rng.randrange(900)), 0) for i in range(90)]
    log += [(None, b"heartbeat", "app-logs", 0, 90, _at(5_000), 0), log[0]]
    staging, folder = (tempfile.mkdtemp(prefix="tidewell-watch-") for _ in range(2))
    rng.shuffle(log)
    for part in (log[:45], log[45:]):
        spark.createDataFrame(part, MESSAGES).write.mode("append").parquet(staging)
        got = watch.silent_services(stream_folder(spark, staging), folder)
    times = defaultdict(set)
    for row in log:
        if row[1] != b"heartbeat":
            times[row[1].split(b",")[2].decode()].add(_minutes(row[5]))
    newest = max(max(own) for own in times.values())
    want = set()
    for service, own in times.items():
        own = sorted(own)
        want |= {(service, a, b) for a, b in zip(own, own[1:]) if b - a > 15}
        want |= {(service, own[-1], None)} if newest - own[-1] > 15 else set()
    assert {(r.service, _minutes(r.silent_from), _minutes(r.resumed_at)) for r in got.collect()} == want
    listed = spark.read.parquet(f"{folder}/silent/batch_id=1")
    assert {r.service for r in listed.collect()} == {service for service, _, end in want if end is None}


def test_requests_wait_across_a_restart(spark):
    """A late record confirms a request that was already listed as overdue."""
    folders = [tempfile.mkdtemp(prefix="tidewell-watch-") for _ in range(3)]
    key = (7).to_bytes(4, "big")
    requests = [(1, "app-logs", 7, "a", _at(0)), (2, "app-logs", 7, "b", _at(200)), (3, "app-logs", None, "c", _at(0)), (4, "other", 7, "d", _at(0))]
    late = [(key, b"x", "app-logs", 0, 1, _at(60), 0)]
    for rows, records in ((requests, [(key, b"x", "app-logs", 0, 2, _at(180), 0)]), (requests[:1], late)):
        spark.createDataFrame(rows, PUBLISH_REQUESTS).write.mode("append").parquet(folders[0])
        spark.createDataFrame(records, MESSAGES).write.mode("append").parquet(folders[1])
        streams = stream_folder(spark, folders[0], "publish_requests"), stream_folder(spark, folders[1])
        got = watch.unconfirmed_publishes(*streams, folders[2])
    assert sorted(r.request_id for r in got.collect()) == [2, 4]
    overdue = [sorted(r.request_id for r in spark.read.parquet(f"{folders[2]}/overdue/batch_id={i}").collect()) for i in (0, 1)]
    assert overdue == [[1, 4], [4]]


def test_rare_key_skips_most_of_the_stored_log(spark):
    folder = f"{tempfile.mkdtemp(prefix='tidewell-keys-')}/log"
    log = read_table(spark, data_dir("odd"), "topic_messages")
    store_by_key(log, folder, files=8)
    keys = [bytes.fromhex("FFFFFFFE"), b"", b"no such key"]
    found = records_of_keys(spark, folder, [*keys, keys[0]])
    want = log.where(F.col("key").isin(keys)).distinct()
    assert found.count() == want.count() > 0
    # The scan reads whole row groups, here one a file, and counts the rows of those that it could not skip.
    lookup = records_of_keys(spark, folder, keys[:1])
    assert lookup.collect()
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 0 < scan.metrics().apply("numOutputRows").value() < spark.read.parquet(folder).count() / 4


def test_growth_moves_keys_to_the_new_partition_only(spark):
    keys = spark.range(6000).select(F.hex("id").alias("k"))
    rows = keys.select(*[routing.weighed_partition(F.col("k"), n).alias(f"p{n}") for n in (5, 6)]).collect()
    moved = [r.p6 for r in rows if r.p5 != r.p6]
    assert set(moved) == {5} and abs(len(moved) / 6000 - 1 / 6) < 0.02


def test_partitions_are_dealt_out_whole(spark):
    from tidewell.operators.records import dealt_partitions

    rows = [("a", p, o) for p, n in ((0, 6), (1, 3), (2, 2), (3, 1)) for o in range(n)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long")
    parts = [[tuple(r) for r in part.collect()] for part in dealt_partitions(log, 2)]
    assert sorted(sum(parts, [])) == sorted(rows) and [len(part) for part in parts] == [6, 6]
    assert not {r[:2] for r in parts[0]} & {r[:2] for r in parts[1]}
    assert [part.count() for part in dealt_partitions(log.limit(0), 2)] == [0]
