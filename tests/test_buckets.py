"""Tables in buckets: what a change rewrites, what readers see, and copies brought up to date."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from tidewell.operators import keyed, records
from tidewell.plans import users
from tidewell.sources.buckets import BucketedTable
from tidewell.sources.tables import MESSAGES

SHAPE = "id string, firstname string, lastname string"


def _table(spark, rows, buckets=32):
    df = spark.createDataFrame(rows, SHAPE)
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tidewell-buckets-"), df.schema, "id", buckets)
    table.replace(df)
    return table


def test_ten_changes_rewrite_at_most_ten_buckets(spark):
    folder = data_dir("sf0.01")
    stored = users._users(spark, folder).select(*users.COLUMNS)
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tidewell-buckets-"), stored.schema, "id", 64)
    table.replace(stored)
    before = table.files()
    valid = keyed.valid_changes(users._changes(spark, folder))
    ids = [row[0] for row in valid.select("norm").distinct().orderBy("norm").limit(10).collect()]
    few = valid.where(F.col("norm").isin(ids))
    table.change(few, "norm", keyed.merge_changes)
    after = table.files()
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 10
    assert bag(table.read().collect(), users.COLUMNS) == bag(keyed.merge_changes(stored, few).collect(), users.COLUMNS)
    table.change(valid, "norm", keyed.merge_changes)
    assert bag(table.read().collect(), users.COLUMNS) == bag(
        users.apply_user_changes(spark, folder).collect(), users.COLUMNS
    )
    assert table.read(0).count() == stored.count()


def test_a_failed_change_leaves_the_version_before(spark):
    table = _table(spark, [("a", "f", "l"), ("b", None, "l")])
    changes = spark.createDataFrame([("a",)], "id string")
    broken = F.raise_error(F.lit("made up for the test")).cast("string")
    with pytest.raises(Exception, match="made up for the test"):
        table.change(changes, "id", lambda stored, _: stored.withColumn("firstname", broken))
    assert table.version() == 0 and table.read().count() == 2
    # Another writer publishes the next version while this one still works on it.
    def overtaken(stored, _):
        table.change(changes, "id", lambda rows, _: rows.withColumn("lastname", F.lit("first")))
        return stored.withColumn("lastname", F.lit("second"))

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.change(changes, "id", overtaken)
    assert {tuple(r) for r in table.read().collect()} == {("a", "f", "first"), ("b", None, "l")}


def test_emptied_buckets_and_tables(spark):
    table = _table(spark, [("a", "f", "l")])
    gone = spark.createDataFrame([("a",)], "id string")
    assert table.change(gone, "id", lambda stored, ids: stored.join(ids, "id", "left_anti")) == 1
    assert table.files() == {} and table.read().isEmpty()
    assert table.change(gone.limit(0), "id", lambda stored, ids: stored) == 1


def test_needed_writes(spark):
    copy = _table(spark, [("same", None, "l"), ("one", "f", "l"), ("null", "f", "l"), ("gone", "f", None)])
    current = spark.createDataFrame(
        [("same", None, "l"), ("one", "f", "L"), ("null", None, "l"), ("new", None, None)], SHAPE
    )
    writes = keyed.needed_writes(copy.read(), current)
    assert {(r.id, r.op, *r.assigned, r.firstname, r.lastname) for r in writes.collect()} == {
        ("one", "update", "lastname", None, "L"),
        ("null", "update", "firstname", None, None),
        ("new", "insert", "firstname", "lastname", None, None),
        ("gone", "delete", None, None),
    }
    copy.change(writes, "id", keyed.carry_out)
    assert bag(copy.read().collect(), copy.schema.names) == bag(current.collect(), copy.schema.names)
    assert keyed.needed_writes(copy.read(), current).isEmpty()


def test_a_copy_in_step_needs_no_writes(spark):
    folder = tempfile.mkdtemp(prefix="tidewell-copy-")
    assert not users.sync_user_copy(spark, data_dir("odd"), folder).isEmpty()
    for _ in range(2):
        assert users.sync_user_copy(spark, data_dir("odd"), folder).isEmpty()


def test_compacting_keeps_the_last_value_of_each_key(spark):
    # Records made up for the test: key, value, hours before the newest one.
    log = [(b"a", b"1", 90), (None, None, 80), (b"a", None, 70), (b"", b"", 60), (b"b", b"1", 50), (b"b", b"2", 24), (b"b", None, 99)]
    t = dt.datetime(2026, 3, 5)
    rows = [
        (*[text if text is None else bytearray(text) for text in (key, value)], "t", 0, i, t - dt.timedelta(hours=h), 0)
        for i, (key, value, h) in enumerate(log)
    ]
    rows.append((bytearray(b"c"), bytearray(b"1"), "t", 1, 5, t, 0))
    rows.append((bytearray(b"c"), bytearray(b"1"), "t", 2, 5, t - dt.timedelta(hours=30), 0))
    kept = records.compacted(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted((r.partition, r.offset) for r in kept) == [(0, 1), (0, 3), (0, 5), (0, 6), (1, 5), (2, 5)]


def test_compacting_copies_and_an_empty_log(spark):
    # Records made up for the test: a replaced, a deleted and a last record, each twice, after a record of another topic.
    t = dt.datetime(2026, 3, 5)
    rows = [
        (bytearray(key), value and bytearray(value), "t", 0, i, t - dt.timedelta(hours=60 - i), 0)
        for i, (key, value) in enumerate([(b"a", b"1"), (b"b", b"1"), (b"b", None), (b"a", b"2")])
    ] * 2
    rows += [(None, None, "t", 0, 9, t, 0), (None, None, "old", 0, 1, t - dt.timedelta(days=900), 0)]
    log = spark.createDataFrame(rows, MESSAGES)
    assert sorted((r.topic, r.offset) for r in records.compacted(log).distinct().collect()) == [("old", 1), ("t", 3), ("t", 9)]
    assert records.compacted(log.limit(0)).isEmpty()
