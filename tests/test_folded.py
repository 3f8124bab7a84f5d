"""Stored batches that fold together, offsets seen by a stream, and windows from running sums."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import bag
from tidewell.operators import windows
from tidewell.streaming.folded import FoldedBatches

RECORDS = "topic string, partition int, offset long"


def _sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def _files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_folding_keeps_results_and_bounds_files(spark):
    folder = tempfile.mkdtemp(prefix="tidewell-folded-")
    stored = FoldedBatches(folder, _sums, every=3)
    rows, files = Counter(), []
    for batch_id in range(13):
        batch = [(batch_id % 4, batch_id), (9, 1)]
        rows.update(dict(batch[:1]))
        rows[9] += 1
        df = spark.createDataFrame(batch, "k int, n long").coalesce(1)
        stored.store(df, batch_id)
        if batch_id == 7:
            stored.store(df, batch_id)
        files.append(len(_files(folder)))
    assert dict(_sums(stored.read(df)).collect()) == rows
    assert dict(_sums(stored.read(df, before=10)).collect())[9] == 10
    # What was folded is removed one version later, so the number of files stays the same.
    assert max(files[9:]) <= max(files[:9])


def test_unfinished_versions_do_not_count(spark):
    """Stopped while folding: the version has no mark of completion, and the batch is stored again after a restart."""
    folder = tempfile.mkdtemp(prefix="tidewell-folded-")
    df = spark.createDataFrame([(1, 1)], "k int, n long").coalesce(1)
    stored = FoldedBatches(folder, _sums, every=2)
    for batch_id in range(5):
        stored.store(df, batch_id)
    (last, version), = stored.versions(spark)[-1:]
    assert last == 3
    os.remove(f"{version.removeprefix('file:')}/_SUCCESS")
    again = FoldedBatches(folder, _sums, every=2)
    assert _sums(again.read(df)).first().n == 5
    again.store(df, 4)
    assert _sums(again.read(df)).first().n == 5 and again.versions(spark)[-1][0] == 3


def test_sliding_totals_match_plain_windows(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(rng.choice("ab"), start + dt.timedelta(seconds=rng.randrange(40_000)), rng.choice([-1, 1, 2])) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, timestamp timestamp, w int")
    panes = windows.pane_totals(df, ["k"], "10 minutes", F.col("w"))
    got = windows.sliding_totals(panes, ["k"], "2 hours", "10 minutes")
    want = df.groupBy(F.window("timestamp", "2 hours", "10 minutes").alias("win"), "k").agg(F.sum("w").alias("total"))
    columns = ["window_start", "window_end", "k", "total"]
    want = want.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "k", "total")
    assert bag(got.collect(), columns) == bag(want.collect(), columns)


def test_long_windows_do_not_multiply_rows(spark):
    """A week sliding by a minute: 10,080 windows hold each row, yet two steps of the running sum stand for them."""
    df = spark.createDataFrame([("a", dt.datetime(2026, 3, 1, 12, 0, 30)), ("a", dt.datetime(2026, 3, 3))], "k string, timestamp timestamp")
    panes = windows.pane_totals(df, ["k"], "1 minute")
    totals = defaultdict(int)
    for row in windows.sliding_totals(panes, ["k"], "7 days", "1 minute").groupBy("total").count().collect():
        totals[row.total] = row["count"]
    shared = 10_080 - 36 * 60
    assert totals == {2: shared, 1: 2 * (10_080 - shared)}
    assert not windows.whole_panes("1 hour", "25 minutes")
