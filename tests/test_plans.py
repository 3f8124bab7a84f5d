"""Physical plans: built-in expressions only, no global windows, pushdown reaches the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tidewell.plans import lists, logs, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _global_windows(plan: str) -> list[str]:
    """Window specs whose first term is an ordering or the frame: no partitioning."""
    found = []
    for match in re.finditer(r"windowspecdefinition\(", plan):
        depth, i = 0, match.end()
        start = i
        while i < len(plan):
            ch = plan[i]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                break
            i += 1
        first = plan[start:i].strip()
        if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC) NULLS (FIRST|LAST)$", first):
            found.append(first)
    return found


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _global_windows(_plan(df))
    ok = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _global_windows(_plan(ok))


def test_column_history_shuffles_its_rows_once(spark):
    history = users.user_column_history(spark, data_dir("sf0.001"))
    assert history.collect()
    ran = _plan(history).split("== Initial Plan ==")[0]
    assert ran.count("Exchange hashpartitioning") == 1, ran


def test_bounded_runs_filter_the_scan_by_position(spark):
    from tidewell.sources.tables import read_table
    from tidewell.streaming.runs import POSITIONS, consume_run

    log = read_table(spark, data_dir("sf0.001"), "topic_messages")
    positions = spark.createDataFrame([("app-logs", 1, 120), ("metrics-raw", 0, 0)], POSITIONS)
    rows = consume_run(log, positions)
    assert "GreaterThanOrEqual(offset,120)" in _plan(rows)
    want = log.where("topic <> 'app-logs' or partition <> 1 or offset >= 120").select("topic", "partition", "offset").distinct()
    assert rows.select("topic", "partition", "offset").exceptAll(want).count() == 0 and rows.count() == want.count()


def test_tasks_of_a_log_follow_from_its_size(spark):
    from pyspark.sql import functions as F

    from tidewell.operators import records
    from tidewell.operators.shares import shares, task_count
    from tidewell.sources.tables import read_table

    rows = spark.range(4000).select(F.repeat(F.lit("x"), F.lit(1000)).cast("binary").alias("value"))
    assert shares(rows, 1 << 20) == 4 and shares(rows.limit(0)) == 1
    assert task_count(rows) is None and task_count(rows, 1 << 10) > 4000
    log = read_table(spark, data_dir("sf0.001"), "topic_messages")
    laid_out = records.clean_log_layout(log, 333)
    assert re.search(r"rangepartitioning\([^)]*, 333\)", _plan(laid_out)) and laid_out.count() == log.distinct().count()


def test_bounded_runs_do_not_gather_partitions(spark):
    from tidewell.sources.tables import read_table
    from tidewell.streaming.runs import POSITIONS, consume_run

    log = read_table(spark, data_dir("sf0.001"), "topic_messages")
    positions = spark.createDataFrame([("app-logs", 1, 120)], POSITIONS)
    paused = spark.createDataFrame([("app-logs", 2)], "topic string, partition int")
    until = spark.createDataFrame([("app-logs", 0, 100)], "topic string, partition int, end long")
    assert "SortMergeJoin" not in _plan(consume_run(log, positions, paused, until))


def test_compaction_does_not_gather_partitions(spark):
    from tidewell.operators import records
    from tidewell.sources.tables import read_table

    log = read_table(spark, data_dir("sf0.001"), "topic_messages")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(records.compacted(log, tasks=333))
        joins = re.findall(r"SortMergeJoin \[([^\]]*)\]", plan)
        assert len(joins) == 1 and "offset" in joins[0]
        assert re.search(r"hashpartitioning\(topic[^)]*offset[^)]*, 333\)", plan)
        kept = records.compacted(log).exceptAll(records.compacted(log, tasks=333))
        assert kept.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_compaction_reads_the_log_few_times(spark):
    from tidewell.operators import records
    from tidewell.sources.tables import read_table

    log = read_table(spark, data_dir("sf0.001"), "topic_messages")
    keys = records.key_summary(log).persist()
    try:
        kept = records.compacted(log, keys=keys)
        assert kept.collect()
        ran = _plan(kept).split("== Initial Plan ==")[0]
        # Once for the keys, which are kept, once for the recent parts and once for each kind of record.
        assert ran.count("FileScan parquet") == 4 and "GreaterThanOrEqual(timestamp," in ran, ran
        assert "SortAggregate" not in ran
        assert kept.exceptAll(records.compacted(log)).isEmpty()
    finally:
        keys.unpersist()
