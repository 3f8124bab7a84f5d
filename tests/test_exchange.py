"""Exports as text, connectors' columns, and the folders that jobs write to."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import bag, data_dir
from tidewell.plans import publishing, readers, users
from tidewell.sources import exchange, kafka_records, load_table, publish_to_kafka
from tidewell.sources.tables import USERS, read_table

# Names made up for the test: whatever could be taken for syntax, a null or a number.
NAMES = [
    None, "", " ", "\\N", "\\\\N", "\\", "\\n", "\\\\n", "\n", "\r\n", "\\\n", "a,b", '"', '""', 'a"b,c"', "\t x \t", "#x", "null",
    "NULL", "007", "1e5", "2026-03-02", "\u00fc\u4e2d\U0001f600", "\u2028", "\u0085", "\x00", "'", ";", "end\\", "x\\r\r\\",
]


def _new_folder() -> str:
    return tempfile.mkdtemp(prefix="tidewell-exchange-") + "/new"


@pytest.mark.parametrize("format, options", [("csv", {}), ("csv", {"sep": "|"}), ("json", {}), ("orc", {})])
def test_export_loads_back_unchanged(spark, format, options):
    rows = [(str(i), a, b) for i, (a, b) in enumerate((a, b) for a in NAMES for b in (a, "x", None))]
    table = spark.createDataFrame(rows, USERS).repartition(3)
    path = _new_folder()
    exchange.export_text(table, path, format, options)
    back = exchange.load_text(spark, path, USERS, format, options)
    assert bag(back.collect(), USERS.names) == bag(table.collect(), USERS.names)


def test_export_has_a_header_and_a_line_per_row(spark):
    path = _new_folder()
    exchange.export_text(spark.createDataFrame([("1", "a\nb", None)], USERS).coalesce(1), path)
    text = "".join(p.read_text() for p in Path(path).glob("part-*"))
    assert text == "id,firstname,lastname\n1,a\\nb,\\N\n"


def test_tables_from_other_formats(spark):
    path = _new_folder()
    stored = read_table(spark, data_dir("odd"), "offset_commits")
    stored.withColumn("partition", stored["partition"].cast("long")).write.orc(path)
    loaded = load_table(spark, "offset_commits", "orc", path=path)
    assert loaded.dtypes == stored.dtypes and loaded.count() == stored.count()


def test_kafka_sink_columns(spark):
    log = read_table(spark, data_dir("odd"), "topic_messages")
    assert dict(kafka_records(log).dtypes) == {"topic": "string", "partition": "int", "key": "binary", "value": "binary"}
    with pytest.raises(AnalysisException, match="kafka"):
        publish_to_kafka(log, **{"kafka.bootstrap.servers": "none:1"})


@pytest.mark.parametrize(
    "job, rejects",
    [
        (users.apply_user_changes, "quarantine"),
        (users.table_scan, "rejected"),
        (publishing.publish_keyed, "quarantine"),
        (publishing.publish_to_partition, "quarantine"),
        (readers.partition_control_state, "rejected"),
    ],
)
def test_rejected_rows_lie_in_the_chosen_folder(spark, job, rejects):
    folder = _new_folder()
    job(spark, data_dir("odd"), folder=folder)
    assert "reason" in spark.read.parquet(f"{folder}/{rejects}").columns
