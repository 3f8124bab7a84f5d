"""Readers with declared schemas, stream sources and versioned writers."""

from tidewell.sources.tables import (
    SCHEMAS,
    kafka_starting_offsets,
    kafka_stream,
    load_table,
    read_table,
    stream_folder,
    stream_table,
)
from tidewell.sources.writers import kafka_records, publish_to_kafka, save_table, write_version

__all__ = [
    "SCHEMAS",
    "kafka_records",
    "kafka_starting_offsets",
    "kafka_stream",
    "load_table",
    "publish_to_kafka",
    "read_table",
    "save_table",
    "stream_folder",
    "stream_table",
    "write_version",
]
