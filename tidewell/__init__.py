"""tidewell: Spark-native analytics for message logs, keyed tables and keyed lists.

The library is a set of ``DataFrame -> DataFrame`` operators made of Spark's
built-in expressions, plus named jobs that read a folder of Parquet tables:

* ``tidewell.functions``: column expressions (payload decoding, key encoding,
  CRC32 routing, time-based UUIDs, seeded draws, null-safe rendering).
* ``tidewell.operators``: batch transforms over the message log, the user
  table and its mutation log, keyed lists, reader positions and publishing.
* ``tidewell.sources``: table readers with declared schemas and the writers
  that store results as new versions.
* ``tidewell.streaming``: Structured Streaming jobs with checkpoints and
  idempotent per-batch sinks.
* ``tidewell.plans``: the named jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
