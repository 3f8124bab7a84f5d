"""Named jobs about reader groups: positions, lag, controls and bounded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import readers, records
from tidewell.session import run_folder, use_utc
from tidewell.sources.tables import read_table
from tidewell.streaming import runs


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's next offset per committed partition."""
    return readers.read_positions(_table(spark, tables_dir, "offset_commits"))


def commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, with how far they rewound."""
    return readers.commit_resets(_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind the end of each committed partition."""
    return readers.consumer_lag(
        _table(spark, tables_dir, "offset_commits"), _table(spark, tables_dir, "topic_messages")
    )


def read_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: records read and unread, and how long the read ones waited."""
    return readers.read_delay(
        _table(spark, tables_dir, "topic_messages"), _table(spark, tables_dir, "offset_commits")
    )


def unread_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the partitions with records it never committed."""
    return readers.unread_partitions(
        _table(spark, tables_dir, "topic_messages"), _table(spark, tables_dir, "offset_commits")
    )


def partition_control_state(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Final assigned/paused/seek state per group partition; rejects written apart."""
    state, rejected = readers.partition_control_state(
        _table(spark, tables_dir, "partition_controls"), _table(spark, tables_dir, "topic_specs")
    )
    folder = folder or run_folder(spark, "partition_control_state")
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return state


def pause_resume(
    spark: SparkSession, tables_dir: str, topic: str = "app-logs", paused_partition: int = 1
) -> DataFrame:
    """Run 1 holds one partition back; run 2 resumes it from its saved position."""
    log = _table(spark, tables_dir, "topic_messages").where(F.col("topic") == topic)
    folder = run_folder(spark, "pause_resume")
    paused = spark.createDataFrame([(topic, paused_partition)], "topic string, partition int")
    runs.run_and_save(log, folder, 1, paused=paused)
    runs.run_and_save(log, folder, 2)
    return runs.read_runs(spark, folder, ["topic", "partition", "offset"])


def incremental_consume_runs(spark: SparkSession, tables_dir: str, runs_count: int = 2) -> DataFrame:
    """Consume the log in bounded runs, each resuming from the previous run's positions.

    Run ``k`` of ``n`` reads up to the ``k/n`` point of each partition's
    offset range (the last run reads to the end), as a log growing between
    runs would be read.
    """
    log = _table(spark, tables_dir, "topic_messages")
    folder = run_folder(spark, "incremental_consume_runs")
    ends = records.partition_end_offsets(log)
    for k in range(1, runs_count + 1):
        until = None
        if k < runs_count:
            until = ends.select(
                "topic",
                "partition",
                (
                    F.col("first_offset")
                    + F.call_function(
                        "div", (F.col("end_offset") - F.col("first_offset")) * k, F.lit(runs_count)
                    )
                ).alias("end"),
            )
        runs.run_and_save(log, folder, k, until=until)
    return runs.read_runs(spark, folder, ["topic", "partition", "offset"])


# Expected-result SQL (DuckDB, tables registered as views under their names).

READ_POSITIONS_SQL = """
SELECT group_id, topic, "partition", position, committed_at, n_commits
FROM (SELECT group_id, topic, "partition", committed_offset AS position, committed_at,
             count(*) OVER (PARTITION BY group_id, topic, "partition") AS n_commits,
             row_number() OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY committed_at DESC, committed_offset DESC) AS rn
      FROM (SELECT DISTINCT * FROM offset_commits))
WHERE rn = 1
"""

COMMIT_RESETS_SQL = """
SELECT group_id, topic, "partition", committed_at, from_offset, committed_offset AS to_offset,
       from_offset - committed_offset AS rewound
FROM (SELECT group_id, topic, "partition", committed_offset, committed_at,
             lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                         ORDER BY committed_at, committed_offset) AS from_offset
      FROM (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at
            FROM offset_commits))
WHERE committed_offset < from_offset
"""

CONSUMER_LAG_SQL = """
WITH positions AS (""" + READ_POSITIONS_SQL + """),
     ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset
              FROM topic_messages GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p.position,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - p.position AS lag
FROM positions p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
"""

UNREAD_PARTITIONS_SQL = """
SELECT g.group_id, p.topic, p."partition"
FROM (SELECT DISTINCT group_id FROM offset_commits) g,
     (SELECT DISTINCT topic, "partition" FROM topic_messages) p
WHERE NOT EXISTS (SELECT 1 FROM offset_commits c
                  WHERE c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition")
"""

PARTITION_CONTROL_STATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM partition_controls),
     s AS (SELECT topic, coalesce(grown_to, partitions) AS cnt FROM topic_specs),
     ok AS (SELECT c.* FROM c JOIN s ON c.topic = s.topic
            WHERE c."partition" IS NOT NULL AND c."partition" < s.cnt)
SELECT group_id, topic, "partition",
       coalesce(max({'t': issued_at, 'c': control_id, 'v': action = 'assign'})
                FILTER (WHERE action IN ('assign', 'revoke')).v, false) AS assigned,
       coalesce(max({'t': issued_at, 'c': control_id, 'v': action = 'pause'})
                FILTER (WHERE action IN ('pause', 'resume', 'revoke')).v, false) AS paused,
       max({'t': issued_at, 'c': control_id, 'v': target_offset})
                FILTER (WHERE action = 'seek').v AS seek_offset,
       count(*) AS n_controls
FROM ok GROUP BY group_id, topic, "partition"
"""

PAUSE_RESUME_SQL = """
SELECT DISTINCT topic, "partition", "offset", CASE WHEN "partition" = 1 THEN 2 ELSE 1 END AS run
FROM topic_messages WHERE topic = 'app-logs'
"""

READ_DELAY_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_messages),
     g AS (SELECT DISTINCT group_id, topic, partition FROM offset_commits),
     d AS (SELECT g.group_id, r.*,
                  (SELECT min(c.committed_at) FROM offset_commits c
                   WHERE c.group_id = g.group_id AND c.topic = r.topic AND c.partition = r.partition
                     AND c.committed_offset > r."offset") AS read_at
           FROM r JOIN g USING (topic, partition)),
     s AS (SELECT *, epoch_us(read_at) - epoch_us("timestamp") AS delay FROM d)
SELECT group_id, topic, partition, count(read_at) AS n_read, count(*) - count(read_at) AS n_unread,
       sum(delay) / nullif(count(read_at), 0) / 1e6 AS avg_delay_s, max(delay) / 1e6 AS max_delay_s
FROM s GROUP BY ALL
"""
