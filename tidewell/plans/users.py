"""Named jobs over the keyed user table and its mutation log.

Jobs that change the table write the result as a new snapshot in a fresh
folder (never over the snapshot being read) and return it read back;
invalid changes are written to a quarantine beside it with their reason.
``folder`` chooses that place; it must be new.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.ids import (
    draw_number,
    is_uuid,
    normalise_uuid,
    time_uuid,
    uuid_time,
    uuid_version,
)
from tidewell.functions.text import format_line, render
from tidewell.operators import keyed
from tidewell.session import run_folder, use_utc
from tidewell.sources import exchange
from tidewell.sources.buckets import BucketedTable
from tidewell.sources.tables import USERS, read_table
from tidewell.sources.writers import write_version

COLUMNS = ["id", "firstname", "lastname"]
# Instant at which users_as_of rebuilds the table by default (UTC).
DEFAULT_AS_OF = "2026-03-05 12:00:00"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "app_users")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_changes")


def _write_snapshot(
    spark: SparkSession, job: str, snapshot: DataFrame, changes: DataFrame, folder: str | None
) -> DataFrame:
    folder = folder or run_folder(spark, job)
    invalid = keyed.validate_changes(changes).where(~F.col("valid"))
    invalid.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return write_version(snapshot.select(*COLUMNS), f"{folder}/snapshot")


def validate_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct change with its normalised id, validity and reason."""
    return keyed.validate_changes(_changes(spark, tables_dir)).select(
        "change_id", "norm", "valid", "reason"
    )


def apply_user_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge every valid change into the snapshot and write a new snapshot."""
    changes = _changes(spark, tables_dir)
    merged = keyed.merge_changes(_users(spark, tables_dir), keyed.valid_changes(changes))
    return _write_snapshot(spark, "apply_user_changes", merged, changes, folder)


def sync_user_copy(spark: SparkSession, tables_dir: str, folder: str | None = None, buckets: int = 64) -> DataFrame:
    """Bring a stored copy of the snapshot up to date with all valid changes, and return the writes it took.

    The copy lies in ``<folder>/copy``. Only the buckets that hold ids to write
    are rewritten, and readers see the copy before or after all writes.
    """
    folder = folder or run_folder(spark, "sync_user_copy")
    users = _users(spark, tables_dir).select(*COLUMNS)
    copy = BucketedTable(spark, f"{folder}/copy", users.schema, keyed.KEY, buckets)
    if copy.version() < 0:
        copy.replace(users)
    current = keyed.merge_changes(users, keyed.valid_changes(_changes(spark, tables_dir)))
    writes = write_version(keyed.needed_writes(copy.read(), current), f"{folder}/writes/{uuid.uuid4().hex}")
    copy.change(writes, keyed.KEY, keyed.carry_out)
    return writes


def upsert_rows(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert the valid inserts (latest per id wins) and write a new snapshot."""
    changes = _changes(spark, tables_dir)
    inserts = keyed.valid_changes(changes, ops=("insert",))
    merged = keyed.merge_changes(_users(spark, tables_dir), inserts)
    return _write_snapshot(spark, "upsert_rows", merged, changes, folder)


def update_by_key(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the valid partial updates by key (absent keys created); write a snapshot."""
    changes = _changes(spark, tables_dir)
    updates = keyed.valid_changes(changes, ops=("update",))
    merged = keyed.merge_changes(_users(spark, tables_dir), updates)
    return _write_snapshot(spark, "update_by_key", merged, changes, folder)


def format_lines(spark: SparkSession, tables_dir: str, template: str = "%s - %s - %s") -> DataFrame:
    """The table after the valid partial updates, each row rendered through a template.

    Nulls render as the empty string, so a row created by an update of an
    absent key ends with ``' - '``.
    """
    changes = _changes(spark, tables_dir)
    updated = keyed.merge_changes(_users(spark, tables_dir), keyed.valid_changes(changes, ops=("update",)))
    return updated.select(
        *COLUMNS, format_line(template, F.col("id"), F.col("firstname"), F.col("lastname")).alias("line")
    )


def update_where(
    spark: SparkSession, tables_dir: str, match: str = "xyz", new_lastname: str = "abc"
) -> DataFrame:
    """Set ``lastname`` on every row whose ``firstname`` equals ``match`` exactly."""
    users = _users(spark, tables_dir)
    return keyed.update_where(
        users, F.col("firstname") == F.lit(match), {"lastname": F.lit(new_lastname)}
    ).select(*COLUMNS, "changed")


def users_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """The user table as it stood at ``instant``: snapshot plus earlier valid changes."""
    changes = keyed.valid_changes(_changes(spark, tables_dir), before=instant)
    return keyed.merge_changes(_users(spark, tables_dir), changes).select(*COLUMNS)


def apply_change_batches(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the valid changes one UTC day at a time, each onto the previous day's snapshot.

    The valid changes are validated once and written partitioned by day, so
    each day's step reads only its own partition. Each day's snapshot is
    written as its own version, with the kind of change of each row, and is the
    input of the next day; the report counts rows, ids inserted and ids modified
    per day from these versions.
    """
    folder = folder or run_folder(spark, "apply_change_batches")
    valid = keyed.valid_changes(_changes(spark, tables_dir)).withColumn(
        "day", F.to_date("changed_at")
    )
    by_day = write_version(valid, f"{folder}/changes", ["day"], ["id"])
    days = [r["day"] for r in by_day.select("day").distinct().orderBy("day").collect()]
    if not days:
        return spark.createDataFrame([], "day date, rows_after bigint, inserted bigint, modified bigint")
    snapshot = _users(spark, tables_dir)
    for day in days:
        batch = by_day.where(F.col("day") == F.lit(day))
        merged = keyed.merge_changes(snapshot.select(*COLUMNS), batch, change="change")
        snapshot = write_version(merged, f"{folder}/snapshots/day={day.isoformat()}")
    versions = spark.read.schema(snapshot.schema.add("day", "date")).parquet(f"{folder}/snapshots")
    return versions.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "modified").alias("modified"),
    )


def user_column_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each name column took, with the change that set it and when."""
    changes = keyed.valid_changes(_changes(spark, tables_dir), copies=True)
    return keyed.column_history(_users(spark, tables_dir), changes)


def exchange_users(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    format: str = "csv",
    write_options: Mapping[str, str] | None = None,
    read_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export the user table to ``<folder>/export`` and load it back; default: delimited text with a header."""
    path = f"{folder or run_folder(spark, 'exchange_users')}/export"
    users = _users(spark, tables_dir)
    exchange.export_text(users, path, format, write_options)
    return exchange.load_text(spark, path, USERS, format, read_options)


def users_created_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per UTC creation hour embedded in their version-1 ids."""
    norm = normalise_uuid(F.col("id"))
    ids = _users(spark, tables_dir).select(norm.alias("norm"))
    v1 = ids.where(uuid_version(F.col("norm")) == 1)
    return v1.groupBy(F.date_trunc("hour", uuid_time(F.col("norm"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of user rows and the line ``Count: n``."""
    n = _users(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))
    return n.withColumn("line", F.concat(F.lit("Count: "), F.col("n").cast("string")))


def user_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user as ``id - firstname - lastname`` (a null name renders empty)."""
    users = _users(spark, tables_dir)
    return users.withColumn(
        "line",
        F.concat(
            render(F.col("id")),
            F.lit(" - "),
            render(F.col("firstname")),
            F.lit(" - "),
            render(F.col("lastname")),
        ),
    )


def table_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Read with the declared schema; reject null, malformed or repeated ids apart."""
    accepted, rejected = keyed.scan_checked(_users(spark, tables_dir))
    folder = folder or run_folder(spark, "table_scan")
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return accepted.select(*COLUMNS)


# Stored column -> (consumer column, type); the first entry is the key.
DEFAULT_MAPPING = (
    ("id", "user_id", "string"),
    ("firstname", "first_name", "string"),
    ("lastname", "last_name", "string"),
)


def map_columns(
    spark: SparkSession, tables_dir: str, mapping: Sequence[tuple[str, str, str]] = DEFAULT_MAPPING
) -> DataFrame:
    """Map stored columns to consumer names and types; the first mapping names the key."""
    users = _users(spark, tables_dir)
    missing = [src for src, _, _ in mapping if src not in users.columns]
    if missing:
        raise ValueError(f"mapping names missing columns: {missing}")
    return users.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in mapping])


def project_columns(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("id", "lastname")) -> DataFrame:
    """Only the named columns of the user table."""
    return _users(spark, tables_dir).select(*columns)


def filter_by_key(spark: SparkSession, tables_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Rows whose id matches one of ``ids`` (case-insensitive); default: the first row's id."""
    users = _users(spark, tables_dir)
    if ids is None:
        ids = [row["id"] for row in keyed.first_row(users).select("id").collect()]
    return keyed.filter_by_keys(users, ids)


def filter_by_value(spark: SparkSession, tables_dir: str, value: str = "xyz") -> DataFrame:
    """Rows whose firstname equals ``value`` exactly."""
    return _users(spark, tables_dir).where(F.col("firstname") == F.lit(value))


def first_row(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    """The row with the smallest id, optionally among rows matching ``predicate``."""
    return keyed.first_row(_users(spark, tables_dir), predicate)


def parse_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct change's raw id with validity, normal form, version and embedded time."""
    once = _changes(spark, tables_dir).select("change_id", "id").distinct()
    norm = normalise_uuid(F.col("id"))
    return once.select(
        "change_id",
        "id",
        is_uuid(F.col("id")).alias("valid"),
        norm.alias("norm"),
        uuid_version(norm).alias("version"),
        uuid_time(norm).alias("id_time"),
    )


def draw_numbers(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible number in 1..9999 per user from a seed and the id."""
    return _users(spark, tables_dir).select("id", draw_number(seed, F.col("id")).alias("n"))


# Start of the generated users' id times (UTC).
GENERATED_FROM = "2024-01-01 00:00:00"


def generate_users(spark: SparkSession, tables_dir: str, seed: int = 42, folder: str | None = None) -> DataFrame:
    """As many stand-in users as the table has rows, upserted into a new user table."""
    n = _users(spark, tables_dir).count()
    rows = spark.range(n).select(F.col("id").alias("row_key"))
    at = F.timestamp_seconds(F.unix_seconds(F.lit(GENERATED_FROM).cast("timestamp")) + F.col("row_key"))
    k = draw_number(seed, F.col("row_key")).cast("string")
    generated = rows.select(
        "row_key",
        time_uuid(at, F.col("row_key")).alias("id"),
        F.concat(F.lit("f "), k).alias("firstname"),
        F.concat(F.lit("l "), k).alias("lastname"),
    )
    folder = folder or run_folder(spark, "generate_users")
    return write_version(generated, f"{folder}/users")


# Expected-result SQL (DuckDB, tables registered as views under their names).

COUNT_ROWS_SQL = """
SELECT count(*) AS n, 'Count: ' || CAST(count(*) AS VARCHAR) AS line FROM app_users
"""

USER_LISTING_SQL = """
SELECT id, firstname, lastname,
       id || ' - ' || coalesce(firstname, '') || ' - ' || coalesce(lastname, '') AS line
FROM app_users
"""

TABLE_SCAN_SQL = """
SELECT lower(id) AS id, firstname, lastname FROM (
  SELECT *, count(*) OVER (PARTITION BY lower(id)) AS copies FROM app_users
  WHERE regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
WHERE copies = 1
"""

MAP_COLUMNS_SQL = """
SELECT id AS user_id, firstname AS first_name, lastname AS last_name FROM app_users
"""

PROJECT_COLUMNS_SQL = """
SELECT id, lastname FROM app_users
"""

FILTER_BY_KEY_SQL = """
SELECT * FROM app_users WHERE lower(id) = (SELECT lower(id) FROM app_users ORDER BY id LIMIT 1)
"""

FILTER_BY_VALUE_SQL = """
SELECT * FROM app_users WHERE firstname = 'xyz'
"""

FIRST_ROW_SQL = """
SELECT * FROM app_users ORDER BY id LIMIT 1
"""

UPDATE_WHERE_SQL = """
SELECT id, firstname, CASE WHEN firstname = 'xyz' THEN 'abc' ELSE lastname END AS lastname,
       coalesce(firstname = 'xyz', false) AS changed
FROM app_users
"""

DRAW_NUMBERS_SQL = """
SELECT id, 1 + ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT % 9999 AS n FROM app_users
"""

VALIDATED_CHANGES_SQL = """
SELECT *,
  CASE WHEN id IS NULL THEN 'null_id'
       WHEN NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         THEN 'malformed_id'
       WHEN op IS NULL OR op NOT IN ('insert', 'update') THEN 'bad_op'
       WHEN list_contains(assigned, 'id') THEN 'key_assigned'
       WHEN len(assigned) = 0 THEN 'empty_assignment'
       WHEN len(list_filter(assigned, lambda x: x IS NULL OR x NOT IN ('firstname', 'lastname'))) > 0
         THEN 'unknown_column'
  END AS reason,
  CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
       THEN lower(id) END AS norm
FROM (SELECT DISTINCT * FROM user_changes)
"""

VALIDATE_USER_CHANGES_SQL = """
SELECT change_id, norm, reason IS NULL AS valid, reason FROM (""" + VALIDATED_CHANGES_SQL + """)
"""

# Snapshot plus the valid changes selected by __WHERE__: per id and column, the
# value of the last change (by seq, change_id) that sets the column.
_MERGE_SQL = """
WITH v AS (SELECT * FROM (""" + VALIDATED_CHANGES_SQL + """) WHERE reason IS NULL AND (__WHERE__)),
     last AS (SELECT norm,
                max({'s': seq, 'c': change_id, 'v': firstname})
                  FILTER (WHERE op = 'insert' OR list_contains(assigned, 'firstname')) AS f,
                max({'s': seq, 'c': change_id, 'v': lastname})
                  FILTER (WHERE op = 'insert' OR list_contains(assigned, 'lastname')) AS l
              FROM v GROUP BY norm)
SELECT coalesce(u.id, last.norm) AS id,
       CASE WHEN last.f IS NOT NULL THEN last.f.v ELSE u.firstname END AS firstname,
       CASE WHEN last.l IS NOT NULL THEN last.l.v ELSE u.lastname END AS lastname
FROM app_users u FULL OUTER JOIN last ON u.id = last.norm
"""

APPLY_USER_CHANGES_SQL = _MERGE_SQL.replace("__WHERE__", "true")
UPSERT_ROWS_SQL = _MERGE_SQL.replace("__WHERE__", "op = 'insert'")
UPDATE_BY_KEY_SQL = _MERGE_SQL.replace("__WHERE__", "op = 'update'")
USERS_AS_OF_SQL = _MERGE_SQL.replace("__WHERE__", "changed_at < TIMESTAMPTZ '2026-03-05 12:00:00+00'")

USER_COLUMN_HISTORY_SQL = """
WITH v AS (SELECT * FROM (""" + VALIDATED_CHANGES_SQL + """) WHERE reason IS NULL),
     e AS (SELECT id, NULL::BIGINT AS seq, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS set_at,
                  unnest([{'c': 'firstname', 's': true, 'v': firstname}, {'c': 'lastname', 's': true, 'v': lastname}]) AS x
           FROM app_users
           UNION ALL
           SELECT norm, seq, change_id, changed_at,
                  unnest([{'c': 'firstname', 's': op = 'insert' OR list_contains(assigned, 'firstname'), 'v': firstname},
                          {'c': 'lastname', 's': op = 'insert' OR list_contains(assigned, 'lastname'), 'v': lastname}])
           FROM v),
     n AS (SELECT id, x.c AS column_name, seq, change_id, set_at, x.s AS sets, CASE WHEN x.s THEN x.v END AS value,
                  row_number() OVER (PARTITION BY id, x.c ORDER BY seq NULLS FIRST, change_id NULLS FIRST) AS n
           FROM e),
     t AS (SELECT *, lag(value) OVER (PARTITION BY id, column_name ORDER BY n) AS held
           FROM n WHERE n = 1 OR sets)
SELECT id, column_name, row_number() OVER (PARTITION BY id, column_name ORDER BY n) - 1 AS step, value, change_id, set_at
FROM t WHERE n = 1 OR value IS DISTINCT FROM held
"""

EXCHANGE_USERS_SQL = "SELECT id, firstname, lastname FROM app_users"

SYNC_USER_COPY_SQL = """
SELECT coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS op,
       list_filter([CASE WHEN n.id IS NOT NULL AND (o.id IS NULL OR n.firstname IS DISTINCT FROM o.firstname) THEN 'firstname' END,
                    CASE WHEN n.id IS NOT NULL AND (o.id IS NULL OR n.lastname IS DISTINCT FROM o.lastname) THEN 'lastname' END],
                   lambda c: c IS NOT NULL) AS assigned,
       CASE WHEN n.firstname IS DISTINCT FROM o.firstname THEN n.firstname END AS firstname,
       CASE WHEN n.lastname IS DISTINCT FROM o.lastname THEN n.lastname END AS lastname
FROM app_users o FULL JOIN (""" + APPLY_USER_CHANGES_SQL + """) n ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL OR n.firstname IS DISTINCT FROM o.firstname OR n.lastname IS DISTINCT FROM o.lastname
"""

FORMAT_LINES_SQL = """
SELECT id, firstname, lastname,
       coalesce(id, '') || ' - ' || coalesce(firstname, '') || ' - ' || coalesce(lastname, '') AS line
FROM (""" + UPDATE_BY_KEY_SQL + """)
"""

PARSE_IDS_SQL = """
SELECT change_id, id, norm IS NOT NULL AS valid, norm,
       CAST(('0x' || substr(norm, 15, 1))::BIGINT AS INTEGER) AS version,
       CASE WHEN substr(norm, 15, 1) = '1' THEN make_timestamp(
         (('0x' || substr(norm, 16, 3) || substr(norm, 10, 4) || substr(norm, 1, 8))::BIGINT
          - 122192928000000000) // 10) END AS id_time
FROM (SELECT DISTINCT change_id, id,
             CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                  THEN lower(id) END AS norm
      FROM user_changes)
"""

USERS_CREATED_PER_HOUR_SQL = """
SELECT date_trunc('hour', make_timestamp(
         (('0x' || substr(id, 16, 3) || substr(id, 10, 4) || substr(id, 1, 8))::BIGINT
          - 122192928000000000) // 10)) AS hour,
       count(*) AS n
FROM (SELECT lower(id) AS id FROM app_users
      WHERE regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
WHERE substr(id, 15, 1) = '1'
GROUP BY 1
"""

GENERATE_USERS_SQL = """
SELECT row_key,
       printf('%08x-%04x-1%03x-8000-%012x', t & 4294967295, (t >> 32) & 65535, (t >> 48) & 4095, row_key) AS id,
       'f ' || CAST(k AS VARCHAR) AS firstname, 'l ' || CAST(k AS VARCHAR) AS lastname
FROM (SELECT i AS row_key,
             (1704067200 + i) * 10000000 + 122192928000000000 AS t,
             1 + ('0x' || substr(md5('42:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT % 9999 AS k
      FROM range((SELECT count(*) FROM app_users)) r(i))
"""
