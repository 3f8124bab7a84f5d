"""The keyed user table and its mutation log.

Mutations follow upsert semantics: an insert writes the whole row (creating
or overwriting it) and an update sets only the columns it names (creating
the row when the key is absent). For one key, applying its changes in
``(seq, change_id)`` order leaves each column holding the value of the last
change that touched it, or its stored value when no change touched it.

That rule is an aggregation, not a loop: per key and column we take the
greatest ``(seq, change_id, value)`` among the changes that touch the column,
then join the result with the snapshot. A key with a very large share of the
changes is reduced map-side before the shuffle. The last value is a struct, so
a change can set a column to null.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.ids import UUID_TEXT, is_uuid, normalise_uuid
from tidewell.operators.sequences import offset_bucket, ranked

KEY = "id"
VALUE_COLUMNS = ("firstname", "lastname")
OPS = ("insert", "update")


def change_reason(columns: Sequence[str] = VALUE_COLUMNS) -> Column:
    """Why a change cannot be applied (first rule that applies), else null."""
    raw = F.col(KEY)
    assigned = F.coalesce(F.col("assigned"), F.array().cast("array<string>"))
    names_key = F.coalesce(F.array_contains(assigned, KEY), F.lit(False))
    unknown = F.exists(
        assigned, lambda c: ~F.coalesce(c.isin(list(columns)), F.lit(False))
    )
    return (
        F.when(raw.isNull(), F.lit("null_id"))
        .when(~is_uuid(raw), F.lit("malformed_id"))
        .when(~F.coalesce(F.col("op").isin(list(OPS)), F.lit(False)), F.lit("bad_op"))
        .when(names_key, F.lit("key_assigned"))
        .when(F.size(assigned) == 0, F.lit("empty_assignment"))
        .when(F.coalesce(unknown, F.lit(False)), F.lit("unknown_column"))
    )


def validate_changes(
    changes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, copies: bool = False
) -> DataFrame:
    """Each distinct change with ``norm`` (lower-case id), ``valid`` and ``reason``.

    ``copies`` keeps repeated rows, which saves a shuffle where they do no harm.
    """
    once = changes if copies else changes.distinct()
    return once.withColumn("reason", change_reason(columns)).withColumns(
        {
            "valid": F.col("reason").isNull(),
            "norm": normalise_uuid(F.col(KEY)),
        }
    )


def touches(column: str) -> Column:
    """True when a change sets ``column``: every insert, or an update naming it."""
    return (F.col("op") == "insert") | F.coalesce(
        F.array_contains(F.col("assigned"), column), F.lit(False)
    )


def latest_per_key(valid: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Per normalised key, the last value each column was set to (or no entry)."""
    order = [F.col("seq"), F.col("change_id")]
    return valid.groupBy(F.col("norm").alias("_key")).agg(
        *[
            F.max(F.when(touches(c), F.struct(*order, F.col(c).alias("v")))).alias(f"_last_{c}")
            for c in columns
        ]
    )


def merge_changes(
    base: DataFrame, valid: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, change: str | None = None
) -> DataFrame:
    """Apply valid changes (with ``norm``) to a snapshot keyed by ``id``.

    Stored rows take their new values through a left join; keys that the
    snapshot lacks come from an anti-join. Spark broadcasts the changed keys
    when it measures them to be small, and then no stored row is shuffled.
    ``change`` names an extra column: ``inserted``, ``modified`` or null.
    """
    last = latest_per_key(valid, columns).withColumnRenamed("_key", KEY)
    set_here = {c: F.col(f"_last_{c}").isNotNull() for c in columns}
    new_value = {c: F.when(set_here[c], F.col(f"_last_{c}.v")).otherwise(F.col(c)).alias(c) for c in columns}
    differs = F.lit(False)
    for c in columns:
        differs = differs | (set_here[c] & ~F.col(c).eqNullSafe(F.col(f"_last_{c}.v")))
    stored = base.join(last, KEY, "left").select(
        KEY, *new_value.values(), F.when(differs, F.lit("modified")).alias("_change")
    )
    found = base.select(KEY).join(last.select(KEY), KEY, "left_semi")
    created = last.join(found, KEY, "left_anti").select(
        KEY, *[F.col(f"_last_{c}.v").alias(c) for c in columns], F.lit("inserted").alias("_change")
    )
    merged = stored.unionByName(created)
    return merged.withColumnRenamed("_change", change) if change else merged.drop("_change")


def valid_changes(
    changes: DataFrame, ops: Sequence[str] = OPS, before=None, copies: bool = False
) -> DataFrame:
    """Valid distinct changes of the given ops, optionally before an instant; ``copies`` keeps repeated rows."""
    checked = validate_changes(changes, copies=copies).where(F.col("valid"))
    if tuple(ops) != OPS:
        checked = checked.where(F.col("op").isin(list(ops)))
    if before is not None:
        checked = checked.where(F.col("changed_at") < F.lit(before).cast("timestamp"))
    return checked


def needed_writes(copy: DataFrame, current: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The fewest writes that make ``copy`` equal to ``current``: ``insert``, ``update`` and ``delete`` by id.

    ``assigned`` names the columns to set, for an update only those that differ.
    The other columns are null. Ids must be unique in both tables.
    """
    both = copy.select(KEY, F.struct(*columns).alias("_old")).join(
        current.select(KEY, F.struct(*columns).alias("_new")), KEY, "full_outer"
    )
    op = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    is_set = {
        c: (F.col("op") != "delete") & ((F.col("op") == "insert") | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")))
        for c in columns
    }
    return (
        both.where(~F.col("_old").eqNullSafe(F.col("_new")))
        .withColumn("op", op)
        .select(
            KEY,
            "op",
            F.array_compact(F.array(*[F.when(is_set[c], F.lit(c)) for c in columns])).alias("assigned"),
            *[F.when(is_set[c], F.col(f"_new.{c}")).alias(c) for c in columns],
        )
    )


def carry_out(stored: DataFrame, writes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The rows of ``stored`` after writes as :func:`needed_writes` lists them, at most one per id."""
    write = writes.select(KEY, F.struct("op", "assigned", *columns).alias("_write"))
    is_set = {c: F.coalesce(F.array_contains("_write.assigned", c), F.lit(False)) for c in columns}
    return (
        stored.join(write, KEY, "full_outer")
        .where(F.coalesce(F.col("_write.op") != "delete", F.lit(True)))
        .select(KEY, *[F.when(is_set[c], F.col(f"_write.{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    )


def update_where(
    base: DataFrame, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns on every row matching a non-key predicate; flag changed rows.

    A null predicate result leaves the row unchanged.
    """
    if KEY in assignments:
        raise ValueError("the key column cannot be assigned")
    hit = F.coalesce(predicate, F.lit(False))
    flagged = base.withColumn("changed", hit)
    return flagged.withColumns(
        {c: F.when(F.col("changed"), v).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def filter_by_keys(base: DataFrame, ids: Sequence[str | None]) -> DataFrame:
    """Rows whose id equals one of a few ``ids`` ignoring case; null and malformed ids match nothing.

    Upper-case letters sort before lower-case ones, so all spellings of an id lie
    between its upper-case and its lower-case one. The scan gets these ranges as
    filters and skips the files and row groups that hold none of them.
    """
    wanted = sorted({i.lower() for i in ids if i is not None and re.fullmatch(UUID_TEXT, i)})
    if not wanted:
        return base.where(F.lit(False))
    ranges = [F.col(KEY).between(i.upper(), i) for i in wanted]
    return base.where(reduce(operator.or_, ranges) & F.lower(KEY).isin(wanted))


def first_row(base: DataFrame, predicate: Column | None = None) -> DataFrame:
    """The row with the smallest id text, optionally among matching rows; may be empty."""
    chosen = base if predicate is None else base.where(F.coalesce(predicate, F.lit(False)))
    return chosen.orderBy(F.col(KEY).asc()).limit(1)


def scan_checked(base: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a scanned table into accepted rows and rejected rows with a reason.

    Accepted rows have a well-formed id (lower-cased here); null, malformed
    and repeated ids are rejected. Only well-formed ids are grouped to find
    repeats, so invalid ids never pile up in one task.
    """
    with_norm = base.withColumn("_norm", normalise_uuid(F.col(KEY)))
    well_formed = with_norm.where(F.col("_norm").isNotNull()).withColumn(
        "reason",
        F.when(F.count(F.lit(1)).over(Window.partitionBy("_norm")) > 1, F.lit("repeated_id")),
    )
    broken = with_norm.where(F.col("_norm").isNull()).withColumn(
        "reason",
        F.when(F.col(KEY).isNull(), F.lit("null_id")).otherwise(F.lit("malformed_id")),
    )
    accepted = well_formed.where(F.col("reason").isNull()).select(
        F.col("_norm").alias(KEY), *[c for c in base.columns if c != KEY]
    )
    rejected = well_formed.where(F.col("reason").isNotNull()).unionByName(broken).drop("_norm")
    return accepted, rejected


def _busy_keys(valid: DataFrame, whole: int, most: int = 1000) -> DataFrame:
    """Hashes of the keys with more than ``whole`` changes, at most the ``most`` busiest.

    The list is short at any size of the log, so Spark broadcasts it. A key left
    out has at most ``whole`` changes, or less than one in ``most`` of them all.
    """
    return (
        valid.groupBy(F.xxhash64("norm").alias("_busy"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > whole)
        .orderBy(F.desc("_n"), "_busy")
        .limit(most)
        .select("_busy")
    )


def column_history(
    base: DataFrame,
    valid: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    bucket_width: int = 3_600_000_000,
    whole: int = 1 << 16,
) -> DataFrame:
    """Every value each column of a row took, in order, with the change that set it.

    A stored row starts the history of its columns (``change_id`` and ``set_at``
    are null); a change of an absent key starts all columns, those it does not
    set with null. Setting the value already held adds nothing, so copies of a
    change may stay in ``valid``.

    Rows are shuffled once, by key, and split into columns after that. Only keys
    with more than ``whole`` changes are compared within buckets of ``seq`` (an
    hour of microseconds), so a busy key is spread over many tasks.
    """
    none = F.lit(None)
    stored = base.where(F.col(KEY).isNotNull()).select(
        KEY,
        none.cast("bigint").alias("seq"),
        F.struct(none.cast("bigint").alias("change_id"), none.cast("timestamp").alias("set_at")).alias("_change"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in columns],
    )
    changed = valid.select(
        F.col("norm").alias(KEY),
        "seq",
        F.struct("change_id", F.col("changed_at").alias("set_at")).alias("_change"),
        *[F.when(touches(c), F.struct(F.col(c).alias("v"))).alias(c) for c in columns],
    )
    rows = stored.unionByName(changed)
    busy = _busy_keys(valid, whole)
    is_busy = F.xxhash64(KEY) == F.col("_busy")
    bucket = F.coalesce(offset_bucket("seq", bucket_width), F.lit(-(1 << 62)))

    group, order = [KEY, "column_name"], ["seq", "_change", "_set"]
    cell = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_set")) for c in columns]))
    value, is_set = F.col("_set")["v"], F.col("_set").isNotNull()

    def compared(cells: DataFrame, together: list[str]) -> DataFrame:
        """Add the value set before (``_here``) and the position (``_n``) among the rows that lie together."""
        within = Window.partitionBy(*together).orderBy(*order)
        before = within.rowsBetween(Window.unboundedPreceding, -1)
        return cells.withColumns(
            {"_here": F.last("_set", ignorenulls=True).over(before), "_n": F.row_number().over(within)}
        )

    quiet = rows.join(busy, is_busy, "left_anti").repartition(KEY).select(KEY, "seq", "_change", cell.alias("_cell"))
    steps = compared(quiet.select(KEY, "seq", "_change", "_cell.*"), group).where(
        (F.col("_n") == 1) | (is_set & ~value.eqNullSafe(F.col("_here")["v"]))
    )
    history = ranked(steps, group, order, None, out="step")

    parted = rows.join(busy, is_busy, "left_semi").withColumn("_part", bucket).repartition(KEY, "_part")
    parted = parted.select(KEY, "_part", "seq", "_change", cell.alias("_cell")).select(
        KEY, "_part", "seq", "_change", "_cell.*"
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parted.groupBy(*group, "_part")
        .agg(F.max(F.when(is_set, F.struct(*order)))["_set"].alias("_end"))
        .select(
            *group,
            "_part",
            F.last("_end", ignorenulls=True).over(earlier).alias("_carried"),
            (F.count(F.lit(1)).over(earlier) == 0).alias("_starts"),
        )
    )
    held = F.coalesce("_here", "_carried")["v"]
    busy_steps = (
        compared(parted, [*group, "_part"])
        .join(carried, [*group, "_part"])
        .where((F.col("_starts") & (F.col("_n") == 1)) | (is_set & ~value.eqNullSafe(held)))
    )
    busy_history = ranked(busy_steps, group, order, F.col("_part"), out="step")

    shown = [KEY, "column_name", "step", value.alias("value"), "_change.change_id", "_change.set_at"]
    return history.select(*shown).unionByName(busy_history.select(*shown))
