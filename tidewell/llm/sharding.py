"""Deal documents out to shards with a weighted hash tree.

Shards form racks, and racks form regions. A document descends from region to
rack to shard. At each level it looks at the branches from the newest to the
oldest and takes one with a chance of the branch's weight (the shards it holds)
in that of the branch and all older ones together.

Each draw is kept as the number of shards at which it comes out in the branch's
favour. So when a shard is added, only the branches that lead to it gain
weight, and a document either stays where it is or moves into the new shard.
Both hold for any number of shards, however full the last rack and region are.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.session import run_folder, table_path
from tidewell.sources.writers import write_version

SHARDS = 40
RACK_SHARDS = 4
REGION_RACKS = 4
PART_ROWS = 100_000


def _descend(node: Column, key: Column, width: int) -> Column:
    """The branch of ``node`` that ``key`` takes; branches hold ``width`` shards, the newest perhaps fewer.

    A node has its ``first`` shard, its ``end`` (the shard after its last) and
    ``drawn``: the number of shards at which the key came into the node.
    """

    def tried(state: Column, first: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, first), 11) + 0.5) / float(1 << 53)
        drawn = F.when(state.drawn > first, state.drawn).otherwise(F.floor(first / chance) + 1)
        taken = F.struct(F.lit(True).alias("found"), first.alias("first"), state.end.alias("end"), drawn.alias("drawn"))
        passed = F.struct(F.lit(False).alias("found"), first.alias("first"), first.alias("end"), state.drawn.alias("drawn"))
        return F.when(state.found, state).when(drawn <= state.end, taken).otherwise(passed)

    def taken_branch(node: Column) -> Column:
        begin = F.struct(F.lit(False).alias("found"), node.first.alias("first"), node.end.alias("end"), node.drawn.alias("drawn"))
        return F.aggregate(F.reverse(F.sequence(node.first, node.end - 1, F.lit(width).cast("long"))), begin, tried)

    # As the one element of an array, the node is worked out once and not at each mention.
    return F.get(F.transform(F.array(node), taken_branch), 0)


def tree_shard(key: Column, shards: int, rack_shards: int = RACK_SHARDS, region_racks: int = REGION_RACKS) -> Column:
    """The shard, from 0, that ``key`` belongs to when there are ``shards`` of them.

    It depends on the arguments alone. With one more shard, a key keeps its
    shard or moves to the new one. Null is a key like any other.
    """
    whole = F.struct(
        F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("end"), F.lit(1).cast("long").alias("drawn")
    )
    region = _descend(whole, key, rack_shards * region_racks)
    rack = _descend(region, key, rack_shards)
    return _descend(rack, key, 1).first.cast("int")


def sharded(docs: DataFrame, folder: str, shards: int = SHARDS, part_rows: int = PART_ROWS) -> DataFrame:
    """Store ``docs`` by shard in the new ``folder`` and return the stored table.

    Returns ``shard``, ``slot`` (the place in the shard, from 0 without gaps),
    ``grown_shard`` (the shard if there were one more) and ``document`` with all
    columns of ``docs``, whatever their names. Rows with equal ``doc_id``, nulls
    among them, share a shard and are told apart by their slots. A shard is a
    folder of its own.

    Slots follow a hash of the id. They are counted in parts of about
    ``part_rows`` rows, so no task holds a whole shard.
    """
    parts = 1 + docs.count() // (shards * part_rows)
    key = F.col("document.doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")).select(
        tree_shard(key, shards).alias("shard"),
        F.pmod(F.xxhash64(key, F.lit(parts)), F.lit(parts)).alias("part"),
        tree_shard(key, shards + 1).alias("grown_shard"),
        "document",
    )
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.xxhash64(key), key))
    placed = (
        rows.withColumn("place", place)
        .join(starts, ["shard", "part"])
        .select("shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard", "document")
    )
    return write_version(placed, folder, ["shard"])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the whole ``documents`` table out to 40 shards and list what each place holds.

    ``size`` is the text's length in bytes and 16 more for its entry.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return sharded(docs, run_folder(spark, "shards")).select(
        "document.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
