"""Mix the sources of a corpus to target weights and deal the mix out to output shards.

All steps are DataFrame expressions.

1. Each source gets a target number of words by weight, at most a fixed
   multiple of what it has; what a source cannot take goes to the others.
2. The documents of a source are dealt into blocks of similar size by a hash of
   their id. Whole copies of all blocks, then the first blocks of a permuted
   order, then single documents of the next block fill the target.
3. The blocks to take are exact quotas. A tree of multivariate hypergeometric
   draws splits them: each node gives its left half of the shards a share of
   every source, as if it had drawn blocks blindly from the pile.
4. Each shard takes its quota from the permuted order, apart from all other
   shards, and is shuffled by itself.

Draws come from hashes of ids, positions and a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.store import saved
from tidewell.session import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK_WORDS = 200_000
SHARD_BLOCKS = 16
BUCKET_BLOCKS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_no``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take the ``weights`` in turn. Their
    targets add up to the size of the corpus. With sources ordered by how soon
    they reach their most, running sums give the words per weight that are left
    from each source on. This level rises as long as sources are full and falls
    after that, so its peak is where sharing the excess anew would end.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_copies)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    ranked = (
        sources.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("rest", F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("rest_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("rest") / F.col("rest_weight"))
        .withColumn("level", F.max("level").over(whole))
    )
    target = F.least("most", F.col("level") * F.col("weight"))
    return ranked.select("source", "source_no", "source_size", target.alias("target"))


def _hypergeometric(pile: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` blocks from a ``pile`` are ``marked``: the point where the distribution passes ``chance``.

    Chances follow from each other by a ratio, so the sum over twelve standard
    deviations on both sides of the mean is exact to the precision of a double.
    """
    n, k, d = pile.cast("double"), marked.cast("double"), drawn.cast("double")
    mean = d * k / n
    reach = F.sqrt(mean * (n - k) / n * (n - d) / F.greatest(n - 1, F.lit(1.0))) * 12 + 10
    low = F.greatest(F.lit(0.0), d + k - n, F.floor(mean - reach)).cast("long")
    high = F.least(k, d, F.ceil(mean + reach)).cast("long")

    def following(p: Column, x: Column) -> Column:
        return p * (k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1))

    def start(left: Column) -> Column:
        return F.struct(F.lit(1.0).alias("p"), left.cast("double").alias("left"), low.alias("at"))

    total = F.aggregate(
        F.sequence(low, high),
        start(F.lit(0.0)),
        lambda s, x: F.struct(following(s.p, x).alias("p"), (s.left + s.p).alias("left"), s["at"].alias("at")),
        lambda s: s.left,
    )
    found = F.aggregate(
        F.sequence(low, high),
        start(total * chance),
        lambda s, x: F.struct(
            following(s.p, x).alias("p"),
            (s.left - s.p).alias("left"),
            F.when((s.left > s.p) & (x < high), x + 1).otherwise(s["at"]).alias("at"),
        ),
        lambda s: s["at"],
    )
    return F.when((marked == 0) | (drawn == 0), F.lit(0).cast("long")).when(drawn == pile, marked).otherwise(found)


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's quota of blocks among ``shards`` of equal size, as blind draws from one pile would.

    ``quotas`` has ``source_no`` and ``quota``. Returns ``source_no``, ``shard``
    and ``blocks``. Nodes of a level are rows, each with its counts by source.
    """
    counts = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda q: q.quota)
    nodes = quotas.agg(counts.alias("counts")).select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "counts")
    width = shards
    while width > 1:
        half = F.floor(F.col("width") / 2).cast("int")
        pile = F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)
        drawn = F.floor(pile * half / F.col("width")).cast("long")

        def draw(s: Column, c: Column) -> Column:
            chance = (F.pmod(F.xxhash64(F.lit(seed), "shard", "width", F.size(s.taken)), F.lit(1 << 40)) + 0.5) / (1 << 40)
            return F.struct(s.pile, s.drawn, F.concat(s.taken, F.array(_hypergeometric(s.pile, c, s.drawn, chance))).alias("taken"))

        def after(s: Column, c: Column) -> Column:
            drawn_now = draw(s, c)
            return F.aggregate(
                F.array(drawn_now.taken),
                s,
                lambda t, taken: F.struct(
                    (t.pile - c).alias("pile"), (t.drawn - F.element_at(taken, -1)).alias("drawn"), taken.alias("taken")
                ),
            )

        begin = F.struct(pile.alias("pile"), drawn.alias("drawn"), F.array().cast("array<bigint>").alias("taken"))
        left = F.aggregate("counts", begin, after, lambda s: s.taken)
        nodes = nodes.withColumn("left", F.when(F.col("width") > 1, left).otherwise(F.col("counts")))
        right = F.zip_with("counts", "left", lambda a, b: a - b)
        parts = F.when(
            F.col("width") > 1,
            F.array(
                F.struct("shard", half.alias("width"), F.col("left").alias("counts")),
                F.struct((F.col("shard") + half).alias("shard"), (F.col("width") - half).alias("width"), right.alias("counts")),
            ),
        ).otherwise(F.array(F.struct("shard", "width", "counts")))
        nodes = nodes.select(F.explode(parts).alias("node")).select("node.*")
        width = (width + 1) // 2
    return nodes.select("shard", F.posexplode("counts").alias("source_no", "blocks"))


def _permuted_blocks(sizes: DataFrame, seed: int, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Put each source's blocks in a random order: adds ``rank`` and ``before``, the words of the blocks ahead.

    The order is first by bucket, so no task has to hold all blocks of a source.
    """
    buckets = 1 + sizes.count() // bucket_blocks
    order = F.xxhash64(F.lit(seed), "source_no", "block")
    rows = sizes.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_no", "bucket").agg(F.count("*").alias("n"), F.sum("words").alias("sum"))
    starts = totals.select(
        "source_no",
        "bucket",
        F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first"),
        F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("start"),
    )
    here = Window.partitionBy("source_no", "bucket").orderBy("order", "block")
    return (
        rows.withColumn("rank", F.row_number().over(here) - 1)
        .withColumn("before", F.sum("words").over(here.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .join(starts, ["source_no", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("first"))
        .withColumn("before", F.col("before") + F.col("start"))
        .drop("order", "bucket", "first", "start")
    )


def placed(
    docs: DataFrame, size: Column, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, **targets
) -> tuple[DataFrame, int]:
    """Decide where each document goes. Returns a table with a row for each of ``docs``, and the number of shards.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` gives the words of a row.
    The table has ``size``, ``source_size``, ``target``, ``placements`` and, as
    ``document``, all columns of ``docs``, whatever their names. ``placements``
    has one (``shard``, ``position``) for each time the document is taken, none
    if it is left out. Documents without words follow their block. Rows with
    equal ids share a block and are taken equally often.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), size.alias("size"))
    docs = whole.select(F.col("document.doc_id").alias("doc_id"), F.col("document.source").alias("source"), "size", "document")
    sized = saved(docs.select("doc_id", "source", "size"), "document_sizes")
    sources = source_targets(sized, **targets).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long")
    )
    sources = saved(sources, "source_targets")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        facts = sources.withColumnRenamed("source", "_source")
        same = rows["source"].eqNullSafe(facts["_source"])
        return rows.join(facts, same).withColumn("block", block).drop("_source", "blocks")

    sizes = in_blocks(sized).groupBy("source_no", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    permuted = _permuted_blocks(saved(sizes, "block_sizes"), seed + 1)
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    blocks = (
        permuted.withColumn("copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("room", rest - F.col("before"))
        .withColumn("extra", F.when(F.col("room") >= F.col("words"), 1).when(F.col("room") > 0, 2).otherwise(0))
        .select("source_no", "block", "copies", "rank", "room", "extra")
    )
    blocks = saved(blocks, "blocks")

    # Of the one block that fits in part, take documents from the largest down while they fit,
    # then one more if that comes closer.
    opened = in_blocks(sized).join(blocks.where("extra = 2"), ["source_no", "block"]).where("size > 0")
    items = F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False)
    chosen = F.aggregate(
        "items",
        F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("ids")),
        lambda s, d: F.when(
            d.size_ <= s.room, F.struct((s.room - d.size_).alias("room"), F.concat(s.ids, F.array(d.doc_id)).alias("ids"))
        ).otherwise(s),
    )
    items = F.transform(items, lambda d: F.struct(d["size"].alias("size_"), d["doc_id"].cast("long").alias("doc_id")))
    part = (
        opened.groupBy("source_no", "block", "room")
        .agg(items.alias("items"))
        .withColumn("chosen", chosen)
        .withColumn(
            "more",
            F.try_element_at(
                F.filter("items", lambda d: ~F.array_contains("chosen.ids", d.doc_id) & (d.size_ < 2 * F.col("chosen.room"))), F.lit(-1)
            ).doc_id,
        )
        .select("source_no", "block", F.array_compact(F.concat("chosen.ids", F.array("more"))).alias("ids"))
    )

    every = F.col("copies") + F.when(F.col("extra") > 0, 1).otherwise(0)
    quotas = blocks.groupBy("source_no").agg(F.sum(every).alias("quota"), F.count("*").alias("n"))
    quotas = saved(quotas, "quotas")
    shards = max(1, round((quotas.agg(F.sum("quota")).first()[0] or 0) / shard_blocks))
    shares = saved(split_quotas(quotas, shards, seed), "shares") if shards > 1 else quotas.select(
        "source_no", F.lit(0).alias("shard"), F.col("quota").alias("blocks")
    )
    first = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("blocks")
    taken = (
        shares.withColumn("first", first)
        .where("blocks > 0")
        .select("source_no", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("slot"))
        .join(quotas, "source_no")
        .select("source_no", "shard", (F.col("slot") % F.col("n")).alias("rank"), F.floor(F.col("slot") / F.col("n")).alias("round"))
        .groupBy("source_no", "rank")
        .agg(F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("rounds"))
    )
    plan = (
        blocks.join(taken, ["source_no", "rank"])
        .join(part, ["source_no", "block"], "left")
        .select("source_no", "block", "copies", "extra", "rounds", "ids")
    )
    plan = saved(plan, "block_plan")

    in_part = (F.col("extra") != 2) | F.coalesce(F.array_contains("ids", F.col("doc_id").cast("long")), F.lit(False))
    rounds = F.filter("rounds", lambda r: (r["round"] < F.col("copies")) | in_part)
    position = F.xxhash64(F.lit(seed + 2), "doc_id", F.col("source_no"))
    placements = F.transform(
        rounds, lambda r: F.struct(r.shard.alias("shard"), F.xxhash64(position, r["round"]).alias("position"))
    )
    none = F.array().cast("array<struct<shard:int,position:bigint>>")
    rows = in_blocks(docs).join(plan, ["source_no", "block"], "left")
    return rows.select("size", "source_size", "target", F.coalesce(placements, none).alias("placements"), "document"), int(shards)


def mixed(placed_docs: DataFrame, shards: int) -> DataFrame:
    """The mix itself: ``shard`` and ``document`` each time a document is taken, shuffled within each shard.

    Each shard is a task of its own.
    """
    rows = placed_docs.select(F.explode("placements").alias("place"), "document")
    rows = rows.select(F.col("place.shard").alias("shard"), F.col("place.position").alias("position"), "document")
    return rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "position").drop("position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table and count how many words of each row the mix holds.

    Beside them stand the size of the row, the size of its source and the source's target.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    rows, shards = placed(docs, word_count(F.col("text")))
    mix = saved(mixed(rows, shards), "source_mix")
    words = mix.groupBy("document.doc_id").agg(F.sum(word_count(F.col("document.text"))).alias("words"))
    facts = saved(rows.select("document.doc_id", "size", "source_size", "target"), "mix_facts")
    # Rows with equal ids are taken equally often.
    own = facts.groupBy("doc_id").agg(F.sum("size").alias("own"))
    times = words.join(own, words["doc_id"].eqNullSafe(own["doc_id"])).select(own["doc_id"].alias("id"), "words", "own")
    taken = F.coalesce(F.call_function("div", F.col("size") * F.col("words"), F.nullif("own", F.lit(0))), F.lit(0))
    return facts.join(times, facts["doc_id"].eqNullSafe(times["id"]), "left").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )
