"""Approximate summaries of the message log with bounded memory per group.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable
  partial sketches, so nothing is deduplicated or shuffled per value;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy keys: per-key counts pre-aggregated map-side, kept only above a
  share threshold of the topic;
* sampling: a keep/drop decision hashed from the seed and the record
  address, so the sample does not depend on partitioning, and copies of a
  record share the decision (the sample is taken before the dedupe shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.keys import key_hex
from tidewell.functions.text import decode_utf8
from tidewell.operators.logs import ADDRESS
from tidewell.operators.records import distinct_records

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error about 1 / accuracy of N.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keys(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null keys per topic partition (copies change nothing)."""
    return messages.groupBy("topic", "partition").agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def approx_payload_quantiles(
    messages: DataFrame,
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate payload-size quantiles per topic over distinct records."""
    sized = messages.where(F.col("value").isNotNull()).withColumn("size", F.octet_length("value").cast("bigint"))
    sizes = distinct_records(sized, ["size"])
    qs = F.percentile_approx("size", list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return sizes.groupBy("topic").agg(qs.alias("_q")).select(
        "topic", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def approx_heavy_keys(messages: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records, with counts.

    Counts are exact over distinct records here (pre-aggregated per key
    before the shuffle).
    """
    records = distinct_records(messages, ["key"])
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("topic").agg(F.sum("n").alias("_total"))
    # One condition over both join sides, so the optimizer keeps it above the
    # join and both sides share the same per-key aggregation and shuffle.
    heavy = F.coalesce(
        F.col("key").isNotNull() & (F.col("n") >= F.lit(share) * F.col("_total")), F.lit(False)
    )
    return per_key.join(totals, "topic").where(heavy).select(
        "topic", key_hex(F.col("key")).alias("key_hex"), F.col("n").alias("approx_n")
    )


def sample_records(messages: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct record kept independently with probability ``fraction``.

    The decision is a 53-bit hash of (seed, topic, partition, offset), so it
    is the same whatever the partitioning and for every copy of a record.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ADDRESS])
    unit = F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = messages.select(*ADDRESS).where(unit < F.lit(fraction))
    return kept.dropDuplicates(ADDRESS)


def approx_distinct_lines_per_hour(
    messages: DataFrame, topics=("app-logs",), rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct decoded lines per UTC hour (copies change nothing)."""
    lines = messages.where(
        F.col("topic").isin(list(topics)) & F.col("value").isNotNull()
    ).select(F.date_trunc("hour", F.col("timestamp")).alias("hour"), decode_utf8(F.col("value")).alias("line"))
    return lines.groupBy("hour").agg(F.approx_count_distinct("line", rsd).alias("approx_lines"))


def hourly_summaries(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour: ``n_records``, ``n_values`` and sketches of the keys and of the payload sizes.

    Summaries of several hours can be joined without the records. The keys'
    sketch errs by about 0.8%, that of the sizes by less than 1% of the ranks.
    """
    sized = messages.withColumn("size", F.octet_length("value").cast("bigint"))
    records = distinct_records(sized, ["timestamp", "key", "size"])
    return records.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("size").alias("n_values"),
        F.hll_sketch_agg("key", 14).alias("keys"),
        F.kll_sketch_agg_bigint("size", 800).alias("sizes"),
    )


def summary_for_period(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Figures per topic for every period of ``hours`` that ends on a whole hour and has records.

    ``hourly`` comes from :func:`hourly_summaries`. Each summary goes to the periods
    that hold its hour; no record is read.
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    ends = F.explode(F.sequence(F.col("hour") + hour, F.col("hour") + F.make_dt_interval(hours=F.lit(hours)), hour))
    joined = hourly.withColumn("period_end", ends).groupBy("topic", "period_end").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_values").alias("n_values"),
        F.hll_union_agg("keys").alias("keys"),
        F.kll_merge_agg_bigint("sizes", 800).alias("sizes"),
    )
    sizes = [
        F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q))).alias(f"p{round(100 * q)}")
        for q in (0.5, 0.9, 0.99)
    ]
    return joined.select("topic", "period_end", "n_records", F.hll_sketch_estimate("keys").alias("approx_keys"), *sizes)
