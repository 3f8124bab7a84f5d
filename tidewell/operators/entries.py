"""Typed log entries: time, level, service and message of each line, and what they tell.

A line is cut at its first three commas, so the message may hold further
commas. Quotes have no meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import decode_utf8
from tidewell.operators.logs import ADDRESS, DEFAULT_TOPICS, once_per_record

_MINUTE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
ERROR_LEVELS = ("ERROR", "FATAL")


def _piece(parts: Column, index: int) -> Column:
    return F.nullif(F.btrim(F.get(parts, index), F.lit(" \t\r\n")), F.lit(""))


def log_entries(messages: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's address, the columns to ``keep``, ``log_time``, ``level``, ``service``, ``message`` and ``error``.

    ``log_time`` is null unless the text is a minute ``yyyy-MM-dd HH:mm`` of the
    calendar, read as UTC (set the session's time zone). ``error`` names why a
    row is no entry, by the first that applies: ``null_value``, ``bad_time`` or
    ``no_level``. Works on a stream as well.
    """
    parts = F.split(decode_utf8(F.col("value")), ",", 4)
    time = _piece(parts, 0)
    cut = messages.where(F.col("topic").isin(list(topics))).select(
        *ADDRESS,
        *keep,
        F.when(time.rlike(_MINUTE), F.concat(time, F.lit(":00")).try_cast("timestamp")).alias("log_time"),
        F.upper(_piece(parts, 1)).alias("level"),
        _piece(parts, 2).alias("service"),
        _piece(parts, 3).alias("message"),
        F.col("value").isNull().alias("_no_value"),
    )
    error = (
        F.when(F.col("_no_value"), F.lit("null_value"))
        .when(F.col("log_time").isNull(), F.lit("bad_time"))
        .when(F.col("level").isNull(), F.lit("no_level"))
    )
    return cut.withColumn("error", error).drop("_no_value")


def message_shapes(entries: DataFrame) -> DataFrame:
    """Messages per service, level and wording, each run of digits blanked as ``#``."""
    worded = entries.where("error is null and service is not null and message is not null").select(
        *ADDRESS, "service", "level", F.regexp_replace("message", "[0-9]+", "#").alias("shape"), "log_time"
    )
    return once_per_record(worded).groupBy("service", "level", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen")
    )


def service_incidents(
    entries: DataFrame, least_errors: int = 2, least_percent: int = 20, gap_minutes: int = 5
) -> DataFrame:
    """Stretches of time in which a service logged too many errors.

    A minute is bad with at least ``least_errors`` errors that make up at least
    ``least_percent`` of its entries. Bad minutes join while each starts at most
    ``gap_minutes`` after the one before; the minutes between them count too.
    Entries are first counted per minute, so a busy service costs the window no
    more rows than it has minutes.
    """
    seen = entries.where("error is null and service is not null").select(
        *ADDRESS, "service", "log_time", F.col("level").isin(list(ERROR_LEVELS)).alias("is_error")
    )
    minutes = once_per_record(seen).groupBy("service", "log_time").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("is_error").alias("errors")
    )
    bad = (F.col("errors") >= least_errors) & (100 * F.col("errors") >= least_percent * F.col("entries"))
    bad_time = F.when(bad, F.col("log_time"))
    forward = Window.partitionBy("service").orderBy("log_time")
    before = forward.rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("service").orderBy(F.col("log_time").desc())
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    linked = (
        minutes.withColumn("_bad", bad_time)
        .withColumn("_last", F.max("_bad").over(before))
        .withColumn("_next", F.min("_bad").over(backward.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_joined", F.coalesce(F.col("_next") <= F.col("_last") + gap, F.lit(False)))
        .where(F.col("_bad").isNotNull() | F.col("_joined"))
        .withColumn("_incident", F.count_if(~F.col("_joined")).over(forward))
    )
    return linked.groupBy("service", "_incident").agg(
        F.min("_bad").alias("started_at"),
        (F.max("_bad") + F.make_dt_interval(mins=F.lit(1))).alias("ended_at"),
        F.sum("entries").alias("n_entries"),
        F.sum("errors").alias("n_errors"),
        F.max("errors").alias("peak_errors"),
    ).drop("_incident")


def error_budget(entries: DataFrame, hours: float = 24, allowed: float = 0.05) -> DataFrame:
    """Per service and minute, the share of its error allowance used in the ``hours`` that end with the minute.

    ``used`` is above 1 when more than the ``allowed`` share of the entries are
    errors. A window is the difference of two running sums over the service's
    minutes, so a window of weeks costs no more than one of an hour.
    """
    seen = entries.where("error is null and service is not null").select(
        *ADDRESS, "service", F.col("log_time").alias("minute"), F.col("level").isin(list(ERROR_LEVELS)).alias("is_error")
    )
    minutes = once_per_record(seen).groupBy("service", "minute").agg(
        F.count(F.lit(1)).alias("_entries"), F.count_if("is_error").alias("_errors")
    )
    by_time = Window.partitionBy("service").orderBy(F.unix_seconds("minute"))
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = by_time.rangeBetween(Window.unboundedPreceding, -round(hours * 3600))

    def within(column: str) -> Column:
        return F.sum(column).over(until_now) - F.coalesce(F.sum(column).over(too_old), F.lit(0))

    used = F.col("n_errors") / (F.lit(float(allowed)) * F.col("n_entries"))
    return minutes.select(
        "service", "minute", within("_entries").alias("n_entries"), within("_errors").alias("n_errors")
    ).withColumn("used", used)


def message_words(entries: DataFrame) -> DataFrame:
    """``service``, ``log_time``, ``words`` and ``n_words`` of each entry with a message; words lie between spaces."""
    with_message = entries.where("error is null and message is not null")
    records = once_per_record(with_message.select(*ADDRESS, "service", "message", "log_time"))
    words = F.split("message", " +")
    return records.select("service", "log_time", words.alias("words"), F.size(words).alias("n_words"))


def usual_words(worded: DataFrame, least: int = 10, least_percent: float = 1) -> DataFrame:
    """Per number of words, the usual words at each position as an array of arrays.

    A word is usual where at least ``least`` of the messages with as many words, and
    at least ``least_percent`` of them, have it at the same position. At most ``100 / least_percent`` words can be usual at one position, so a row
    stays small however many messages there are.
    """
    totals = worded.groupBy("n_words").agg(F.count(F.lit(1)).alias("_total"))
    counts = (
        worded.select("n_words", F.posexplode("words").alias("_at", "_word"))
        .groupBy("n_words", "_at", "_word")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    usual = (F.col("_n") >= least) & (100 * F.col("_n") >= least_percent * F.col("_total"))
    positions = counts.join(totals, "n_words").groupBy("n_words", "_at").agg(
        F.collect_set(F.when(usual, F.col("_word"))).alias("_usual")
    )
    in_order = F.array_sort(F.collect_list(F.struct("_at", "_usual")))
    return positions.groupBy("n_words").agg(in_order["_usual"].alias("usual"))


def message_templates(worded: DataFrame, usual: DataFrame) -> DataFrame:
    """The wordings behind the messages: words that aren't usual are ``*``, neighbouring ones merged.

    So names and ids are blanked as well as numbers, whatever they look like.
    Store ``usual`` first: Spark then sees how small it is and leaves the messages
    where they are, instead of dealing them out by their few numbers of words.
    """
    blanked = F.transform(
        "words", lambda word, at: F.when(F.array_contains(F.get("usual", at), word), word).otherwise("*")
    )
    merged = F.filter(
        "_blanked", lambda word, at: (word != "*") | F.coalesce(F.get("_blanked", at - 1) != "*", F.lit(True))
    )
    rendered = worded.join(usual, "n_words").withColumn("_blanked", blanked)
    per_service = rendered.groupBy(F.array_join(merged, " ").alias("template"), "service").agg(
        F.count(F.lit(1)).alias("_n"), F.min("log_time").alias("_first"), F.max("log_time").alias("_last")
    )
    return per_service.groupBy("template").agg(
        F.sum("_n").alias("n"),
        F.count("service").alias("n_services"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )
