r"""Format conversations as training text, with a mask for the parts to learn from.

A turn is written as

    <turn>ROLE
    <text>TEXT
    </turn>

and a conversation is its turns in a row. These three marks may also occur in
what people write. Each turn is therefore written plainly, read back and
compared; where something else comes back, every mark inside it, along with
backslashes just before it, gets one more backslash. Reading takes one away, so
texts without marks stay as they are and all others return exactly.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"(\\*)(</?turn>|<text>)"
ESCAPED_MARKS = r"\\(\\*)(</?turn>|<text>)"
END_MARK = r"\n?(?<!\\)</turn>\n?"
FIELD_MARK = r"\n?(?<!\\)<(?:turn|text)>"
TURN_END = "\n</turn>\n"
TEXT_START = "\n<text>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, r"\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARKS, "$1$2")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn>"), role, F.lit(TEXT_START), text, F.lit(TURN_END))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of (``role``, ``text``).

    A mark with a backslash before it is text. Any other is a real one wherever
    it stands, as it is for a model that reads marks as control tokens.
    """
    turns = F.filter(F.split(formatted, END_MARK), lambda t: t != "")

    def turn(t: Column) -> Column:
        fields = F.split(t, FIELD_MARK)
        return F.struct(unescaped(F.get(fields, F.lit(1))).alias("role"), unescaped(F.get(fields, F.lit(2))).alias("text"))

    return F.transform(turns, turn)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``formatted``; ``loss_spans``, the (``start``, ``length``) in
    characters from 0 of each assistant text in it, in order; and
    ``round_trip``, whether reading it back gives the source turns.

    Turns follow ``turn``, nulls first, then role and text where it ties;
    repeated rows are repeated turns. A null role or text is written as empty.
    Further columns are ignored. A conversation is one value, so it has to fit
    into a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = F.element_at(parsed(_written(role, text)), 1)
    same = (F.size(parsed(_written(role, text))) == 1) & (plain.role == role) & (plain.text == text)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same")).select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.when(F.col("same"), F.col("role")).otherwise(escaped(F.col("role"))).alias("safe_role"),
            F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text"))).alias("safe_text"),
        ).alias("turn"),
    )
    groups = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def add_span(s: Column, t: Column) -> Column:
        before = s["at"] + len("<turn>") + F.length(t.safe_role) + len(TEXT_START)
        span = F.struct(before.alias("start"), F.length(t.safe_text).cast("long").alias("length"))
        spans = F.when(t.role == LEARNED_ROLE, F.concat(s.spans, F.array(span))).otherwise(s.spans)
        return F.struct((before + F.length(t.safe_text) + len(TURN_END)).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    spans = F.aggregate("turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add_span, lambda s: s.spans)
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return groups.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: _written(t.safe_role, t.safe_text)), "").alias("formatted"),
        spans.alias("loss_spans"),
        source.alias("source"),
    ).select("conv_id", "formatted", "loss_spans", (parsed(F.col("formatted")) == F.col("source")).alias("round_trip"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of the text to learn from, both read back from the formatted conversations."""
    back = formatted_conversations(conversations).withColumn("turns", parsed(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int")))), ""
    )
    return back.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
