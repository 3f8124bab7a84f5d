"""Totals over sliding windows from the totals of each slide.

A row counts once, in the slide (*pane*) that holds it. A pane adds its total to a
running sum where the first window with it begins and takes it away after the
last one. So the work doesn't depend on how many windows overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_panes(length: str, slide: str) -> bool:
    """Whether windows of ``length`` consist of whole slides."""
    return pd.Timedelta(length) % pd.Timedelta(slide) == pd.Timedelta(0)


def pane_totals(
    rows: DataFrame, keys: Sequence[str], slide: str, weight: Column | None = None, time_col: str = "timestamp"
) -> DataFrame:
    """``total`` of the weights (1 each by default) and number of ``rows`` per ``pane`` (its start) and key."""
    total = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    panes = rows.groupBy(F.window(time_col, slide).alias("pane"), *keys)
    return panes.agg(total.alias("total"), F.count(F.lit(1)).alias("rows")).withColumn("pane", F.col("pane.start"))


def sliding_totals(panes: DataFrame, keys: Sequence[str], length: str, slide: str) -> DataFrame:
    """``total`` per key and window of ``length`` that starts with a slide and has at least one row.

    ``panes`` comes from :func:`pane_totals`, and ``length`` is a number of whole
    slides. The running sum of a key has at most two steps for each slide with rows.
    """
    step, span = F.expr(f"INTERVAL {slide}"), F.expr(f"INTERVAL {length}")

    def changes(at: Column, sign: int) -> DataFrame:
        return panes.select(*keys, at.alias("at"), *[(F.col(c) * sign).alias(c) for c in ("total", "rows")])

    both = changes(F.col("pane") - span + step, 1).unionByName(changes(F.col("pane") + step, -1))
    order = Window.partitionBy(*keys).orderBy("at")
    levels = (
        both.groupBy(*keys, "at")
        .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        .select(
            *keys,
            "at",
            F.sum("total").over(order).alias("total"),
            F.sum("rows").over(order).alias("rows"),
            F.lead("at").over(order).alias("until"),
        )
        .where("rows > 0")
    )
    starts = F.explode(F.sequence("at", F.col("until") - step, step)).alias("window_start")
    return levels.select(*keys, "total", starts).withColumn("window_end", F.col("window_start") + span)
