"""Gap-based sessions over an event log.

Events are first joined into fragments within one key and UTC day, which holds at
most 86,400 distinct seconds, so a key with a very long history is spread over its
days. Only the fragments of a key, a few dozen a day at most for gaps of half an
hour, then meet in one window that joins those across midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per session: key, session_start, session_end and the sums of `sum_cols`.

    `events` should hold one row per (key, time); times are numbers (seconds).
    """
    rows = events.select(
        key,
        F.floor(F.col(time_col) / _DAY_SECONDS).alias("_day"),
        F.col(time_col).alias("session_start"),
        F.col(time_col).alias("session_end"),
        *sum_cols,
    )
    fragments = _join_close(rows, [key, "_day"], gap_seconds, sum_cols)
    return _join_close(fragments, [key], gap_seconds, sum_cols)


def _join_close(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Join the spans of the same keys that follow each other within the gap."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.col("session_start") - F.lag("session_end").over(in_order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("_new", (F.coalesce(gap, F.lit(0)) > gap_seconds).cast("long"))
        .withColumn("_number", F.sum("_new").over(so_far))
        .groupBy(*keys, "_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in sum_cols],
        )
        .drop("_number")
    )
