"""Rating sessions: bursts of one user's rating activity.

A session is a run of a user's ratings in which no two consecutive rating
times lie more than `gap_seconds` (default 30 minutes) apart. Only rows with a
valid rating time (2000-2099 UTC) take part. Rows are first counted per
(user, time), so repeated deliveries collapse before the sort, and sessions
are found by `operators.sessions.sessions`, which splits a user's history by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import epoch_to_timestamp, in_valid_time_range
from reelstat.operators.sessions import sessions
from reelstat.operators.stats import dealt_by
from reelstat.sources.tables import Tables

SESSION_GAP_SECONDS = 30 * 60


def user_activity_sessions(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user session: start, end, rows and non-NULL ratings in it."""
    events = (
        dealt_by(ratings.where(in_valid_time_range("timestamp")), "user_id", "timestamp")
        .groupBy("user_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("ratings"))
    )
    found = sessions(events, "user_id", "timestamp", gap_seconds, ["rows", "ratings"])
    return found.select(
        "user_id",
        epoch_to_timestamp("session_start").alias("session_start"),
        epoch_to_timestamp("session_end").alias("session_end"),
        F.col("rows").alias("row_count"),
        F.col("ratings").alias("rating_count"),
    )


USER_ACTIVITY_SESSIONS_SQL = """
WITH events AS (
  SELECT user_id, timestamp AS ts, count(*) AS n, count(rating) AS r FROM ratings
  WHERE timestamp >= 946684800 AND timestamp < 4102444800 GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800
                 THEN 0 ELSE 1 END AS new_session
  FROM events),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end,
       CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(r) AS BIGINT) AS rating_count
FROM numbered GROUP BY user_id, session
"""


def run_user_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_sessions(Tables(spark, tables_dir).ratings)
