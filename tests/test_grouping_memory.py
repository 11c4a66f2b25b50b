"""Rows with hardly any equal keys are dealt out before they are grouped, so no task holds a whole file's groups."""

from __future__ import annotations

import pytest

from reelstat.plans.aggregates import user_genre_affinity
from reelstat.plans.catalogue import orphan_ratings
from reelstat.plans.quality import duplicate_rating_rows, latest_rating_per_user_item, ratings_quality_report
from reelstat.plans.sessions import user_activity_sessions
from reelstat.sources.schemas import GENRES


def steps_after_reading(df) -> list[str]:
    """What the plan does with the ratings from where it reads them, up to its first grouping or shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: next((i for i, c in enumerate(line) if c.isalpha()), 0)
    at = next(i for i, line in enumerate(lines) if "Scan" in line and "user_id" in line)
    steps, inner = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < inner:
            inner = depth(line)
            steps.append(line.strip(" :+-*"))
            if "Aggregate" in line or steps[-1].startswith("Exchange"):
                break
    return steps


@pytest.mark.parametrize("query", [
    latest_rating_per_user_item, duplicate_rating_rows, ratings_quality_report, user_genre_affinity, orphan_ratings,
    user_activity_sessions])
def test_shuffled_before_grouped(spark, query):
    ratings = spark.sql("""SELECT * FROM VALUES ('u1', 'm1', 4, 1000000000L), ('u1', 'm2', 3, 1000000000L),
        ('u2', 'm3', 5, 1000000100L) AS t(user_id, item_id, rating, timestamp)""")
    flags = ", ".join(f"1 AS {g}" for g in GENRES)
    movies = spark.sql(f"SELECT id, id AS title, {flags} FROM VALUES ('m1'), ('m2') AS t(id)")
    users = spark.sql("SELECT * FROM VALUES ('u1'), ('u2') AS t(id)")
    df = query(*[ratings, movies, users][:query.__code__.co_argcount - (query is user_activity_sessions)])
    assert steps_after_reading(df)[-1].startswith("Exchange hashpartitioning(")
