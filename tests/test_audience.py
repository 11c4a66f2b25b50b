from __future__ import annotations

from reelstat.plans.audience import audience_rating_cube


def test_subtotals_differ_from_stored_nulls(spark):
    users = spark.createDataFrame(
        [("a", 34, "M", "artist", "1"), ("a", 34, "M", "artist", "1"), ("a", 39, "M", "artist", "2"), ("b", None, None, "artist", "3"),
         ("c", -1, "F", None, "4"), ("d", 50, "F", "none", "5")],
        "id string, age int, gender string, occupation string, zip_code string")
    ratings = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", None), ("b", 2), ("c", None), ("x", 1)], "user_id string, rating int")
    rows = {tuple(r[:6]): tuple(r[6:]) for r in audience_rating_cube(ratings, users).collect()}
    total = (False, False, False, None, None, None)
    # Both profiles of "a" count, but "a" is one rater.
    assert rows[total] == (3, 5, 22 / 5)
    assert rows[True, False, False, None, None, None] == (1, 1, 2.0)
    assert rows[False, True, False, None, -10, None] == (1, 0, None)
    assert rows[True, True, True, "M", 30, "artist"] == (1, 4, 5.0)
    for selection in {key[:3] for key in rows}:
        assert sum(value[1] for key, value in rows.items() if key[:3] == selection) == 5
    assert len({key[:3] for key in rows}) == 8
    assert audience_rating_cube(ratings.limit(0), users).collect() == []


def test_raters_are_counted_without_another_shuffle(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    plan = audience_rating_cube(read("ratings"), read("users"))._jdf.queryExecution().executedPlan().toString()
    # Ratings by user; users by row, by profile and by id for the join; then only the report's own few rows.
    assert plan.count("Exchange hashpartitioning") <= 5
