"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.operators.genres import genre_pair_counts, movie_genres, unpivot_flags
from reelstat.operators.ranking import dense_rank_desc, top_k_dense
from reelstat.operators.sessions import sessions
from reelstat.session import RECOMMENDED_CONF
from reelstat.sources.schemas import GENRES, MOVIES_SCHEMA
from tests.conftest import assert_same_bag


def _scored(spark, seed=7, rows=400):
    rnd = random.Random(seed)
    data = []
    for i in range(rows):
        group = rnd.choice(["a", "b", "c", None])
        score = rnd.choice([None, 1.0, 2.5, 2.5, 3.0, 4.0, 4.0, 5.0, rnd.random()])
        data.append((i, group, score))
    return spark.createDataFrame(data, "id int, grp string, score double")


def test_dense_rank_matches_window(spark):
    df = _scored(spark)
    expected = df.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("grp").orderBy(F.desc_nulls_last("score")))
    )
    actual = dense_rank_desc(df, "grp", "score", "rank", groups_bound=4)
    assert_same_bag([tuple(r) for r in actual.select("id", "grp", "score", "rank").collect()],
                    [tuple(r) for r in expected.collect()])


def test_top_k_keeps_ties(spark):
    df = _scored(spark, seed=3)
    window = Window.partitionBy("grp").orderBy(F.desc_nulls_last("score"))
    expected = df.withColumn("rank", F.dense_rank().over(window)).where("rank <= 2")
    actual = top_k_dense(df, ["grp"], "score", 2)
    assert_same_bag([tuple(r) for r in actual.collect()], [tuple(r) for r in expected.collect()])


def test_large_k_keeps_its_limit_before_the_shuffle(spark):
    name = "spark.sql.optimizer.windowGroupLimitThreshold"
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        ranked = top_k_dense(_scored(spark), ["grp"], "score", 2000)
        assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(name)


def test_global_top_k(spark):
    df = _scored(spark, seed=5)
    scores = sorted({r.score for r in df.collect() if r.score is not None}, reverse=True)[:3]
    actual = top_k_dense(df, [], "score", 3).collect()
    assert {r.score for r in actual} == set(scores)
    assert len(actual) == sum(1 for r in df.collect() if r.score in scores)


def _movies(spark, flag_rows, ids=None):
    rows = []
    for i, flags in enumerate(flag_rows):
        values = [flags.get(g, 0) for g in GENRES]
        movie_id = ids[i] if ids else str(i)
        rows.append((movie_id, f"title {movie_id}", None, None, None, *values))
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def test_unpivot_and_membership(spark):
    flag_rows = [{"action": 1}, {"drama": 2, "war": None}, {}, {"action": 1, "western": 1}]
    movies = _movies(spark, flag_rows + flag_rows[:1], ids=["0", "1", "2", "3", "0"])
    assert unpivot_flags(movies).count() == 19 * 5
    pairs = sorted((r.id, r.genre) for r in movie_genres(movies).collect())
    assert pairs == [("0", "action"), ("0", "action"), ("3", "action"), ("3", "western")]


def test_genre_pairs_against_brute_force(spark):
    rnd = random.Random(11)
    flag_rows = [
        {g: rnd.choice([0, 0, 0, 1, 2, None]) for g in GENRES} for _ in range(60)
    ]
    movies = _movies(spark, flag_rows)
    expected = {}
    for flags in flag_rows:
        members = [g for g in GENRES if flags.get(g) == 1]
        for a, b in itertools.combinations(members, 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    actual = {(r.genre_a, r.genre_b): r.movie_count for r in genre_pair_counts(movies).collect()}
    assert actual == expected


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t, n in events:
        by_key.setdefault(k, []).append((t, n))
    for k, items in by_key.items():
        items.sort()
        start, end, total = items[0][0], items[0][0], items[0][1]
        for t, n in items[1:]:
            if t - end > gap:
                out.append((k, start, end, total))
                start, total = t, 0
            end, total = t, total + n
        out.append((k, start, end, total))
    return out


def test_sessions_against_brute_force(spark):
    rnd = random.Random(21)
    events = []
    # A heavy user with one long session crossing many partitions, then a gap
    # of exactly the limit (same session) and one just over it (new session).
    t = 1_000_000
    for _ in range(3000):
        t += rnd.choice([10, 60, 600])
        events.append(("heavy", t, 1))
    events.append(("heavy", t + 1800, 2))
    events.append(("heavy", t + 1800 + 1801, 3))
    for user in range(40):
        t = 1_000_000 + user
        for _ in range(rnd.randint(1, 30)):
            t += rnd.choice([5, 1000, 1801, 5000])
            events.append((f"u{user}", t, rnd.randint(1, 3)))
    df = spark.createDataFrame(events, "key string, t long, n long").repartition(7)
    found = sessions(df, "key", "t", 1800, ["n"])
    actual = [tuple(r) for r in found.select("key", "session_start", "session_end", "n").collect()]
    assert_same_bag(actual, _brute_sessions(events, 1800))


def test_session_across_midnight(spark):
    midnight = 20_000 * 86_400
    times = [midnight - 1000, midnight - 1, midnight + 1799, midnight + 3600]
    df = spark.createDataFrame([("u", t, 1) for t in times], "key string, t long, n long")
    found = sorted(tuple(r) for r in sessions(df, "key", "t", 1800, ["n"]).collect())
    assert found == [("u", times[0], times[2], 3), ("u", times[3], times[3], 1)]
