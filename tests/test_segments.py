"""Taste segments: nobody is far from the own centre, no segment is empty, equal profiles stay together."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from reelstat.plans.segments import genre_profiles, save_segments, user_taste_segments
from reelstat.sources.schemas import GENRES


def check(profiles, users, report):
    """Compare with centres computed anew; return the number of segments."""
    segment = {r.user_id: r.segment for r in users.collect()}
    profile = {r.user_id: r.profile for r in profiles.collect()}
    assert segment.keys() == profile.keys() and len(profile) == profiles.count()
    assert len({(tuple(p), segment[u]) for u, p in profile.items()}) == len({tuple(p) for p in profile.values()})
    members = {s: np.array([profile[u] for u in segment if segment[u] == s]) for s in set(segment.values())}
    centres = {s: rows.mean(axis=0) for s, rows in members.items()}
    nearer = 0
    for s, rows in members.items():
        others = [((rows - c) ** 2).sum(1) for t, c in centres.items() if t != s]
        if others:
            nearer += int((np.min(others, axis=0) < ((rows - centres[s]) ** 2).sum(1) - 1e-12).sum())
    assert nearer <= len(profile) / 100
    described = {r.segment: r for r in report.collect()}
    assert Counter(segment.values()) == {s: r.user_count for s, r in described.items()}
    for s, r in described.items():
        assert np.allclose([r[g] for g in GENRES], centres[s])
    return len(members)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, data_root, folder, tmp_path):
    ratings, movies = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("ratings", "movies"))
    users = save_segments(ratings, movies, str(tmp_path))
    profiles = genre_profiles(ratings, movies)
    different = profiles.select("profile").distinct().count()
    assert check(profiles, users, spark.read.parquet(f"{tmp_path}/segments")) == min(8, different)


def test_profiles(spark):
    def movie(name, **flags):
        return (name, *[flags.get(g, 0) for g in GENRES])

    movies = spark.createDataFrame(
        [movie("1", drama=1, war=1), movie("1", drama=1, war=1), movie("2", drama=1, war=None), movie("3", drama=2)],
        "id string, " + ", ".join(f"{g} int" for g in GENRES))
    ratings = spark.createDataFrame(
        [("u", "1", 5), ("u", "1", 5), ("u", "2", 0), ("u", "2", None), ("u", "3", 5), ("u", "01", 5), ("v", "3", 4)],
        "user_id string, item_id string, rating int")
    (row,) = genre_profiles(ratings, movies).collect()
    assert row.user_id == "u" and {g: s for g, s in zip(GENRES, row.profile) if s} == {"drama": 1.0, "war": 2 / 3}


@pytest.mark.parametrize("different", [0, 1, 5, 8, 9])
def test_few_profiles(spark, different):
    # Most users are alike, and the other profiles lie close together.
    rows = [(f"u{k}", [1.0 - d / 50, d / 50] + [0.0] * 17) for k in range(60 if different else 0)
            for d in [max(0, k - 60 + different)]]
    profiles = spark.createDataFrame(rows, "user_id string, profile array<double>")
    assert check(profiles, *user_taste_segments(profiles)) == min(8, different)
