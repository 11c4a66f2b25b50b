"""Best-rated movies per genre on a small hand-built catalogue.

Each movie exercises one rule: the inclusive threshold, ties, the threshold
applied before ranking, rounding only for output, flags other than 1, NULL
ratings, exact string ids, and repeated titles.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from reelstat.plans.top_rated import genre_rankings, top_rated_by_genre
from reelstat.sources.schemas import GENRES, MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.conftest import assert_same_bag

MOVIES = [
    ("1", "Alpha", {"action": 1, "comedy": 1}),
    ("2", "Beta", {"action": 1}),
    ("3", "Gamma", {"action": 1, "drama": 1}),
    ("4", "Delta", {"comedy": 1}),
    ("5", "Epsilon", {}),
    ("6", "Zeta", {"drama": 2, "war": None}),
    ("7", "Eta", {"western": 1}),
    ("8", "Theta", {"horror": 1}),
    ("9", "Iota", {"sci_fi": 1}),
    ("10", "Kappa", {"sci_fi": 1}),
    ("11", "Lambda", {"war": 1}),
    ("12", "Beta", {"action": 1}),
    ("13", "Mu", {"crime": 1}),
]

RATINGS = {
    "1": [5, 4, 3],
    "2": [4, 4, 4],
    "3": [5, 5],
    "4": [5, 5, 4],
    "5": [5, 5, 5],
    "6": [5, 5, 5],
    "8": [5, 5, None],
    "9": [4, 4, 5],
    "10": [4, 4, 4, 5],
    "12": [3, 4, 5],
    "13": [None],
    "011": [5, 5, 5],
    "99": [5, 5, 5],
}


@pytest.fixture(scope="module")
def tables(spark):
    movie_rows = []
    for movie_id, title, flags in MOVIES:
        values = {g: 0 for g in GENRES}
        values.update(flags)
        movie_rows.append(
            Row(id=movie_id, title=title, release_date=None, video_release_date=None,
                imdb_url=None, **values)
        )
    movies = spark.createDataFrame(
        [tuple(r[f.name] for f in MOVIES_SCHEMA.fields) for r in movie_rows], MOVIES_SCHEMA
    )
    rating_rows = [
        ("u1", item, value, 1_700_000_000 + i)
        for item, values in RATINGS.items()
        for i, value in enumerate(values)
    ]
    ratings = spark.createDataFrame(rating_rows, RATINGS_SCHEMA)
    return ratings, movies


@pytest.mark.parametrize(
    "min_reviews,precision,expected",
    [
        (3, 4, [("Alpha", "action", 4.0), ("Beta", "action", 4.0), ("Beta", "action", 4.0),
                ("Delta", "comedy", 4.6667), ("Iota", "sci_fi", 4.3333)]),
        (3, 0, [("Alpha", "action", 4.0), ("Beta", "action", 4.0), ("Beta", "action", 4.0),
                ("Delta", "comedy", 5.0), ("Iota", "sci_fi", 4.0)]),
        (2, 4, [("Gamma", "action", 5.0), ("Gamma", "drama", 5.0), ("Delta", "comedy", 4.6667),
                ("Theta", "horror", 5.0), ("Iota", "sci_fi", 4.3333)]),
        (0, 4, [("Gamma", "action", 5.0), ("Gamma", "drama", 5.0), ("Delta", "comedy", 4.6667),
                ("Theta", "horror", 5.0), ("Iota", "sci_fi", 4.3333), ("Mu", "crime", None)]),
        (5, 4, []),
    ],
)
def test_winners(tables, min_reviews, precision, expected):
    ratings, movies = tables
    rows = top_rated_by_genre(ratings, movies, min_reviews, precision).collect()
    assert_same_bag([tuple(r) for r in rows], expected)


def test_rank_one_rows_are_the_winners(tables):
    ratings, movies = tables
    ranked = genre_rankings(ratings, movies, 2, 4)
    rank_one = [(r.title, r.genre, r.avg_rating) for r in ranked.where("rank = 1").collect()]
    winners = [tuple(r) for r in top_rated_by_genre(ratings, movies, 2, 4).collect()]
    assert_same_bag(rank_one, winners)
    sci_fi = {r.title: r["rank"] for r in ranked.where("genre = 'sci_fi'").collect()}
    assert sci_fi == {"Iota": 1, "Kappa": 2}
