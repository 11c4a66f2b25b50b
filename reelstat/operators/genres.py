"""Reshaping the one-hot genre flags of the movies catalogue.

Membership is a flag exactly equal to 1; 0, 2 and NULL are not membership.
Unpivoting plans as a single `Expand` over one scan of the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.sources.schemas import GENRES


def unpivot_flags(
    movies: DataFrame,
    ids: Sequence[str] = ("id", "title"),
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """One `(genre, genre_flag)` row per movies row and flag column, values as stored."""
    return movies.unpivot(list(ids), list(genres), "genre", "genre_flag")


def movie_genres(
    movies: DataFrame,
    ids: Sequence[str] = ("id", "title"),
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """One row per movies row and genre whose flag is exactly 1; repeated rows repeat."""
    return (
        unpivot_flags(movies, ids, genres)
        .where(F.col("genre_flag") == 1)
        .drop("genre_flag")
    )


def distinct_movies(movies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per movie id: rows sharing an id are copies, so a plain distinct
    over the wanted columns (a key-only hash aggregate) collapses them."""
    return movies.select(*columns).distinct()


def genre_membership(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Distinct `(id, genre)` pairs: repeated movies rows count once."""
    return movie_genres(distinct_movies(movies, ["id", *genres]), ids=("id",), genres=genres)


def genre_list(genres: Sequence[str] = GENRES) -> Column:
    """Array of the genre names whose flag is exactly 1, in flag order."""
    return F.array_compact(
        F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in genres])
    )


def genre_pair_counts(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Number of distinct movies holding each unordered pair of genres.

    Movies are first reduced to their genre lists (flag order) and counted per
    distinct list, so the catalogue collapses to one row per genre combination
    before any pair is formed; each list then expands to its at most C(19, 2)
    ordered pairs, genre_a before genre_b in flag order.
    """
    per_list = (
        distinct_movies(movies, ["id", *genres])
        .select(genre_list(genres).alias("genres"))
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    firsts = per_list.select(
        "genres", "movies", F.posexplode("genres").alias("pos_a", "genre_a")
    )
    pairs = firsts.select(
        "movies", "pos_a", "genre_a", F.posexplode("genres").alias("pos_b", "genre_b")
    ).where(F.col("pos_b") > F.col("pos_a"))
    return pairs.groupBy("genre_a", "genre_b").agg(
        F.sum("movies").cast("long").alias("movie_count")
    )
