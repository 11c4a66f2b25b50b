"""The movie catalogue: genre reshaping, genre counts and coverage by ratings.

Rows of the catalogue that share an id are copies, so per-movie results take
one row per id. Reshaping results (`movie_genre_flags`, `movie_genres`) keep
every catalogue row as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.genres import (
    distinct_movies,
    genre_list,
    genre_membership,
    genre_pair_counts,
    movie_genres,
    unpivot_flags,
)
from reelstat.operators.stats import dealt_by, rating_totals
from reelstat.sources.schemas import GENRES
from reelstat.sources.tables import Tables

_GENRE_COLUMNS = ", ".join(GENRES)


def movie_genre_flags(movies: DataFrame) -> DataFrame:
    """Nineteen (genre, genre_flag) rows per movies row, flag values as stored."""
    return unpivot_flags(movies, ids=("id", "title"))


MOVIE_GENRE_FLAGS_SQL = f"""
SELECT id, title, genre, genre_flag FROM movies
UNPIVOT INCLUDE NULLS (genre_flag FOR genre IN ({_GENRE_COLUMNS}))
"""


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """Movie-genre membership rows: one per movies row and genre with flag 1."""
    return movie_genres(movies, ids=("id", "title"))


MOVIE_GENRES_SQL = f"""
SELECT id, title, genre FROM movies
UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1
"""


def genre_movie_counts(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct movies per genre for all genres of the genres table, 0 when empty."""
    counts = genre_membership(movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count")
    )
    return genres.select("genre_id", "genre").join(counts, "genre", "left").select(
        "genre_id", "genre", F.coalesce("movie_count", F.lit(0)).cast("long").alias("movie_count")
    )


GENRE_MOVIE_COUNTS_SQL = f"""
WITH members AS (
  SELECT DISTINCT id, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT g.genre_id, g.genre, count(m.id) AS movie_count
FROM genres g LEFT JOIN members m ON g.genre = m.genre GROUP BY g.genre_id, g.genre
"""


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of genres (genre_a earlier in flag order)."""
    return genre_pair_counts(movies)


GENRE_COOCCURRENCE_SQL = f"""
WITH members AS (
  SELECT DISTINCT id, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1),
ordered AS (
  SELECT genre, row_number() OVER () AS pos
  FROM (SELECT unnest([{", ".join(f"'{g}'" for g in GENRES)}]) AS genre))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM members a JOIN members b ON a.id = b.id
JOIN ordered oa ON oa.genre = a.genre JOIN ordered ob ON ob.genre = b.genre
WHERE oa.pos < ob.pos GROUP BY 1, 2
"""


def movie_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per catalogued movie id: title, genre list, ratings count and mean."""
    catalogue = distinct_movies(movies, ["id", "title", *GENRES]).select(
        "id", "title", genre_list().alias("genres")
    )
    per_item = rating_totals(ratings, ["item_id"])
    joined = catalogue.join(per_item, catalogue["id"] == per_item["item_id"], "left")
    return joined.select(
        "id",
        "title",
        "genres",
        F.coalesce("n", F.lit(0)).cast("long").alias("rating_count"),
        (F.col("total") / F.col("n")).alias("avg_rating"),
    )


MOVIE_RATING_SUMMARY_SQL = f"""
WITH catalogue AS (SELECT DISTINCT * FROM movies),
members AS (
  SELECT id, list(genre ORDER BY pos) AS genres FROM (
    SELECT id, genre, genre_flag,
      array_position([{", ".join(f"'{g}'" for g in GENRES)}], genre) AS pos
    FROM catalogue UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})))
  WHERE genre_flag = 1 GROUP BY id),
stats AS (SELECT item_id, count(rating) AS n, avg(rating) AS a FROM ratings GROUP BY item_id)
SELECT c.id, c.title, coalesce(m.genres, []) AS genres, coalesce(s.n, 0) AS rating_count,
       s.a AS avg_rating
FROM catalogue c LEFT JOIN members m ON c.id = m.id LEFT JOIN stats s ON c.id = s.item_id
"""


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogued movies without any non-NULL rating (dropped by the flagship's join)."""
    rated = ratings.where(F.col("rating").isNotNull()).select("item_id").distinct()
    catalogue = distinct_movies(movies, ["id", "title"])
    return catalogue.join(rated, catalogue["id"] == rated["item_id"], "left_anti")


UNRATED_MOVIES_SQL = """
SELECT DISTINCT id, title FROM movies
WHERE id NOT IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL)
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose item id names no catalogued movie, per unmatched id.

    Rows and distinct users are counted per item first, so the anti-join to the
    catalogue ids sees one row per item.
    """
    per_item = dealt_by(ratings, "item_id", "user_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )
    ids = movies.select(F.col("id").alias("item_id")).distinct()
    return per_item.join(ids, "item_id", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM ratings WHERE item_id NOT IN (SELECT id FROM movies) GROUP BY item_id
"""


# Entry points over a folder of landed tables.


def films_catalogued_twice(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films listed under several movie ids, with the ratings of all of these ids.

    Ids are one film if their titles agree apart from case and white space. Titles
    that are NULL or white space only form no film.
    """
    title = F.btrim(F.regexp_replace(F.lower("title"), "[ \\t\\r\\n]+", " "))
    films = (
        movies.select(title.alias("title"), "id")
        .where("title != ''")
        .groupBy("title")
        .agg(F.array_sort(F.collect_set("id")).alias("item_ids"))
        .where(F.size("item_ids") > 1)
    )
    ids = films.select("title", "item_ids", F.explode("item_ids").alias("item_id"))
    return (
        ids.join(rating_totals(ratings, ["item_id"]), "item_id", "left")
        .groupBy("title")
        .agg(F.first("item_ids").alias("item_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("rating_count"),
             (F.sum("total") / F.sum("n")).alias("avg_rating"))
    )


FILMS_CATALOGUED_TWICE_SQL = r"""
WITH named AS (
  SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS title, id FROM movies),
films AS (
  SELECT title, list(id ORDER BY id) AS item_ids FROM named WHERE title != ''
  GROUP BY title HAVING count(*) > 1)
SELECT f.title, f.item_ids, count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM films f JOIN named n ON f.title = n.title LEFT JOIN ratings r ON r.item_id = n.id
GROUP BY f.title, f.item_ids
"""


def run_movie_genre_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genre_flags(Tables(spark, tables_dir).movies)


def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genre_pairs(Tables(spark, tables_dir).movies)


def run_genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_movie_counts(t.movies, t.genres)


def run_genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_cooccurrence(Tables(spark, tables_dir).movies)


def run_movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return movie_rating_summary(t.movies, t.ratings)


def run_unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unrated_movies(t.movies, t.ratings)


def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_ratings(t.ratings, t.movies)


def run_films_catalogued_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return films_catalogued_twice(t.movies, t.ratings)
