"""Best-rated movies: per genre (the flagship), full rankings and variants.

Shape of the flagship plan:

    ratings -> per-item mean and count (partial + final aggregate on item_id)
            -> keep items with at least `min_reviews` ratings
            -> join movie-genre rows (flags unpivoted, flag exactly 1)
            -> per genre keep the rows tied at the highest unrounded mean
            -> round the mean for output

Ranking uses the unrounded mean, so means that differ only beyond `precision`
are not a tie. Ratings are aggregated before the join, so the join sees one row
per item whatever the skew of the rating log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import in_valid_time_range, round_half_up, utc_year
from reelstat.operators.genres import movie_genres
from reelstat.operators.ranking import dense_rank_desc, top_k_dense, top_per_group
from reelstat.operators.stats import item_scores, latest_ratings, with_min_support
from reelstat.sources.schemas import GENRES
from reelstat.sources.tables import Tables

DEFAULT_MIN_REVIEWS = 50
DEFAULT_PRECISION = 4

_GENRE_COLUMNS = ", ".join(GENRES)


def scored_genre_rows(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = DEFAULT_MIN_REVIEWS
) -> DataFrame:
    """Qualifying items joined to movie-genre rows: (id, title, genre, score, n).

    One row per matched (movies row, genre); a repeated movies row repeats.
    """
    stats = with_min_support(item_scores(ratings), min_reviews)
    members = movie_genres(movies, ids=("id", "title"))
    return stats.join(members, stats["item_id"] == members["id"], "inner").drop("item_id")


def top_rated_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Best-rated movies of each genre among movies with at least `min_reviews` ratings.

    Ties are kept. Columns: title, genre, avg_rating (rounded half up).
    """
    scored = scored_genre_rows(ratings, movies, min_reviews)
    top = top_per_group(scored, ["genre"], "score")
    return top.select(
        "title", "genre", round_half_up("score", precision).alias("avg_rating")
    )


TOP_RATED_BY_GENRE_SQL = f"""
WITH stats AS (
  SELECT item_id, avg(rating) AS score FROM ratings
  GROUP BY item_id HAVING count(rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT title, genre, round(score, 4) AS avg_rating
FROM stats JOIN members ON stats.item_id = members.id
QUALIFY dense_rank() OVER (PARTITION BY genre ORDER BY score DESC) = 1
"""


def genre_rankings(
    ratings: DataFrame,
    movies: DataFrame,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Full per-genre dense ranking of qualifying movies by unrounded mean.

    The rank-1 rows are exactly the flagship's rows.
    """
    scored = scored_genre_rows(ratings, movies, min_reviews)
    ranked = dense_rank_desc(scored, "genre", "score", "rank", groups_bound=len(GENRES))
    return ranked.select(
        "id",
        "title",
        "genre",
        round_half_up("score", precision).alias("avg_rating"),
        F.col("n").alias("rating_count"),
        "rank",
    )


GENRE_RANKINGS_SQL = f"""
WITH stats AS (
  SELECT item_id, avg(rating) AS score, count(rating) AS n FROM ratings
  GROUP BY item_id HAVING count(rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT id, title, genre, round(score, 4) AS avg_rating, n AS rating_count,
       CAST(dense_rank() OVER (PARTITION BY genre ORDER BY score DESC) AS INTEGER) AS rank
FROM stats JOIN members ON stats.item_id = members.id
"""


def top_k_rated_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Movies of each genre down to the k-th highest distinct mean, ties kept."""
    scored = scored_genre_rows(ratings, movies, min_reviews)
    top = top_k_dense(scored, ["genre"], "score", k, "rank")
    return top.select(
        "id",
        "title",
        "genre",
        round_half_up("score", precision).alias("avg_rating"),
        "rank",
    )


TOP_K_RATED_BY_GENRE_SQL = f"""
WITH stats AS (
  SELECT item_id, avg(rating) AS score FROM ratings
  GROUP BY item_id HAVING count(rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1),
ranked AS (
  SELECT id, title, genre, round(score, 4) AS avg_rating,
         CAST(dense_rank() OVER (PARTITION BY genre ORDER BY score DESC) AS INTEGER) AS rank
  FROM stats JOIN members ON stats.item_id = members.id)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_rated_overall(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 100,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Catalogue-wide best-rated movies down to the k-th distinct mean, ties kept."""
    stats = with_min_support(item_scores(ratings), min_reviews)
    matched = stats.join(
        movies.select("id", "title"), stats["item_id"] == movies["id"], "inner"
    ).drop("item_id")
    top = top_k_dense(matched, [], "score", k, "rank")
    return top.select(
        "id",
        "title",
        round_half_up("score", precision).alias("avg_rating"),
        F.col("n").alias("rating_count"),
        "rank",
    )


TOP_RATED_OVERALL_SQL = """
WITH stats AS (
  SELECT item_id, avg(rating) AS score, count(rating) AS n FROM ratings
  GROUP BY item_id HAVING count(rating) >= 50),
ranked AS (
  SELECT id, title, round(score, 4) AS avg_rating, n AS rating_count,
         CAST(dense_rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank
  FROM stats JOIN movies ON stats.item_id = movies.id)
SELECT * FROM ranked WHERE rank <= 100
"""


def most_rated_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the movies with the most non-NULL ratings, ties kept."""
    counts = ratings.groupBy("item_id").agg(F.count("rating").alias("n")).where(
        F.col("n") >= 1
    )
    members = movie_genres(movies, ids=("id", "title"))
    matched = counts.join(members, counts["item_id"] == members["id"], "inner")
    top = top_per_group(matched, ["genre"], "n")
    return top.select("id", "title", "genre", F.col("n").alias("rating_count"))


MOST_RATED_BY_GENRE_SQL = f"""
WITH counts AS (
  SELECT item_id, count(rating) AS n FROM ratings GROUP BY item_id HAVING count(rating) >= 1),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT id, title, genre, n AS rating_count
FROM counts JOIN members ON counts.item_id = members.id
QUALIFY rank() OVER (PARTITION BY genre ORDER BY n DESC) = 1
"""


def top_rated_by_genre_per_gender(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """The flagship computed separately for each user gender value.

    Ratings meet the distinct user rows on user_id (adaptive execution splits a user
    with very many ratings) and are then aggregated per (gender, movie).
    """
    profiles = users.distinct().select(F.col("id").alias("user_id"), "gender")
    rated = ratings.select("user_id", "item_id", "rating")
    joined = rated.join(profiles, "user_id")
    stats = with_min_support(item_scores(joined, ["gender", "item_id"]), min_reviews)
    members = movie_genres(movies, ids=("id", "title"))
    scored = stats.join(members, stats["item_id"] == members["id"], "inner")
    top = top_per_group(scored, ["gender", "genre"], "score")
    return top.select(
        "gender",
        "title",
        "genre",
        round_half_up("score", precision).alias("avg_rating"),
    )


TOP_RATED_BY_GENRE_PER_GENDER_SQL = f"""
WITH profiles AS (SELECT DISTINCT * FROM users),
stats AS (
  SELECT p.gender, r.item_id, avg(r.rating) AS score FROM ratings r
  JOIN profiles p ON r.user_id = p.id
  GROUP BY p.gender, r.item_id HAVING count(r.rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT gender, title, genre, round(score, 4) AS avg_rating
FROM stats JOIN members ON stats.item_id = members.id
QUALIFY dense_rank() OVER (PARTITION BY gender, genre ORDER BY score DESC) = 1
"""


def top_rated_by_genre_per_year(
    ratings: DataFrame,
    movies: DataFrame,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """The flagship within each UTC calendar year of rating time (2000..2099)."""
    dated = ratings.where(in_valid_time_range("timestamp")).withColumn(
        "year", utc_year("timestamp")
    )
    stats = with_min_support(item_scores(dated, ["year", "item_id"]), min_reviews)
    members = movie_genres(movies, ids=("id", "title"))
    scored = stats.join(members, stats["item_id"] == members["id"], "inner")
    top = top_per_group(scored, ["year", "genre"], "score")
    return top.select(
        "year",
        "title",
        "genre",
        round_half_up("score", precision).alias("avg_rating"),
    )


TOP_RATED_BY_GENRE_PER_YEAR_SQL = f"""
WITH stats AS (
  SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year, item_id,
         avg(rating) AS score
  FROM ratings
  WHERE timestamp >= 946684800 AND timestamp < 4102444800
  GROUP BY 1, 2 HAVING count(rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT year, title, genre, round(score, 4) AS avg_rating
FROM stats JOIN members ON stats.item_id = members.id
QUALIFY dense_rank() OVER (PARTITION BY year, genre ORDER BY score DESC) = 1
"""


def top_rated_by_genre_current(
    ratings: DataFrame,
    movies: DataFrame,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """The flagship over each user's current rating of each movie.

    Repeated deliveries and re-ratings collapse to the latest rating event of a
    (user, movie) pair (the highest score on a tied time), so a user who rated
    a movie three times counts once, with their latest opinion. Rows without a
    rating or a time cannot be ordered and take no part.
    """
    current = latest_ratings(ratings, ["user_id", "item_id"]).select("item_id", "rating")
    return top_rated_by_genre(current, movies, min_reviews, precision)


TOP_RATED_BY_GENRE_CURRENT_SQL = f"""
WITH current AS (
  SELECT user_id, item_id, arg_max(rating, (timestamp, rating)) AS rating FROM ratings
  WHERE rating IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, item_id),
stats AS (
  SELECT item_id, avg(rating) AS score FROM current
  GROUP BY item_id HAVING count(rating) >= 50),
members AS (
  SELECT id, title, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1)
SELECT title, genre, round(score, 4) AS avg_rating
FROM stats JOIN members ON stats.item_id = members.id
QUALIFY dense_rank() OVER (PARTITION BY genre ORDER BY score DESC) = 1
"""


# Entry points over a folder of landed tables.


def run_top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_by_genre(t.ratings, t.movies)


def run_genre_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_rankings(t.ratings, t.movies)


def run_top_k_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_k_rated_by_genre(t.ratings, t.movies)


def run_top_rated_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_overall(t.ratings, t.movies)


def run_most_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return most_rated_by_genre(t.ratings, t.movies)


def run_top_rated_by_genre_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_by_genre_per_gender(t.ratings, t.users, t.movies)


def run_top_rated_by_genre_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_by_genre_per_year(t.ratings, t.movies)


def run_top_rated_by_genre_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_by_genre_current(t.ratings, t.movies)
