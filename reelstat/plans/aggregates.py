"""Rating statistics per item, genre, user, user attribute and month.

Common rules: ids are matched as exact strings; every ratings row counts
(repeats and re-ratings included); NULL ratings are ignored; values outside
1-5 are used as given. A movie id belongs to a genre when its flag is exactly
1, repeated movies rows counting once. Users are joined as distinct rows, so a
user id with several different profiles counts once per distinct profile.

Genre- and user-level results are merged from per-item or per-user partial
sums and counts rather than from joined rating rows: the rating log is
aggregated (with a map-side combine) before any join, so the join inputs are
one row per key and a popular movie or a prolific user cannot overload a task.
Where row-level detail must survive the join (a user and a movie together),
adaptive execution splits the hot keys of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import (
    age_band,
    epoch_to_timestamp,
    in_valid_time_range,
    utc_month,
    utc_year,
)
from reelstat.operators.genres import genre_membership
from reelstat.operators.stats import (
    dealt_by,
    item_stats,
    mean_of,
    merge_totals,
    qualified_items,
    rating_histogram,
    rating_totals,
)
from reelstat.sources.schemas import GENRES
from reelstat.sources.tables import Tables

_GENRE_COLUMNS = ", ".join(GENRES)
_MEMBERS_SQL = (
    "SELECT DISTINCT id, genre FROM movies "
    f"UNPIVOT (genre_flag FOR genre IN ({_GENRE_COLUMNS})) WHERE genre_flag = 1"
)
_VALID_TIME_SQL = "timestamp >= 946684800 AND timestamp < 4102444800"
_MONTH_SQL = "CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE)"


def _members_by_item(movies: DataFrame) -> DataFrame:
    return genre_membership(movies).withColumnRenamed("id", "item_id")


def _profiles(users: DataFrame, *columns: str) -> DataFrame:
    """Distinct users rows (all columns), then the wanted attributes keyed by user_id."""
    return users.distinct().select(F.col("id").alias("user_id"), *columns)


def _with_mean(df: DataFrame, count_name: str = "rating_count") -> DataFrame:
    return mean_of(df).withColumnRenamed("n", count_name).withColumnRenamed(
        "score", "avg_rating"
    )


# Per item.

ITEM_RATING_STATS_SQL = """
SELECT item_id, avg(rating) AS avg_rating, count(rating) AS count_rating
FROM ratings GROUP BY item_id
"""

QUALIFIED_ITEMS_SQL = """
SELECT item_id, avg(rating) AS avg_rating FROM ratings
GROUP BY item_id HAVING count(rating) >= 50
"""


def rating_histogram_by_item(ratings: DataFrame) -> DataFrame:
    """Per item id: how many ratings of each score 1..5 it received."""
    return rating_histogram(ratings, ["item_id"])


RATING_HISTOGRAM_BY_ITEM_SQL = """
SELECT item_id,
  count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
  count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
  count(*) FILTER (WHERE rating = 5) AS r5
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id
"""


def item_rating_spread(ratings: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Mean, sample standard deviation and count per item with enough ratings."""
    return (
        ratings.groupBy("item_id")
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("stddev_rating"),
        )
        .where(F.col("rating_count") >= F.lit(min_reviews))
    )


ITEM_RATING_SPREAD_SQL = """
SELECT item_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating
FROM ratings GROUP BY item_id HAVING count(rating) >= 50
"""


# Per genre.


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies, their non-NULL ratings and the overall mean."""
    per_item = rating_totals(ratings, ["item_id"]).where(F.col("n") > 0)
    joined = per_item.join(_members_by_item(movies), "item_id")
    return _with_mean(
        joined.groupBy("genre").agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    ).select("genre", "movie_count", "rating_count", "avg_rating")


GENRE_RATING_STATS_SQL = f"""
WITH members AS ({_MEMBERS_SQL})
SELECT genre, count(DISTINCT r.item_id) AS movie_count, count(r.rating) AS rating_count,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN members m ON r.item_id = m.id
WHERE r.rating IS NOT NULL GROUP BY genre
"""


def rating_histogram_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and score 1..5: ratings the genre's movies received."""
    per_item = (
        ratings.where(F.col("rating").between(1, 5))
        .groupBy("item_id", "rating")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    joined = per_item.join(_members_by_item(movies), "item_id")
    return joined.groupBy("genre", "rating").agg(F.sum("c").alias("rating_count"))


RATING_HISTOGRAM_BY_GENRE_SQL = f"""
WITH members AS ({_MEMBERS_SQL})
SELECT genre, rating, count(*) AS rating_count
FROM ratings r JOIN members m ON r.item_id = m.id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY genre, rating
"""


def genre_monthly_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and UTC calendar month: ratings count and mean, for trend lines."""
    dated = ratings.where(in_valid_time_range("timestamp")).withColumn(
        "month", utc_month("timestamp")
    )
    per_item = rating_totals(dated, ["item_id", "month"]).where(F.col("n") > 0)
    joined = per_item.join(_members_by_item(movies), "item_id")
    return _with_mean(merge_totals(joined, ["genre", "month"])).select(
        "genre", "month", "rating_count", "avg_rating"
    )


GENRE_MONTHLY_RATINGS_SQL = f"""
WITH members AS ({_MEMBERS_SQL})
SELECT genre, {_MONTH_SQL} AS month, count(r.rating) AS rating_count,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN members m ON r.item_id = m.id
WHERE r.rating IS NOT NULL AND {_VALID_TIME_SQL} GROUP BY 1, 2
"""


def genre_rating_trend_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and UTC year: ratings count, mean, and the change from the year before.

    previous_avg_rating is the genre's mean in the calendar year just before
    (NULL when that year has no rating), change = avg_rating - previous_avg_rating.
    Years are bounded (2000..2099), so the per-genre window holds at most 100 rows.
    """
    dated = ratings.where(in_valid_time_range("timestamp")).withColumn(
        "year", utc_year("timestamp")
    )
    per_item = rating_totals(dated, ["item_id", "year"]).where(F.col("n") > 0)
    joined = per_item.join(_members_by_item(movies), "item_id")
    yearly = _with_mean(merge_totals(joined, ["genre", "year"]))
    by_year = Window.partitionBy("genre").orderBy("year")
    previous = F.when(
        F.lag("year").over(by_year) == F.col("year") - 1, F.lag("avg_rating").over(by_year)
    )
    return yearly.select(
        "genre", "year", "rating_count", "avg_rating", previous.alias("previous_avg_rating")
    ).withColumn("change", F.col("avg_rating") - F.col("previous_avg_rating"))


GENRE_RATING_TREND_BY_YEAR_SQL = f"""
WITH members AS ({_MEMBERS_SQL}),
yearly AS (
  SELECT genre, CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year,
         count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
  FROM ratings r JOIN members m ON r.item_id = m.id
  WHERE r.rating IS NOT NULL AND {_VALID_TIME_SQL} GROUP BY 1, 2),
linked AS (
  SELECT *, CASE WHEN lag(year) OVER w = year - 1 THEN lag(avg_rating) OVER w END
              AS previous_avg_rating
  FROM yearly WINDOW w AS (PARTITION BY genre ORDER BY year))
SELECT genre, year, rating_count, avg_rating, previous_avg_rating,
       avg_rating - previous_avg_rating AS change
FROM linked
"""


def rating_drift_by_movie(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month: the month's mean against the movie's overall mean.

    Only non-NULL ratings with a valid time (2000..2099) take part, in both
    means. drift = avg_rating - overall_avg_rating; a movie whose reception
    changes shows months of steady positive or negative drift. The overall
    mean is merged from the monthly sums, so both sides of the join have at
    most one row per (movie, month) and one per movie.
    """
    dated = ratings.where(in_valid_time_range("timestamp")).withColumn(
        "month", utc_month("timestamp")
    )
    monthly = rating_totals(dated, ["item_id", "month"]).where(F.col("n") > 0)
    overall = merge_totals(monthly, ["item_id"]).select(
        "item_id", (F.col("total") / F.col("n")).alias("overall_avg_rating")
    )
    return (
        _with_mean(monthly)
        .join(overall, "item_id")
        .select(
            "item_id",
            "month",
            "rating_count",
            "avg_rating",
            "overall_avg_rating",
            (F.col("avg_rating") - F.col("overall_avg_rating")).alias("drift"),
        )
    )


RATING_DRIFT_BY_MOVIE_SQL = f"""
WITH dated AS (
  SELECT item_id, {_MONTH_SQL} AS month, rating FROM ratings
  WHERE rating IS NOT NULL AND {_VALID_TIME_SQL}),
monthly AS (
  SELECT item_id, month, count(rating) AS rating_count, avg(rating) AS avg_rating
  FROM dated GROUP BY 1, 2),
overall AS (SELECT item_id, avg(rating) AS overall_avg_rating FROM dated GROUP BY 1)
SELECT m.item_id, m.month, m.rating_count, m.avg_rating, o.overall_avg_rating,
       m.avg_rating - o.overall_avg_rating AS drift
FROM monthly m JOIN overall o ON m.item_id = o.item_id
"""


# Per user and user attribute.


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user id: ratings count, mean, and first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_rated"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_rated"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
       make_timestamp(min(timestamp) * 1000000) AS first_rated,
       make_timestamp(max(timestamp) * 1000000) AS last_rated
FROM ratings GROUP BY user_id
"""


def rating_stats_by_occupation(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Raters, ratings and mean rating per occupation value, as stored."""
    per_user = rating_totals(ratings, ["user_id"])
    joined = per_user.join(_profiles(users, "occupation"), "user_id")
    return _with_mean(
        joined.groupBy("occupation").agg(
            F.count_distinct("user_id").alias("user_count"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    ).select("occupation", "user_count", "rating_count", "avg_rating")


RATING_STATS_BY_OCCUPATION_SQL = """
WITH profiles AS (SELECT DISTINCT * FROM users)
SELECT p.occupation, count(DISTINCT r.user_id) AS user_count,
       count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN profiles p ON r.user_id = p.id GROUP BY p.occupation
"""


def rating_stats_by_gender_age(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings count and mean per gender value and ten-year age band."""
    per_user = rating_totals(ratings, ["user_id"])
    joined = per_user.join(
        _profiles(users, "gender", age_band("age").alias("age_band")), "user_id"
    )
    return _with_mean(merge_totals(joined, ["gender", "age_band"])).select(
        "gender", "age_band", "rating_count", "avg_rating"
    )


RATING_STATS_BY_GENDER_AGE_SQL = """
WITH profiles AS (SELECT DISTINCT * FROM users)
SELECT p.gender, CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band,
       count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN profiles p ON r.user_id = p.id GROUP BY 1, 2
"""


def occupation_genre_affinity(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Ratings count and mean for every (occupation, genre) pair.

    Ratings meet the user profiles on user_id, then collapse
    to (occupation, movie) sums before meeting the genre membership, so the
    second join sees at most one row per occupation and movie.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    with_occupation = rated.join(_profiles(users, "occupation"), "user_id")
    per_occupation_item = rating_totals(with_occupation, ["occupation", "item_id"])
    joined = per_occupation_item.join(_members_by_item(movies), "item_id")
    return _with_mean(merge_totals(joined, ["occupation", "genre"])).select(
        "occupation", "genre", "rating_count", "avg_rating"
    )


OCCUPATION_GENRE_AFFINITY_SQL = f"""
WITH profiles AS (SELECT DISTINCT * FROM users), members AS ({_MEMBERS_SQL})
SELECT p.occupation, m.genre, count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN profiles p ON r.user_id = p.id JOIN members m ON r.item_id = m.id
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ratings given to the genre's movies and their mean.

    Rating rows meet one row per movie with its list of genres and are summed per
    (user, list); only these sums are multiplied by their genres.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    genres = _members_by_item(movies).groupBy("item_id").agg(
        F.sort_array(F.collect_list("genre")).alias("genres")
    )
    per_list = rating_totals(dealt_by(rated.join(genres, "item_id"), "user_id", "genres"), ["user_id", "genres"])
    exploded = per_list.withColumn("genre", F.explode("genres")).drop("genres")
    return _with_mean(merge_totals(exploded, ["user_id", "genre"])).select(
        "user_id", "genre", "rating_count", "avg_rating"
    )


USER_GENRE_AFFINITY_SQL = f"""
WITH members AS ({_MEMBERS_SQL})
SELECT r.user_id, m.genre, count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN members m ON r.item_id = m.id
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""


# Per month.


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, ratings, distinct raters and movies, mean."""
    dated = ratings.where(in_valid_time_range("timestamp")).withColumn(
        "month", utc_month("timestamp")
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
    )


MONTHLY_RATING_ACTIVITY_SQL = f"""
SELECT {_MONTH_SQL} AS month, count(*) AS row_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count
FROM ratings WHERE {_VALID_TIME_SQL} GROUP BY 1
"""


# Entry points over a folder of landed tables.


def run_item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_stats(Tables(spark, tables_dir).ratings)


def run_qualified_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qualified_items(Tables(spark, tables_dir).ratings, 50)


def run_rating_histogram_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram_by_item(Tables(spark, tables_dir).ratings)


def run_item_rating_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_rating_spread(Tables(spark, tables_dir).ratings, 50)


def run_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_rating_stats(t.ratings, t.movies)


def run_rating_histogram_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rating_histogram_by_genre(t.ratings, t.movies)


def run_genre_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_monthly_ratings(t.ratings, t.movies)


def run_user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_stats(Tables(spark, tables_dir).ratings)


def run_rating_stats_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rating_stats_by_occupation(t.ratings, t.users)


def run_rating_stats_by_gender_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rating_stats_by_gender_age(t.ratings, t.users)


def run_occupation_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occupation_genre_affinity(t.ratings, t.users, t.movies)


def run_user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_genre_affinity(t.ratings, t.movies)


def run_monthly_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_activity(Tables(spark, tables_dir).ratings)


def run_genre_rating_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_rating_trend_by_year(t.ratings, t.movies)


def run_rating_drift_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_drift_by_movie(Tables(spark, tables_dir).ratings)
