"""What users like, who they are, and how long they stay.

All results reduce the rating log to a few rows per user with a map-side combine
before anything is joined, so a user with very many ratings is a small group.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import age_band, in_valid_time_range, utc_month
from reelstat.operators.genres import distinct_movies, genre_list
from reelstat.operators.stats import rating_totals
from reelstat.sources.schemas import GENRES
from reelstat.sources.tables import Tables


def user_taste_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: its share of the user's ratings, and the user's mean deviation in it.

    A deviation is a rating minus the movie's mean over all users. Every non-NULL
    rating counts, and it counts in each genre of its movie; the user's total also
    holds ratings of movies without a genre or outside the catalogue.
    """
    genres = distinct_movies(movies, ["id", *GENRES]).select("id", genre_list().alias("genres"))
    means = rating_totals(ratings, ["item_id"]).select("item_id", (F.col("total") / F.col("n")).alias("mean"))
    items = means.join(genres, F.col("item_id") == F.col("id"), "left").select("item_id", "mean", "genres")
    rated = rating_totals(ratings, ["user_id", "item_id"]).where("n > 0")
    per_list = rated.join(items, "item_id").groupBy("user_id", "genres").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("deviation")
    )
    of_user = Window.partitionBy("user_id")
    return (
        per_list.withColumn("all", F.sum("n").over(of_user))
        .select("user_id", "all", "n", "deviation", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg((F.sum("n") / F.first("all")).alias("genre_share"),
             (F.sum("deviation") / F.sum("n")).alias("avg_deviation"))
    )


USER_TASTE_PROFILE_SQL = f"""
WITH members AS (
  SELECT DISTINCT id, genre FROM movies
  UNPIVOT (genre_flag FOR genre IN ({", ".join(GENRES)})) WHERE genre_flag = 1),
rated AS (
  SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY item_id) AS deviation,
         count(*) OVER (PARTITION BY user_id) AS user_ratings
  FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, genre, count(*) / any_value(user_ratings) AS genre_share,
       avg(deviation) AS avg_deviation
FROM rated JOIN members ON item_id = id GROUP BY user_id, genre
"""


def rater_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Per month of first activity and month since: how many of these users are active.

    Any row with a valid time is activity. A user has at most 1,200 active months, so
    they fit in one set per user, which is also what crosses the network.
    """
    months = (
        ratings.where(in_valid_time_range("timestamp"))
        .groupBy("user_id")
        .agg(F.collect_set(utc_month("timestamp")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Every user is active in the first month, so no later month has more users.
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_users",
        (F.col("active_users") / size).alias("retention"),
    )


RATER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month
  FROM ratings WHERE timestamp >= 946684800 AND timestamp < 4102444800),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active_users,
       count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def audience_rating_cube(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Raters, ratings and mean rating by gender, age band and occupation, with all subtotals.

    `by_gender`, `by_age_band` and `by_occupation` say which attributes a row is about, so
    that a stored NULL differs from a subtotal. A user with several profiles counts in
    each, but is one rater wherever these agree.
    """
    attributes = ["gender", "age_band", "occupation"]
    profiles = (
        users.distinct().groupBy(F.col("id").alias("user_id"), "gender", age_band("age").alias("age_band"), "occupation")
        .agg(F.count("*").alias("profiles"))
    )
    selections = F.array(*[
        F.struct(*[F.lit(a in chosen).alias(f"by_{a}") for a in attributes],
                 *[(F.col(a) if a in chosen else F.lit(None)).alias(a) for a in attributes])
        for size in range(4) for chosen in combinations(attributes, size)])
    keys = [f"by_{a}" for a in attributes] + attributes
    # A user's rows stay together from the join on, so raters are counted without another shuffle of users.
    per_user = (
        rating_totals(ratings, ["user_id"]).join(profiles, "user_id")
        .select("user_id", (F.col("n") * F.col("profiles")).alias("n"), (F.col("total") * F.col("profiles")).alias("total"),
                F.inline(selections))
        .groupBy("user_id", *keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return per_user.groupBy(*keys).agg(
        F.count("*").alias("user_count"), F.sum("n").alias("rating_count"), (F.sum("total") / F.sum("n")).alias("avg_rating"))


AUDIENCE_RATING_CUBE_SQL = """
WITH joined AS (
  SELECT user_id, rating, gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, occupation
  FROM ratings JOIN (SELECT DISTINCT * FROM users) ON user_id = id)
SELECT grouping(gender) = 0 AS by_gender, grouping(age_band) = 0 AS by_age_band,
       grouping(occupation) = 0 AS by_occupation, gender, age_band, occupation,
       count(DISTINCT user_id) AS user_count, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM joined GROUP BY CUBE (gender, age_band, occupation) HAVING count(*) > 0
"""


def run_audience_rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audience_rating_cube(t.ratings, t.users)


def run_user_taste_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_taste_profile(t.ratings, t.movies)


def run_rater_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_retention_cohorts(Tables(spark, tables_dir).ratings)
