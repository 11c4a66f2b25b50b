"""Sets of movies that the same users like, for bundles and themed programmes.

The sets come from Spark's parallel frequent-pattern trees. Each user's liked movies are
one row, and each task grows the sets that end in its own share of the movies, so
neither users nor sets meet in one place.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.stats import latest_ratings
from reelstat.session import checkpoint_root, shuffle_partitions
from reelstat.sources.tables import Tables


def movies_liked_together(
    ratings: DataFrame, least_rating: int = 4, min_users: int = 50, min_percent: int = 1
) -> DataFrame:
    """Every set of two or more movies that at least `min_users` and `min_percent` % of the users like.

    (item_ids, user_count, user_share). A user likes a movie whose current rating is
    `least_rating` or more; shares are of the users who like some movie.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    liked = latest_ratings(ratings, ["user_id", "item_id"]).where(F.col("rating") >= least_rating)
    liked = liked.select("user_id", "item_id").checkpoint()
    users = liked.select("user_id").distinct().count()
    needed = max(min_users, -(-users * min_percent // 100))

    # Only these movies can be in a set. At most 100 / min_percent times the mean number
    # of movies that a user likes are that popular, which bounds a user's row, too.
    popular = liked.groupBy("item_id").count().where(F.col("count") >= needed).select("item_id")
    baskets = liked.join(popular, "item_id").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    # Small rows make much work here, so they are spread by number, not by size.
    baskets = baskets.where(F.size("items") > 1).select("items").repartition(shuffle_partitions(spark)).checkpoint()
    # The trees take a share of the rows and round it up; half a user less than needed is safe from rounding.
    share = min(1.0, (needed - 0.5) / max(1, baskets.count()))
    trees = FPGrowth(itemsCol="items", minSupport=share, numPartitions=shuffle_partitions(spark))
    sets = trees.fit(baskets).freqItemsets
    return sets.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(
        F.array_sort("items").alias("item_ids"), F.col("freq").alias("user_count"),
        (F.col("freq") / F.lit(users)).alias("user_share"))


MOVIES_LIKED_TOGETHER_SQL = """
WITH RECURSIVE liked AS (
    SELECT user_id, item_id FROM (
        SELECT *, max(timestamp) OVER (PARTITION BY user_id, item_id) AS latest
        FROM ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL)
    WHERE timestamp = latest GROUP BY user_id, item_id HAVING max(rating) >= 4),
total AS (SELECT count(DISTINCT user_id) AS users FROM liked),
popular AS (
    SELECT item_id, list(user_id) AS fans FROM liked
    GROUP BY item_id HAVING count(*) >= 50 AND count(*) * 100 >= (SELECT users FROM total)),
sets AS (
    SELECT [item_id] AS item_ids, fans FROM popular
    UNION ALL
    SELECT * FROM (
        SELECT list_append(s.item_ids, p.item_id) AS item_ids, list_intersect(s.fans, p.fans) AS fans
        FROM sets s JOIN popular p ON p.item_id > s.item_ids[-1])
    WHERE len(fans) >= 50 AND len(fans) * 100 >= (SELECT users FROM total))
SELECT item_ids, len(fans) AS user_count, len(fans) / (SELECT users FROM total) AS user_share
FROM sets WHERE len(item_ids) > 1
"""


def run_movies_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_liked_together(Tables(spark, tables_dir).ratings)
