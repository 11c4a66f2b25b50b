"""Approximate distinct counts, medians and heavy hitters with mergeable sketches.

Distinct raters per genre: a HyperLogLog sketch of the raters is built per
movie (partial sketches merge in the map-side combine, so a popular movie is
no hotter than any other), the sketches are joined to the genre membership
(one row per movie and genre) and unioned per genre. No (user, movie) pairs
are ever shuffled. With lgConfigK = 14 the relative standard error is about
0.8%, and small sets are counted exactly.

Median rating per movie: Spark's `percentile_approx` keeps a bounded-memory
quantile summary per group that also merges map-side; with accuracy 10,000
the rank error is at most n / 10,000.

Heavy hitters per month: Spark's `approx_top_k` keeps a bounded number of ids with
their counts, which merge map-side. With 5,000 ids a count is never too low, and too
high by at most 0.05% of the month's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import in_valid_time_range, utc_month
from reelstat.operators.genres import genre_membership
from reelstat.sources.tables import Tables

HLL_LG_CONFIG_K = 14
MEDIAN_ACCURACY = 10_000
HITTERS_TRACKED = 5_000


def approx_distinct_raters_by_genre(
    ratings: DataFrame, movies: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Estimated distinct users who rated each genre's movies (non-NULL ratings)."""
    sketches = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    members = genre_membership(movies).withColumnRenamed("id", "item_id")
    joined = sketches.join(members, "item_id")
    return joined.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True))
        .cast("double")
        .alias("raters_estimate")
    )


def approx_median_rating_by_item(ratings: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Approximate median of each movie's non-NULL ratings, for movies with enough."""
    return (
        ratings.groupBy("item_id")
        .agg(
            F.count("rating").alias("rating_count"),
            F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
        )
        .where(F.col("rating_count") >= F.lit(min_reviews))
    )


def monthly_heavy_hitters(ratings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Users and movies with at least `min_percent` % of a month's rows, with estimated row counts.

    (month, kind, id, row_estimate). All rows with a valid time count. None that reaches
    the share is missed; one that falls short by 0.05% of the month's rows may be listed.
    """
    # Estimates exceed the truth a little, so slightly more ids than 100 / min_percent can reach the share.
    most = 2 * 100 // min_percent
    top = lambda column: F.expr(f"approx_top_k({column}, {most}, {HITTERS_TRACKED})")
    months = (
        ratings.where(in_valid_time_range("timestamp")).groupBy(utc_month("timestamp").alias("month"))
        .agg(F.count("*").alias("all"), top("user_id").alias("user"), top("item_id").alias("movie"))
    )
    kinds = F.explode(F.create_map(F.lit("user"), F.col("user"), F.lit("movie"), F.col("movie"))).alias("kind", "top")
    return (
        months.select("month", "all", kinds).select("month", "all", "kind", F.inline("top"))
        .where(F.col("count") * 100 >= F.col("all") * min_percent)
        .select("month", "kind", F.col("item").alias("id"), F.col("count").cast("double").alias("row_estimate"))
    )


def run_monthly_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_heavy_hitters(Tables(spark, tables_dir).ratings)


def run_approx_distinct_raters_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_distinct_raters_by_genre(t.ratings, t.movies)


def run_approx_median_rating_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_rating_by_item(Tables(spark, tables_dir).ratings, 50)
