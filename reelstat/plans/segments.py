"""Segments of users with similar genre taste, for newsletters and editorial lists.

A user's profile is the share of each genre in the user's ratings. Spark's k-means proposes
the segments. They are then settled until hardly any user lies nearer to another segment
than to the user's own, and until no segment is empty.
"""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.genres import distinct_movies
from reelstat.operators.stats import rating_totals
from reelstat.session import checkpoint_root
from reelstat.sources.schemas import GENRES
from reelstat.sources.tables import Tables

SEGMENTS = 8
#: K-means ends when its centres rest, or after so many moves.
PROPOSAL_ROUNDS = 300
#: Segments are settled when at most one user in so many would change, or after so many rounds.
ONE_IN, MOST_ROUNDS = 200, 100
#: Squared distances below this are rounding errors.
NOTHING = 1e-18
#: Shares are at most 1, so a centre here gets no user.
FAR_AWAY = [9.0] * len(GENRES)


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, profile): for each genre its share of the user's ratings of movies with a genre.

    A movie counts in each of its genres, so the shares of a profile can add up to more than 1.
    """
    flags = [F.coalesce((F.col(g) == 1).cast("int"), F.lit(0)) for g in GENRES]
    items = distinct_movies(movies, ["id", *GENRES]).select("id", F.array(*flags).alias("flags")).where(F.array_max("flags") == 1)
    rated = rating_totals(ratings, ["user_id", "item_id"]).where("n > 0").join(items, F.col("item_id") == F.col("id"))
    shares = [F.sum(F.col("n") * F.col("flags")[g]) / F.sum("n") for g in range(len(GENRES))]
    return rated.groupBy("user_id").agg(F.array(*shares).alias("profile"))


def _nearest(centres: list[list[float]]) -> Column:
    """Struct of the squared distance to the nearest centre and its number from 1."""
    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(k).alias("segment")) for k, c in enumerate(centres, 1)]))


def _summary(profiles: DataFrame, before: list[list[float]], centres: list[list[float]]) -> list[Row]:
    """For each segment around `centres`: its users, their mean profile, the outermost one, and who came from another."""
    placed = profiles.select("profile", _nearest(before)["segment"].alias("was"), _nearest(centres).alias("now"))
    return placed.groupBy(F.col("now")["segment"].alias("segment")).agg(
        F.count("*").alias("user_count"),
        F.array(*[F.avg(F.col("profile")[g]) for g in range(len(GENRES))]).alias("centre"),
        F.max(F.struct(F.col("now")["distance"].alias("distance"), "profile")).alias("outermost"),
        F.count_if(F.col("was") != F.col("now")["segment"]).alias("moved"),
    ).collect()


def user_taste_segments(profiles: DataFrame, segments: int = SEGMENTS) -> tuple[DataFrame, DataFrame]:
    """The users with their segments, and the segments with their centres.

    (user_id, segment), and (segment, user_count, one column for each genre) with the
    mean profile of the segment's users. Segments are numbered from 1. Equal
    profiles share a segment, so there are fewer segments if there are fewer profiles.
    """
    spark = profiles.sparkSession
    checkpoint_root(spark)
    profiles = profiles.checkpoint()
    users = profiles.count()
    centres, rows = [FAR_AWAY] * segments, []
    if users:
        model = KMeans(k=segments, seed=1, maxIter=PROPOSAL_ROUNDS, featuresCol="features").fit(profiles.select(array_to_vector("profile").alias("features")))
        proposed = [c.tolist() for c in model.clusterCenters()]
        centres = proposed + centres[len(proposed):]
        rows = _summary(profiles, centres, centres)
    for _ in range(MOST_ROUNDS if users else 0):
        means = {r.segment: r.centre for r in rows}
        following = [means.get(k, FAR_AWAY) for k in range(1, segments + 1)]
        outermost = max(r.outermost for r in rows)
        # An empty segment starts anew at the profile that fits its own segment least.
        refill = len(means) < segments and outermost.distance > NOTHING
        if refill:
            following[following.index(FAR_AWAY)] = outermost.profile
        after = _summary(profiles, centres, following)
        if not refill and sum(r.moved for r in after) * ONE_IN <= users:
            break
        centres, rows = following, after
    columns = "segment int, user_count long, " + ", ".join(f"{g} double" for g in GENRES)
    report = spark.createDataFrame([(r.segment, r.user_count, *r.centre) for r in sorted(rows, key=lambda r: r.segment)], columns)
    return profiles.select("user_id", _nearest(centres)["segment"].alias("segment")), report


def save_segments(ratings: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """Write the users' segments and the segments' centres below `folder`; return the former."""
    users, report = user_taste_segments(genre_profiles(ratings, movies))
    users.write.parquet(f"{folder}/users")
    report.write.parquet(f"{folder}/segments")
    return ratings.sparkSession.read.parquet(f"{folder}/users")


def run_user_taste_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divide all users into segments, which are described beside the result in the checkpoint folder."""
    t = Tables(spark, tables_dir)
    return save_segments(t.ratings, t.movies, f"{checkpoint_root(spark).rstrip('/')}/taste-segments-{uuid.uuid4().hex}")
