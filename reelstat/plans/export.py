"""End-to-end export of the best-rated movies per genre.

    land missing raw files -> read ratings and movies by position
    -> best-rated movies per genre -> pipe-delimited parts in a working folder
    -> one merged export file at a caller-given path

Every step can be rerun after a stop at any point: landing skips datasets
that carry their completion marker and replaces interrupted ones, the working
folder is overwritten, and the export is moved into place with one rename, so
a rerun never appends to or duplicates earlier output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstat.plans.top_rated import DEFAULT_MIN_REVIEWS, DEFAULT_PRECISION, top_rated_by_genre
from reelstat.sources.delimited import read_delimited_parts, read_movies, read_ratings, write_delimited
from reelstat.sources.landing import ingest_missing
from reelstat.sources.parts import consolidate_folder

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("avg_rating", T.DoubleType(), True),
    ]
)


def top_rated_export(
    spark: SparkSession,
    raw_sources: Mapping[str, str],
    input_zone: str,
    work_dir: str,
    export_path: str,
    min_reviews: int = DEFAULT_MIN_REVIEWS,
    precision: int = DEFAULT_PRECISION,
) -> str:
    """Run the whole export; returns the export file's path.

    `raw_sources` maps the dataset names ratings, movies and users to raw files.
    """
    ingest_missing(spark, raw_sources, input_zone).collect()
    zone = input_zone.rstrip("/")
    ratings = read_ratings(spark, f"{zone}/ratings")
    movies = read_movies(spark, f"{zone}/movies")
    write_delimited(top_rated_by_genre(ratings, movies, min_reviews, precision), work_dir)
    return consolidate_folder(spark, work_dir, export_path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Parts or an export of the best-rated result, parsed back with its types."""
    return read_delimited_parts(spark, path, RESULT_SCHEMA)
