"""Command-line job: best-rated movies per genre, written as pipe-delimited parts.

    python -m reelstat.jobs.top_rated MIN_REVIEWS PRECISION \\
        --ratings RAW_RATINGS --movies RAW_MOVIES --output OUTPUT_FOLDER

Both numbers are required integers (the scheduled run passes 50 and 4); a
missing or non-integer argument stops the job before anything is read or
written. The result is written as headed pipe-delimited parts, replacing the
output folder, and then previewed (at most 20 rows) from the written parts,
so the plan runs once.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelstat.plans.export import read_result
from reelstat.plans.top_rated import top_rated_by_genre
from reelstat.session import create_session
from reelstat.sources.delimited import read_movies, read_ratings, write_delimited

PREVIEW_ROWS = 20


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="top_rated", description="Best-rated movies of each genre."
    )
    parser.add_argument("min_reviews", type=int, help="minimum number of ratings per movie")
    parser.add_argument("precision", type=int, help="decimals of the rounded mean")
    parser.add_argument("--ratings", required=True, help="raw tab-separated ratings")
    parser.add_argument("--movies", required=True, help="raw pipe-separated movies")
    parser.add_argument("--output", required=True, help="output folder for the parts")
    parser.add_argument("--encoding", default="UTF-8", help="encoding of the raw files")
    return parser.parse_args(list(argv))


def run(spark: SparkSession, argv: Sequence[str], preview: bool = True) -> str:
    """Parse `argv`, compute, write the parts and preview them; returns the output folder."""
    args = parse_args(argv)
    ratings = read_ratings(spark, args.ratings, args.encoding)
    movies = read_movies(spark, args.movies, args.encoding)
    result = top_rated_by_genre(ratings, movies, args.min_reviews, args.precision)
    write_delimited(result, args.output)
    if preview:
        read_result(spark, args.output).show(PREVIEW_ROWS, truncate=False)
    return args.output


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    parse_args(args)
    spark = create_session("top_rated_by_genre")
    run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
