"""Command-line run of the whole export: land, read, compute, write parts, merge.

    python -m reelstat.jobs.export \\
        --ratings RAW_RATINGS --movies RAW_MOVIES --users RAW_USERS \\
        --input-zone ZONE --work-dir WORK --export EXPORT_FILE \\
        [--min-reviews 50] [--precision 4]

Raw datasets missing from the input zone are landed first; the best-rated
movies per genre are written as pipe-delimited parts to the working folder
(replacing it) and merged into one headed file at EXPORT_FILE. Rerunning after
a stop at any step leaves one complete export.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelstat.plans.export import top_rated_export
from reelstat.plans.top_rated import DEFAULT_MIN_REVIEWS, DEFAULT_PRECISION
from reelstat.session import create_session


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="export", description="Export the best-rated movies of each genre as one CSV file."
    )
    parser.add_argument("--ratings", required=True, help="raw tab-separated ratings")
    parser.add_argument("--movies", required=True, help="raw pipe-separated movies")
    parser.add_argument("--users", required=True, help="raw pipe-separated users")
    parser.add_argument("--input-zone", required=True, help="folder the raw datasets land in")
    parser.add_argument("--work-dir", required=True, help="folder for the result parts")
    parser.add_argument("--export", required=True, help="path of the merged export file")
    parser.add_argument("--min-reviews", type=int, default=DEFAULT_MIN_REVIEWS)
    parser.add_argument("--precision", type=int, default=DEFAULT_PRECISION)
    return parser.parse_args(list(argv))


def run(spark: SparkSession, argv: Sequence[str]) -> str:
    """Parse `argv` and run the export; returns the export file's path."""
    args = parse_args(argv)
    sources = {"ratings": args.ratings, "movies": args.movies, "users": args.users}
    return top_rated_export(
        spark,
        sources,
        args.input_zone,
        args.work_dir,
        args.export,
        args.min_reviews,
        args.precision,
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    parse_args(args)
    run(create_session("top_rated_export"), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
