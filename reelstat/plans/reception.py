"""Months from which a movie is rated clearly better or worse than before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import in_valid_time_range, utc_month
from reelstat.operators.stats import rating_totals
from reelstat.sources.tables import Tables

_RESULT = "item_id string, month date, rating_count long, avg_rating double, previous_avg_rating double"


def cheapest_periods(counts: np.ndarray, totals: np.ndarray, period_cost: float) -> list[int]:
    """Where each period starts in the cheapest division of successive months into periods.

    A month has `counts` ratings, at least one, with the sum `totals`. A division costs the
    squared distances of all ratings from the mean of their period, plus `period_cost` per period.
    """
    # Squares about the overall mean stay small, so that sums of very many ratings remain exact enough.
    above = totals - counts * (totals.sum() / counts.sum())
    n, s = np.append(0, np.cumsum(counts)), np.append(0.0, np.cumsum(above))
    # The sum of all squares is the same for every division; what differs is how much the periods' means explain.
    cost, last = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        costs = cost[:end] - (s[end] - s[:end]) ** 2 / (n[end] - n[:end]) + period_cost
        last[end] = costs.argmin()
        cost[end] = costs[last[end]]
    starts, end = [], len(counts)
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def reception_shifts(ratings: DataFrame, min_ratings: int = 50, period_cost: float = 10.0) -> DataFrame:
    """One row per period of a movie's ratings but the first: its first month, and means before and after.

    Ratings from 1 to 5 with a valid time count, for movies with at least `min_ratings`.
    The higher `period_cost`, the clearer a shift has to be. Ratings are summed up per
    month first, so the most popular movie is a row of at most 1,200 months.
    """
    usable = ratings.where(F.col("rating").between(1, 5) & in_valid_time_range("timestamp"))
    monthly = rating_totals(usable.withColumn("month", utc_month("timestamp")), ["item_id", "month"])
    movies = (
        monthly.groupBy("item_id").agg(F.sum("n").alias("all"), F.array_sort(F.collect_list(F.struct("month", "n", "total"))).alias("m"))
        .where(F.col("all") >= min_ratings).select("item_id", "m.month", "m.n", "m.total")
    )

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, months, n, total in batch.itertuples(index=False):
                starts = cheapest_periods(n, total, period_cost)
                counts = np.add.reduceat(n, starts)
                means = np.add.reduceat(total, starts) / counts
                rows += zip([item] * (len(starts) - 1), months[starts[1:]], counts[1:], means[1:], means)
            yield pd.DataFrame(rows, columns=["item_id", "month", "rating_count", "avg_rating", "previous_avg_rating"])

    return movies.mapInPandas(shifts, _RESULT)


def run_reception_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reception_shifts(Tables(spark, tables_dir).ratings)
