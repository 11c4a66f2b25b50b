"""The export pipeline, the command-line job, approximate queries and plan shape."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reelstat.jobs.top_rated import parse_args, run
from reelstat.plans.approximate import (
    approx_distinct_raters_by_genre,
    approx_median_rating_by_item,
)
from reelstat.plans.export import read_result, top_rated_export
from reelstat.plans.top_rated import top_rated_by_genre
from reelstat.sources.tables import Tables
from tests.conftest import assert_same_bag

FLAGS_ACTION = "|".join(["0", "1"] + ["0"] * 17)
FLAGS_DRAMA = "|".join(["0"] * 8 + ["1"] + ["0"] * 10)


def _raw(tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    ratings = [f"u{i}\t1\t{5 if i % 2 else 4}\t{1_700_000_000 + i}" for i in range(4)]
    ratings += [f"u{i}\t2\t3\t{1_700_000_100 + i}" for i in range(4)]
    ratings += [f"u{i}\t3\t5\t{1_700_000_200 + i}" for i in range(4)]
    (raw / "u.data").write_text("\n".join(ratings) + "\n")
    (raw / "u.item").write_text(
        f'1|  Padded "Title" |x||u|{FLAGS_ACTION}\n'
        f"2|Second|x||u|{FLAGS_ACTION}\n"
        f'3|"Multi\nline|pipe"|x||u|{FLAGS_DRAMA}\n'
    )
    (raw / "u.user").write_text("u0|30|M|other|00001\n")
    return {"ratings": str(raw / "u.data"), "movies": str(raw / "u.item"),
            "users": str(raw / "u.user")}


EXPECTED = [("Padded \"Title\"", "action", 4.5), ("Multi\nline|pipe", "drama", 5.0)]


def test_export_end_to_end_and_rerun(spark, tmp_path):
    sources = _raw(tmp_path)
    zone, work = str(tmp_path / "zone"), str(tmp_path / "work")
    export = str(tmp_path / "export" / "top.csv")
    # A stopped earlier run left a stale part and a cut-off export file
    # (both made up for the test).
    os.makedirs(work)
    (tmp_path / "work" / "part-99-stale.csv").write_text("title|genre|avg_rating\nold|war|1.0\n")
    os.makedirs(tmp_path / "export")
    (tmp_path / "export" / "top.csv").write_text("title|genre|avg_rating\nold|wa")
    top_rated_export(spark, sources, zone, work, export, min_reviews=4, precision=4)
    first = [tuple(r) for r in read_result(spark, export).collect()]
    assert_same_bag(first, EXPECTED)
    top_rated_export(spark, sources, zone, work, export, min_reviews=4, precision=4)
    assert_same_bag([tuple(r) for r in read_result(spark, export).collect()], EXPECTED)
    with open(export, encoding="utf-8") as fh:
        assert fh.readline() == "title|genre|avg_rating\n"


def test_job_validates_arguments(spark, tmp_path):
    sources = _raw(tmp_path)
    out = str(tmp_path / "out")
    for argv in (["50"], ["fifty", "4"], ["50", "4.5"]):
        with pytest.raises(SystemExit):
            run(spark, argv + ["--ratings", sources["ratings"], "--movies", sources["movies"],
                               "--output", out])
    assert not os.path.exists(out)
    args = parse_args(["50", "4", "--ratings", "r", "--movies", "m", "--output", "o"])
    assert (args.min_reviews, args.precision) == (50, 4)
    run(spark, ["4", "4", "--ratings", sources["ratings"], "--movies", sources["movies"],
                "--output", out], preview=True)
    assert_same_bag([tuple(r) for r in read_result(spark, out).collect()], EXPECTED)


def test_approximate_distinct_raters_within_bound(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    estimates = {r.genre: r.raters_estimate
                 for r in approx_distinct_raters_by_genre(t.ratings, t.movies).collect()}
    members = t.movies.select("id", *[c for c in t.movies.columns[5:]]).distinct()
    exact = (
        t.ratings.where(F.col("rating").isNotNull())
        .join(members.unpivot(["id"], t.movies.columns[5:], "genre", "flag")
              .where("flag = 1").select("id", "genre").distinct(),
              F.col("item_id") == F.col("id"))
        .groupBy("genre").agg(F.count_distinct("user_id").alias("n"))
    )
    exact_counts = {r.genre: r.n for r in exact.collect()}
    assert set(estimates) == set(exact_counts)
    for genre, n in exact_counts.items():
        assert abs(estimates[genre] - n) <= 0.05 * n, genre


def test_approximate_median_rank_law(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    medians = {r.item_id: (r.rating_count, r.median_rating)
               for r in approx_median_rating_by_item(t.ratings, 50).collect()}
    values = {}
    for r in t.ratings.where("rating IS NOT NULL").select("item_id", "rating").collect():
        values.setdefault(r.item_id, []).append(r.rating)
    qualified = {k: sorted(v) for k, v in values.items() if len(v) >= 50}
    assert set(medians) == set(qualified)
    for item, vs in qualified.items():
        n, median = medians[item]
        assert n == len(vs)
        m, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        window = vs[max(0, m - 1 - slack): m + slack]
        assert median in window, item


def test_flagship_plan_shape(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = top_rated_by_genre(t.ratings, t.movies)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<item_id:string,rating:int>" in (
        top_rated_by_genre(t.ratings, t.movies)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )


def test_flagship_ignores_input_partitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    base = [tuple(r) for r in top_rated_by_genre(t.ratings, t.movies).collect()]
    shuffled = top_rated_by_genre(
        t.ratings.repartition(13, "user_id"), t.movies.repartition(5).sortWithinPartitions("title")
    )
    assert_same_bag([tuple(r) for r in shuffled.collect()], base)


def test_export_command_line(spark, tmp_path):
    from reelstat.jobs import export as export_job

    sources = _raw(tmp_path)
    target = str(tmp_path / "out" / "top.csv")
    argv = ["--ratings", sources["ratings"], "--movies", sources["movies"],
            "--users", sources["users"], "--input-zone", str(tmp_path / "zone"),
            "--work-dir", str(tmp_path / "work"), "--export", target,
            "--min-reviews", "4"]
    assert export_job.run(spark, argv) == target
    assert_same_bag([tuple(r) for r in read_result(spark, target).collect()], EXPECTED)
    with pytest.raises(SystemExit):
        export_job.parse_args(["--ratings", "r"])
