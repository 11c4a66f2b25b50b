"""Delimited scans, the sink, part discovery and merging, and landing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from reelstat.plans.quality import quarantine_ratings
from reelstat.sources.landing import ingest_missing, is_landed
from reelstat.sources.parts import (
    HiddenPartsError,
    NoPartsError,
    consolidate_folder,
    consolidate_parts,
    discover_parts,
    part_row_counts,
    read_text_export,
)


def _write(path, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _parts(tmp_path):
    folder = tmp_path / "parts"
    _write(str(folder / "part-0.csv"), b"id|title\n007|4.50\n2|\"multi\nline\"\n")
    _write(str(folder / "part-1.csv"), b"id|title\r\n3|crlf\r\nid|title\r\n")
    _write(str(folder / "part-2.csv"), b"id|title\n4|no final newline")
    _write(str(folder / "part-3.csv"), b"")
    _write(str(folder / "part-4.csv"), b"id|title\n")
    _write(str(folder / "_SUCCESS"), b"")
    _write(str(folder / "notes.txt"), b"id|title\n9|not a part\n")
    _write(str(folder / "sub" / "x.csv"), b"id|title\n8|in a sub-folder\n")
    return str(folder)


def test_discover_parts(spark, tmp_path):
    folder = _parts(tmp_path)
    names = [p.rsplit("/", 1)[-1] for p in discover_parts(spark, folder)]
    assert names == ["part-0.csv", "part-1.csv", "part-2.csv", "part-3.csv", "part-4.csv"]
    counts = {r.file_name: r.data_rows for r in part_row_counts(spark, folder).collect()}
    assert counts == {"part-0.csv": 2, "part-1.csv": 2, "part-2.csv": 1, "part-3.csv": 0,
                      "part-4.csv": 0}
    with pytest.raises(NoPartsError, match="missing-folder"):
        discover_parts(spark, str(tmp_path / "missing-folder"))
    os.makedirs(tmp_path / "no-parts")
    _write(str(tmp_path / "no-parts" / "a.txt"), b"x")
    with pytest.raises(NoPartsError, match="no-parts"):
        discover_parts(spark, str(tmp_path / "no-parts"))


def test_consolidate(spark, tmp_path):
    folder = _parts(tmp_path)
    destination = _write(str(tmp_path / "export" / "all.csv"), b"id|title\nstale|row\n")
    consolidate_folder(spark, folder, destination)
    text = open(destination, encoding="utf-8").read()
    assert text.startswith("id|title\n") and text.count("id|title") == 2
    assert "\n\n" not in text and "stale" not in text
    rows = sorted(tuple(r) for r in read_text_export(spark, destination).collect())
    assert rows == sorted([("007", "4.50"), ("2", "multi\nline"), ("3", "crlf"),
                           ("id", "title"), ("4", "no final newline")])
    assert os.path.exists(os.path.join(folder, "part-0.csv"))


def test_consolidate_rejects_other_headers(spark, tmp_path):
    a = _write(str(tmp_path / "p" / "a.csv"), b"k|v\n1|2\n")
    b = _write(str(tmp_path / "p" / "b.csv"), b"v|k\n3|4\n")
    c = _write(str(tmp_path / "p" / "c.csv"), b"K|v\n3|4\n")
    for other in (b, c):
        with pytest.raises(Exception, match="header"):
            consolidate_parts(spark, [a, other], str(tmp_path / "out.csv"))


def test_part_names(spark, tmp_path):
    folder = tmp_path / "named"
    for name in ("part 1.csv", "a%20b.csv"):
        _write(str(folder / name), b"k|v\n1|2\n3|4\n")
    counts = {r.file_name: r.data_rows for r in part_row_counts(spark, str(folder)).collect()}
    assert counts == {"part 1.csv": 2, "a%20b.csv": 2}
    for name in ("_x.csv", ".x.csv"):
        path = _write(str(tmp_path / f"hidden{name}" / name), b"k|v\n5|6\n")
        with pytest.raises(HiddenPartsError, match="x.csv"):
            discover_parts(spark, str(tmp_path / f"hidden{name}"))
        with pytest.raises(HiddenPartsError):
            consolidate_parts(spark, [path], str(tmp_path / "out.csv"))


def test_quarantine_leaves_both_tables(spark, tmp_path):
    ratings = spark.createDataFrame(
        [("u", "m", 3, 1_700_000_000), ("u", "m", None, 1_700_000_000)],
        "user_id string, item_id string, rating int, timestamp long")
    ids = [spark.createDataFrame([(i,)], "id string") for i in ("m", "u")]
    for name, rows, counts in (("good", ratings.where("rating = 3"), [1, 0]), ("bad", ratings.where("rating is null"), [0, 1])):
        tables = quarantine_ratings(rows, *ids, str(tmp_path / name))
        assert [spark.read.parquet(t).count() for t in tables] == counts


def test_ingest_lands_once(spark, tmp_path):
    raw = tmp_path / "raw"
    # Made-up raw files; the movies line holds a Latin-1 byte on purpose.
    sources = {
        "ratings": _write(str(raw / "u.data"), b"1\t2\t3\t4\n\n5\t6\t7\t8\r\n"),
        "movies": _write(str(raw / "u.item"), b"1|caf\xe9|x\n"),
        "users": _write(str(raw / "u.user"), b"1|2|M|x|00001\n"),
    }
    zone = tmp_path / "zone"
    # A users dataset already present with other content, and a movies folder
    # left without its completion marker by an interrupted copy.
    _write(str(zone / "users"), b"already here\n")
    _write(str(zone / "movies" / "part-0.txt"), b"partial")
    report = dict(tuple(r) for r in ingest_missing(spark, sources, str(zone)).collect())
    assert report == {"ratings": "landed", "movies": "landed", "users": "skipped"}
    assert open(zone / "users", "rb").read() == b"already here\n"
    landed = b"".join(
        open(zone / "movies" / f, "rb").read()
        for f in sorted(os.listdir(zone / "movies")) if f.startswith("part-")
    )
    assert landed == b"1|caf\xe9|x\n"
    ratings_bytes = b"".join(
        open(zone / "ratings" / f, "rb").read()
        for f in sorted(os.listdir(zone / "ratings")) if f.startswith("part-")
    )
    assert ratings_bytes == b"1\t2\t3\t4\n\n5\t6\t7\t8\r\n"
    assert all(is_landed(spark, str(zone / n)) for n in sources)
    again = dict(tuple(r) for r in ingest_missing(spark, sources, str(zone)).collect())
    assert again == {"ratings": "skipped", "movies": "skipped", "users": "skipped"}
