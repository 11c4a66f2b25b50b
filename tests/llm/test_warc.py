from __future__ import annotations

import hashlib
import io

import pytest
from pyspark.sql import functions as F

from reelstat.llm.warc import members, parse_record, read_archives, record, run_archive_round_trip, write_archives
from reelstat.sources.tables import read_table


def test_pages_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, folder, "pages").collect()}
    rows = run_archive_round_trip(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    for r in rows:
        response = first[pages[r.page_id]] if len(pages[r.page_id]) >= 100 else r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if response == r.page_id else ("revisit", response))
        assert (r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), hashlib.sha256(pages[r.page_id]).hexdigest())


def test_revisits_and_odd_rows(spark, tmp_path):
    long, short = "ä" * 60, "s" * 99
    rows = [(5, "http://a/\r\nb é", long), (2, None, long), (9, "u", long), (9, "u", long), (3, "u", short), (4, "u", short),
            (None, "u", long), (7, "u", None), (8, "u", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    found = read_archives(write_archives(pages, f"file://{tmp_path}")).collect()
    of = lambda page: [(r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in found if r.page_id == page]
    assert of(2) == [("response", None, long)]
    assert of(5) == of(None) == [("revisit", 2, None)] and of(9) == [("revisit", 2, None)] * 2
    assert of(3) == of(4) == [("response", None, short)]
    assert [r.payload_bytes for r in found if r.page_id in (7, 8)] == [0, 0]
    assert {r.payload_bytes for r in found if r.record_type == "revisit"} == {120}
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}")).collect() == []


def test_archives_are_read_in_parallel(spark, tmp_path):
    pages = spark.range(400).repartition(16).selectExpr("id as page_id", "'u' as url", "repeat(id, 50) as html")
    archives = write_archives(pages, f"file://{tmp_path}")
    readers = read_archives(archives).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in readers) == 400 and len(readers) > archives.count() / 2 >= 2


def test_a_very_long_page(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "é<p>" * 3_000_000), (2, "u", "x")], "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, f"file://{tmp_path}")).collect()}
    assert bytes(found[1].payload).decode() == "é<p>" * 3_000_000 and found[2].payload_bytes == 1


def test_damage_is_found():
    digest = hashlib.sha256(b"text").hexdigest()
    good = record("2020-01-01T00:00:00Z", 1, "http://a/", digest, None, b"text")
    assert [parse_record(m)[-1] for m in members(io.BytesIO(good * 3))] == [b"text"] * 3
    with pytest.raises(ValueError):
        list(members(io.BytesIO(good[:-9])))
    [data] = members(io.BytesIO(good))
    for bad in (data.replace(b"text\r", b"texT\r"), data[:-1], data.replace(digest.encode(), b"0" * 64)):
        with pytest.raises(ValueError):
            parse_record(bad)
