from __future__ import annotations

import re

from reelstat.llm.url_filter import DEFAULT_RULES, judge_urls, run_url_verdicts
from reelstat.sources.tables import read_table


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), v, r) for r, v in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if ("." + host).endswith("." + h) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


def test_pages_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    urls = {r.page_id: r.url for r in read_table(spark, folder, "pages").collect()}
    rows = run_url_verdicts(spark, folder).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        assert tuple(r)[1:] == plain(urls[r.page_id], DEFAULT_RULES)


def test_odd_urls(spark):
    urls = [None, "", "example.net/en/", "http://", "http://NET/", "http://net", "http://xnet/", "http://a.ÉX.net/?://b.com/",
            "x://y://z.net/", "http://example.net/en/a#/b", "http://example.net/EN/", "http://a..net/\n/x", "http://www.example.com/de/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)] + [(None, None, "h")], "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame(DEFAULT_RULES * 2 + [(None, "block"), ("nohost", "block")], "rule string, verdict string")).collect()
    assert len(rows) == 2 * len(urls) + 1
    for r in rows:
        assert tuple(r)[1:] == plain(urls[r.page_id % len(urls)] if r.page_id is not None else None, DEFAULT_RULES)
    none = spark.createDataFrame([], "rule string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none, "review").collect()} == {"review"}
    assert judge_urls(pages.limit(0), none).collect() == []


def test_host_with_very_many_labels(spark):
    urls = [f"http://{'a.' * 200_000}{end}/de/x" for end in ("net", "example.com", "org")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in rows) == [(0, "net/", "block"), (1, "example.com/de/", "block"), (2, None, "allow")]


def test_long_list(spark):
    rules = [(f"site{i}.org/{'x' * (i % 7)}", "block" if i % 3 else "allow") for i in range(20000)]
    pages = spark.range(3000).selectExpr("id as page_id", "concat('https://www.site', id * 11, '.org/xxx') as url")
    by_rule = dict(rules)
    for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect():
        rule = f"site{r.page_id * 11}.org/{'x' * (r.page_id * 11 % 7)}"
        fits = rule in by_rule and r.page_id * 11 % 7 <= 3
        assert (r.rule, r.verdict) == ((rule, by_rule[rule]) if fits else (None, "allow"))
