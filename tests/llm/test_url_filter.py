"""Verdicts on addresses against a plain restatement."""

from __future__ import annotations

import os

from cellwise.llm import url_filter


def plain(url: str | None) -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:]
        path = path[: min([i for i in (path.find(c) for c in "?#") if i >= 0], default=len(path))]
    fitting = [
        (len(h + p), h + p, v) for h, p, v in url_filter.PAGE_RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


URLS = [
    None, "", "no scheme/en/", "http://", "http://example.com", "http://example.com/", "https://EXAMPLE.com/en/x?q=/es/",
    "https://www.Example.com/en/", "https://a.www.example.com/en/1#t", "https://www.example.com/EN/", "ftp://x.net/es/a://b",
    "http://x.net/es", "http://net/fr/", "http://notnet/fr/", "http://a.b.net?x/fr/", "http://com/", "http://x.com\n/en/",
    "http://bücher.example.com/en/", "http://.com/", "a://b://c.com/", "http://example.com/en/", "http://example.com/en/",
]


def test_odd_addresses(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_pages(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).select("page_id", "url").collect()
    got = sorted(tuple(r) for r in url_filter.judged_pages(spark, small_dir).collect())
    assert got == sorted((r.page_id, *plain(r.url)) for r in rows)
