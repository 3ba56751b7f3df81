"""Address rules against a loop over all rules for every address."""

from __future__ import annotations

import random

import pytest

from cinetally.llm.queries import SITE_RULES
from cinetally.llm.url_filter import copied_addresses, judge_urls

PAGES = "page_id long, url string, html string, key string, verdict string"  # the last two clash with inner names
RULES = "host string, path string, verdict string"


def canonical(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("#")[0].split("?")[0]


def judged(url, rules, listed):
    host, path = canonical(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[2:]
    return host, path, None, "block" if (host, path) in listed else "allow"


@pytest.fixture(scope="module")
def urls():
    """Made-up addresses, odd ones included."""
    rng = random.Random(4)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "badexample.com", "a.b.net", "net", "x.org", "localhost:80", "", "a..com", "É.com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/1", "/es/2?u=http://x.com/en/", "/fr/#top", "?q=/en/", "/en/a b\n/c", "/" + "long/" * 500]
    made = [f"{rng.choice(['http', 'https', 'HTTP'])}://{h}{p}" for h in hosts for p in paths]
    return [None, "", "://", "mailto:a@example.com", "example.com/en/", "http://" + "a." * 3000 + "com/en/", *made, *made[:5]]


@pytest.mark.parametrize("extra", [0, 3000])
def test_verdicts_match_a_loop_over_all_rules(spark, urls, extra):
    rules = [*SITE_RULES, ("x.org", "", "block"), (None, "/", "block"), *((f"site{i}.com", f"/{i % 7}", "block") for i in range(extra))]
    listed = [("a.b.net", "/en/1"), ("", ""), ("example.com", "/"), (None, "/")]
    rows = [(i, u, "h", "k", "v") for i, u in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, PAGES), spark.createDataFrame(rules, RULES), spark.createDataFrame(listed, "host string, path string"))
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()) == [
        (i, *judged(u, rules, listed)) for i, u in enumerate(urls)
    ]


def test_empty_tables(spark, urls):
    pages, rules = spark.createDataFrame([(1, urls[-1], "h", "k", "v")], PAGES), spark.createDataFrame(SITE_RULES, RULES)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules.where("false")).collect()] == [(None, "allow")]


def test_only_addresses_without_a_page_of_their_own_are_copies(spark):
    rows = [(3, "http://a.com/1?x", "one"), (1, "http://b.com/1", "one"), (2, "https://a.com/2", "two"), (4, "http://a.com/2#t", "one")]
    rows += [(5, "http://c.com/", ""), (6, "http://d.com/", ""), (7, "http://e.com/", None), (8, None, "one"), (None, "http://f.com/", "six")]
    found = copied_addresses(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.host, r.path) for r in found.collect()) == [("a.com", "/1")]
