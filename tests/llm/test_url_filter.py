"""URL verdicts: listed sites against a plain loop, learnt rules by held-out accuracy. All URLs are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tripyard.llm.url_filter import ALLOW, BLOCK, LearntRule, ListedSite, judge_urls, learn_rules

SITES = [ListedSite(BLOCK, "net"), ListedSite(ALLOW, "example.net", "/en/"), ListedSite(BLOCK, "example.com", "/de/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [s for s in SITES if (host == s.host or host.endswith("." + s.host)) and path.startswith(s.path)]
    best = max(fits, key=lambda s: len(s.host + s.path), default=None)
    return host, path, best and best.host + best.path


def test_listed_sites(spark):
    urls = [
        None, "", "no scheme.net/", "http://net/", "http://a.NET", "http://a.net/x", "HTTP://WWW.Example.net/en/a?b#c", "://net/",
        "http://example.net/en", "http://badexample.com/de/", "ftp://x.example.com/de/a://b", "http://a.net?x=/en/", "http://a.net#/",
        "http://É.example.net/\n/en", "http://example.com/" + "de/" * 50_000, "http://example.net/en/", "http://example.net/en/",
    ]
    pages = spark.createDataFrame([(i, u, "kept", 5) for i, u in enumerate(urls)], "page_id long, url string, html string, verdict int")
    found = judge_urls(pages, SITES, []).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in found} == {i: plain(u) for i, u in enumerate(urls)}
    verdicts = {s.host + s.path: s.verdict for s in SITES}
    assert all(r["verdict"] == verdicts.get(r["rule"], ALLOW) and r["html"] == "kept" for r in found)
    assert judge_urls(pages.limit(0), SITES, []).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Gambling sites are blocked unless they are about help with gambling."""
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        host = rnd.choice(["casino", "poker", "news", "garden", "school"])
        folder = rnd.choice(["help", "play", "shop", "about"])
        bad = host in ("casino", "poker") and folder != "help"
        rows.append((f"https://www.{host}-{i % 90}.example/{folder}/{i}", BLOCK if bad else ALLOW))
    return spark.createDataFrame(rows + rows[:50] + [(None, BLOCK)], "url string, verdict string")


def test_held_out_accuracy(labelled):
    held_out = F.crc32("url") % 5 == 0
    rules = learn_rules(labelled.where(~held_out))
    judged = judge_urls(labelled.where(held_out).withColumnRenamed("verdict", "truth"), [], rules)
    right, n = judged.agg(F.avg((F.col("truth") == F.col("verdict")).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.98
    for r in rules:
        assert not any(o != r and o.verdict == r.verdict and set(o.tokens) < set(r.tokens) and o.confidence >= r.confidence for o in rules)


def test_index_finds_what_a_loop_finds(spark):
    rnd = random.Random(8)
    words = [f"path:w{c}" for c in "abcdefgh"]
    rules = [
        LearntRule(tuple(sorted(rnd.sample(words, rnd.randint(1, 4)))), rnd.choice([BLOCK, ALLOW]), 0.9 + i / 1000, 0.1) for i in range(30)
    ]
    urls = ["http://1/" + "/".join(w[5:] for w in rnd.sample(words, rnd.randint(0, 8))) for _ in range(200)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [], rules).collect()
    for row in found:
        have = {f"path:{w}" for w in row["url"].split("/")[3:]}
        best = max((r for r in rules if have >= set(r.tokens)), key=lambda r: r.confidence, default=None)
        assert (row["verdict"], row["learnt"]) == ((best.verdict, " ".join(best.tokens)) if best else (ALLOW, None))


def test_nothing_to_learn(labelled):
    assert learn_rules(labelled.limit(0)) == []
    assert learn_rules(labelled.where("verdict = 'block'")) == []
