"""URL verdicts against one rule at a time."""

import random
import re

from shelfline.llm import url_rules


def expected(url):
    host = path = ""
    if url and "://" in url:
        found = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S)
        host, path = found[1].translate(str.maketrans(url_rules.UPPER, url_rules.LOWER)), found[2]
    best = None
    for verdict, rule in url_rules.SITE_RULES:
        site, start = rule.split("/", 1)
        if ("." + host).endswith("." + site) and path.startswith("/" + start) and (best is None or len(rule) > len(best[1])):
            best = verdict, rule
    if best:
        return host, path, best[1], best[0]
    blocked = any(glob.strip("*") in host for glob in url_rules.HOST_GLOBS)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts_equal_single_rules(spark):
    draw = random.Random(8)
    parts = ["http://", "://", "/", "?", "#", ".", "com", "net", "example", "www", "EN", "en", "es", "fr", "casino", "é", "x", "\n", "ads-track"]
    urls = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(2000)]
    urls += ["https://www.example.com/en/1", "http://a.Example.com/en/?x", "http://notexample.com/en/", "http://a.net/es/", "http://a.net/es", None, "", "http://x.org/" + "a" * 200_000]
    rows = [(i, url, "x") for i, url in enumerate(urls)]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "id long, url string, verdict string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == expected(row.url)


def test_many_globs_span_many_words():
    words = [f"name{i:03d}" for i in range(300)]
    automaton = url_rules.compile_globs([f"**{w}*" for w in words])
    texts = [".a/b/name007", ".name299.org", ".name299/x", "", ".none"]
    found = automaton.matches(texts)
    assert [[words[j] for j in range(300) if row[j]] for row in found] == [["name007"], ["name299"], [], [], []]


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "url string")).count() == 0
