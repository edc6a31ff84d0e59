"""URL filters on made-up pages, links and rules."""

import random
import re

from spokehouse.sources.scratch import Scratch
from spokehouse.llm.url_filter import judge_urls, page_links

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.net", "/es", "allow"), ("net", "/fr", "block")]


def judge(spark, pages, links, rules=RULES):
    pages = spark.createDataFrame(pages, "page_id long, url string, rule int")
    links = spark.createDataFrame(links, "url string, target string")
    with Scratch(spark) as scratch:
        return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
            pages, spark.createDataFrame(rules, "host string, path string, verdict string"), links, scratch).collect()}


def plain(pages, links, rules=RULES):
    def parts(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")

    def rule(url):
        host, path = parts(url)
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[2:] if fits else (None, None)

    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)

    def spread(url):
        seen, todo = {url}, [url]
        while todo:
            for other in near.get(todo.pop(), ()):
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return "block" if any(rule(u)[1] == "block" for u in seen) else "allow"

    return {i: (*parts(url), rule(url)[0], rule(url)[1] or spread(url)) for i, url, _ in pages}


def test_blocks_reach_all_aliases_without_a_rule(spark):
    pick = random.Random(2)
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in (
        "x.org", "Y.org", "example.com", "www.EXAMPLE.com", "a.net", "b.a.net", "net", "notexample.com", "example.com:80")
        for p in ("", "/", "/en/1", "/en", "/es/2?q=://z/en/", "/fr#x", "?/fr/")]
    urls += [None, "", "x.org/en/", "://", "a://b://c/d", "http://x.org/a\nb", "http://" + "a." * 3000 + "com/"]
    pages = [(i, url, 1) for i, url in enumerate(urls + urls[:9])]
    links = [(pick.choice(urls), pick.choice(urls[:40] + ["http://gone.org/", "http://far.net/fr/"])) for _ in range(40)]
    links += [(f"http://x.org/{i}", f"http://x.org/{i + 1}") for i in range(30)] + [("http://x.org/30", "http://b.net/es/"), (None, None)]
    pages += [(1000, "http://x.org/0", 1), (1001, "http://b.net/es/", 1)]
    found = judge(spark, pages, links)
    assert found == plain(pages, links) and found[1000][3] == "block"


def test_nothing_to_judge_or_to_judge_by(spark):
    assert judge(spark, [], []) == {}
    assert judge(spark, [(1, "http://a.net/es/", 1), (2, None, 1)], [], rules=[]) == {
        1: ("a.net", "/es/", None, "allow"), 2: ("", "", None, "allow")}


def test_links_in_pages(spark):
    pages = [("http://a.org/b/c?d", '<LINK href="https://z.org/?a=1&amp;b=2" rel=canonical><link rel="stylesheet" href="x.css">'),
             ("http://a.org/b/c", "<meta http-equiv='refresh' content='0; URL=/there'>"), ("http://a.org", '<link rel="canonical" href="d">'),
             ("http://a.org/b/c", '<link rel="canonical" href="d">'), ("https://a.org/x", '<link rel="canonical" href="//b.org/y">'),
             ("http://a.org/", "canonical"), (None, '<link rel="canonical" href="d">'), ("http://a.org/", None)]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted([
        "https://z.org/?a=1&b=2", "http://a.org/there", "http://a.org/d", "http://a.org/b/d", "https://b.org/y"])
