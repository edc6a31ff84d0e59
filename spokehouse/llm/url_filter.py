"""URL filters that follow redirects: an alias of a blocked address is blocked as well.

Redirects and canonical links join addresses that show the same page.  Each connected
component of them is one page, and a rule that blocks any of its addresses blocks all
those without a rule of their own.  An address that a rule allows stays allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.components import connected_components
from spokehouse.sources.scratch import Scratch
from spokehouse.operators.joins import lookup

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Tags that may name another address of a page, and where they name it.
_TAGS = r"(?is)<(?:link|meta)\s[^>]*>"
_CANONICAL = r"(?i)\srel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?i)\shttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\shref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_REFRESH_URL = r"(?is)\scontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*[\"']?([^\"'\s>]+)"


def host(url: str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: str) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects in the ``html`` of pages: ``url``, ``target``.

    Targets relative to the page become whole addresses.  Pages whose url or html
    is null, and those without such a tag, have no rows.
    """
    tag = pages.where("url is not null").where(F.col("html").rlike(r"(?i)canonical|http-equiv")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0))).alias("tag"))
    target = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _REFRESH_URL, 1))
    found = tag.select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")).where("target <> ''")
    site, folder = F.regexp_extract("url", r"^[^/?#]*://[^/?#]*", 0), F.regexp_extract("url", r"^[^/?#]*://[^?#]*/", 0)
    return found.select("url", F.when(F.col("target").contains("://"), F.col("target"))
                        .when(F.col("target").startswith("//"), F.concat(F.substring_index("url", "//", 1), "target"))
                        .when(F.col("target").startswith("/"), F.concat(site, "target"))
                        .when(F.col("url").rlike(r"^[^/?#]*://[^/?#]*/"), F.concat(folder, "target"))
                        .otherwise(F.concat(site, F.lit("/"), "target")).alias("target"))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule for each distinct ``url`` that has one: ``url``, ``rule``, ``verdict``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all hosts below it,
    where the path starts with the rule's.  The longest rule wins, then the one
    with the longer host.  ``rule`` is its host and path.
    """
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.slice(F.reverse(F.split(host("url"), r"\.")), 1, most)
    above = F.transform(labels, lambda _, n: F.array_join(F.reverse(F.slice(labels, 1, n + 1)), "."))
    own = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    fitting = urls.where("url is not null").select("url").distinct().select(
        "url", path("url").alias("path"), F.explode(above).alias("rule_host")).join(own, "rule_host").where(
            F.col("path").startswith(F.col("rule_path")))
    return fitting.groupBy("url").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host"), rule.alias("rule"), "verdict")).alias("best")).select(
            "url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` are those of ``longest_rules``, with verdict ``allow`` or ``block``.
    ``links`` holds redirects and canonical links as ``url`` and ``target``.  A url
    without a rule is blocked if any address that links lead to or from is, however
    far, else allowed; so are null urls, whose host and path are empty.  Other
    columns stay, but for ones with the four names.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    links = links.where("url is not null and target is not null and url <> target").select("url", "target").distinct()
    urls = pages.select("url").union(links.select("url")).union(links.select("target"))
    decided = scratch.keep(longest_rules(urls, rules), "decided")
    # Blocked addresses sort first, so the first address of a component tells whether it has any.
    node = lambda url, verdict: F.concat(F.when(F.col(verdict) == "block", "0").otherwise("1"), F.sha2(url, 256))
    ends = lookup(lookup(links, decided, "url", "url", [("verdict", "from_verdict")]), decided, "target", "url", [("verdict", "to_verdict")])
    edges = ends.select(node("url", "from_verdict").alias("a"), node("target", "to_verdict").alias("b"))
    blocked = connected_components(edges, scratch).where(F.col("component").startswith("0")).select(
        F.substring("node", 2, 64).alias("address"), F.lit(True).alias("blocked"))
    judged = lookup(pages, decided, "url", "url", [("rule", "rule"), ("verdict", "own")]).withColumn("address_", F.sha2("url", 256))
    return lookup(judged, blocked, "address_", "address", [("blocked", "blocked_")]).select(
        *pages.columns, host("url").alias("host"), path("url").alias("path"), "rule",
        F.coalesce("own", F.when(F.col("blocked_"), "block").otherwise("allow")).alias("verdict"))
