"""Allow or block page URLs by rules, and carry blocks over to aliases of blocked pages.

Pages that redirect to each other or name each other as canonical are one page under
several URLs. A rule that fits a URL decides it. Without such a rule, a URL is blocked
when some alias of it is blocked and none is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


@dataclass(frozen=True)
class Rule:
    """`verdict` (allow or block) for URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, 2), F.lit(""))


def page_key(url: Column) -> Column:
    """Host, path and query: equal for the same page by http or https and for all its fragments."""
    return F.concat(url_host(url), url_path(url), F.coalesce(F.regexp_extract(url, _URL_PARTS, 3), F.lit("")))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], field: str) -> Column:
    """`name` or `verdict` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the last one wrapped around is tried first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _absolute(link: Column, url: Column) -> Column:
    """A link of the page `url` as an absolute URL."""
    site = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_extract(url_path(url), r"(?s)^.*/", 0)
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (url, target) by which a page names another URL as itself: its canonical link and its refresh redirect."""
    canonical = F.regexp_extract("html", r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    found = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1),
    )
    links = pages.select("url", F.explode(found).alias("link")).where("url is not null and link <> ''")
    return links.select("url", _absolute(F.replace("link", F.lit("&amp;"), F.lit("&")), F.col("url")).alias("target"))


def blocked_aliases(links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Hashes (page) of the page keys in alias groups with a blocked member and no allowed one."""
    keys = links.select(page_key(F.col("url")).alias("url"), page_key(F.col("target")).alias("target"))
    edges = keys.select(F.xxhash64("url").alias("a"), F.xxhash64("target").alias("b"))
    groups = connected_components(edges)
    key = F.concat(F.lit("://"), F.col("key"))
    members = keys.select(F.explode(F.array("url", "target")).alias("key")).distinct()
    judged = members.select(
        F.xxhash64("key").alias("node"), matching_rule(url_host(key), url_path(key), rules, "verdict").alias("verdict")
    )
    verdicts = (
        groups.join(judged, "node")
        .groupBy("component")
        .agg(F.max(F.col("verdict") == "block").alias("blocked"), F.max(F.col("verdict") == "allow").alias("allowed"))
        .where("blocked and not coalesce(allowed, false)")
    )
    return groups.join(verdicts, "component").select(F.col("node").alias("page"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each page's host, path, the rule that fits it (or NULL) and the verdict, allow or block.

    A URL that is NULL or has no :// has an empty host and path, fits no rule and is
    allowed. Pages without html take part by their URL alone. Every row comes back once.
    """
    blocked = blocked_aliases(alias_links(pages), rules).distinct().withColumn("alias_blocked", F.lit(True))
    url = F.col("url")
    own = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.xxhash64(page_key(url)).alias("page"),
    )
    host, path = F.col("host"), F.col("path")
    by_alias = F.when(F.col("alias_blocked") & (host != ""), "block").otherwise("allow")
    return own.join(blocked, "page", "left").select(
        "page_id",
        "host",
        "path",
        matching_rule(host, path, rules, "name").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), by_alias).alias("verdict"),
    )
