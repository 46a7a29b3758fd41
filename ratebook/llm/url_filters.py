"""Allow and block rules for web pages, which also hold for a page's aliases.

A rule names a host and a beginning of the path; it fits the host's subdomains too, and the longest fitting rule
decides. Pages without a rule of their own follow their aliases: all addresses that redirects and canonical links
connect are one page, which is blocked if a rule blocks any of them and none allows any. Addresses are told apart with
their query, without the part after ``#``; links are read from the address of the page that declares them.

A null address, or one without ``://``, has an empty host and path and no aliases. Repeated pages are judged alike.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

#: Host, path and verdict of each rule.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
#: Host with what stands before it, folder and page of an address.
_PARTS = r"(?s)^(.*?:)(//[^/?#]*)([^?#]*/)?([^?#]*)"
_CANONICAL = r"""(?is)<link\s[^>]*rel=["']?canonical["']?[^>]*>"""
_HREF = r"""(?is)href=["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def fitting_rule(at_host: Column, at_path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``host``, ``path`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    known = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(("host", "path", "verdict"), rule, strict=True))) for rule in ordered))
    fits = lambda rule: F.endswith(F.concat(F.lit("."), at_host), F.concat(F.lit("."), rule["host"])) & F.startswith(at_path, rule["path"])
    return F.get(F.filter(known, fits), F.lit(0))


def resolved(link: Column, url: Column) -> Column:
    """The address that a link means on the page ``url``; links of other kinds, such as ``mailto:``, stay as they are."""
    scheme, at_host, folder, page = (F.regexp_extract(url, _PARTS, k) for k in range(1, 5))
    folder = F.when(folder == "", "/").otherwise(folder)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(F.startswith(link, F.lit("//")), F.concat(scheme, link))
        .when(F.startswith(link, F.lit("/")), F.concat(scheme, at_host, link))
        .when(F.startswith(link, F.lit("?")), F.concat(scheme, at_host, folder, page, link))
        .otherwise(F.concat(scheme, at_host, folder, link))
    )


def canonical_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` of the canonical links that pages declare."""
    link = F.replace(F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1), F.lit("&amp;"), F.lit("&"))
    return pages.select(F.col("url").alias("source"), link.alias("target")).where("target != ''").withColumn("target", resolved(F.col("target"), F.col("source")))


def address(url: Column) -> Column:
    """What tells addresses apart: host, path and query."""
    return F.concat(host(url), path(url), F.coalesce(F.regexp_extract(url, _ADDRESS, 3), F.lit("")))


def judge(pages: DataFrame, redirects: DataFrame, rules=RULES) -> DataFrame:
    """Host, path, own rule and verdict of every page; ``redirects`` has the addresses ``source`` and ``target``."""
    edges = redirects.unionByName(canonical_links(pages)).select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a != '' and b != ''")
    aliases = connected_components(edges)
    verdict = fitting_rule(*(F.regexp_extract("node", r"(?s)^([^/?]*)([^?]*)", k) for k in (1, 2)), rules)["verdict"]
    groups = aliases.withColumn("own", verdict).groupBy("component").agg(F.bool_or(F.col("own") == "block").alias("blocked"), F.bool_or(F.col("own") == "allow").alias("allowed"))
    blocked = aliases.join(groups.where("blocked and not coalesce(allowed, false)"), "component").select("node", F.lit("block").alias("by_alias"))
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("node")).withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, "node", "left").select(
        "page_id", "host", "path", F.concat("own.host", "own.path").alias("rule"), F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict")
    )
