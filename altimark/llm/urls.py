"""URL filters with redirect equivalence, in DataFrame operations only.

Rules allow or block a host with its subdomains, below a path. Redirects and canonical
links join URLs that lead to the same page; components of these links carry a block to
URLs that no rule names, unless a rule allows one of the component's URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altimark.llm.components import connected_components
from altimark.llm.tables import stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Host of a URL, lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def absolute(base: Column, link: Column) -> Column:
    """``link`` as found on page ``base``: whole, without a scheme, from the root, or beside the page."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: the canonical link and the refresh redirect that each page declares."""
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1)
    found = pages.select("url", F.explode(F.array(canonical, refresh)).alias("link")).where("link <> '' and url is not null")
    return found.select("url", absolute(F.col("url"), F.col("link")).alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule, ``rule`` and ``rule_verdict``, to ``urls(url, host, path)``.

    ``rules(host, path, verdict)`` may be of any length: a URL looks up each parent
    domain together with the beginnings of its path that some rule of that domain
    has the length of, so it meets fitting rules only. Equal lengths prefer the longer
    host, then an allow.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = rules.groupBy(F.col("host").alias("parent")).agg(F.collect_set(F.length("path")).alias("lengths"))
    asked = urls.select("url", "path", F.explode(parents).alias("parent")).join(lengths, "parent")
    asked = asked.withColumn("n", F.explode("lengths")).where(F.length("path") >= F.col("n"))
    asked = asked.select("url", "parent", F.expr("substring(path, 1, n)").alias("start"))
    named = rules.select(
        F.col("host").alias("parent"), F.col("path").alias("start"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), F.col("verdict") == "allow",
                 F.concat("host", "path").alias("rule"), "verdict").alias("fit"),
    )
    best = asked.join(named, ["parent", "start"]).groupBy("url").agg(F.max("fit").alias("fit"))
    return urls.join(best, "url", "left").select("url", "host", "path", "fit.rule", F.col("fit.verdict").alias("rule_verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``; its own columns of these names are replaced.

    ``redirects(url, target)`` adds known redirects to the links that the pages declare.
    A page follows its longest rule; without one it is blocked if a URL that it is linked
    with is blocked by a rule and none is allowed by one, and allowed otherwise. A null
    URL counts as an empty one, which has no host and no links. Repeated pages stay.
    """
    links = stored(page_links(pages).unionByName(redirects.select("url", "target")).where(
        "url is not null and target is not null").distinct(), "links")
    known = pages.select(F.coalesce("url", F.lit("")).alias("url")).unionByName(links.select("url")).unionByName(
        links.select(F.col("target").alias("url"))).distinct()
    judged = stored(match_rules(known.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")),
                                rules), "judged_urls")
    labels = stored(connected_components(links.select(F.md5("url").alias("a"), F.md5("target").alias("b"))), "aliases")
    votes = labels.join(judged.select(F.md5("url").alias("node"), "rule_verdict").where("rule_verdict is not null"), "node")
    # "allow" sorts before "block", so the minimum gives an allow precedence.
    decided = stored(votes.groupBy("label").agg(F.min("rule_verdict").alias("alias_verdict")), "alias_verdicts")
    aliases = labels.join(decided, "label").select("node", "alias_verdict")
    verdicts = stored(judged.withColumn("node", F.md5("url")).join(aliases, "node", "left").select(
        F.col("url").alias("_url"), "host", "path", "rule",
        F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    ), "url_verdicts")
    own = pages.drop("host", "path", "rule", "verdict")
    return own.join(verdicts, F.coalesce(own["url"], F.lit("")) == F.col("_url")).drop("_url")
