"""Allow and block decisions for urls that carry over to their aliases.

Urls are aliases when one redirects to the other or names it as its canonical
address.  Connected components over these links gather all names of a page.  A
url that no rule fits takes the decision of its aliases: allowed if a rule allows
one of them, else blocked if a rule blocks one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.shared import components, saved

CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for a url: scheme and host in lower case, ``.`` and ``..`` resolved, no fragment.

    Null for what has no ``://``.
    """
    site = F.translate(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), CAPITALS, SMALL)
    steps = F.split(path_of(url), "/")
    last = F.element_at(steps, -1)
    # a path that ends in . or .. names a folder
    steps = F.when(last.isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    walked = F.reduce(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.array_append(done, step))))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(site != "", F.concat(site, F.lit("/"), F.array_join(walked, "/"), query))


def resolved(target: Column, url: Column) -> Column:
    """The url that ``target`` means on the page ``url``, as a browser takes it; null if it is no other page."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    folder = F.concat(site, F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1))
    folder = F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder)
    return (F.when((target == "") | target.startswith("#"), None)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)  # mail, scripts
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(page, target))
            .otherwise(F.concat(folder, target)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between urls of ``pages`` (url, html) and the addresses they stand for:
    their own in one spelling, and those of refreshes and canonical links."""
    url = F.col("url")
    named = [address(resolved(F.regexp_extract("html", pattern, 1), url)) for pattern in (CANONICAL, REFRESH)]
    return pages.where("url is not null").select(
        url.alias("a"), F.explode(F.array(F.coalesce(address(url), url), *named)).alias("b")).dropna()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of ``urls`` (url): url, rule, action.

    ``rules`` has host, path and action.  A rule fits its host and all subdomains
    when the path of the url starts with its own.  Of rules of equal length, the
    first in order of their text and action wins.
    """
    labels = F.split("h", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url", host_of(F.col("url")).alias("h"), path_of(F.col("url")).alias("p"))
    found = parts.withColumn("host", F.explode(ends)).join(rules, "host").where(F.expr("startswith(p, path)"))
    rule = F.concat("host", "path")
    best = F.struct((-F.length(rule)).alias("n"), rule.alias("rule"), F.col("action").alias("action"))
    return found.groupBy("url").agg(F.min(best).alias("best")).select("url", "best.rule", "best.action")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to ``pages``, which has url and html.

    ``rules`` holds (host, path, action).  ``links`` (a, b) adds redirects known
    from elsewhere.  Pages may be there twice.  A url that no rule fits, nor any of its aliases, is allowed;
    so is a null url.  Columns of ``pages`` with the names of the result are replaced.
    """
    spark = pages.sparkSession
    edges = alias_links(pages)
    if links is not None:
        ends = links.select(F.explode(F.array("a", "b")).alias("a"))
        edges = edges.union(links.select("a", "b")).union(ends.select("a", address(F.col("a")).alias("b")).dropna())
    groups = saved(components(edges), "url-aliases")
    known = fitting_rules(groups.select(F.col("id").alias("url")),
                          spark.createDataFrame(rules, "host string, path string, action string"))
    known = saved(groups.join(known, groups.id == known.url, "left").select("id", "component", "rule", "action"),
                  "url-rules")
    # "allow" comes before "block", so the smallest action is that of an explicit allow
    shared = known.groupBy("component").agg(F.min("action").alias("passed"))
    verdicts = known.join(shared, "component").select(
        F.col("id").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("action", "passed", F.lit("allow")).alias("_verdict"))
    kept = pages.drop("host", "path", "rule", "verdict")
    return (kept.join(verdicts, kept.url == F.col("_url"), "left")
            .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "rule": F.col("_rule"),
                          "verdict": F.coalesce("_verdict", F.lit("allow"))})
            .drop("_url", "_rule", "_verdict"))
