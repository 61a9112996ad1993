"""URL filter: rules first, and trust that spreads over links for the rest.

Hosts whose pages a rule allows pass trust on to the hosts they link to; hosts
whose pages a rule blocks pass distrust back to the hosts that link to them.
Both are personalised PageRanks over the graph of hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.session import stored

#: Part of its rank that a host passes on.
DAMPING = 0.85
#: Links that rank follows at most; by then 0.1 % of it is still moving.
STEPS = 43


@dataclass(frozen=True)
class Rule:
    """Allow or block the urls of a host and its subdomains under a path."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for other urls and null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
             for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): the links of ``pages`` (host, html) to other hosts,
    as shares of all such links of their source."""
    target = F.explode(F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), 1))
    counted = (pages.filter("html is not null and host <> ''").select(F.col("host").alias("source"), target.alias("target"))
               .withColumn("target", F.lower("target")).filter("source <> target").groupBy("source", "target").count())
    total = counted.groupBy("source").agg(F.sum("count").alias("total"))
    return counted.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(kind, host, rank): personalised PageRank of each ``kind`` of ``seeds``
    (kind, host, rank) over ``links`` (kind, source, target, share).

    All rank moves on, however thinly it is spread, for ``STEPS`` links or until
    no host it reaches has any.
    """
    moving, ranks = seeds, seeds
    for _ in range(STEPS):
        moving = stored(moving.join(links, (moving["host"] == links["source"]) & (moving["kind"] == links["kind"]))
                        .groupBy(moving["kind"], F.col("target").alias("host"))
                        .agg((DAMPING * F.sum(F.col("rank") * F.col("share"))).alias("rank")), "moving-rank")
        if moving.isEmpty():
            break
        ranks = ranks.unionByName(moving)
    return ranks.groupBy("kind", "host").agg(F.sum("rank").alias("rank"))


def judged_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every row of ``pages``
    (page_id, url, html).

    The longest rule that fits decides.  Without one, a page is blocked if its host
    has more distrust than trust, and allowed otherwise.  A host is a seed if a rule
    decides all its pages, and all alike.
    """
    named = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    ruled = named.withColumn("rule", matched(host, path, rules, str)).withColumn("ruled", matched(host, path, rules, lambda r: r.verdict))
    seeds = (ruled.filter("host <> ''").groupBy("host").agg(
        F.min(F.coalesce("ruled", F.lit(""))).alias("kind"), F.max(F.coalesce("ruled", F.lit(""))).alias("other"))
        .filter("kind = other and kind <> ''").select("kind", "host", F.lit(1.0).alias("rank")))
    forward = stored(host_links(named), "host-links")
    back = forward.select(F.col("source").alias("target"), F.col("target").alias("source"), "share")
    total = back.groupBy("source").agg(F.sum("share").alias("total"))
    back = back.join(total, "source").select(F.lit("block").alias("kind"), "source", "target", (F.col("share") / F.col("total")).alias("share"))
    links = stored(forward.select(F.lit("allow").alias("kind"), "source", "target", "share").unionByName(back), "trust-links")
    ranks = spread(stored(seeds, "seed-hosts"), links)
    bad = (ranks.groupBy("host").agg(F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(-F.col("rank"))).alias("distrust"))
           .filter("distrust > 0").select("host", F.lit("block").alias("by_links")))
    return ruled.drop("html").join(stored(bad, "distrusted-hosts"), "host", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict"))
