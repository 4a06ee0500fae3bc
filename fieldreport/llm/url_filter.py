"""Allow or block pages by their URL: listed rules first, then trust and distrust over the links between hosts.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block distrusted ones.
Personalised PageRank carries trust from a host to those it links to. Distrust goes against the
links: a host takes on the mean distrust of those it links to, damped, however many others link
there too. A page that no rule fits is blocked when its host is
more distrusted than trusted and at least LIMIT times as distrusted as a host on its own with
every page blocked. A host and its subdomains count as linked both ways.

Defined results: a null url, or one without "://", has an empty host and path, fits no rule and is
allowed. Repeated pages each give a row and count once each. Without links only a host's own pages
speak for or against it. Columns other than page_id, url and html are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreport.session import materialize

DAMPING, STEPS, LIMIT = 0.85, 12, 0.5
#: Steps between two writes to the checkpoint folder.
STEPS_PER_CHECKPOINT = 4
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, where the path starts with that of the rule."""

    target: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, rest = self.target.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith("/" + rest)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the longest rule that fits and its verdict; both null if none does."""
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(F.col("host"), F.col("path")), r.target) for r in sorted(rules, key=lambda r: -len(r.target))])
    pages = pages.withColumn("rule", fitting)
    return pages.withColumn("listed", F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r.target, r.verdict) for r in rules]))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct links between different hosts: source and target.

    hosts: column host, distinct; subdomains are linked with the host above them if both are listed.
    """
    links = pages.where(F.col("html").contains("//")).select(
        host_of(F.col("url")).alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target"))
    links = links.select("source", _lower(F.col("target")).alias("target"))
    above = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("host")).join(hosts, "host")
    above = above.select("source", F.col("host").alias("target"))
    return links.union(above).union(above.select("target", "source")).where("source <> '' AND target <> '' AND source <> target").distinct()


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that has any: host, trust and distrust.

    links: source and target; seeds: host, trusted and distrusted, both from 0 to 1.
    """
    # Both walks run as one: distrust follows the links backwards. Either way a link counts as its share of the linking host's links.
    links = links.join(links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("share")), "source")
    steps = materialize(links.select(F.lit("trust").alias("kind"), "source", "target", "share").union(links.select(F.lit("distrust"), "target", "source", "share")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "distrusted")).alias("kind", "score"))
    start = materialize(start.where("score > 0").select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score")))
    scores = start
    if not steps.isEmpty():
        for step in range(1, STEPS + 1):
            moved = steps.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
            moved = moved.select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = start.union(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
            if step % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")])


def judged(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page's host, path, rule (null if none fits) and verdict, allow or block."""
    listed = with_rules(pages, rules)
    allowed, blocked = [F.avg(F.when(F.col("listed") == verdict, 1.0).otherwise(0.0)) for verdict in ("allow", "block")]
    seeds = materialize(listed.where("host <> ''").groupBy("host").agg(allowed.alias("trusted"), blocked.alias("distrusted")))
    scores = propagated(host_links(pages, seeds.select("host")), seeds)
    bad = scores.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LIMIT * (1 - DAMPING))).select("host", F.lit("block").alias("spread"))
    found = listed.join(bad, "host", "left")
    return found.select("page_id", "host", "path", "rule", F.coalesce("listed", "spread", F.lit("allow")).alias("verdict"))
