"""Allowing and blocking web pages by address rules and by the links between hosts.

A rule such as ``example.net/en/`` speaks for pages of its host and all
subdomains whose path starts with the rule's; of several, the longest holds.

Pages without a rule are judged by their host. A random surfer starts at the host,
follows a link with probability ``damping`` and otherwise starts anew; the share
of its visits that lands on blocked pages is the host's distrust. It is worked
out backwards, from the hosts with blocked pages along reversed links. Trust flows
forwards from the hosts with allowed pages (personalised PageRank). A host whose
distrust reaches ``threshold`` and exceeds its trust is blocked.

Links count once per page and host. Each page also counts as a link to its own host, so
a host without links to others keeps the share of blocked pages that its rules give.

A null address, or one without ``://``, has an empty host and path; nothing speaks
against it, so it is allowed. Repeated rows give repeated rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored

SPREAD = 32
# A link to another host: an href that names one, with or without a scheme.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``: of the links on a host's pages, the part that leads to each host."""
    named = pages.select(host_of(F.col("url")).alias("source"), F.array_distinct(F.transform(
        F.coalesce(F.regexp_extract_all("html", F.lit(LINK), 1), F.array().cast("array<string>")), _lower))
        .alias("targets")).filter("source != ''")
    links = (named.select("source", F.explode("targets").alias("target")).filter("source != target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    links = stored(links)
    linked = links.select("source").distinct()
    own = (named.join(linked, "source", "left_semi").groupBy("source").agg(F.count(F.lit(1)).alias("n"))
           .select("source", F.col("source").alias("target"), "n"))
    # A host that links to no other leads to itself alone.
    ends = (links.select(F.col("target").alias("source")).distinct().join(linked, "source", "left_anti")
            .select("source", F.col("source").alias("target"), F.lit(1).cast("bigint").alias("n")))
    all_links = links.union(own).union(ends)
    total = all_links.groupBy("source").agg(F.sum("n").alias("total"))
    return all_links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3,
           max_rounds: int = 100) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of all hosts in ``seeds``.

    ``seeds`` has the two values that the rules alone give. Trust moves from a link's source to its
    target and distrust the other way, until no host changes by more than ``tolerance``.
    """
    links = stored(links)
    if links.isEmpty():
        return seeds
    moves = stored(links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"),
                                F.col("target").alias("taker"), "share")
                   .union(links.select(F.lit("distrust"), "target", "source", "share")))
    linked = links.select(F.col("source").alias("host")).distinct()
    start = stored(seeds.join(linked, "host", "left_semi").select("host", F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("trust").alias("seed")),
        F.struct(F.lit("distrust").alias("kind"), F.col("distrust").alias("seed"))))))
    value = start.withColumn("value", F.col("seed"))
    for _ in range(max_rounds):
        given = (moves.join(value.select("kind", F.col("host").alias("giver"), "value"), ["kind", "giver"])
                 .groupBy("kind", F.col("taker").alias("host")).agg(F.sum(F.col("share") * F.col("value")).alias("given")))
        value = stored(value.withColumnRenamed("value", "old").join(given, ["kind", "host"], "left").select(
            "host", "kind", "seed", "old",
            ((1 - damping) * F.col("seed") + damping * F.coalesce("given", F.lit(0.0))).alias("value")))
        change = value.agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0]
        value = value.drop("old")
        if (change or 0) <= tolerance:
            break
    reached = value.groupBy("host").agg(F.max(F.when(F.col("kind") == "trust", F.col("value"))).alias("trust"),
                                        F.max(F.when(F.col("kind") == "distrust", F.col("value"))).alias("distrust"))
    return reached.union(seeds.join(linked, "host", "left_anti").select("host", "trust", "distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str], damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that holds (or null) and ``verdict`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` maps each rule to ``allow`` or ``block``; it becomes part of
    the plan, so it is meant for lists of up to some hundred rules.
    """
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None

    def ruled(df: DataFrame) -> DataFrame:
        df = df.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
        return df.withColumn("ruled", by_rule[F.col("rule")] if rules else F.lit(None).cast("string"))

    judged = ruled(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    links = stored(host_links(pages))
    elsewhere = (links.select(F.col("target").alias("host")).distinct()
                 .join(judged.select("host").distinct(), "host", "left_anti").withColumn("path", F.lit("/")))
    seeds = (judged.select("host", "ruled").filter("host != ''").union(ruled(elsewhere).select("host", "ruled"))
             .groupBy("host").agg(F.avg(F.coalesce((F.col("ruled") == "allow").cast("double"), F.lit(0.0))).alias("trust"),
                                  F.avg(F.coalesce((F.col("ruled") == "block").cast("double"), F.lit(0.0)))
                                  .alias("distrust")))
    blocked = (spread(links, seeds, damping).filter((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust")))
               .select("host", F.lit("block").alias("by_host")))
    # Pages of one busy host are dealt out over SPREAD tasks; each of these gets the few blocked hosts.
    judged = judged.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int"))
    blocked = blocked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (judged.join(blocked, ["host", "part"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit("allow")).alias("verdict")))
