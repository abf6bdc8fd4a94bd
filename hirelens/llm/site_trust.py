"""URL verdicts from allow and block rules, and from trust that spreads over site links.

A rule covers a host with its subdomains and a path prefix; the longest one
decides.  Where no rule fits, the site decides: trust flows along links from
sites that rules allow, distrust flows back along links from sites that rules
block (whoever links to bad sites is suspect), both as personalised PageRank.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import cut_lineage

# An attribute's target on another host: href or src, with an address that names a host.
LINK = r"""(?is)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, allow: list[str], block: list[str]) -> DataFrame:
    """(rule, rule_host, rule_path, allowed) from rules such as ``example.org/shop/``."""
    rows = [(r, r.partition("/")[0], "/" + r.partition("/")[2], ok) for rules, ok in ((allow, True), (block, False)) for r in rules]
    return spark.createDataFrame(rows, "rule string, rule_host string, rule_path string, allowed boolean")


def _domains(host: Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _site_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules that cover each host, longest first; on equal length a block goes first."""
    covering = hosts.select("host", F.explode(_domains(F.col("host"))).alias("rule_host")).join(rules, "rule_host")
    order = F.struct((-F.length("rule")).alias("size"), "allowed", "rule", F.col("rule_path").alias("path"))
    return covering.groupBy("host").agg(F.sort_array(F.collect_set(order)).alias("rules"))


def site_links(pages: DataFrame) -> DataFrame:
    """(from_host, to_host, weight): links between different hosts, and from each host to the domain above it and back.

    Top-level domains are left out: sharing one says nothing about a site.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to")).select(
        F.col("host").alias("from_host"), _lower("to").alias("to_host"))
    counted = linked.where("from_host != to_host and from_host != ''").groupBy("from_host", "to_host").agg(
        F.count("*").cast("double").alias("weight"))
    names = counted.select(F.explode(F.array("from_host", "to_host")).alias("host")).union(
        pages.where("host != ''").select("host")).distinct()
    chain = names.select(F.explode(_domains(F.col("host"))).alias("low")).distinct().where(F.size(F.split("low", r"\.")) > 2).select(
        "low", F.expr("substring(low, instr(low, '.') + 1)").alias("high"))
    kinship = chain.select(F.explode(F.array(
        F.struct(F.col("low").alias("from_host"), F.col("high").alias("to_host")),
        F.struct(F.col("high").alias("from_host"), F.col("low").alias("to_host")))).alias("e")).select("e.*", F.lit(1.0).alias("weight"))
    return counted.union(kinship).groupBy("from_host", "to_host").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, distrust): personalised PageRank from the seeds' ``trust`` along links and ``distrust`` against them.

    Each round moves on what the last one brought.  The rounds end once none
    brings any host more than ``tolerance`` of what it has, so every host that
    links lead to is reached, however far it lies.  What reaches a host without
    onward links ends there.  Rounds are written to the shared folder.
    """
    out = links.groupBy("from_host").agg(F.sum("weight").alias("out"))
    into = links.groupBy("to_host").agg(F.sum("weight").alias("into"))
    shares = cut_lineage(links.join(out, "from_host").join(into, "to_host").select(F.explode(F.array(
        F.struct(F.col("from_host").alias("host"), F.col("to_host").alias("next"),
                 (F.col("weight") / F.col("out")).alias("ahead"), F.lit(0.0).alias("back")),
        F.struct(F.col("to_host").alias("host"), F.col("from_host").alias("next"), F.lit(0.0).alias("ahead"),
                 (F.col("weight") / F.col("into")).alias("back")))).alias("e")).select("e.*"), "site-links")
    kinds = ("trust", "distrust")
    ranks = seeds.select("host", *[(F.col(k) * (1 - damping)).alias(n) for k in kinds for n in (k, f"new_{k}")])
    growing = F.lit(False)
    for k in kinds:
        growing = growing | (F.col(f"new_{k}") > tolerance * F.col(k))
    while True:
        for _ in range(4):
            brought = {"trust": F.col("ahead") * F.col("new_trust") * damping,
                       "distrust": F.col("back") * F.col("new_distrust") * damping}
            moved = shares.join(ranks.where("new_trust > 0 or new_distrust > 0"), "host").select(
                F.col("next").alias("host"), *[brought[k].alias(n) for k in kinds for n in (k, f"new_{k}")])
            held = ranks.select("host", *[c for k in kinds for c in (F.col(k), F.lit(0.0).alias(f"new_{k}"))])
            ranks = held.union(moved).groupBy("host").agg(*[F.sum(n).alias(n) for k in kinds for n in (k, f"new_{k}")])
        ranks = cut_lineage(ranks, "site-ranks")
        if ranks.where(growing).isEmpty():
            return ranks.select("host", *kinds)


def judge(pages: DataFrame, rules: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page.

    Without a fitting rule a page is blocked if its site's distrust exceeds
    ``tolerance`` times its trust, else allowed; so is a page whose url is null
    or names no host.  ``rules`` is a table as from ``rule_table``.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    paths = cut_lineage(located.drop("html"), "page-paths")
    site_rules = cut_lineage(_site_rules(paths.select("host").distinct(), rules), "site-rules")
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = paths.join(site_rules, "host", "left").select("page_id", "host", "path", fitting.alias("hit"))
    counts = ruled.where("hit is not null").groupBy("host").agg(
        F.count(F.when(F.col("hit.allowed"), 1)).alias("good"), F.count(F.when(~F.col("hit.allowed"), 1)).alias("bad"))
    seeds = cut_lineage(counts.select("host", (F.col("good") / (F.col("good") + F.col("bad"))).alias("trust"),
                                      (F.col("bad") / (F.col("good") + F.col("bad"))).alias("distrust")), "site-seeds")
    sites = spread(site_links(located), seeds)
    by_site = F.coalesce(F.col("distrust") > tolerance * F.col("trust"), F.lit(False))
    return ruled.join(sites, "host", "left").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.when(F.coalesce(F.col("hit.allowed"), ~by_site), "allow").otherwise("block").alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
