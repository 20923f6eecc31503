"""Judges URLs by listed rules and, where none fits, by the links between hosts.

Hosts with allowed pages are trusted seeds, hosts with blocked pages distrusted
ones. Trust follows links: who is linked from trusted hosts earns some. Distrust
follows them backwards: who links to blocked hosts gets some. Both are
personalised PageRanks over the host graph of the pages' links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import lower_ascii, stored

#: (verdict, host, start of the path). A rule covers the host's subdomains too; the longest rule that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Share of what a host has that links pass on in each round; the rest stays with the seeds.
DAMPING = 0.85
ROUNDS_PER_TABLE = 5
#: Rounds end once scores change by less than this share of all seeds.
TOLERANCE = 1e-4

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'>\s]+)"""


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for null or if there is none."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct of ``verdict`` and ``rule`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``n``.

    Relative links stay on their host and so make no edge.
    """
    link = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), 1))
    links = pages.select(host_of(F.col("url")).alias("source"), link.alias("link"))
    whole = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    edges = links.select("source", host_of(F.when(whole.rlike(r"^(?i)https?://"), whole)).alias("target"))
    return edges.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of each ``side``: ``side``, ``host``, ``score``.

    ``seeds`` has ``side``, ``host`` and ``weight``; ``links`` has ``side``,
    ``source``, ``target`` and ``n``. What a host without links would pass on
    is lost, so scores add up to less than the seeds.
    """
    total = F.sum("n").alias("total")
    shares = stored(
        links.join(links.groupBy("side", "source").agg(total), ["side", "source"])
        .select("side", F.col("source").alias("host"), "target", (DAMPING * F.col("n") / F.col("total")).alias("share"))
    )
    start = stored(seeds.select("side", "host", ((1 - DAMPING) * F.col("weight")).alias("score")))
    everything = start.agg(F.sum("score")).first()[0] or 0.0
    scores, change = start, everything
    while change > TOLERANCE * everything:  # each round passes on less than the one before, so this ends
        before = scores
        for _ in range(ROUNDS_PER_TABLE):
            passed = scores.join(shares, ["side", "host"]).select("side", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = start.unionByName(passed).groupBy("side", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores)
        both = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("side", "host").agg(F.sum("score").alias("change"))
        change = both.agg(F.sum(F.abs("change"))).first()[0] or 0.0
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Pages without a fitting
    rule get their host's verdict: block if its distrust exceeds its trust. A host without scores, and a page without
    host, is allowed. Repeated pages weigh double as seeds and are judged one
    by one; an empty table gives no rows.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("found is not null").groupBy(F.col("found.verdict").alias("side"), "host").agg(F.count("*").alias("weight"))
    links = stored(host_links(pages))
    sided = links.withColumn("side", F.lit("allow")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n", F.lit("block").alias("side"))
    )
    scores = propagate(seeds, sided)
    excess = F.sum(F.when(F.col("side") == "block", F.col("score")).otherwise(-F.col("score")))
    hosts = stored(scores.groupBy("host").agg((excess > 0).alias("blocked")))
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every crawled page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
