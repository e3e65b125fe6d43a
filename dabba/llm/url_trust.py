"""URL verdicts from rules and from trust that spreads over links between hosts.

Rules allow or block parts of the web outright.  Where none fits, the host's
standing decides: trust flows from hosts that rules mostly allow along links
(personalised PageRank), and distrust flows from hosts that rules mostly block
against the links, to the hosts that point at them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.scratch import settle

#: Rules as (verdict, host, start of the path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Targets of absolute and scheme-relative links.
_LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: str) -> Column:
    """Host of a URL in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """Path of a URL without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def best_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  The rules become one expression: meant for up to some hundreds.
    """
    chain = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        chain = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted links between hosts: ``source``, ``target``, ``weight``.

    A link is an absolute hyperlink in a page's ``html``.  A host and the
    closest listed host above it (``blog.site.org`` and ``site.org``) are one
    site and link each other.
    """
    hyper = (pages.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
             .select("source", F.translate("target", _UPPER, _LOWER).alias("target")))
    labels = F.split("host", r"\.")
    above = (hosts.select("host", labels.alias("labels"))
             .select("host", F.explode(F.expr("transform(sequence(2, greatest(size(labels), 2)), "
                                              "i -> array_join(slice(labels, i, size(labels)), '.'))")).alias("above"))
             .where("above != ''").join(hosts.select(F.col("host").alias("above")), "above")
             .groupBy("host").agg(F.max_by("above", F.length("above")).alias("above")))
    family = above.select(F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("above").alias("target")),
                                            F.struct(F.col("above").alias("source"), F.col("host").alias("target")))).alias("e"))
    return (hyper.union(family.select("e.source", "e.target")).where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``.  Each round passes a
    damped share of a host's trust along its links and of its distrust against
    them, in proportion to their weights, on top of the seeds' own.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    into = links.groupBy("target").agg(F.sum("weight").alias("into"))
    shares = links.join(out, "source").join(into, "target").select(F.explode(F.array(
        F.struct(F.col("source").alias("host"), F.col("target").alias("to"),
                 (F.col("weight") / F.col("out") * damping).alias("t"), F.lit(0.0).alias("d")),
        F.struct(F.col("target").alias("host"), F.col("source").alias("to"),
                 F.lit(0.0).alias("t"), (F.col("weight") / F.col("into") * damping).alias("d")))).alias("s")).select("s.*")
    shares = settle(shares.groupBy("host", "to").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), "host-links")
    start = seeds.select("host", (F.col("trust") * (1 - damping)).alias("trust"),
                         (F.col("distrust") * (1 - damping)).alias("distrust"))
    state = start
    for number in range(1, rounds + 1):
        moved = state.join(shares, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("t")).alias("trust"),
            (F.col("distrust") * F.col("d")).alias("distrust"))
        state = moved.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if number % 4 == 0 or number == rounds:
            state = settle(state, "host-trust")
    return state


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 1.0) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A fitting rule decides.  Else a page is blocked when its host's distrust
    reaches ``threshold`` times its trust, and allowed when neither reaches the
    host.  A host seeds trust (distrust) when rules allow (block) at least
    half of its pages.  Null URLs have an empty host and path and are allowed.
    Repeated rows each get their row; other columns are ignored.
    """
    parts = pages.select("page_id", "html", url_host("url").alias("host"), url_path("url").alias("path"))
    parts = parts.withColumn("found", best_rule(rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = settle(parts.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    seeds = hosts.where("allowed >= 0.5 or blocked >= 0.5").select(
        "host", F.when(F.col("allowed") >= 0.5, F.col("allowed")).otherwise(0.0).alias("trust"),
        F.when(F.col("blocked") >= 0.5, F.col("blocked")).otherwise(0.0).alias("distrust"))
    standing = spread_trust(settle(host_links(parts, hosts), "links"), seeds)
    bad = standing.where((F.col("distrust") > 0) & (F.col("distrust") >= threshold * F.col("trust"))).select(
        "host", F.lit("block").alias("standing"))
    return parts.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "standing", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
