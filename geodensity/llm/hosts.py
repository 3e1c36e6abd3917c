"""URL filter: rules by host and path, and for all other hosts trust that spreads along links.

Trust starts at hosts whose pages the rules allow and follows links; distrust starts at hosts whose pages
they block and runs against the links, to those that link there. Both are personalised PageRanks over
host edges. A host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.llm.common import broadcast_if_small
from geodensity.session import materialize

DAMPING = 0.85
# Ranks are final once four rounds reach no further host and move less than this share of all rank.
TOLERANCE = 1e-4
MAX_DISTRUST = 0.5
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?:href|src|HREF|SRC)\s*=\s*["']?(?:[Hh][Tt][Tt][Pp][Ss]?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an absolute URL; both empty for a null or relative one."""
    return tuple(F.coalesce(part, F.lit("")) for part in (_lower(F.regexp_extract(url, _PARTS, 1)), F.regexp_extract(url, _PARTS, 2)))


def by_rules(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """Distinct links between hosts; each host also links to the domain that it is part of."""
    links = pages.select(host.alias("a"), F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINK), F.lit(1)))).alias("b"))
    known = pages.select(host.alias("a")).distinct()
    domains = known.select("a", F.regexp_extract("a", r"^[^.]+\.([^.]+\..+)$", 1).alias("b"))
    return links.select("a", _lower(F.col("b")).alias("b")).unionAll(domains).filter("a != '' and b != '' and a != b").distinct()


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank for each ``kind``: edges (kind, a, b), seeds (kind, host, share); returns kind, host, rank.

    Every round is one join and one partial sum by host; every fourth is stored and compared with the one before
    it. Rounds end when no new host was reached and the summed change is below ``tolerance``, so every host that
    links lead to has a rank, however far it is. Rank that reaches a host without links ends there.
    """
    degree = edges.groupBy("kind", "a").agg(F.count("*").alias("degree"))
    weighted = materialize(edges.join(degree, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (damping / F.col("degree")).alias("part")))
    start = seeds.select("kind", "host", ((1 - damping) * F.col("share")).alias("rank"))
    ranks = start
    while True:
        before = ranks
        for _ in range(4):
            passed = ranks.join(weighted, ["kind", "host"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
            ranks = start.unionAll(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = materialize(ranks)
        both = ranks.select("kind", "host", "rank", F.lit(1).alias("new")).unionAll(before.select("kind", "host", -F.col("rank"), F.lit(-1)))
        moved = both.groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("change"), F.sum("new").alias("new"))
        change, reached = moved.agg(F.coalesce(F.sum("change"), F.lit(0.0)), F.coalesce(F.sum("new"), F.lit(0))).first()
        if change < tolerance and not reached:
            return ranks


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", rules: Sequence[Rule] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``distrust`` (a host's share of distrust, 0 to 1) for every page.

    Pages without a host, and hosts that neither trust nor distrust reaches, are allowed unless a rule blocks them.
    """
    host, path = host_and_path(F.col(url_col))
    judged = materialize(
        pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn("by", by_rules(F.col("host"), F.col("path"), rules))
    )
    counts = judged.filter("by is not null").groupBy(F.when(F.col("by.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("n"))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = materialize(counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("share")))
    links = materialize(host_edges(pages, host, html_col))
    edges = links.select(F.lit("trust").alias("kind"), "a", "b").unionAll(links.select(F.lit("distrust"), F.col("b"), F.col("a")))
    trust, distrust = (F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)) for kind in ("trust", "distrust"))
    hosts = spread(edges, seeds).groupBy(F.col("host").alias("of_host")).agg((distrust / (trust + distrust)).alias("distrust"))
    score = F.coalesce("distrust", F.lit(0.0))
    return judged.join(broadcast_if_small(hosts), F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", "by.rule", F.coalesce("by.verdict", F.when(score > max_distrust, "block").otherwise("allow")).alias("verdict"), score.alias("distrust")
    )
