"""Judging URLs by explicit rules and, where none fits, by the company that their host keeps.

Trust flows from trusted hosts along links (TrustRank, Gyöngyi et al., 2004), and distrust flows
from blocked hosts against them (Anti-TrustRank, Krishnan and Raj, 2006): good hosts link to good
hosts, and those that link to bad ones are suspect. Both are personalised PageRanks over the graph
of hosts. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from natalis.llm.frames import checkpoint_and_cleanup, temp_column_name
from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"
EDGES_PER_SLICE = 10_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_DECIMALS = 12
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """How scores spread and when they block.

    Scores are scaled so that each seed starts with 1, whatever the size of the graph. A step passes
    on ``damping`` of what arrived. A host is blocked if its distrust reaches ``min_distrust`` and
    exceeds its trust. The steps end once all that a walk can still deliver, to all hosts together,
    is within ``tolerance`` and can't change a verdict.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Scores only settle with a damping below 1 and a tolerance above 0"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to rows with
    ``page_id``, ``url`` and ``html``.

    The longest rule that fits decides; of equally long ones, the first. A host is a seed if rules
    allow, or block, more than half of its pages; a host that is only linked to is judged by its
    front page. A null URL or one without ``://`` has an empty host and path and takes no part in
    the graph. Null HTML has no links. Hosts that no score reaches are allowed.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, part), lit("")) for part in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    fitting = _longest_matching_rule(rules, col("host"), col("path"))
    links = checkpoint_and_cleanup(host_links(parsed))
    scores = checkpoint_and_cleanup(
        host_scores(links, _seed_hosts(parsed, links, rules), propagation)
    )

    page = temp_column_name()
    packed = parsed.drop("trust", "distrust").select("host", struct("*").alias(page))
    scored = skew_join(
        packed, scores, ["host"], "left", spread_by=f"{page}.page_id, {page}.url"
    )
    scored = scored.select(f"{page}.*", "trust", "distrust").fillna(
        0.0, ["trust", "distrust"]
    )
    suspect = _is_suspect(col("trust"), col("distrust"), propagation)
    by_links = when(suspect, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"rule": fitting["rule"], "verdict": coalesce(fitting["verdict"], by_links)}
    )


def host_links(pages: DataFrame) -> DataFrame:
    """The distinct pairs of ``origin`` and ``target`` hosts, from ``host`` and ``html``."""
    linked = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(col("host").alias("origin"), explode(linked).alias("target"))
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter("origin != '' AND origin != target").distinct()


def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """``trust`` and ``distrust`` of each ``host`` that the ``seeds`` (host, verdict) reach.

    Both walks run in one table. Each step moves only what the last one delivered, and the edges of
    a hub are cut into slices, so that no task holds them all.
    """
    edges = links.selectExpr(
        f"stack(2, '{ALLOW}', origin, target, '{BLOCK}', target, origin) AS (verdict, host, onward)"
    )
    node = ["verdict", "host"]
    slices = f"ceil(count(*) / {EDGES_PER_SLICE}) AS slices"
    degrees = checkpoint_and_cleanup(
        aggregate(edges, node, "count(*) AS degree", slices)
    )
    edges = skew_join(edges, degrees, node, spread_by="onward")
    edges = checkpoint_and_cleanup(
        edges.selectExpr(*node, "pmod(xxhash64(onward), slices) AS slice", "onward")
    )

    steps = [checkpoint_and_cleanup(seeds.select(*node, lit(1.0).alias("mass")))]
    while not _has_converged(steps, propagation):
        shares = (
            steps[-1]
            .join(degrees, node)
            .selectExpr(
                *node,
                "explode(sequence(0, slices - 1)) AS slice",
                f"mass * {propagation.damping}D / degree AS share",
            )
        )
        moved = edges.join(shares, [*node, "slice"]).withColumn("host", col("onward"))
        steps.append(
            checkpoint_and_cleanup(aggregate(moved, node, "sum(share) AS mass"))
        )
    return _sum_scores(steps)


def _sum_scores(steps: Sequence[DataFrame]) -> DataFrame:
    return aggregate(
        union_all(steps),
        ["host"],
        f"round(sum(IF(verdict = '{ALLOW}', mass, 0)), {_DECIMALS}) AS trust",
        f"round(sum(IF(verdict = '{BLOCK}', mass, 0)), {_DECIMALS}) AS distrust",
    )


def _has_converged(
    steps: Sequence[DataFrame], propagation: PropagationSettings
) -> bool:
    """A walk's mass shrinks by the damping or faster, so a geometric series bounds the ``rest``."""
    moving = dict(aggregate(steps[-1], ["verdict"], "sum(mass)").collect())
    series = propagation.damping / (1 - propagation.damping)
    rest = {walk: moving.get(walk, 0) * series for walk in (ALLOW, BLOCK)}
    if round(max(rest.values()), _DECIMALS) == 0:
        return True
    if (
        max(rest.values()) > propagation.tolerance
        or rest[BLOCK] >= propagation.min_distrust
    ):
        return False
    trust = col("trust")
    distrust = col("distrust")
    at_worst = _is_suspect(trust, distrust + rest[BLOCK], propagation)
    at_best = _is_suspect(trust + rest[ALLOW], distrust, propagation)
    return _sum_scores(steps).filter(at_worst != at_best).isEmpty()


def _is_suspect(
    trust: Column, distrust: Column, propagation: PropagationSettings
) -> Column:
    return (distrust >= propagation.min_distrust) & (distrust > trust)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    choices = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*choices, lit(None).cast("struct<rule:string,verdict:string>"))


def _seed_hosts(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def ruled(rows: DataFrame, path: Column) -> DataFrame:
        verdict = _longest_matching_rule(rules, col("host"), path)["verdict"]
        return rows.select("host", verdict.alias("verdict"))

    crawled = aggregate(
        ruled(pages, col("path")),
        ["host"],
        f"""CASE WHEN 2 * count_if(verdict = '{ALLOW}') > count(*) THEN '{ALLOW}'
                 WHEN 2 * count_if(verdict = '{BLOCK}') > count(*) THEN '{BLOCK}' END AS verdict""",
    )
    only_linked = (
        links.selectExpr("target AS host").distinct().join(crawled, "host", "left_anti")
    )
    return crawled.union(ruled(only_linked, lit("/"))).filter("verdict IS NOT NULL")
