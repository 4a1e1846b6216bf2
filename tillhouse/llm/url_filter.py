"""Classify URLs using allow/block rules and link-based trust propagation, without UDFs.

A URL that matches a rule gets that rule's verdict. Other URLs get the verdict of their host. Trust
propagates from trusted hosts along outbound links by personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004), and distrust propagates backwards from blocked hosts to
the hosts that link to them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, snapshot
from tillhouse.llm.corpus import lower_ascii
from tillhouse.operators.joins import Lookup, look_up

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches by
    path prefix on its host and all subdomains. The longest match wins, and ``block`` wins ties. A
    host is a seed if the rules give most of its pages the same verdict, or if it appears only as a
    link target and a rule matches its home page. ``seeds`` can supply more, as ``host`` and
    ``verdict``. A host is blocked if its distrust exceeds its trust and is at least ``threshold``,
    on a scale where each seed starts at 1.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null HTML has no
    links, and rules containing nulls are ignored. Every row gets a verdict, even if its id is null
    or duplicated. Extra columns are ignored, empty input gives empty output, and all pages are
    allowed if there are no rules or seeds.
    """
    host = lower_ascii(F.coalesce(F.regexp_extract("url", _URL_PATTERN, 1), F.lit("")))
    links = F.transform(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)), lower_ascii
    )
    parsed_pages = snapshot(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            host.alias("host"),
            F.coalesce(F.regexp_extract("url", _URL_PATTERN, 2), F.lit("")).alias(
                "path"
            ),
            F.array_distinct(links).alias("links"),
        )
    )
    edges = snapshot(
        parsed_pages.selectExpr("host AS source", "explode(links) AS target")
        .filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    home_pages = edges.selectExpr("target AS host", "'/' AS path").distinct()
    urls = parsed_pages.drop("links").unionByName(home_pages, allowMissingColumns=True)
    urls_with_rules = snapshot(_with_best_rule(urls, rules)).withColumn(
        "own", F.isnotnull("row")
    )
    rule_seeds = _majority_seeds(urls_with_rules)
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select(_lowercase_column("host"), "verdict"))
    )
    scores = Lookup(propagate_host_trust(edges, seeds, damping, tolerance), ["host"])

    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    host_verdict = F.when(
        (distrust >= threshold) & (distrust > trust), "block"
    ).otherwise("allow")
    return look_up(urls_with_rules.filter("own"), scores, spread_by="row").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", host_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def propagate_host_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    ``edges`` has ``source``, ``target`` and ``weight``. Each seed starts with a mass of 1. In each
    iteration, every host propagates ``damping`` times the mass it just received, split by edge
    weight. Iteration stops once the total mass propagated is at most ``tolerance`` for both scores.
    The remaining error in each score, summed over all hosts, is then at most
    ``tolerance * damping / (1 - damping)``. The totals equal personalised PageRank up to a constant
    factor. They are not normalised, so they do not shrink as seeds are added.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    transitions = edges.selectExpr(
        "stack(2, 'allow', source, target, 'block', target, source) AS (verdict, host, next)",
        "weight",
    )
    join_keys = ["verdict", "host"]
    totals = Lookup(
        transitions.groupBy(*join_keys).agg(F.sum("weight").alias("total")), join_keys
    )
    share = damping * F.col("weight") / F.col("total")
    transitions = look_up(transitions, totals, spread_by="next")
    transitions = materialize(
        transitions.select(*join_keys, "next", share.alias("share"))
    )

    deltas = [
        Lookup(
            seeds.select(*join_keys).distinct().withColumn("mass", F.lit(1.0)),
            join_keys,
        )
    ]
    while _max_propagated_mass(deltas[-1].table) > tolerance:
        propagated = (
            look_up(transitions, deltas[-1], spread_by="next", how="inner")
            .groupBy("verdict", F.col("next").alias("host"))
            .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )
        deltas.append(Lookup(propagated, join_keys))
    return (
        reduce(DataFrame.union, (delta.table for delta in deltas))
        .groupBy("host")
        .agg(
            F.expr("sum(IF(verdict = 'allow', mass, 0)) AS trust"),
            F.expr("sum(IF(verdict = 'block', mass, 0)) AS distrust"),
        )
    )


def _max_propagated_mass(propagated: DataFrame) -> float:
    """Sum ``mass`` over all hosts for each verdict and return the larger total."""
    totals = propagated.groupBy("verdict").agg(F.sum("mass")).collect()
    return max((mass or 0.0 for _, mass in totals), default=0.0)


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``best`` matching rule, or null, to distinct rows with a ``host`` and a ``path``.

    Each URL is joined on its host and every parent domain, with its path truncated to each prefix
    length used by that domain's rules. The cost per URL therefore does not grow with the number of
    rules for its host.
    """
    valid_rules = (
        rules.select(_lowercase_column("host"), "path", "verdict")
        .dropna()
        .filter("host <> ''")
    )
    rule_lookup = Lookup(
        valid_rules.toDF("domain", "prefix", "verdict").distinct(), ["domain", "prefix"]
    )
    prefix_lengths = rule_lookup.table.selectExpr(
        "domain", "length(prefix) AS cut"
    ).distinct()

    host_suffix_sql = "substring_index(host, '.', -1 - i)"
    domains = F.expr(rf"transform(split(host, '\\.'), (_, i) -> {host_suffix_sql})")
    row_hash = F.xxhash64(*urls.columns)
    candidates = look_up(
        urls.withColumn("domain", F.explode(domains)),
        Lookup(prefix_lengths, ["domain"]),
        spread_by=row_hash,
    ).withColumn("prefix", F.left("path", "cut"))

    rule_name = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule")
    )
    return (
        look_up(candidates, rule_lookup, spread_by=row_hash)
        .groupBy(*urls.columns)
        .agg(F.max(F.when(F.isnotnull("verdict"), precedence)).alias("best"))
    )


def _majority_seeds(urls_with_rules: DataFrame) -> DataFrame:
    """Return hosts whose ``own`` pages have a majority verdict. The home page only breaks ties."""
    vote_weight = F.when(F.col("own"), 2).otherwise(1)

    def verdict_if_majority(verdict: str) -> Column:
        votes_for = F.sum(F.when(F.col("best.verdict") == verdict, vote_weight))
        return F.when(2 * votes_for > F.sum(vote_weight), verdict)

    verdict = F.coalesce(verdict_if_majority("allow"), verdict_if_majority("block"))
    return urls_with_rules.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _lowercase_column(name: str) -> Column:
    return lower_ascii(F.col(name)).alias(name)
