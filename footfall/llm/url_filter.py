"""Classify URLs with allow/block rules, falling back to trust and distrust scores from the host link graph.

Rule verdicts provide each host's seed scores. Trust propagates along links as personalized PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards, to hosts that link to blocked ones (Krishnan
and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both are computed in one loop over two copies of the graph.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from footfall.llm.corpus import read_table
from footfall.operators.graphs import Graph
from footfall.operators.joins import salted_join
from footfall.sources.scratch import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"

# Each rule is a host, which also matches its subdomains, followed by a path prefix.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_PASS = 4


def _lower_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` using the longest matching rule.

    Block rules win ties. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"a rule is a host and a path, such as example.com/, mapped to {ALLOW} or {BLOCK}"
        )

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    first_match = coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    url_parts = pages.select(
        "page_id",
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return url_parts.withColumn("first", first_match).select(
        *url_parts.columns, "first.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source, target`` host pairs of the cross-host anchor links in ``html``."""
    targets = array_distinct(
        regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        _lower_ascii(_extract_url_part(1)).alias("source"),
        explode(targets).alias("target"),
    )
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def propagate_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``host, trust, distrust`` for every host in ``seeds`` or ``links``. ``seeds`` has the same columns.

    A host's trust is its seed plus ``damping`` times the sum of each linking host's trust divided by its out-degree.
    This is personalized PageRank, scaled so that scores do not shrink as the graph grows. Distrust is the same with
    the links reversed. Iteration stops once a step adds no more than ``tolerance`` to any host's score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )

    def make_node(kind: str, host_col: str) -> Column:
        return struct(lit(kind).alias("kind"), col(host_col).alias("host"))

    def make_edge(kind: str, source: str, target: str) -> Column:
        return struct(
            make_node(kind, source).alias("source"),
            make_node(kind, target).alias("target"),
            lit(1).cast("long"),
        )

    kinds = ("trust", "distrust")
    seed_structs = (
        struct(
            make_node(kind, "host").alias("name"),
            col(kind).cast("double").alias("seed"),
        )
        for kind in kinds
    )
    seed_nodes = seeds.select(inline(array(*seed_structs)))
    edges = links.select(
        inline(
            array(
                make_edge("trust", "source", "target"),
                make_edge("distrust", "target", "source"),
            )
        )
    )
    graph = Graph.build(seed_nodes.select("name"), edges)

    seed = coalesce("seed", lit(0.0))
    states = graph.nodes.join(seed_nodes, "name", "left").select(
        "id", "parts", seed.alias("score"), seed.alias("added")
    )
    score_delta = damping * F.sum(col("added") * col("share"))
    current_score = F.max(when(col("id") == col("to_id"), col("score")))
    while True:
        for _ in range(_STEPS_PER_PASS):
            states = graph.step(
                states, lit(True), score=current_score + score_delta, added=score_delta
            )
        states, metrics = materialize_measured(
            states, "reputation", unsettled=count_if(col("added") > tolerance)
        )
        if not metrics["unsettled"]:
            scores = (
                F.sum(when(col("name.kind") == kind, col("score"))).alias(kind)
                for kind in kinds
            )
            return (
                graph.nodes.join(states, "id")
                .groupBy(col("name.host").alias("host"))
                .agg(*scores)
            )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    margin: float = 0.1,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``page_id, url, html``.

    A host's seed scores are the fractions of its pages that the rules allow and block. A page that matches no rule
    is blocked if its host's distrust exceeds its trust by more than ``margin``, so ties are allowed. A URL that is
    null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no links, and long HTML is not
    truncated. Null ids and duplicate rows are preserved, extra columns are ignored, and empty input produces empty
    output.
    """
    rule_verdicts = apply_rules(pages, rules)
    trust, distrust = (
        count_if(col("verdict") == verdict) / count("*") for verdict in (ALLOW, BLOCK)
    )
    hosts = rule_verdicts.groupBy("host").agg(
        count("*").alias("pages"), trust.alias("trust"), distrust.alias("distrust")
    )
    hosts = materialize(hosts, "hosts")
    scores = propagate_trust(hosts, extract_host_links(pages), damping)
    scored_pages = salted_join(
        rule_verdicts, scores, hosts.select("host", "pages"), "page_id", "left"
    )
    link_verdict = when(col("distrust") > col("trust") + margin, BLOCK).otherwise(ALLOW)
    return scored_pages.withColumn("verdict", coalesce("verdict", link_verdict)).select(
        *rule_verdicts.columns, "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with its matching rule and host scores."""
    return classify_urls(read_table(spark, data_dir, "pages"))


FITTING_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}')
               AS host
    FROM pages
), rules AS (
    SELECT unnest({list(RULES)}) AS rule, split_part(rule, '/', 1) AS suffix, rule[len(suffix) + 1:] AS prefix
)
SELECT page_id, host, path, (
    SELECT arg_max(rule, len(rule)) FROM rules WHERE ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
) AS rule
FROM parts
"""
