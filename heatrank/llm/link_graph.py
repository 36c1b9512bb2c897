"""Host trust and distrust scores, propagated over the link graph by personalised PageRank.

Trust propagates from trusted seeds to the hosts they link to. Distrust propagates backwards, from
blocked seeds to the hosts that link to them, because a host controls its outbound links but not its
inbound ones. Both random walks run in the same joins, using only built-in functions.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    when,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.urls import extract_host
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.storage import materialize_compact, materialize_with_metric

DAMPING = 0.85
TOLERANCE = 1e-3

# Captures an anchor's absolute or protocol-relative href, starting at the "//".
ANCHOR_HREF_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?(//[^\s"'<>]+)"""
)

WALK_KEY = ["is_trust", "host"]


def extract_page_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return a ``(url, target)`` row per anchor whose href has a host. Null HTML yields no rows."""
    targets = regexp_extract_all(quoted_col(html_column), lit(ANCHOR_HREF_PATTERN))
    links = pages.select(
        quoted_col(url_column).alias("url"), explode(targets).alias("target")
    )
    return links.withColumn("target", concat(lit("http:"), "target"))


def build_host_edges(links: DataFrame) -> DataFrame:
    """Return the distinct ``(host, other)`` edges, excluding self-loops and empty hosts."""
    src, dst = col("host"), col("other")
    edges = links.select(extract_host(col("url")), extract_host(col("target"))).toDF(
        "host", "other"
    )
    return edges.filter((src != dst) & (src != "") & (dst != "")).distinct()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every host reachable from the seeds.

    ``seeds`` has columns ``host`` and ``is_trust``, which is false for a blocked seed; duplicates
    and rows with nulls are ignored. Each score sums to 1 over all hosts, or to 0 if it has no
    seeds. A walk restarts at a seed when it reaches a dangling node. Iteration stops once no
    score's relative change exceeds ``tolerance``. It therefore continues while a walk reaches new
    hosts, and the ratio of a host's two scores converges however small they are.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("the damping must be in [0, 1), and the tolerance positive")
    transitions = materialize_compact(_build_transitions(materialize_compact(edges)))
    seeds = materialize_compact(seeds.select(*WALK_KEY).dropna().distinct())
    initial_scores = Lookup(_with_uniform_weights(seeds, ["is_trust"], "share"))

    def compute_contributions(scores: Lookup) -> DataFrame:
        contribution = col("share") * col("weight") * damping
        joined = scores.join(transitions, WALK_KEY)
        return joined.select(
            "is_trust", col("other").alias("host"), contribution.alias("share")
        )

    restarts = initial_scores.frame.withColumn("share", (1 - damping) * col("share"))
    sums = [coalesce(F.sum(name), lit(0.0)).alias(name) for name in ("share", "before")]
    exceeds_tolerance = F.abs(col("share") - col("before")) > tolerance * col("share")
    scores = initial_scores
    while True:
        previous = scores.frame.withColumnRenamed("share", "before")
        combined = (
            compute_contributions(scores)
            .unionByName(restarts)
            .unionByName(previous, allowMissingColumns=True)
        )
        observation = Observation()
        summed = combined.groupBy(*WALK_KEY).agg(*sums)
        observed = summed.observe(
            observation, count_if(exceeds_tolerance).alias("hosts")
        )
        scores = Lookup(observed.drop("before"))
        if not observation.get["hosts"]:
            return _normalise_scores(scores.frame)


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return forward (trust) and reversed (distrust) edges with their transition probabilities."""
    forward_edges = edges.select(lit(True), "host", "other")
    reversed_edges = edges.select(lit(False), "other", "host")
    return _with_uniform_weights(
        forward_edges.union(reversed_edges).toDF(*WALK_KEY, "other"), WALK_KEY, "weight"
    )


def _with_uniform_weights(
    df: DataFrame, keys: list[str], weight_column: str
) -> DataFrame:
    return join_lookup(
        df, df.groupBy(*keys).agg((1 / count(lit(1))).alias(weight_column)), keys
    )


def _normalise_scores(raw_scores: DataFrame) -> DataFrame:
    """Pivot to one row per host and scale sums to 1, equivalent to restarting at dangling nodes."""

    def sum_shares(condition: Column) -> Column:
        return greatest(F.sum(when(condition, col("share"))), lit(0.0))

    sums = raw_scores.groupBy("host").agg(
        sum_shares(col("is_trust")).alias("trust"),
        sum_shares(~col("is_trust")).alias("distrust"),
    )
    scores, totals = materialize_with_metric(
        sums, array(F.sum("trust"), F.sum("distrust"))
    )
    return scores.withColumns(
        {
            name: col(name) / (total or 1.0)
            for name, total in zip(("trust", "distrust"), totals)
        }
    )
