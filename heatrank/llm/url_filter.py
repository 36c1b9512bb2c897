"""URL filtering with allow and block rules, falling back to the host's link graph scores.

Only DataFrame functions are used. Rules are matched to path prefixes with an equi-join, so a host
can have any number of rules. Rules and scores are then joined back to the pages as lookups to avoid
skew: even a host with a third of all pages does not end up in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    size,
    struct,
    when,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import unpack_row_struct, row_struct
from heatrank.llm.link_graph import DAMPING, build_host_edges, propagate_trust
from heatrank.llm.urls import (
    extract_domain_suffixes,
    extract_host,
    split_host_labels,
    lower_ascii,
    extract_path,
)
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.storage import materialize_compact, materialize_with_metric

ALLOW, BLOCK = "allow", "block"
MAX_DISTRUST = 0.5


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    seeds: DataFrame | None = None,
    max_distrust: float = MAX_DISTRUST,
    damping: float = DAMPING,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins; ties go to block rules,
    then to the last in sort order. Rules containing a null are ignored.

    A URL with no matching rule is blocked if its host's distrust exceeds ``max_distrust`` as a
    fraction of trust plus distrust. Both scores propagate from ``seeds`` along the
    ``(url, target)`` pairs in ``links``; see :func:`propagate_trust`. By default, a host is a
    trusted seed if the rules allow more of its pages than they block, and a blocked seed if they
    block more. Hosts unreachable from any seed are allowed, as are null and malformed URLs, whose
    host and path are empty. Duplicate rows are each classified, and empty input returns no rows.
    """
    url = quoted_col(url_column)
    parsed = pages.select(
        row_struct(), extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    with_rules = _with_best_rule(parsed, rules)
    seeds = _seeds_from_rules(with_rules) if seeds is None else seeds
    scores = propagate_trust(build_host_edges(links), seeds, damping)
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    link_verdict = when(distrust > max_distrust * (trust + distrust), BLOCK).otherwise(
        ALLOW
    )
    return unpack_row_struct(
        join_lookup(with_rules, scores, ["host"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", link_verdict),
        trust=trust,
        distrust=distrust,
    )


def _with_best_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching ``rule``, resolved once per host and ``stem``.

    The stem is the path truncated to the longest rule prefix that applies to the host.
    """
    prefix_rules, max_labels = materialize_with_metric(
        _best_rule_per_prefix(rules), F.max(size(split_host_labels(col("domain"))))
    )
    lengths = Lookup(
        prefix_rules.select("domain", length("prefix").alias("length")).distinct()
    )

    def join_prefix_lengths(hosts: DataFrame) -> DataFrame:
        domain = explode(extract_domain_suffixes(col("host"), max_labels or 1))
        return lengths.join(
            materialize_compact(hosts).withColumn("domain", domain), ["domain"]
        )

    max_length = F.max("length").alias("reach")
    max_lengths = (
        join_prefix_lengths(df.select("host").distinct())
        .groupBy("host")
        .agg(max_length)
    )
    keyed = join_lookup(df, max_lengths, ["host"], "left").withColumn(
        "stem", left("path", "reach")
    )
    stems = join_prefix_lengths(keyed.select("host", "stem").dropna().distinct())
    prefixes = stems.filter(col("length") <= length("stem")).withColumn(
        "prefix", left("stem", "length")
    )
    matches = join_lookup(prefixes, prefix_rules, ["domain", "prefix"])
    best_rules = matches.groupBy("host", "stem").agg(F.max("rule").alias("rule"))
    return join_lookup(keyed, best_rules, ["host", "stem"], "left")


def _best_rule_per_prefix(rules: DataFrame) -> DataFrame:
    """Keep the top rule per ``domain`` and path ``prefix``; the rule struct sorts by priority."""
    valid_rules = rules.select("host", "path", "verdict").dropna()
    keyed = valid_rules.withColumns(
        {"domain": lower_ascii(col("host")), "prefix": col("path")}
    )
    name = concat("domain", "prefix")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"))
    return keyed.groupBy("domain", "prefix").agg(F.max(rule).alias("rule"))


def _seeds_from_rules(with_rules: DataFrame) -> DataFrame:
    verdict = col("rule.verdict")
    balance = (count_if(verdict == ALLOW) - count_if(verdict == BLOCK)).alias("balance")
    seed_hosts = with_rules.groupBy("host").agg(balance).filter(col("balance") != 0)
    return seed_hosts.select("host", (col("balance") > 0).alias("is_trust"))
