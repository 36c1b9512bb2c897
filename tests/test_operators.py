"""Test join, ranking, time series and graph operators against plain Python results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from heatrank.functions.dates import year_before
from heatrank.operators import graph, relational, series
from heatrank.operators.lookup import BROADCAST_SETTING, JOIN_TYPES, Lookup
from heatrank.operators.medians import exact_medians
from heatrank.operators.numbering import number_rows
from heatrank.operators.percentiles import (
    banded_score_distribution,
    score_distribution,
    with_percentiles,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows, setting


def make_skewed_facts(spark):
    """Build 60,000 rows: the first third are duplicates with key 0, and some other keys are null."""
    key = when(col("id") < 20_000, 0).when(col("id") % 100 > 9, col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=24).select(key.alias("key"))


def make_large_lookup(spark):
    """Build a lookup table too large to broadcast under :func:`tight_broadcasts`.

    It has a duplicate key and a narrower key type than the fact table.
    """
    rows = [(0, "again"), (None, "null"), *((key, "once") for key in range(500))]
    return frame(spark, "key int, label string", rows)


@pytest.mark.usefixtures("tight_broadcasts")
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_matches_regular_join(spark, how):
    facts = make_skewed_facts(spark)
    lookup = Lookup(make_large_lookup(spark))
    assert not lookup.is_small
    result = lookup.join(facts, ["key"], how)
    expected = facts.join(make_large_lookup(spark), "key", how)
    assert result.columns == expected.columns
    assert collect_sorted_rows(
        result.groupBy(expected.columns).count()
    ) == collect_sorted_rows(expected.groupBy(expected.columns).count())


@pytest.mark.usefixtures("tight_broadcasts")
def test_hot_key_rows_are_spread_across_partitions(spark):
    joined = Lookup(make_large_lookup(spark)).join(
        make_skewed_facts(spark), ["key"], "left_semi"
    )
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    hot_key_counts = [count for _, count in collect_sorted_rows(partition_counts)]
    assert sum(hot_key_counts) == 20_000
    assert max(hot_key_counts) <= 2_500


def test_lookup_broadcast_decision_uses_size_in_bytes(spark):
    with setting(spark, BROADCAST_SETTING, "10000"):
        assert Lookup(frame(spark, "name string", [("x",)] * 10)).is_small
        assert not Lookup(frame(spark, "name string", [("x" * 2000,)] * 10)).is_small
        assert not Lookup(
            spark.range(1).select(sequence("id", lit(9999)).alias("a"))
        ).is_small


def test_select_rows_applies_exact_match_filters_before_projection(spark):
    df = frame(
        spark,
        "kind string, n int",
        [("A", 1), ("a", 2), ("A ", 3), (None, 4), ("A", 1)],
    )
    assert_same_rows(relational.select_rows(df, {"kind": "A"}, ["n"]), [(1,), (1,)])
    assert relational.select_rows(df, {"kind": None}).isEmpty()
    assert relational.select_rows(df, columns=["n"]).columns == ["n"]


def test_repeat_rows_across_chunk_boundaries(spark):
    repeat_counts = [
        1,
        relational.REPEAT_CHUNK_SIZE,
        2 * relational.REPEAT_CHUNK_SIZE + 1,
    ]
    df = frame(spark, "key int, times bigint", enumerate(repeat_counts))
    assert_same_rows(
        relational.repeat_rows(df, "times").groupBy("key").count(),
        enumerate(repeat_counts),
    )


def test_number_rows_handles_key_spanning_partitions(spark):
    df = spark.range(3000).select(greatest("id", lit(2990)).alias("key"), "id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = number_rows(df, ["key"], "id", "number")
    assert_same_rows(
        result.drop("key"), [(n, n + 1 if n <= 2990 else 1) for n in range(3000)]
    )


def test_medians_interpolate_and_skip_nulls(spark):
    groups = {"even": [10, 20, 31, 40, None], "repeats": [1, 1, 1, 9], "nulls": [None]}
    df = frame(
        spark, "key string, value int", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [("even", 25.5), ("repeats", 1.0), ("nulls", None)]
    assert_same_rows(exact_medians(df, ["key"], "median"), expected)


def test_percentiles_rank_ties_equally_and_nulls_highest(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 5),
        ("a", None),
        (None, 3),
        ("tied", 2),
        ("tied", 2),
    ]
    ranks = [(0.0, 0), (0.0, 0), (2 / 3, 6), (1.0, 9), (0.0, 0), (0.0, 0), (0.0, 0)]
    result = with_percentiles(
        frame(spark, "area string, score int", rows), "score", ["area"]
    )
    assert_same_rows(
        result, [row + rank for row, rank in zip(rows, ranks, strict=True)]
    )


def test_percentile_boundaries_are_exact_with_100_buckets(spark):
    result = with_percentiles(spark.range(101), "id", buckets=100)
    assert_same_rows(result, [(n, n / 100, min(n, 99)) for n in range(101)])


def test_banded_score_distribution_matches_unbanded(spark):
    scores = spark.range(500).select((col("id") * col("id") % 97 - 40.5).alias("score"))
    banded = banded_score_distribution(scores, "score", band_width=7)
    assert collect_sorted_rows(banded) == collect_sorted_rows(
        score_distribution(scores, "score")
    )


def test_as_of_join_selects_effective_version(spark):
    days = [date(2020, 1, day) for day in range(1, 5)]
    facts = frame(
        spark, "key string, day date", [(key, d) for key in "ab" for d in days]
    )
    versions = frame(
        spark,
        "key string, since date, label string",
        [
            ("a", None, "listed"),
            ("a", days[1], None),
            ("a", days[3], "back"),
            ("b", days[2], "new"),
        ],
    )
    joined = series.join_as_of(facts, versions, ["key"], "day", "since")
    expected_labels = ["listed", None, None, "back", None, None, "new", "new"]
    assert [label for *_, label in collect_sorted_rows(joined)] == expected_labels


def test_trailing_year_totals_match_brute_force_sums(spark):
    rng = random.Random(1)
    calendar = [date(2019, 1, 1) + timedelta(offset) for offset in range(2300)]
    leap_days = [date(2020, 2, 28), date(2020, 2, 29)]
    days = [*rng.sample(calendar[:800], 25), *leap_days, calendar[1800]]
    rows = [(rng.choice(["a", None]), day, rng.choice([0, 1, None])) for day in days]
    expected = []
    for key in ("a", None):
        for as_of in calendar:
            window_values = [
                v
                for k, day, v in rows
                if k == key and year_before(as_of) <= day <= as_of
            ]
            non_null_values = [value for value in window_values if value is not None]
            if window_values:
                expected.append(
                    (key, sum(non_null_values) if non_null_values else None, as_of)
                )
    df = frame(spark, "key string, day date, value int", rows)
    periods = series.trailing_year_totals(df, ["key"], "day", "value")
    assert_same_rows(series.expand_periods(periods, "as_of"), expected)


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(leaf, 1000) for leaf in range(1001, 1100)] * 2
    edges = frame(spark, "node bigint, other bigint", [*chain, *star, (5000, 5000)])
    nodes_by_component = {}
    for node, component in collect_sorted_rows(graph.connected_components(edges)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1100)),
    ]


def test_graph_without_edges_has_no_components(spark):
    assert graph.connected_components(
        frame(spark, "node bigint, other bigint", [])
    ).isEmpty()
