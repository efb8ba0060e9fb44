"""Compare the generic operators with brute-force results, using thresholds low enough to trigger skew handling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from gapscout.operators import grouping
from gapscout.operators.assignments import plan_assignments
from gapscout.operators.components import connected_components
from gapscout.operators.matching import (
    find_keyword_matches,
    find_match_candidates,
    prefilter_keyword_pairs,
)
from gapscout.operators.ranking import with_running_total
from gapscout.operators.repeat import repeat_rows
from gapscout.operators.similarity import similarity_join
from gapscout.operators.skew import tiled_join
from gapscout.operators.stories import cluster_stories
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df
from tests.comparing import assert_same_table, to_sorted_rows
from tests.rows import SETTINGS, day, moment

WORDS = [f"word{first}{second}" for first, second in product("abcdefgh", repeat=2)]


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def group_by_label(members_with_labels) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in members_with_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    def make_skewed_df(value_col: str, n_rows: int):
        key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 50 > 0, F.col("id"))
        return spark.range(n_rows).select(
            key.alias("key"), (F.col("id") % 200).alias(value_col)
        )

    left_df = make_skewed_df("left_value", 600)
    right_df = make_skewed_df("right_value", 300)
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_strip=10)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_hot_key_is_tiled_when_other_keys_are_broadcast(spark):
    def make_skewed_df(value_col: str, n_rows: int):
        return spark.range(n_rows).select(
            F.greatest("id", F.lit(3_999)).alias("key"), F.col("id").alias(value_col)
        )

    # The hot key's rows are contiguous, and the overall join fan-out is low.
    joined_df = tiled_join(
        make_skewed_df("left_value", 2_000_000),
        make_skewed_df("right_value", 10_000),
        ["key"],
    )
    assert joined_df.count() == 4_000**2 + 6_000
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "n_words, limit, n_days", [(12, "0.8", 1), (20, "0.8", 1), (9, "0.5", 5)]
)
def test_groups_near_duplicates_with_linear_comparison_count(
    spark, monkeypatch, n_words, limit, n_days
):
    comparison_counts = []
    original_verified = grouping._verified

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(
            pairs_df.select("node", "neighbour").distinct().count()
        )
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(grouping, "_verified", count_and_verify)
    base_tokens = WORDS[:n_words]
    variants = [
        (
            n,
            [*base_tokens[: n % n_words], f"new{n}", *base_tokens[n % n_words + 1 :]],
            n % n_days,
        )
        for n in range(3_000)
    ]
    nodes_df = create_literal_df(
        spark, variants, "node int, tokens array<string>, day int"
    )
    edges_df = materialize(
        grouping.build_spanning_edges(nodes_df, Fraction(limit), max_days_apart=3)
    )
    assert edges_df.count() < 2 * len(variants) and sum(comparison_counts) < 25 * len(
        variants
    )
    # Variants edited at different positions share all but two words, which is below the threshold for 12-word texts.
    n_groups = n_words if n_words == 12 else 1
    actual = group_by_label(
        to_sorted_rows(connected_components(nodes_df, edges_df), "node", "component")
    )
    assert actual == group_by_label((n, n % n_groups) for n in range(len(variants)))


@pytest.mark.parametrize("copies_per_block", [7, 1000])
def test_repeat_rows(spark, copies_per_block):
    copies = {"a": 1, "b": 7, "c": 8, "d": 700}
    df = create_literal_df(spark, copies.items(), "name string, copies long")
    repeated_df = repeat_rows(df, F.col("copies"), 700, copies_per_block)
    assert Counter(name for name, _ in to_sorted_rows(repeated_df)) == copies
    assert (largest_partition_share(repeated_df) < 0.25) == (copies_per_block == 7)


@pytest.mark.parametrize("limit", [0.1, 0.3, 0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, limit):
    rng = Random(limit)

    def make_token_lists() -> list[list[str]]:
        sizes = rng.choices([0, 1, 2, 3, 4, 5, 8, 12, 20, 24, 25, 26, 31, 50], k=120)
        return [
            rng.sample(WORDS[: size + rng.choice([1, 3, 12])], size) for size in sizes
        ]

    left = make_token_lists()
    right = make_token_lists()
    scores = {
        (i, j): len({*left_tokens} & {*right_tokens})
        / len({*left_tokens, *right_tokens})
        for (i, left_tokens), (j, right_tokens) in product(
            enumerate(left), enumerate(right)
        )
        if left_tokens and right_tokens
    }
    actual_df = similarity_join(
        create_literal_df(spark, enumerate(left), "i int, tokens array<string>"),
        create_literal_df(spark, enumerate(right), "j int, tokens array<string>"),
        limit,
    )
    expected = [(*pair, score) for pair, score in scores.items() if score >= limit]
    assert to_sorted_rows(actual_df, "i", "j", "similarity") == expected


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, 70) for n in range(70, 110)]
        + [(120, 121), (121, 120)]
    )
    components_df = connected_components(
        spark.range(125).toDF("node"),
        create_literal_df(spark, edges, "node long, neighbour long"),
    )
    assert group_by_label(
        to_sorted_rows(components_df, "node", "component")
    ) == brute_force_components(range(125), edges)


def test_story_clusters_match_brute_force_components(spark):
    rng = Random(3)
    sizes = rng.choices([1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 12], k=250)
    trends = {
        (" ".join(rng.sample(WORDS[:16], size)), day(rng.randrange(60)))
        for size in sizes
    }

    def is_linked(left: tuple, right: tuple) -> bool:
        left_words = set(left[0].split())
        right_words = set(right[0].split())
        return abs((left[1] - right[1]).days) <= 3 and 2 * len(
            left_words & right_words
        ) >= len(left_words | right_words)

    expected = brute_force_components(
        trends, [pair for pair in product(trends, trends) if is_linked(*pair)]
    )
    schema = "query string, trend_onset_date date, peak_impressions long"
    stories = to_sorted_rows(
        cluster_stories(
            create_literal_df(spark, [(*trend, 50) for trend in trends], schema)
        )
    )
    assert group_by_label((row[:2], row[2:4]) for row in stories) == expected
    assert {row[2:4] for row in stories} == {
        min(story, key=lambda trend: trend[::-1]) for story in expected
    }


@pytest.mark.parametrize("leaders_per_pass", [1, 4, 100])
def test_assignments_match_sequential_greedy_selection(spark, leaders_per_pass):
    rng = Random(5)
    trends = [
        (rng.sample(WORDS, rng.randint(1, 3)), rng.choice([50, 100, 150]))
        for _ in range(70)
    ]
    uncovered, expected = trends, []
    for _ in range(12):
        gains = {
            word: sum(peak for words, peak in uncovered if word in words)
            for word in WORDS
        }
        best_word = max(WORDS, key=gains.get)
        expected.append((len(expected) + 1, best_word, gains[best_word]))
        uncovered = [trend for trend in uncovered if best_word not in trend[0]]
    trend_rows = [(" ".join(words), peak) for words, peak in trends]
    trends_df = create_literal_df(
        spark, trend_rows, "query string, peak_impressions long"
    )
    assert (
        to_sorted_rows(
            plan_assignments(trends_df, 12, leaders_per_pass),
            "pick_no",
            "token",
            "gain",
        )
        == expected
    )


def test_running_total_carries_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = {"hot": list(range(300)), "cold": [5, 6]}
    df = create_literal_df(
        session,
        [(name, n) for name in values for n in values[name]],
        "name string, n long",
    )
    totals_df = with_running_total(
        df, "so_far", F.col("n"), [F.desc("n")], within=["name"]
    )
    expected = [
        (name, *pair)
        for name, ns in values.items()
        for pair in zip(ns[::-1], accumulate(ns[::-1]))
    ]
    assert to_sorted_rows(totals_df) == sorted(expected)


def test_prefilter_drops_long_headlines_sharing_only_a_common_word(spark):
    trend_rows = [(f"city {word}", day(0)) for word in WORDS]
    trends_df = create_literal_df(
        spark, trend_rows, "query string, trend_onset_date date"
    )
    headlines = [
        (word, moment(), ["city", word, *"council votes new budget plan".split()])
        for word in WORDS
    ]
    schema = "article_id string, publish_date timestamp, tokens array<string>"
    articles_df = create_literal_df(
        spark, [*headlines, ("short", moment(), ["city"])], schema
    )
    assert prefilter_keyword_pairs(
        trends_df, articles_df, SETTINGS.match
    ).count() == 2 * len(WORDS)
    expected_df = find_match_candidates(trends_df, articles_df, SETTINGS.match).filter(
        "match_score >= 0.15"
    )
    assert_same_table(
        find_keyword_matches(trends_df, articles_df, SETTINGS.match), expected_df
    )
