"""Tests for subtotals, sketch-based overlap estimates and URL query parameters. All URLs are synthetic."""

import re
from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.functions.urls import parse_query_params
from gapscout.operators import skew
from gapscout.operators.overlap import (
    merge_sketches,
    estimate_pairwise_overlap,
    build_sketches,
)
from gapscout.operators.subtotals import cube, rollup, compute_subtotals, total_level
from gapscout.plans.statements import load_statement
from gapscout.plans.traffic import queries
from gapscout.reports.breakdowns import (
    aggregate_url_parameter_traffic,
    estimate_site_overlap,
    traffic_subtotals,
)
from gapscout.sources.literals import create_literal_df
from tests.comparing import assert_same_table, to_sorted_rows, run_sql
from tests.metrics import count_shuffled_rows, count_output_rows
from tests.rows import ONSET, article, make_fact, create_df

DIMENSIONS = ("site", "desk", "week")
CELLS_SCHEMA = "site string, desk string, week int, reader int, clicks long"


@pytest.mark.parametrize(
    "levels",
    [
        cube(DIMENSIONS),
        rollup(DIMENSIONS),
        [("week", "site"), ("site", "week"), ("desk",)],
    ],
    ids=["cube", "rollup", "chosen"],
)
def test_subtotals_match_group_by_for_each_grouping_set(spark, levels):
    rng = Random(0)
    column_values = [
        ["a", "b", None],
        ["x", "", None],
        [1, 2, None],
        [*range(9), None],
        [1, -2, None],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(200)]
    groups = defaultdict(list)
    for grouping_set in set(map(frozenset, levels)):
        grouping_id = (
            4 * ("site" not in grouping_set)
            + 2 * ("desk" not in grouping_set)
            + ("week" not in grouping_set)
        )
        assert total_level(DIMENSIONS, grouping_set) == grouping_id
        for row in rows:
            groups[
                grouping_id,
                *(
                    value if name in grouping_set else None
                    for name, value in zip(DIMENSIONS, row)
                ),
            ].append(row)
    expected = {
        key: (
            len(group_rows),
            sum(row[4] or 0 for row in group_rows),
            len({row[3] for row in group_rows} - {None}),
        )
        for key, group_rows in groups.items()
    }
    subtotals_df = compute_subtotals(
        create_literal_df(spark, rows, CELLS_SCHEMA),
        DIMENSIONS,
        levels,
        ["clicks"],
        {"n": F.col("reader")},
    )
    assert sorted(map(tuple, subtotals_df.collect()), key=str) == sorted(
        (key + metrics for key, metrics in expected.items()), key=str
    )


def test_rows_are_pre_aggregated_before_expand(spark):
    df = create_literal_df(
        spark, [("a", "x", 1, reader % 5, 1) for reader in range(1_000)], CELLS_SCHEMA
    )
    subtotals_df = compute_subtotals(
        df, DIMENSIONS, cube(DIMENSIONS), ["clicks"], {"n": F.col("reader")}
    )
    assert {row[4:] for row in subtotals_df.collect()} == {(1_000, 1_000, 5)}
    assert count_output_rows(subtotals_df, "Expand") == 8 * 5


def test_distinct_values_are_not_shuffled_once_per_grouping_set(spark):
    df = spark.range(10_000).selectExpr(
        "id % 2 AS site", "id % 3 AS desk", "id % 5 AS week", "id AS reader"
    )
    subtotals_df = compute_subtotals(
        df, DIMENSIONS, cube(DIMENSIONS), distinct={"n": F.col("reader").cast("string")}
    )
    assert sum(row.n for row in subtotals_df.collect()) == 8 * 10_000
    assert count_shuffled_rows(subtotals_df) < 2.1 * 10_000


def test_distinct_counts_are_independent_per_column(spark):
    df = create_literal_df(
        spark,
        [("a", "x", 1, 1, 7), ("a", "y", 1, 1, 8), ("b", "x", 1, None, 8)],
        CELLS_SCHEMA,
    )
    subtotals_df = compute_subtotals(
        df,
        ["site"],
        rollup(["site"]),
        distinct={"n": F.col("reader"), "m": F.col("clicks")},
    )
    assert to_sorted_rows(subtotals_df) == [
        (0, "a", 2, 1, 2),
        (0, "b", 1, 0, 1),
        (1, None, 3, 1, 2),
    ]


def test_grouping_set_must_be_subset_of_dimensions(spark):
    with pytest.raises(ValueError, match="subsets"):
        compute_subtotals(
            create_literal_df(spark, [], CELLS_SCHEMA), DIMENSIONS, [("reader",)]
        )


def test_shared_url_counts_once_and_null_dimensions_differ_from_subtotals(spark):
    page = "https://News.example/a"
    article_specs = [
        ("a", "Sports", "PUBLISHED"),
        ("b", "Arts", "DRAFT"),
        ("c", None, "PUBLISHED"),
    ]
    articles = [
        article(
            article_id,
            "x",
            canonical_url=page,
            primary_section=section,
            published_status=status,
        )
        for article_id, section, status in article_specs
    ]
    facts = [
        make_fact(ONSET, "Storm", 5, page=f"{page}?a#b"),
        make_fact(ONSET, "storm", None, page="no-host"),
    ]
    subtotals_df = traffic_subtotals(
        create_df(spark, schemas.SEARCH_FACTS, facts),
        create_df(spark, schemas.CMS_ARTICLES, articles),
    )
    assert [row for row in to_sorted_rows(subtotals_df) if row[0] in (1, 7)] == [
        (1, None, None, None, 1, 0, 0, 1),
        (1, "news.example", "Arts", None, 1, 0, 5, 1),
        (7, None, None, None, 2, 0, 5, 1),
    ]


def test_unmatched_facts_are_not_shuffled_when_articles_exceed_broadcast_limit(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = [
        make_fact(ONSET, "storm", 1, page=f"https://news.example/{i}")
        for i in range(10_000)
    ]
    articles = [article(str(i), "x") for i in range(100)]
    input_dfs = create_df(session, schemas.SEARCH_FACTS, facts), create_df(
        session, schemas.CMS_ARTICLES, articles
    )
    broadcast_result = traffic_subtotals(*input_dfs).collect()
    monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", 0)
    subtotals_df = traffic_subtotals(*input_dfs)
    assert sorted(subtotals_df.collect(), key=str) == sorted(broadcast_result, key=str)
    assert count_shuffled_rows(subtotals_df) < 2_000


def test_empty_facts_produce_empty_reports(spark):
    facts_df = create_df(spark, schemas.SEARCH_FACTS, [])
    articles_df = create_df(spark, schemas.CMS_ARTICLES, [])
    for report_df in (
        traffic_subtotals(facts_df, articles_df),
        estimate_site_overlap(facts_df),
        aggregate_url_parameter_traffic(facts_df),
    ):
        assert report_df.isEmpty()


def test_overlap_is_exact_within_sketch_capacity(spark, data_root, odd_folder):
    for folder in (data_root / "sf0.01", odd_folder):
        expected = run_sql(folder, load_statement("exact_site_overlap"))
        assert len(expected)
        assert_same_table(queries.approx_site_overlap(spark, str(folder)), expected)


def test_merged_daily_sketch_error_is_within_two_percent_of_union_size(spark):
    id_ranges = {
        "a": (0, 900_000),
        "b": (600_000, 1_000_000),
        "c": (10, 900_000),
        "d": (-200_000, 0),
        "e": (0, 70),
    }
    members_df = create_literal_df(
        spark, [], "period int, site string, day long, id long"
    )
    for site, id_range in id_ranges.items():
        members_df = members_df.union(
            spark.range(*id_range).select(F.lit(1), F.lit(site), F.col("id") % 3, "id")
        )
    daily_df = build_sketches(members_df, ["period", "site", "day"], "id")
    overlaps = to_sorted_rows(
        estimate_pairwise_overlap(
            merge_sketches(daily_df.union(daily_df), ["period", "site"]),
            ["period"],
            "site",
        )
    )
    assert [row[1:3] for row in overlaps] == list(combinations(id_ranges, 2))
    for _, left, right, *estimates in overlaps:
        sizes = [id_ranges[site][1] - id_ranges[site][0] for site in (left, right)]
        n_shared = max(
            min(id_ranges[left][1], id_ranges[right][1])
            - max(id_ranges[left][0], id_ranges[right][0]),
            0,
        )
        assert estimates[:3] == pytest.approx([*sizes, sum(sizes) - n_shared], rel=0.02)
        assert (
            0
            <= estimates[3]
            == pytest.approx(n_shared, abs=0.02 * (sum(sizes) - n_shared))
        )


def test_site_pairs_are_distributed_across_partitions(spark):
    facts = [
        make_fact(date(2025, 6, 1), query, 1, page=f"x://{site}")
        for site in range(150)
        for query in ("", str(site))
    ]
    pairs = (
        estimate_site_overlap(create_df(spark, schemas.SEARCH_FACTS, facts))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(pairs) == 150 * 149 // 2 and {row[3:7] for row in pairs} == {
        (2, 2, 3, 1)
    }
    assert len({row.task for row in pairs}) > 4


def reference_url_parameters(url: str) -> dict:
    def url_decode(text: str) -> str:
        try:
            return (
                text
                if re.search("%(?![0-9A-Fa-f]{2})", text)
                else unquote_plus(text, errors="strict")
            )
        except UnicodeDecodeError:
            return text

    params = (
        param.partition("=")
        for param in url.partition("#")[0].partition("?")[2].split("&")
    )
    return {url_decode(name): url_decode(value) for name, _, value in params if name}


def test_query_params_match_strict_reference_decoder(spark, tmp_path):
    rng = Random(0)
    parts = [
        *"&&&===aab+ ?#%\né😀\ufffd",
        "%61",
        "%2B",
        "%26",
        "%2561",
        "%C3",
        "%A9",
        "%c3%a9",
        "%ef%BF%bd",
        "%00",
    ]
    parts += ["%ED%A0%80", "%C0%80", "%F0%9F%98%80", "%+1", "%-0", "%٤١", "%4"]
    urls = [
        "",
        "x",
        "x?",
        "x#?a=1",
        "x?a=1&a=2&%61=3&A=4",
        "x?=1&&b&c=&d==",
        "x?" + "&".join(map(str, range(400))),
    ]
    urls += [
        "x?" + "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3_000)
    ]
    parsed_df = create_literal_df(
        spark, [(url,) for url in [*urls, None]], "url string"
    ).select("url", parse_query_params("url"))
    assert dict(parsed_df.collect()) == {
        url: reference_url_parameters(url) for url in urls
    } | {None: None}

    facts_df = create_df(
        spark,
        schemas.SEARCH_FACTS,
        [make_fact(ONSET, "storm", 1, page=url) for url in urls],
    )
    facts_df.write.parquet(str(tmp_path / "search_daily.parquet"))
    assert_same_table(
        aggregate_url_parameter_traffic(facts_df),
        run_sql(tmp_path, load_statement("page_parameter_traffic")),
    )


def test_parameter_traffic_counts_duplicate_facts_and_distinct_base_urls(spark):
    pages = [
        "/a?src=feed",
        "/a?src=feed",
        "/a?x=1&src=feed#top",
        "/b?src=mail&src=feed",
        "/c#?src=feed",
        "/c",
    ]
    facts = [make_fact(ONSET, "storm", 10, page=page, clicks=None) for page in pages]
    assert to_sorted_rows(
        aggregate_url_parameter_traffic(create_df(spark, schemas.SEARCH_FACTS, facts))
    ) == [
        ("src", "feed", 4, 2, 0, 40),
        ("x", "1", 1, 1, 0, 10),
    ]
