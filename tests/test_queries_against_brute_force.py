"""Compare iterative and approximate queries with brute-force Python on the sample and edge-case datasets."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from gapscout.plans.learning.queries import expected_ctr_curve, missed_click_value
from gapscout.plans.matching.queries import gap_assignment_plan
from gapscout.plans.statements import load_statement
from gapscout.plans.traffic.queries import query_section_propagation
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_folder) -> str:
    return str(odd_folder if request.param == "odd" else data_root / "sf0.01")


@pytest.fixture
def select(folder):
    return lambda sql: to_sorted_rows(run_sql(folder, sql))


def test_section_propagation(spark, folder, select):
    brand_terms = {term for (term,) in select("FROM brand_terms")}
    clicks = select(
        "SELECT lower(query), page, sum(clicks)::BIGINT FROM search_daily WHERE clicks > 0 GROUP BY ALL"
    )
    click_edges = [edge for edge in clicks if edge[0].strip() not in brand_terms]
    page_sections = dict(
        select(
            "SELECT canonical_url, min(primary_section) FROM cms_articles GROUP BY 1"
        )
    )

    def infer_new_labels(edges, labels: dict, neighbour_labels: dict) -> dict:
        votes = defaultdict(Counter)
        for node, neighbour, weight in edges:
            if labels.get(node) is None and neighbour_labels.get(neighbour) is not None:
                votes[node][neighbour_labels[neighbour]] += weight
        return {
            node: max(sorted(label_weights), key=label_weights.get)
            for node, label_weights in votes.items()
        }

    query_sections, steps = {}, {}
    for step in count(1):
        new_labels = infer_new_labels(click_edges, query_sections, page_sections)
        if not new_labels:
            break
        query_sections |= new_labels
        steps |= dict.fromkeys(new_labels, step)
        page_sections |= infer_new_labels(
            [(page, query, weight) for query, page, weight in click_edges],
            page_sections,
            query_sections,
        )
    expected = [
        (query, query_sections.get(query), steps.get(query))
        for query in sorted({edge[0] for edge in click_edges})
    ]
    assert to_sorted_rows(query_section_propagation(spark, folder)) == expected


def test_assignment_plan(spark, folder, select):
    open_gaps = select(
        f"""SELECT trend.peak_impressions, tokens FROM ({load_statement("trends_with_keywords")}) AS trend
        JOIN ({load_statement("keyword_gap_run")}) USING (query, trend_onset_date) WHERE gap_status = 'no_coverage'"""
    )
    total_demand = sum(peak for peak, _ in open_gaps)
    expected = []
    while open_gaps and len(expected) < 20:
        gains = sum(
            (Counter(dict.fromkeys(tokens, peak)) for peak, tokens in open_gaps),
            Counter(),
        )
        best_token = max(sorted(gains), key=gains.get)
        n_before, open_gaps = len(open_gaps), [
            trend for trend in open_gaps if best_token not in trend[1]
        ]
        covered_demand = total_demand - sum(peak for peak, _ in open_gaps)
        expected.append(
            (
                len(expected) + 1,
                best_token,
                n_before - len(open_gaps),
                gains[best_token],
                covered_demand / total_demand,
            )
        )
    assert len(expected) > 3
    assert to_sorted_rows(gap_assignment_plan(spark, folder)) == expected


def test_ctr_curve_and_missed_click_value(spark, folder, select):
    buckets = select(
        """SELECT least(floor(avg_position), 100)::INTEGER, sum(clicks)::BIGINT, sum(impressions)::BIGINT
        FROM search_daily
        WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions AND isfinite(avg_position) AND avg_position >= 1
        GROUP BY 1"""
    )

    def compute_pooled_ctr(first: int, last: int) -> float:
        _, clicks, impressions = map(sum, zip(*buckets[first : last + 1]))
        return clicks / impressions

    indices = range(len(buckets))
    isotonic_fit = [
        min(
            max(compute_pooled_ctr(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]
    curve = to_sorted_rows(expected_ctr_curve(spark, folder))
    assert [row[:3] for row in curve] == buckets
    assert [row[3] for row in curve] == pytest.approx(isotonic_fit, rel=1e-12)

    position_3_ctr = next(
        ctr for bucket, ctr in zip(buckets, isotonic_fit) if bucket[0] >= 3
    )
    missed_trends = select(
        f"""SELECT query, trend_onset_date, sum(impressions)::BIGINT, sum(ifnull(clicks, 0))::BIGINT
        FROM ({load_statement("facts_of_trends")})
            SEMI JOIN ({load_statement("uncovered_trends")}) USING (query, trend_onset_date)
        GROUP BY ALL"""
    )
    expected = [
        (*trend_key, pytest.approx(max(0, impressions * position_3_ctr - clicks)))
        for *trend_key, impressions, clicks in missed_trends
    ]
    assert (
        to_sorted_rows(
            missed_click_value(spark, folder),
            "query",
            "trend_onset_date",
            "missed_clicks",
        )
        == expected
    )
