"""Search traffic breakdowns by site, section, week and URL query parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import bare_url, site_of
from gapscout.functions.times import week_start
from gapscout.functions.urls import parse_query_params
from gapscout.operators.overlap import (
    estimate_pairwise_overlap,
    build_sketches,
    estimate_turnover,
)
from gapscout.operators.skew import sparse_left_join
from gapscout.operators.subtotals import (
    GroupingSets,
    cube,
    build_drill_down,
    compute_approx_subtotals,
    compute_subtotals,
)
from gapscout.operators.trends import traffic_totals
from gapscout.scratch import materialize

TRAFFIC_DIMENSIONS = ("site", "primary_section", "week_start")


def traffic_subtotals(
    facts: DataFrame,
    cms: DataFrame,
    grouping_sets: GroupingSets = cube(TRAFFIC_DIMENSIONS),
) -> DataFrame:
    """Aggregate row count, clicks, impressions and distinct queries over ``grouping_sets`` of site, section and week.

    Each page takes the minimum section (by code point) of the articles at its URL, regardless of status, so no fact
    is double-counted. The site is null for pages without a host, and the section is null for non-article pages.
    """
    enriched_facts = _with_traffic_dimensions(facts, cms).withColumn(
        "week_start", week_start("search_date")
    )
    return compute_subtotals(
        enriched_facts,
        TRAFFIC_DIMENSIONS,
        grouping_sets,
        ["clicks", "impressions"],
        {"n_queries": F.lower("query")},
    )


def estimate_reach_subtotals(
    facts: DataFrame,
    cms: DataFrame,
    grouping_sets: GroupingSets = cube(TRAFFIC_DIMENSIONS),
) -> DataFrame:
    """Return the rows of :func:`traffic_subtotals` with approximate distinct counts of queries and canonical URLs."""
    enriched_facts = _with_traffic_dimensions(facts, cms).withColumn(
        "week_start", week_start("search_date")
    )
    distinct_cols = {"n_queries": F.lower("query"), "n_pages": F.col("canonical_url")}
    return compute_approx_subtotals(
        enriched_facts,
        TRAFFIC_DIMENSIONS,
        grouping_sets,
        ["clicks", "impressions"],
        distinct_cols,
    )


def build_traffic_drill_down(facts: DataFrame, cms: DataFrame) -> DataFrame:
    """Build a site, section and canonical URL hierarchy with each node's rank and share by impressions.

    Sites and sections are assigned as in :func:`traffic_subtotals`.
    """
    hierarchy = ["site", "primary_section", "canonical_url"]
    return build_drill_down(
        _with_traffic_dimensions(facts, cms),
        hierarchy,
        ["clicks", "impressions"],
        by="impressions",
    )


def estimate_site_overlap(facts: DataFrame) -> DataFrame:
    """Estimate distinct queries per month and pair of active sites: for each site, their union and intersection."""
    monthly_queries = facts.select(
        F.trunc("search_date", "month").alias("month_start"),
        _site().alias("site"),
        "query",
    )
    sketches = build_sketches(
        monthly_queries, ["month_start", "site"], F.lower("query")
    )
    column_renames = {
        "other": "other_site",
        "n_own": "n_queries",
        "n_other": "n_other_queries",
    }
    return estimate_pairwise_overlap(
        sketches, ["month_start"], "site"
    ).withColumnsRenamed(column_renames)


def estimate_query_turnover(facts: DataFrame) -> DataFrame:
    """Estimate retained, reactivated, new and churned queries for each site and week with facts.

    Pages without a host are grouped under a null site.
    """
    weekly_queries = facts.select(
        _site().alias("site"), week_start("search_date").alias("week_start"), "query"
    )
    turnover = estimate_turnover(
        build_sketches(weekly_queries, ["site", "week_start"], F.lower("query")),
        ["site"],
        "week_start",
    )
    return turnover.withColumnsRenamed(
        {"previous": "previous_week_start", "n_members": "n_queries"}
    )


def aggregate_url_parameter_traffic(facts: DataFrame) -> DataFrame:
    """Aggregate row count, distinct canonical URLs and traffic by URL parameter name and value.

    Facts are pre-aggregated by URL so that each URL is parsed only once.
    """
    facts_with_params = facts.filter(F.col("page").contains("?"))
    page_totals = facts_with_params.groupBy("page").agg(
        F.count("*").alias("n_rows"), *traffic_totals()
    )
    exploded_params = page_totals.select(
        "*", F.explode(parse_query_params("page")).alias("param_name", "param_value")
    )
    return exploded_params.groupBy("param_name", "param_value").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(bare_url("page")).alias("n_pages"),
        *traffic_totals()
    )


def _with_traffic_dimensions(facts: DataFrame, cms: DataFrame) -> DataFrame:
    sections = (
        cms.select("canonical_url", "primary_section").dropna().groupBy("canonical_url")
    )
    sections = materialize(
        sections.agg(F.min("primary_section").alias("primary_section"))
    )
    dimension_cols = {"site": _site(), "canonical_url": bare_url("page")}
    return sparse_left_join(
        facts.withColumns(dimension_cols), sections, "canonical_url"
    )


def _site() -> Column:
    return F.nullif(site_of("page"), F.lit(""))
