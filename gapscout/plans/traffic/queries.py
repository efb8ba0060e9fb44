"""Search traffic breakdowns that provide context for trends."""

from pyspark.sql import DataFrame, SparkSession

from gapscout.operators.routing import propagate_sections
from gapscout.plans.snapshot import Snapshot
from gapscout.reports import breakdowns


def query_section_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a newsroom section to every search query with clicks."""
    data = Snapshot(spark, folder)
    return propagate_sections(
        data.facts(), data.read("cms_articles"), data.read("brand_terms")
    )


def traffic_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by site, section and week, including all subtotals and the grand total."""
    data = Snapshot(spark, folder)
    return breakdowns.traffic_subtotals(data.facts(), data.read("cms_articles"))


def traffic_drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each site's impressions by section, and each section's impressions by page."""
    data = Snapshot(spark, folder)
    return breakdowns.build_traffic_drill_down(data.facts(), data.read("cms_articles"))


def approx_site_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of search queries shared by each pair of sites per month."""
    return breakdowns.estimate_site_overlap(Snapshot(spark, folder).facts())


def page_parameter_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic to campaign, feed and other tagged URLs by URL parameter."""
    return breakdowns.aggregate_url_parameter_traffic(Snapshot(spark, folder).facts())


def approx_reach_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct search query and page counts for every subtotal of site, section and week."""
    data = Snapshot(spark, folder)
    return breakdowns.estimate_reach_subtotals(data.facts(), data.read("cms_articles"))


def approx_query_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of search queries each site retains, gains and loses week over week."""
    return breakdowns.estimate_query_turnover(Snapshot(spark, folder).facts())
