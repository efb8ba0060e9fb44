"""Route search queries to newsroom sections by label propagation over the query-page click graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import strip
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.sources.brands import flag_brand_searches


def propagate_sections(
    facts: DataFrame, cms: DataFrame, brand_terms: DataFrame
) -> DataFrame:
    """Label each clicked query with the first ``primary_section`` that propagates to it from the article pages.

    In each iteration, queries take the section with the most clicks among their labelled pages, and then
    pages do the same among their queries. ``round_no`` is the iteration that labelled the query; both
    columns are null for unreachable queries. The edges are materialized once, and each iteration joins them
    only with the frontier, the nodes labelled in the previous step.
    """
    edges = materialize(_build_click_edges(facts, brand_terms))
    page_frontier = materialize(_get_page_sections(cms).dropna())
    query_frontier = edges.select("query").limit(0)
    query_labels = edges.select("query")
    for iteration in count(1):
        # Any labelled neighbour of the frontier is in the previous frontier, so the anti join only needs that one.
        candidate_labels = _pick_section_by_weight(
            skew_join(edges, page_frontier, "page"),
            "query",
            "page_section",
            "primary_section",
        )
        query_frontier = materialize(
            candidate_labels.join(query_frontier, "query", "left_anti")
        )
        query_labels = query_labels.unionByName(
            query_frontier.withColumn("round_no", F.lit(iteration)),
            allowMissingColumns=True,
        )
        if query_frontier.isEmpty():
            return query_labels.groupBy("query").agg(
                *(F.max(name).alias(name) for name in ("primary_section", "round_no"))
            )
        labelled_edges = skew_join(edges, query_frontier, "query")
        candidate_labels = _pick_section_by_weight(
            labelled_edges, "page", "primary_section", "page_section"
        )
        page_frontier = materialize(
            candidate_labels.join(page_frontier, "page", "left_anti")
        )


def _build_click_edges(facts: DataFrame, brand_terms: DataFrame) -> DataFrame:
    clicked = facts.filter(F.col("clicks") > 0).withColumn("query", F.lower("query"))
    unbranded = flag_brand_searches(clicked, brand_terms, strip("query")).filter(
        ~F.col("is_brand")
    )
    return unbranded.groupBy("query", "page").agg(F.sum("clicks").alias("weight"))


def _get_page_sections(cms: DataFrame) -> DataFrame:
    return cms.groupBy(F.col("canonical_url").alias("page")).agg(
        F.min("primary_section").alias("page_section")
    )


def _pick_section_by_weight(
    edges: DataFrame, node_col: str, section_col: str, output_col: str
) -> DataFrame:
    votes = edges.groupBy(node_col, section_col).agg(F.sum("weight").alias("weight"))
    return votes.groupBy(node_col).agg(
        F.min(F.struct(-F.col("weight"), section_col))[section_col].alias(output_col)
    )
