"""Data quality checks on stored facts and results, and reconciliation between sources."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import gap_status, is_covered
from gapscout.functions.numbers import total
from gapscout.functions.text import normalized
from gapscout.functions.times import hours_since, utc_date
from gapscout.operators.skew import aggregate_high_cardinality
from gapscout.schemas import FACT_KEY
from gapscout.settings import Settings
from gapscout.sources import api_responses

# Stored gaps are rounded to 0.1 hours, so allow a rounding error of half that.
_GAP_TOLERANCE_HOURS = 0.051


def compute_fact_quality_by_date(facts: DataFrame, settings: Settings) -> DataFrame:
    """Count duplicate, null, invalid and late-arriving rows per date. Backfill dates without rows are zero-filled."""
    clicks = F.col("clicks")
    impressions = F.col("impressions")
    lag_days = F.datediff(utc_date("ingested_at"), "search_date")
    checks = {
        "n_rows": F.lit(True),
        "n_null": clicks.isNull() | impressions.isNull(),
        "n_impossible": (clicks < 0) | (impressions < 0) | (clicks > impressions),
        "n_late": lag_days > settings.load.reporting_lag_days,
        "n_measured": impressions.isNotNull(),
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    per_key = aggregate_high_cardinality(
        facts, FACT_KEY, lambda df: df.groupBy(*FACT_KEY).agg(*count_exprs)
    )
    first_date, last_date = settings.load_dates(backfill=True)
    offsets = facts.sparkSession.range(
        0, (last_date - first_date) // timedelta(days=1) + 1, numPartitions=1
    )
    date_spine = offsets.select(
        F.date_add(F.lit(first_date), F.col("id").cast("int")).alias("search_date")
    )
    return (
        per_key.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("search_date")
        .agg(
            total("n_rows").alias("n_rows"),
            total(F.col("n_rows") - 1).alias("n_surplus"),
            *(total(name).alias(name) for name in ("n_null", "n_impossible", "n_late")),
            (total("n_measured") > 0).alias("observed"),
        )
    )


def find_fact_restatements(facts: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Find the keys that would be added, removed or changed by reloading each stored date's latest valid pull."""
    pulls = api_responses.get_latest_valid_pulls(
        api_responses.audit_pulls(parsed_responses)
    )
    # Safe to collect (one row per date). Literal dates can be pushed down so the facts scan skips other dates.
    pulled_dates = [
        search_date for (search_date,) in pulls.select("search_date").collect()
    ]
    stored_facts = facts.filter(F.col("search_date").isin(pulled_dates))
    restating_pulls = pulls.join(
        stored_facts.select("search_date").distinct(), "search_date", "left_semi"
    )
    versions = {
        "old": stored_facts,
        "new": api_responses.get_rows_for_pulls(parsed_responses, restating_pulls),
    }
    old_facts, new_facts = (
        df.select(
            *FACT_KEY,
            *(
                F.coalesce(name, F.lit(0)).alias(f"{version}_{name}")
                for name in ("clicks", "impressions")
            ),
        )
        for version, df in versions.items()
    )
    measures = ["old_clicks", "old_impressions", "new_clicks", "new_impressions"]
    combined = old_facts.unionByName(new_facts, allowMissingColumns=True)
    totals = combined.groupBy(*FACT_KEY).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    change_kind = (
        F.when(F.col("old_clicks").isNull(), "added")
        .when(F.col("new_clicks").isNull(), "removed")
        .when(F.col("old_clicks") != F.col("new_clicks"), "changed")
        .when(F.col("old_impressions") != F.col("new_impressions"), "changed")
    )
    return totals.select(*FACT_KEY, change_kind.alias("change_kind"), *measures).dropna(
        subset="change_kind"
    )


def reconcile_export(
    export_totals: DataFrame, chart_dates: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare impressions per query between the export and the facts for the export's dates."""
    export_impressions = export_totals.select(
        "query", F.col("impressions").alias("export_impressions")
    )
    # The chart has one row per date, so it is safe to broadcast.
    fact_impressions = facts.join(
        F.broadcast(chart_dates), "search_date", "left_semi"
    ).select(
        normalized("query").alias("query"),
        F.coalesce("impressions", F.lit(0)).alias("fact_impressions"),
    )
    combined = export_impressions.unionByName(
        fact_impressions, allowMissingColumns=True
    )
    totals = combined.groupBy("query").agg(
        *(
            F.sum(name).alias(name)
            for name in ("export_impressions", "fact_impressions")
        )
    )
    status = (
        F.when(F.col("fact_impressions").isNull(), "export_only")
        .when(F.col("export_impressions").isNull(), "facts_only")
        .when(F.col("export_impressions") == F.col("fact_impressions"), "equal")
        .otherwise("differs")
    )
    # Drop blank queries and malformed lines after aggregating; filtering earlier would parse all text twice.
    return totals.withColumn("status", F.when(F.col("query") != "", status)).dropna(
        subset="status"
    )


def audit_results(results: DataFrame) -> DataFrame:
    """Count the stored gap rows per run that are duplicated, incomplete or inconsistent with their own dates."""
    distinct_rows = results.groupBy(*results.columns).agg(F.count("*").alias("copies"))
    is_incomplete = (
        F.col("article_id").isNull()
        | F.col("publish_date").isNull()
        | F.col("gap_hours").isNull()
    )
    is_complete_match = is_covered() & ~is_incomplete
    expected_gap_hours = hours_since("trend_onset_date", "publish_date")
    violations = {
        "n_incomplete": is_covered() & is_incomplete,
        "n_wrong_gap": is_complete_match
        & (F.abs(F.col("gap_hours") - expected_gap_hours) > _GAP_TOLERANCE_HOURS),
        "n_wrong_status": is_complete_match
        & (F.col("gap_status") != gap_status(expected_gap_hours)),
    }
    return distinct_rows.groupBy(utc_date("calculated_at").alias("run_date")).agg(
        total("copies").alias("n_rows"),
        total(F.col("copies") - 1).alias("n_surplus"),
        *(
            total(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in violations.items()
        ),
    )
