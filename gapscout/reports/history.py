"""Reports on stored results across runs. A run is identified by the UTC date of ``calculated_at``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.coverage import is_covered
from gapscout.functions.times import hours_since, timestamp_lit, utc_date
from gapscout.operators.as_of import as_of_join
from gapscout.operators.ranking import with_running_total
from gapscout.operators.skew import lookup_join
from gapscout.operators.verdicts import NEVER_ASKED, parse_verdict_log
from gapscout.schemas import MATCH_KEY, QUESTION_KEY, TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import Settings

_ABSENT = "absent"


def with_run_date(results: DataFrame) -> DataFrame:
    return results.withColumn("run_date", utc_date("calculated_at"))


def get_latest_trend_rows(dated_results: DataFrame) -> DataFrame:
    """Return the rows from each trend's latest ``run_date``. Avoids a window, which would skew on large trends."""
    latest_runs = dated_results.groupBy(*TREND_KEY).agg(
        F.max("run_date").alias("run_date")
    )
    return lookup_join(
        dated_results, latest_runs, [*TREND_KEY, "run_date"], "left_semi"
    )


def summarize_gap_statuses(results: DataFrame) -> DataFrame:
    """Count rows and trends per run and gap status, with each status's share of the run's rows."""
    per_trend = (
        with_run_date(results).groupBy("run_date", "gap_status", *TREND_KEY).count()
    )
    summary = per_trend.groupBy("run_date", "gap_status").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_trends")
    )
    return summary.withColumn(
        "row_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("run_date")),
    )


def rank_open_gaps(results: DataFrame, settings: Settings) -> DataFrame:
    """Rank the recent trends that are still uncovered in the latest run by priority for the news desk."""
    dated_results = with_run_date(results)
    recent_results = dated_results.filter(
        F.col("trend_onset_date") >= settings.first_open_gap_date
    )
    per_run = recent_results.groupBy(*TREND_KEY, "run_date").agg(
        F.bool_or(is_covered()).alias("covered"),
        F.bool_or(~is_covered()).alias("flagged"),
        F.max("peak_impressions").alias("peak_impressions"),
    )
    per_trend = (
        per_run.filter("flagged")
        .groupBy(*TREND_KEY)
        .agg(
            F.max("run_date").alias("last_flagged_date"),
            F.max_by("covered", "run_date").alias("covered"),
            F.max_by("peak_impressions", "run_date").alias("peak_impressions"),
            F.min("run_date").alias("first_flagged_date"),
            F.count("*").cast("int").alias("n_runs_flagged"),
        )
    )
    is_open = (F.col("last_flagged_date") == _latest_run_date(results)) & ~F.col(
        "covered"
    )
    gaps = per_trend.filter(is_open).select(
        *TREND_KEY,
        "peak_impressions",
        hours_since("trend_onset_date", timestamp_lit(settings.run_time))
        .cast("long")
        .alias("hours_since_onset"),
        "first_flagged_date",
        "n_runs_flagged",
    )
    priority_order = [
        F.desc("trend_onset_date"),
        F.desc("peak_impressions"),
        F.asc("query"),
    ]
    return with_running_total(gaps, "desk_rank", F.lit(1), priority_order)


def find_run_to_run_changes(results: DataFrame) -> DataFrame:
    """Return each trend's state transitions (absent, covered, uncovered) between consecutive runs.

    The history is never densified with absent runs. Instead, each run containing the trend emits the transition
    into that run, plus a transition to absent if the trend is missing from the next run.
    """
    state = (
        F.when(F.bool_or(is_covered()), "covered").otherwise("uncovered").alias("state")
    )
    states = with_run_date(results).groupBy(*TREND_KEY, "run_date").agg(state)
    runs = F.broadcast(_number_runs(results))
    trend_window = Window.partitionBy(*TREND_KEY).orderBy("run_no")
    run_no = F.col("run_no")
    state_history = states.join(runs, "run_date").withColumns(
        {
            "state_before": F.when(
                F.lag(run_no).over(trend_window) == run_no - 1,
                F.lag("state").over(trend_window),
            ).otherwise(_ABSENT),
            "stays": F.lead(run_no).over(trend_window).eqNullSafe(run_no + 1),
        }
    )

    def build_transition(
        effective_run_no: Column, old_state: Column, new_state: Column
    ) -> Column:
        return F.struct(
            effective_run_no.alias("run_no"),
            old_state.alias("old_state"),
            new_state.alias("new_state"),
        )

    entry_transition = build_transition(run_no, F.col("state_before"), F.col("state"))
    exit_transition = F.when(
        ~F.col("stays"), build_transition(run_no + 1, F.col("state"), F.lit(_ABSENT))
    )
    transitions = state_history.select(
        *TREND_KEY, F.inline(F.array(entry_transition, exit_transition))
    )
    changes = transitions.filter(
        (F.col("old_state") != F.col("new_state")) & (run_no > 0)
    )
    return changes.join(runs, "run_no").select(
        *TREND_KEY, "run_date", "previous_run_date", "old_state", "new_state"
    )


def match_periods(results: DataFrame) -> DataFrame:
    """Return one row per match and streak of consecutive runs containing it (gaps and islands)."""
    matches = with_run_date(results).filter(
        is_covered() & F.col("article_id").isNotNull()
    )
    per_run = matches.groupBy(*MATCH_KEY, "run_date").agg(
        F.max("match_score").alias("match_score")
    )
    period_id = F.col("run_no") - F.row_number().over(
        Window.partitionBy(*MATCH_KEY).orderBy("run_no")
    )
    with_period_id = per_run.join(
        F.broadcast(_number_runs(results)), "run_date"
    ).withColumn("period", period_id)
    periods = with_period_id.groupBy(*MATCH_KEY, "period").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count("*").cast("int").alias("n_runs"),
        F.max("match_score").alias("best_score"),
        F.bool_or("is_latest").alias("is_current"),
    )
    return periods.drop("period")


def get_match_verdicts(results: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each stored match with its answer and ``verdict`` as of ``calculated_at``, and its ``current_verdict``.

    An answer is valid from its timestamp (inclusive) until the next answer for the same query and article, so a
    failed call supersedes earlier answers. Timestamp ties are broken by the highest answer ID.
    """
    matches = results.filter(is_covered() & F.col("article_id").isNotNull()).select(
        *MATCH_KEY, "calculated_at"
    )
    distinct_matches = materialize(matches.distinct())
    return as_of_join(
        distinct_matches,
        parse_verdict_log(answers),
        QUESTION_KEY,
        "calculated_at",
        ["answered_at", "answer_id"],
    ).select(
        *distinct_matches.columns,
        "in_force.answer_id",
        "in_force.answered_at",
        F.coalesce("in_force.verdict", F.lit(NEVER_ASKED)).alias("verdict"),
        F.coalesce("latest.verdict", F.lit(NEVER_ASKED)).alias("current_verdict"),
    )


def _latest_run_date(results: DataFrame) -> Column:
    return results.agg(utc_date(F.max("calculated_at"))).scalar()


def _number_runs(results: DataFrame) -> DataFrame:
    """Number the runs in date order. The result has at most one row per date, so it is safe to broadcast."""
    run_dates = with_run_date(results).select("run_date").distinct()
    calendar = run_dates.agg(F.sort_array(F.collect_list("run_date")).alias("dates"))
    return calendar.select(
        "dates", F.posexplode("dates").alias("run_no", "run_date")
    ).select(
        "run_no",
        "run_date",
        F.get("dates", F.col("run_no") - 1).alias("previous_run_date"),
        (F.col("run_no") == F.size("dates") - 1).alias("is_latest"),
    )
