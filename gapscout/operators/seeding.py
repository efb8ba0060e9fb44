"""Generate daily facts from an export that only has totals per query.

The totals are distributed evenly across dates, which alone would never produce a spike. The top queries are
therefore boosted on the most recent dates, so that a run shows whether the newsroom covered them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import divide_and_round, divide_and_round_to_long
from gapscout.functions.times import timestamp_lit
from gapscout.operators.repeat import repeat_rows
from gapscout.schemas import SEARCH_FACTS
from gapscout.settings import SeedRule, Settings


def first_boosted_date(lines_per_date: Mapping[date, int], rule: SeedRule) -> date:
    """Return the first date to boost, counting duplicate dates. Raise ``ValueError`` if there are too few dates."""
    n_dates = 0
    for day in sorted(lines_per_date, reverse=True):
        n_dates += lines_per_date[day]
        if n_dates >= rule.boosted_dates:
            return day
    raise ValueError(
        f"the export spans {n_dates} dates, but seeding needs {rule.boosted_dates}"
    )


def select_boosted_lines(totals: DataFrame, rule: SeedRule) -> DataFrame:
    """Return the lines with the most impressions, breaking ties by file order."""
    return totals.orderBy(F.desc("impressions"), "line_no").limit(rule.boosted_queries)


def seed_facts(
    totals: DataFrame, lines_per_date: Mapping[date, int], settings: Settings
) -> DataFrame:
    """Generate one fact row for each combination of a valid line of ``totals`` and a line of the chart export."""
    rule = settings.seed
    boost_start_date = first_boosted_date(lines_per_date, rule)
    n_dates = sum(lines_per_date.values())
    boosted_queries = (
        select_boosted_lines(totals, rule)
        .select("query", F.lit(True).alias("boosted"))
        .distinct()
    )
    daily_averages = totals.join(
        F.broadcast(boosted_queries), "query", "left"
    ).withColumns(
        {
            "clicks": F.greatest(
                divide_and_round_to_long(F.col("clicks"), n_dates), F.lit(0)
            ),
            "impressions": F.greatest(
                divide_and_round_to_long(F.col("impressions"), n_dates), F.lit(1)
            ),
        }
    )
    date_counts = F.map_from_arrays(
        F.lit(list(lines_per_date)), F.lit(list(lines_per_date.values()))
    )
    daily_rows = daily_averages.select(
        "*", F.explode(date_counts).alias("search_date", "n_lines")
    )
    boost_factor = F.when(
        F.col("boosted") & (F.col("search_date") >= boost_start_date), rule.boost_factor
    ).otherwise(1)
    facts = repeat_rows(
        daily_rows, F.col("n_lines"), max(lines_per_date.values())
    ).withColumns(
        {
            "page": F.lit(rule.page),
            "clicks": F.col("clicks") * boost_factor,
            "impressions": F.col("impressions") * boost_factor,
            "ctr": divide_and_round(F.col("clicks"), F.col("impressions"), 4),
            "ingested_at": timestamp_lit(settings.run_time),
        }
    )
    return facts.select(*SEARCH_FACTS.names)
