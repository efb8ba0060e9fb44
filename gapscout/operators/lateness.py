"""Measure how far rows arrive behind a stream's watermark by replaying their arrival times.

The watermark is a running maximum over all rows. Rows are first aggregated by arrival time and event date, and the
maximum is propagated across range partitions, so no single task processes the whole stream or one large load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.operators.ranking import with_running_max, with_running_totals
from gapscout.scratch import materialize


def compute_lateness_profile(
    df: DataFrame, date_col: str, arrival_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``days_behind``, with ``n_rows`` and the totals of ``sum_cols`` (nulls count as 0).

    A row's lateness is the number of days from its ``date_col`` to the latest date that arrived strictly before it,
    or 0 if none is later. ``later_n_rows`` and a ``later_`` column for each sum total the rows with greater lateness,
    which a watermark delay of ``days_behind`` would drop. Rows with a null date or arrival time don't advance the
    watermark, and are totalled in a row whose other columns are null. Duplicates are counted, and empty input gives
    an empty result.
    """
    measures = ["n_rows", *sum_cols]
    arrival_totals = df.groupBy(
        F.col(arrival_col).alias("_arrival"), F.col(date_col).alias("_day")
    )
    arrival_totals = materialize(
        arrival_totals.agg(
            F.count("*").alias("n_rows"),
            *(total(name).alias(name) for name in sum_cols),
        )
    )
    watermarks = (
        arrival_totals.groupBy("_arrival").agg(F.max("_day").alias("_mark")).dropna()
    )
    # Nulls sort first, so the rows of each arrival time precede the watermark update they trigger.
    sort_order = [F.col("_arrival"), F.col("_mark"), F.col("_day")]
    timeline = with_running_max(
        arrival_totals.unionByName(watermarks, allowMissingColumns=True),
        "_newest",
        F.col("_mark"),
        sort_order,
    )

    days_behind = F.when(
        F.col("_arrival").isNotNull(), F.datediff(F.greatest("_newest", "_day"), "_day")
    )
    histogram = timeline.filter(F.col("_mark").isNull()).groupBy(
        days_behind.alias("days_behind")
    )
    histogram = materialize(
        histogram.agg(*(total(name).alias(name) for name in measures))
    )
    inclusive_totals = with_running_totals(
        histogram.dropna(),
        {f"later_{name}": F.col(name) for name in measures},
        [F.desc("days_behind")],
    )
    exclusive_totals = inclusive_totals.withColumns(
        {f"later_{name}": F.col(f"later_{name}") - F.col(name) for name in measures}
    )
    return exclusive_totals.unionByName(
        histogram.filter(F.col("days_behind").isNull()), allowMissingColumns=True
    )
