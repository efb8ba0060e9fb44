"""Publish stored results to the warehouse that serves dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.times import utc_date
from gapscout.settings import Settings
from gapscout.sinks import views
from gapscout.sinks.warehouse import Warehouse


def publish_results(target: Warehouse, results: DataFrame, settings: Settings) -> None:
    """Overwrite the results table in ``target``, using its catalog and format, and create both views."""
    views.open_results_table(target, settings).replace_all(results)


def count_published_rows(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Open the warehouse's results table and return row counts by ``run_date`` for the table and both views."""
    published_dfs = {
        "n_rows": views.open_results_table(warehouse, settings).read(),
        "n_best_match": warehouse.view(views.BEST_MATCH),
        "n_not_covered": warehouse.view(views.NOT_COVERED),
    }
    run_date = utc_date("calculated_at").alias("run_date")
    results_df, best_match_df, not_covered_df = (
        df.select(run_date, F.lit(name).alias("part"))
        for name, df in published_dfs.items()
    )
    count_exprs = (
        F.count_if(F.col("part") == name).alias(name) for name in published_dfs
    )
    return (
        results_df.union(best_match_df)
        .union(not_covered_df)
        .groupBy("run_date")
        .agg(*count_exprs)
    )
