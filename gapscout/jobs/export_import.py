"""Import both files of a CSV export into typed tables, accounting for every line. The fact table is not modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.sinks.warehouse import TableSpec, Warehouse
from gapscout.sources.csv_records import (
    merge_multiline_records,
    assign_record_boundaries,
)
from gapscout.sources.exports import parse_chart_records, parse_query_totals


def _build_line_table_spec(name: str, schema: StructType) -> TableSpec:
    return TableSpec(
        name, schema.add("line_no", LongType()).add("source", StringType()), ("source",)
    )


EXPORT_TOTALS = _build_line_table_spec(
    "export_totals",
    StructType()
    .add("query", StringType())
    .add("clicks", LongType())
    .add("impressions", LongType())
    .add("avg_position", DoubleType()),
)
EXPORT_DATES = _build_line_table_spec(
    "export_dates", StructType().add("search_date", DateType())
)
# Quarantine table for the raw lines of rejected records.
EXPORT_REJECTS = _build_line_table_spec(
    "export_rejects",
    StructType()
    .add("status", StringType())
    .add("first_line_no", LongType())
    .add("line", StringType()),
)


def import_export(
    warehouse: Warehouse,
    query_lines: DataFrame,
    chart_lines: DataFrame,
    brand_terms: DataFrame,
) -> DataFrame:
    """Overwrite the three export tables and return record statistics by ``source`` and ``status``."""
    lines = {
        "queries": assign_record_boundaries(query_lines),
        "chart": assign_record_boundaries(chart_lines),
    }
    records = {
        source: materialize(merge_multiline_records(lines_df))
        for source, lines_df in lines.items()
    }
    parsed = {
        "queries": parse_query_totals(records["queries"], brand_terms),
        "chart": parse_chart_records(records["chart"]),
    }
    validated_df = materialize(
        _union_sources(parsed).join(
            _union_sources(records).drop("line"), ["source", "line_no"]
        )
    )

    valid_df = validated_df.filter(F.col("status") == "ok")
    warehouse.table(EXPORT_TOTALS).replace_all(
        valid_df.filter(F.col("source") == "queries")
    )
    warehouse.table(EXPORT_DATES).replace_all(
        valid_df.filter(F.col("source") == "chart")
    )
    rejected_df = validated_df.filter(~F.col("status").isin("ok", "brand"))
    rejected_df = rejected_df.select(
        "source", "status", F.col("line_no").alias("first_line_no")
    )
    warehouse.table(EXPORT_REJECTS).replace_all(
        skew_join(_union_sources(lines), rejected_df, ["source", "first_line_no"])
    )

    return validated_df.groupBy("source", "status").agg(
        F.count("*").alias("n_records"),
        F.sum("n_lines").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.count_distinct(
            F.coalesce("query", F.col("search_date").cast("string"))
        ).alias("n_distinct"),
        F.min("search_date").alias("first_date"),
        F.max("search_date").alias("last_date"),
    )


def _union_sources(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    queries_df, chart_df = (
        df.withColumn("source", F.lit(source)) for source, df in dfs_by_source.items()
    )
    return queries_df.unionByName(chart_df, allowMissingColumns=True)
