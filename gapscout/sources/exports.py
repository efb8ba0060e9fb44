"""Parsers for the two files of a CSV export: per-query totals, and the chart data that gives their date range.

Both are represented as rows of ``line_no`` and ``line``. The row with the lowest ``line_no`` is the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.functions.csv_lines import split_fields, unquoted
from gapscout.functions.numbers import extract_decimal_string, truncate_to_long
from gapscout.functions.text import normalized, strip
from gapscout.functions.times import parse_iso_date
from gapscout.sources.brands import flag_brand_searches

# Fields of the totals file, mapped by position because the header names depend on the export's language.
_QUERY_FIELDS = ("query", "clicks", "impressions", "ctr", "avg_position")


def read_export_lines(spark: SparkSession, csv_file: str) -> DataFrame:
    """Read one CSV file as lines. ``line_no`` increases in file order but is not consecutive."""
    lines = spark.read.text(csv_file)
    return lines.select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def parse_query_totals(lines: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Parse each line after the header into a row with a ``status`` of ok, brand, blank or malformed.

    Non-numeric metrics default to 0. All parsed fields of a malformed line are null.
    """
    # Use a separate projection for each step so that Spark evaluates it only once per line.
    split_df = _drop_header(lines).select(
        "line_no", split_fields("line").alias("fields")
    )
    is_well_formed = F.array_size("fields") == len(_QUERY_FIELDS)
    fields_df = split_df.withColumns(
        {
            name: F.when(is_well_formed, unquoted(F.get("fields", index)))
            for index, name in enumerate(_QUERY_FIELDS)
        }
    )
    cleaned_df = fields_df.select(
        "line_no",
        normalized("query").alias("query"),
        *(
            extract_decimal_string(F.col(name)).alias(name)
            for name in ("clicks", "impressions", "avg_position")
        ),
    )
    position = F.col("avg_position")
    metrics = {
        "clicks": truncate_to_long(F.col("clicks")),
        "impressions": truncate_to_long(F.col("impressions")),
        "avg_position": F.when(
            truncate_to_long(position).isNotNull(), position.cast("double")
        ),
    }
    zero_unless_malformed = F.when(F.col("query").isNotNull(), 0)
    parsed_df = cleaned_df.withColumns(
        {
            name: F.coalesce(value, zero_unless_malformed)
            for name, value in metrics.items()
        }
    )
    status = (
        F.when(F.col("query").isNull(), "malformed")
        .when(F.col("query") == "", "blank")
        .when(F.col("is_brand"), "brand")
        .otherwise("ok")
    )
    flagged_df = flag_brand_searches(parsed_df, brand_terms, F.col("query"))
    return flagged_df.withColumn("status", status).drop("is_brand")


def parse_chart_dates(lines: DataFrame) -> DataFrame:
    """Return one row per valid ``search_date`` in the chart's date field, with its line count as ``n_lines``."""
    dates = (
        _drop_header(lines)
        .select(parse_iso_date(_extract_date_field(lines)).alias("search_date"))
        .dropna()
    )
    return dates.groupBy("search_date").agg(F.count("*").alias("n_lines"))


def parse_chart_records(records: DataFrame) -> DataFrame:
    """Parse the ``search_date`` of each record after the header, with a ``status`` of ok or no_date.

    Accepts the date formats that spreadsheets write: YYYY-M-D, YYYY/M/D or M/D/YYYY, with optional zero padding.
    """
    year_first = F.regexp_replace(
        strip(_extract_date_field(records)), r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3/$1/$2"
    )
    date_str = F.regexp_extract(year_first, r"\A(?!0000)\d{4}([-/])\d\d?\1\d\d?\z", 0)
    search_date = F.translate(date_str, "/", "-").try_cast("date").alias("search_date")
    dated_df = _drop_header(records).select("line_no", search_date)
    return dated_df.withColumn(
        "status", F.when(F.col("search_date").isNull(), "no_date").otherwise("ok")
    )


def _extract_date_field(lines: DataFrame) -> Column:
    header_names = F.transform(
        split_fields(F.min_by("line", "line_no")),
        lambda name: normalized(unquoted(name)),
    )
    date_index = lines.agg(
        F.array_position(header_names, "date").cast("int") - 1
    ).scalar()
    return unquoted(F.get(split_fields("line"), date_index))


def _drop_header(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > lines.agg(F.min("line_no")).scalar())
