"""Parallel assembly of CSV lines into records, with support for multiline quoted fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.csv_lines import has_unclosed_quote
from gapscout.operators.ranking import with_running_max, with_running_total
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize


def assign_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add each line's record start (``first_line_no``) and whether the line ends inside quotes (``ends_open``).

    The input has ``line_no`` and ``line`` columns, and the header is always a single line. Every other line either
    resets the quote state to a fixed value, preserves it or toggles it. The state after any line can therefore be
    derived from the most recent reset and the number of toggles since.
    """
    (header_line_no,) = lines.agg(F.min("line_no")).first()
    is_body = F.col("line_no") > F.lit(header_line_no)
    open_from_unquoted = is_body & has_unclosed_quote("line")
    open_from_quoted = is_body & has_unclosed_quote(F.concat(F.lit('"'), "line"))
    if lines.filter(open_from_unquoted).isEmpty():
        return lines.withColumns(
            {"first_line_no": F.col("line_no"), "ends_open": F.lit(False)}
        )

    order_by = [F.col("line_no")]
    flagged_df = lines.withColumns(
        {
            "opens": open_from_unquoted.cast("int"),
            "decides": open_from_unquoted == open_from_quoted,
        }
    )
    toggle_flag = F.when(F.col("decides"), 0).otherwise(F.col("opens"))
    reset_state = F.when(
        F.col("decides"),
        F.struct("line_no", (F.col("opens") + F.col("n_flips")).alias("parity")),
    )
    state_df = with_running_max(
        with_running_total(flagged_df, "n_flips", toggle_flag, order_by),
        "decision",
        reset_state,
        order_by,
    )
    ends_open = (F.col("decision.parity") + F.col("n_flips")) % 2 == 1
    record_end_flag = (~F.col("ends_open")).cast("int")
    numbered_df = with_running_total(
        state_df.select(*lines.columns, ends_open.alias("ends_open")),
        "n",
        record_end_flag,
        order_by,
    )
    numbered_df = materialize(
        numbered_df.withColumn("record", F.col("n") - record_end_flag)
    )
    record_starts = numbered_df.groupBy("record").agg(
        F.min("line_no").alias("first_line_no")
    )
    return skew_join(numbered_df, record_starts, "record").select(
        *lines.columns, "first_line_no", "ends_open"
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the output of :func:`assign_record_boundaries` into one row per record.

    Each row has the record's first ``line_no``, its text as ``line``, and ``n_lines``. An unterminated record could
    span most of the file, so only the text of its first line is kept, which still parses as malformed.
    """
    unclosed_start = lines.agg(
        F.max_by(F.when(F.col("ends_open"), F.col("first_line_no")), "line_no")
    ).scalar()
    keep_line = (F.col("line_no") == F.col("first_line_no")) | ~F.col(
        "first_line_no"
    ).eqNullSafe(unclosed_start)
    parts_df = lines.withColumn("part", F.when(keep_line, F.struct("line_no", "line")))
    record_text = F.array_join(F.sort_array(F.collect_list("part"))["line"], "\n")
    by_record = parts_df.groupBy(F.col("first_line_no").alias("line_no"))
    return by_record.agg(record_text.alias("line"), F.count("*").alias("n_lines"))
