"""Tests for importing complete CSV exports. The malformed lines are synthetic."""

import csv
from datetime import date
from itertools import pairwise
from random import Random

from gapscout import schemas
from gapscout.jobs.export_import import EXPORT_REJECTS, EXPORT_TOTALS, import_export
from gapscout.sinks.tables import FACTS
from gapscout.sources.csv_records import (
    merge_multiline_records,
    assign_record_boundaries,
)
from tests.comparing import to_sorted_rows
from tests.rows import create_df, make_lines


def test_import_summary_accounts_for_every_line(spark, warehouse):
    totals_lines = make_lines(
        "q,c,i,r,p",
        '"Two',
        'lines",1,2,,3',
        'x",1,2,,3',
        "Post,1,2,,3",
        " ,1,2,,3",
        '"open',
        "a,1,2,,3",
    )
    chart_lines = make_lines(
        "n, DATE ",
        "1,2025-6-1",
        '"2',
        '"," 06/02/2025"',
        "3,2025/06/2",
        "4,2025-6/3",
        "",
        "5,2/30/2025",
    )
    export_dfs = (
        create_df(spark, schemas.EXPORT_LINES, rows)
        for rows in (totals_lines, chart_lines)
    )
    assert to_sorted_rows(
        import_export(
            warehouse,
            *export_dfs,
            create_df(spark, schemas.BRAND_TERMS, [{"term": "post"}]),
        )
    ) == [
        ("chart", "no_date", 3, 3, 20, 0, None, None),
        ("chart", "ok", 3, 4, 12, 2, date(2025, 6, 1), date(2025, 6, 2)),
        ("queries", "blank", 1, 1, 20, 1, None, None),
        ("queries", "brand", 1, 1, 18, 1, None, None),
        ("queries", "malformed", 2, 3, 16, 0, None, None),
        ("queries", "ok", 1, 2, 12, 1, None, None),
    ]
    assert to_sorted_rows(warehouse.read(EXPORT_TOTALS), "query", "impressions") == [
        ("two\nlines", 2)
    ]
    rejects_df = warehouse.read(EXPORT_REJECTS).filter(
        "source = 'queries' AND first_line_no = 22"
    )
    assert to_sorted_rows(rejects_df, "line_no", "line") == [
        (22, '"open'),
        (24, "a,1,2,,3"),
    ]
    assert not warehouse.has(FACTS)


def test_record_boundaries_match_stdlib_csv_reader(spark):
    rng = Random(0)
    lines = [
        "header",
        *("".join(rng.choices('a,""', k=rng.randrange(5))) for _ in range(600)),
    ]
    reader = csv.reader(f"{line}\n" for line in lines)
    record_ends = [reader.line_num for _ in reader]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = merge_multiline_records(
        assign_record_boundaries(
            create_df(session, schemas.EXPORT_LINES, make_lines(*lines))
        )
    )
    expected = [
        (10 + 2 * start, end - start) for start, end in pairwise([0, *record_ends])
    ]
    assert to_sorted_rows(records_df, "line_no", "n_lines") == expected
