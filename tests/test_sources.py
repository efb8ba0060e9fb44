"""Tests for reading and parsing inputs. The malformed responses and lines are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.sources import api_responses, articles, exports
from gapscout.sources.folder import TableFolder
from gapscout.sources.inputs import read_input
from tests.comparing import to_sorted_rows
from tests.rows import SETTINGS, article, body, create_df, moment, make_response


@pytest.fixture
def parse(spark):
    return lambda responses: api_responses.parse_responses(
        create_df(spark, schemas.API_RESPONSES, responses)
    )


def make_body_with_row(fields_json: str) -> str:
    return '{"rows": [{"keys": ["q", "p"]}, {%s}]}' % fields_json


def test_response_rows_are_typed_and_numbered(parse):
    payload = make_body_with_row(
        r'"keys": ["caf\u00e9\n", "12", 5], "clicks": -3.9, "impressions": 9223372036854775807, '
        '"ctr": null, "position": 1e1, "other": [true]'
    )
    exploded_df = api_responses.explode_response_rows(
        parse([make_response(1, payload, start_row=50)] * 2)
    )
    assert to_sorted_rows(
        exploded_df.drop("response_id", "search_date", "pulled_at")
    ) == [
        (50, "q", "p", 0, 0, 0.0, 0.0),
        (51, "café\n", "12", -3, 2**63 - 1, 0.0, 10.0),
    ]


def test_any_malformed_value_marks_entire_response_unreadable(parse):
    readable = ["{}", ' {"rows": null}\n', '{"rows": [], "corrupt": 1}']
    unreadable = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "<html>",
        "{} x",
        "{},{}",
        "{}]}",
        "{'rows': []}",
        '{"rows": [',
    ]
    unreadable += [
        '{"rows": {}}',
        '{"rows": ""}',
        '{"rows": [null]}',
        '{"rows": [[]]}',
        make_body_with_row(""),
    ]
    unreadable += [
        make_body_with_row(f'"keys": {keys}')
        for keys in ('["q"]', '[null, "p"]', '["q", 1]', '"q"', '[{}, "p"]')
    ]
    unreadable += [
        make_body_with_row(f'"keys": ["q", "p"], "{metric}": {value}')
        for metric in ("clicks", "ctr")
        for value in ('"3"', "true", "1e19", "NaN", '"NaN"', "[1]")
    ]
    parsed_df = parse(
        [
            make_response(response_id, payload)
            for response_id, payload in enumerate(readable + unreadable)
        ]
    )
    expected = [
        (response_id, response_id < len(readable), 0)
        for response_id in range(len(readable + unreadable))
    ]
    assert to_sorted_rows(parsed_df, "response_id", "readable", "n_rows") == expected


def test_keys_must_be_strings_but_may_contain_json_literals(parse):
    values = [
        "0",
        "-12",
        "1.50",
        "2E+3",
        "1e999",
        "-1e999",
        "9" * 30,
        "true",
        "false",
        "null",
        "[]",
        '{ "a": 1 }',
    ]
    keys = [
        key_json
        for value in values
        for key_json in (json.dumps(value), value, f" {value} ")
    ]
    bodies = [
        make_body_with_row(f'"keys": {pair}')
        for key in keys
        for pair in (f'[{key},"p"]', f'["q",{key}]')
    ]
    parsed_df = parse(
        [
            make_response(response_id, payload)
            for response_id, payload in enumerate(bodies)
        ]
    )
    expected = [key.startswith('"') for key in keys for _ in range(2)]
    assert to_sorted_rows(parsed_df, "response_id", "readable") == list(
        enumerate(expected)
    )


def test_body_cannot_collide_with_or_spoof_end_marker(parse):
    bodies = [
        '{"rows":[{"keys":["a","b"]}],"end_of_body":"x"}',
        '{"rows":[{"keys":["a","b",{"x":1,"x":2}]}]}',
        '{"rows":[{"keys":["a","b"]}]},{"end_of_body":true}]} junk',
        json.dumps({"rows": [{"keys": '["a","b"]'}]}),
    ]
    parsed_df = parse(
        [
            make_response(response_id, payload)
            for response_id, payload in enumerate(bodies)
        ]
    )
    assert to_sorted_rows(parsed_df, "response_id", "readable") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_pull_is_ok_only_if_pagination_is_complete_for_every_site(parse):
    full = body("a", "b")
    partial = body("a")
    empty = body()
    pulls = [
        ("ok", [("x", 0, full), ("x", 2, partial), ("y", 0, empty)]),
        ("ok", [("x", 0, body("a", "b", "c")), ("x", 2, empty)]),
        ("empty", [("x", 0, empty)]),
        ("incomplete", [("x", 0, full)]),
        ("incomplete", [("x", 2, partial)]),
        ("incomplete", [("x", 0, full), ("x", 4, partial)]),
        ("incomplete", [("x", 0, partial), ("x", 2, partial)]),
        ("incomplete", [("x", 0, partial), ("x", 0, partial)]),
        ("incomplete", [("x", 0, full), ("y", 2, partial)]),
        ("unreadable", [("x", 0, full), ("x", 2, None)]),
    ]
    responses = [
        make_response(
            10 * pull_index + page_index,
            payload,
            pulled_at=moment(pull_index),
            site_url=site,
            start_row=start_row,
        )
        for pull_index, (_, pages) in enumerate(pulls)
        for page_index, (site, start_row, payload) in enumerate(pages)
    ]
    audit_rows = to_sorted_rows(
        api_responses.audit_pulls(parse(responses)), "pulled_at", "status"
    )
    assert [status for _, status in audit_rows] == [status for status, _ in pulls]


def test_export_files_are_parsed_by_column_position_in_line_order(spark, tmp_path):
    csv_lines = [
        "Suche,K,I,R,P",
        '" Storm, Harbor",3.9,"1,234",5%,2.5',
        "null,1,2,,",
        "Gazette,1,1,,1",
        " ,1,1,,1",
        "x",
    ]
    (tmp_path / "totals.csv").write_bytes("\r\n".join(csv_lines).encode("utf-8-sig"))
    (tmp_path / "chart.csv").write_text(
        "Clicks, Date \n1,2025-06-02\n1,2025-06-01\n1,2025-06-02\n\n1,June\n"
    )
    brand_terms_df = create_df(spark, schemas.BRAND_TERMS, [{"term": "gazette"}])
    totals_df = exports.parse_query_totals(
        exports.read_export_lines(spark, str(tmp_path / "totals.csv")), brand_terms_df
    )
    assert [row[1:] for row in to_sorted_rows(totals_df)] == [
        ("storm, harbor", 3, 0, 2.5, "ok"),
        ("null", 1, 2, 0.0, "ok"),
        ("gazette", 1, 1, 1.0, "brand"),
        ("", 1, 1, 1.0, "blank"),
        (None, None, None, None, "malformed"),
    ]
    dates_df = exports.parse_chart_dates(
        exports.read_export_lines(spark, str(tmp_path / "chart.csv"))
    )
    assert to_sorted_rows(dates_df) == [(date(2025, 6, 1), 1), (date(2025, 6, 2), 2)]


def test_every_article_is_eligible_or_has_exclusion_reason(spark, caplog):
    rows = [
        article("lower case section", "", primary_section="weather"),
        article("oldest", "A", "2025-03-02T19:00-05:00"),
        article("not_published", None, None, published_status=None),
        article("unreadable_date", "A", "soon"),
        article("too_old", "A", "2025-03-02T23:59:59Z"),
        article("no_section", "A", primary_section=None),
        article("evergreen", "A", primary_section="Weather"),
        article("no_headline", None),
    ]
    cms_df = create_df(spark, schemas.CMS_ARTICLES, rows)
    assert to_sorted_rows(
        articles.eligible_articles(cms_df, SETTINGS), "article_id"
    ) == [("lower case section",), ("oldest",)]
    expected_reasons = sorted(
        (row["article_id"], row["article_id"]) for row in rows[2:]
    )
    assert (
        to_sorted_rows(
            articles.get_excluded_articles(cms_df, SETTINGS), "article_id", "reason"
        )
        == expected_reasons
    )
    assert articles.report_unreadable_dates(cms_df) == 2
    assert "2 articles have an unreadable date" in caplog.text


def test_reads_catalog_table_with_timestamp_typed_dates(spark):
    cms_df = create_df(spark, schemas.CMS_ARTICLES, [article("a", "A")])
    cms_df.withColumn("display_date", F.lit(moment(hours=5))).createOrReplaceTempView(
        "typed_articles"
    )
    eligible_df = articles.eligible_articles(
        read_input(spark, "table:typed_articles", schemas.CMS_ARTICLES), SETTINGS
    )
    assert to_sorted_rows(eligible_df, "publish_date") == [(datetime(2025, 6, 10, 5),)]


def test_reads_responses_from_json_lines(spark, tmp_path):
    (tmp_path / "landed.json").write_text(
        json.dumps(
            make_response(1, body("storm")), default=lambda value: value.isoformat()
        )
    )
    responses_df = read_input(spark, f"json:{tmp_path}", schemas.API_RESPONSES)
    exploded_df = api_responses.explode_response_rows(
        api_responses.parse_responses(responses_df)
    )
    assert to_sorted_rows(exploded_df, "search_date", "pulled_at", "query") == [
        (date(2025, 6, 28), datetime(2025, 7, 1), "storm")
    ]


def test_missing_facts_table_returns_empty_df_and_warns(spark, tmp_path, caplog):
    facts_df = TableFolder(spark, str(tmp_path)).facts()
    assert (facts_df.count(), facts_df.columns) == (0, schemas.SEARCH_FACTS.names)
    assert "does not exist" in caplog.text
