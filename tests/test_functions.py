"""Edge case tests for column expressions."""

import re
from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from gapscout import Publication
from gapscout.functions import coverage, csv_lines, numbers, text, times
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string") -> list:
        df = create_literal_df(
            spark, enumerate(values), f"place int, value {data_type}"
        )
        return [
            value
            for _, value in to_sorted_rows(
                df.select("place", column_fn(F.col("value")))
            )
        ]

    return apply


def test_keywords_are_whole_ascii_words_excluding_stop_words(evaluate):
    cases = {
        "The Otters beat the Herons": ["otters", "beat", "herons"],
        "Émile café covid19 foo_bar don't u.s. state-of-the-art x 2026 ab": [
            "don",
            "state",
            "art",
            "ab",
        ],
        "theater THE Theater there": ["theater", "there"],
        "cafe\u0301s ab² \U0001d400bc": ["cafe"],
        "the of": [],
        "": [],
        None: [],
    }
    assert evaluate(text.keywords, cases) == list(cases.values())


def test_keywords_match_reference_tokenizer_on_random_text(evaluate):
    rng = Random(7)
    fragments = [
        *"abAB _-9é'İΣ🙂\n\u0301\U0001d400",
        "the",
        "an",
        "and",
        "its",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]

    def tokenize(value: str) -> set[str]:
        tokens = re.findall(r"\w+", value.lower())
        return {
            token
            for token in tokens
            if token.isascii() and token.isalpha() and len(token) > 1
        } - set(text.STOP_WORDS)

    assert list(map(set, evaluate(text.keywords, texts))) == list(map(tokenize, texts))


def test_keywords_does_not_truncate_long_text(evaluate):
    assert evaluate(text.keywords, ["the " * 100_000 + "ending"]) == [["ending"]]


def test_jaccard(evaluate):
    cases = {"otters win": 1.0, "herons": 0.0, "otters lose": 1 / 3, "": 0.0}
    scores = evaluate(
        lambda value: text.jaccard(text.keywords(value), F.lit(["win", "otters"])),
        cases,
    )
    assert scores == list(cases.values())
    assert evaluate(
        lambda value: text.jaccard(text.keywords(value), text.keywords(value)), [""]
    ) == [0.0]


def test_normalized_trims_only_leading_and_trailing_unicode_whitespace(evaluate):
    assert evaluate(text.normalized, ["\xa0\t A  B\u3000\n", "\u200bA", None]) == [
        "a  b",
        "\u200ba",
        None,
    ]


def test_url_parsing(evaluate):
    urls = ["HTTPS://A.Example/x?u=http://b/#c", "http://a#b/c", "a/b", "x:///y"]
    assert evaluate(text.site_of, urls) == ["a.example", "a", "", ""]
    assert evaluate(text.bare_url, urls) == [
        "HTTPS://A.Example/x",
        "http://a",
        "a/b",
        "x:///y",
    ]


def test_iso_timestamps_are_parsed_as_utc(evaluate):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:15.5": datetime(2025, 3, 9, 2, 30, 15, 500_000),
        "2025-03-09T02:30:15.12345699999Z": datetime(2025, 3, 9, 2, 30, 15, 123_456),
        "2025-03-09T02:30+05:30": datetime(2025, 3, 8, 21),
        "2025-03-09T23:30:00-00:45": datetime(2025, 3, 10, 0, 15),
    }
    assert evaluate(times.parse_iso_instant, cases) == list(cases.values())


def test_invalid_or_unsupported_timestamps_parse_to_null(evaluate):
    texts = [
        None,
        "",
        "today",
        "2025",
        "2025-3-9",
        "03/09/2025",
        "2025-02-30",
        "0000-00-00",
        " 2025-03-09",
    ]
    texts += [
        f"2025-03-09{suffix}"
        for suffix in ("\n", "Z", "+01:00", "T24:00", "T10", "T10:00:60", "T10:00+0100")
    ]
    assert evaluate(times.parse_iso_instant, texts) == [None] * len(texts)


def test_utc_date_floors_before_and_after_epoch(evaluate):
    dates = evaluate(
        lambda micros: times.utc_date(F.timestamp_micros(micros)),
        [-1, 0, 86_399_999_999],
        "long",
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_division_rounds_half_to_even(evaluate):
    dividends = range(-1000, 1000)
    rounded = evaluate(
        lambda value: numbers.divide_and_round(value, 200, 2), dividends, "long"
    )
    assert rounded == [float(round(Fraction(value, 200), 2)) for value in dividends]
    dividends = [*range(200), 2**63 - 1, 2**63 - 23]
    rounded_longs = evaluate(
        lambda value: numbers.divide_and_round_to_long(value, 30), dividends, "long"
    )
    assert rounded_longs == [round(Fraction(value, 30)) for value in dividends]


def test_stored_scores_round_half_to_even(evaluate):
    midpoint_numerators = range(1, 2000, 2)
    rounded = evaluate(
        lambda value: F.bround(value / 2000, 3), midpoint_numerators, "long"
    )
    assert rounded == [
        float(round(Fraction(value, 2000), 3)) for value in midpoint_numerators
    ]


def test_truncates_decimal_strings_to_long(evaluate):
    cases = {
        "12": 12,
        "3.9": 3,
        "-3.9": -3,
        " +.5e1 ": 5,
        "7.": 7,
        "1e-999999999": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= dict.fromkeys(
        [str(2**63), "1e999999999", "1,234", "5%", "NaN", "1d", "0x1", "", None]
    )
    assert evaluate(
        lambda value: numbers.truncate_to_long(numbers.extract_decimal_string(value)),
        cases,
    ) == list(cases.values())


def test_splits_and_unquotes_csv_fields(evaluate):
    long_field = 'x""' * 50_000
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', "", ""],
        "": [""],
        '"a\nb",': ["a\nb", ""],
    }
    cases |= {f'"{long_field}"': ['x"' * 50_000]} | dict.fromkeys(
        ['"a', 'a"b', '"a"b', ' "a"']
    )
    fields = evaluate(
        lambda line: F.transform(csv_lines.split_fields(line), csv_lines.unquoted),
        cases,
    )
    assert fields == list(cases.values())


def test_gap_status_boundaries(evaluate):
    bounds_by_status = {
        "ahead_of_trend": [-168, -72.01],
        "proactive": [-72, -24.01],
        "same_day_before": [-24, -0.01],
        "within_24h": [0, 24],
        "within_3_days": [24.01, 72],
        "within_week": [72.01, 168],
        "late": [168.01, 336],
        "no_coverage": [None],
    }
    cases = {
        hours: status for status, bounds in bounds_by_status.items() for hours in bounds
    }
    assert evaluate(coverage.gap_status, cases, "double") == list(cases.values())


def test_yes_answer_is_detected_by_prefix(evaluate):
    cases = dict.fromkeys([" Yes, it does.", "YES", "\nyes", "Yesterday"], True)
    cases |= dict.fromkeys(["no", "**Yes**", "", None], False)
    assert evaluate(
        lambda value: coverage.answer_starts_with(value, "yes"), cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("location", "clause"), [("Port 100%", " based in Port 100%"), ("", "")]
)
def test_prompt_interpolates_values_verbatim(spark, location, clause):
    schema = "query string, headline string, primary_section string"
    pair_df = create_literal_df(spark, [("it's %s", '"{x}"\n', "News")], schema)
    assert to_sorted_rows(
        pair_df.select(coverage.classifier_prompt(Publication("Joe's Post", location)))
    ) == [
        (
            f"Joe's Post is a news publication{clause}. A reader searched for \"it's %s\". Did Joe's Post publish "
            'an article specifically about this topic?\nHeadline: ""{x}"\n"\nSection: News\nAnswer yes or no.',
        )
    ]
