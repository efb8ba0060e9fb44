"""Generate a small random snapshot of schema-valid edge cases. All data quality issues in it are synthetic."""

import json
import math
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

from gapscout.sources.folder import TABLE_SCHEMAS
from tests.rows import (
    answer,
    article,
    make_fact,
    make_lines,
    make_response,
    result,
    write_parquet,
)

WORDS = "harbor storm mayor derby clinic tunnel bakery museum senate lease orchard relay".split()
SEARCHES = [
    *(
        "harbor storm",
        "storm harbor",
        "harbor storms",
        "harbor  storm",
        " harbor storm",
        "harbour storm",
    ),
    *(
        "mayor",
        "mayor's lease",
        "derby relay",
        "the derby",
        "clinic tunnel bakery",
        'museum, "senate"',
        "orchard",
    ),
    *(
        "2025",
        "the of",
        "",
        "a",
        "café",
        "cafe",
        "caf🙂",
        "шторм",
        "штор",
        "100% {relay}",
        "gazette",
        "gazette\xa0",
    ),
    *(" ".join(WORDS), " ".join(WORDS[1:]), " ".join(WORDS[:7]), "x" * 300, "x" * 301),
]
SECTIONS = ["News", "News", "News", "Sports", "Sports", "weather", "Weather", "", None]
STATUSES = ["within_24h", "late", "proactive", "no_coverage", "No_Coverage", "mystery"]
FIRST_DATE = date(2025, 3, 22)
N_DATES = 104


def write_edge_case_snapshot(folder: Path, seed: int) -> Path:
    rng = Random(seed)
    tables = {
        "search_daily": _generate_facts(rng),
        "cms_articles": _articles(rng),
        "model_answers": _generate_answers(rng),
        "gap_history": _generate_results(rng),
        "api_responses": _generate_responses(rng),
        "export_queries": _generate_export_lines(rng),
        "export_chart": make_lines(
            'Clicks," DATE "',
            *(f"1,2025-06-{n:02d}" for n in [*range(1, 23), 22, 5, 31]),
            "",
            "1,2025-6-1",
            "x",
        ),
        "brand_terms": [{"term": "gazette"}, {"term": "unused"}],
    }
    tables["gap_history"] += _generate_results_for_articles(
        Random(seed), tables["cms_articles"]
    )
    for name, rows in tables.items():
        has_unique_key = name in (
            "model_answers",
            "export_queries",
            "export_chart",
            "brand_terms",
        )
        output_rows = (
            rows if has_unique_key else rows + rng.sample(rows, len(rows) // 15)
        )
        write_parquet(
            folder / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            rng.sample(output_rows, len(output_rows)),
        )
    return folder


def write_empty_snapshot(folder: Path) -> Path:
    for name, schema in TABLE_SCHEMAS.items():
        chart_lines = make_lines("date", "2025-06-01", "2025-06-02", "2025-06-03")
        write_parquet(
            folder / f"{name}.parquet",
            schema,
            chart_lines if name == "export_chart" else [],
        )
    return folder


def _at(day: date, **delta: float) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(**delta)


def _generate_page_url(rng: Random) -> str:
    host = rng.choice(
        [
            "https://news.example",
            "https://news.example",
            "HTTP://Other.Example",
            "no-scheme",
            "x://",
        ]
    )
    return f"{host}/A{rng.randrange(150)}{rng.choice(['', '', '?a=b://c', '#top?'])}"


def _generate_facts(rng: Random) -> list[dict]:
    rows = []
    for query in SEARCHES:
        baseline = rng.choice([0, 8, 17, 25])
        spike_days_left = 0
        for offset in range(N_DATES):
            spike_days_left = (
                rng.randint(1, 6) if rng.random() < 0.08 else spike_days_left - 1
            )
            day = FIRST_DATE + timedelta(days=offset)
            for _ in range(
                0
                if offset == 40 or (not baseline and spike_days_left < 1)
                else rng.choice([0, 1, 1, 1, 1, 2])
            ):
                valid_impressions = (
                    rng.choice([50, 75, 150, 400]) if spike_days_left > 0 else baseline
                )
                impressions = (
                    None
                    if offset == 61
                    else rng.choice([valid_impressions] * 17 + [0, -9, None])
                )
                lag_days = 11 if offset == 88 else rng.choice([3] * 9 + [3.5, 4, 20])
                overrides = {
                    "page": _generate_page_url(rng),
                    "clicks": rng.choice([0, 0, 1, 3, 30, -2, None]),
                    "avg_position": rng.choice(
                        [1.0, 2.5, 3.0, 7.9, 250.0, 0.5, math.nan, math.inf, None]
                    ),
                    "ingested_at": (
                        None
                        if offset != 88 and rng.random() < 0.05
                        else _at(day, days=lag_days)
                    ),
                }
                rows.append(
                    make_fact(
                        day,
                        rng.choice([query, query.upper()]),
                        impressions,
                        **overrides,
                    )
                )
    return rows


def _articles(rng: Random) -> list[dict]:
    rows = []
    for i in range(160):
        day = date(2025, 2, 27) + timedelta(days=rng.randrange(135))
        time_suffixes = [
            "",
            "T00:00Z",
            " 00:00:00.000001",
            "T13:03:00",
            "T23:59:59.9999999-05:00",
            "T01:09+05:30",
        ]
        published = rng.choice(
            [f"{day}{rng.choice(time_suffixes)}"] * 12
            + [None, "soon", "2025-02-30", f"{day}T24:00"]
        )
        words = rng.sample(WORDS, rng.choice([0, 1, 2, 3, 5, 11]))
        filler = [f"filler{chr(97 + n)}" for n in range(rng.choice([0, 0, 3, 15, 26]))]
        overrides = {
            "dek": rng.choice([None, "", " ".join(rng.sample(WORDS, 3))]),
            "url_slug": rng.choice([None, "", "-".join(rng.sample(WORDS, 2))]),
            "primary_section": rng.choice(SECTIONS),
            "canonical_url": rng.choice(
                [f"https://news.example/A{i}"] * 8 + ["https://news.example/A1", None]
            ),
            "published_status": rng.choice(
                ["PUBLISHED"] * 9 + ["published", "DRAFT", None]
            ),
        }
        headline = rng.choice(
            [" ".join(words + filler).title()] * 12 + [None, '%s "Mayor"\n{x}']
        )
        rows.append(
            article(f"{rng.choice('Aaé')}{i}", headline, published, **overrides)
        )
    return rows


def _generate_answers(rng: Random) -> list[dict]:
    texts = ["yes", "\u2003Yes.", "Yesterday", "**Yes**", "no", "\nNot so", "", None]
    return [
        answer(
            answer_id,
            rng.choice(SEARCHES[:10]),
            f"{rng.choice('Aaé')}{rng.randrange(160)}",
            rng.choice(texts),
            ok=rng.random() > 0.05,
            answered_at=_at(date(2025, 6, 1), hours=12 * rng.randrange(40)),
        )
        for answer_id in range(4000)
    ]


def _generate_results(rng: Random) -> list[dict]:
    rows = []
    for _ in range(700):
        onset = rng.choice(
            [date(2025, 6, 1), date(2025, 6, 16), date(2025, 6, 17), date(2025, 7, 3)]
        )
        calculated_at = _at(
            date(2025, 7, 1),
            days=-rng.choice([0, 1, 2, 4, 5]),
            hours=rng.choice([0, 6, 23.99]),
        )
        gap_hours = rng.choice([-72.0, -24.0, -0.0, 2.0, 24.0, 24.1, 200.0])
        match_fields = {
            "gap_hours": rng.choice(
                [gap_hours] * 6 + [gap_hours + 0.06, math.nan, -math.inf, None]
            ),
            "publish_date": rng.choice([_at(onset, hours=gap_hours)] * 9 + [None]),
            "match_score": rng.choice([0.1, 0.5, 0.5, 0.5, 1.0, math.nan]),
            "gap_status": rng.choice(STATUSES),
            "primary_section": rng.choice(SECTIONS),
            "author_bylines": rng.choice(
                ["Staff", "Ana,ana , Bo", "\xa0BO,,", "", None]
            ),
        }
        is_match = rng.random() < 0.6
        overrides = {
            "trend_onset_date": onset,
            "peak_impressions": rng.choice([60, 90]),
            **(match_fields if is_match else {}),
        }
        article_id = rng.choice(["A", "B", "b", "é", None]) if is_match else None
        rows.append(
            result(rng.choice(SEARCHES[:18]), calculated_at, article_id, **overrides)
        )
    return rows


def _generate_results_for_articles(rng: Random, articles: list[dict]) -> list[dict]:
    """Generate matches that reference CMS articles, backdating half into the time range of the model answers."""
    matches = [row for row in _generate_results(rng) if row["article_id"]]
    rows = [row | {"article_id": rng.choice(articles)["article_id"]} for row in matches]
    for row in rows[::2]:
        row["calculated_at"] -= timedelta(days=18)
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    def generate_api_row() -> dict:
        metrics = {
            "clicks": rng.choice([1, 3.9, -1.5, None]),
            "impressions": rng.choice([9, 900.0]),
            "ctr": 0.1,
        }
        sampled_metrics = {
            name: value for name, value in metrics.items() if rng.random() < 0.9
        }
        return {
            "keys": [rng.choice(SEARCHES), _generate_page_url(rng), 7],
            **sampled_metrics,
            "position": 2,
            "extra": {"rows": 1},
        }

    malformed_bodies = [
        None,
        "",
        "[]",
        "<html>",
        '{"rows":[{"keys":["a"',
        '{"rows":[{"keys":[1,"b"]}]}',
        '{"rows":{}}',
        "{} {}",
    ]
    rows = []
    for day in (
        date(2025, 3, 30),
        date(2025, 3, 31),
        date(2025, 5, 1),
        date(2025, 6, 20),
        date(2025, 6, 28),
    ):
        for pull_index in range(5):
            for site in rng.sample(["one", "One"], rng.randint(1, 2)):
                page_sizes = [3] * rng.randrange(3) + [rng.choice([0, 1, 2, 2, 2, 3])]
                for page_index, page_size in enumerate(page_sizes):
                    content = json.dumps(
                        {"rows": [generate_api_row() for _ in range(page_size)]}
                    )
                    start_row = 3 * page_index + rng.choice([0] * 20 + [1, -3])
                    overrides = {
                        "site_url": site,
                        "search_date": day,
                        "pulled_at": _at(day, hours=pull_index * (3 * pull_index + 2)),
                    }
                    content = (
                        rng.choice(malformed_bodies) if rng.random() < 0.08 else content
                    )
                    rows.append(
                        make_response(
                            len(rows),
                            content,
                            start_row=start_row,
                            row_limit=3,
                            **overrides,
                        )
                    )
    return rows


def _generate_export_lines(rng: Random) -> list[dict]:
    metric_values = [
        "60",
        "12",
        "36",
        "3.9",
        "-3.9",
        " 7 ",
        "+.5e3",
        "24E2",
        "2400",
        '"1,200"',
        "<10",
        "",
        "1e30",
        "nan",
    ]
    queries = [*SEARCHES, *WORDS, "null", "NaN", "\xa0"]
    quoted_queries = ['"' + query.replace('"', '""') + '"' for query in queries]
    well_formed = [
        ",".join([query, *rng.choices(metric_values, k=4)]) for query in quoted_queries
    ]
    malformed = ["", "a,1,2,3", "a,1,2,3,4,5", '"a,1,2,3,4', 'a"b,1,2,3,4']
    return make_lines("a,b,c,d,e", *well_formed, "Plain Mayor ,5,4800,,", *malformed)
