"""Test periodic run detection against a brute-force scan of every period."""

import random
import re

import numpy as np
import pytest

from gapscout.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_runs,
    find_run_spans,
    with_collapsed_text,
)
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list[str], rule: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        min_matches = max(rule.min_words, rule.min_repeats * period) - period
        for match in re.finditer(
            b"\1+", (word_ids[:-period] == word_ids[period:]).tobytes()
        ):
            if len(match[0]) >= min_matches:
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def assert_matches_brute_force(
    spark, texts: list[str], rule: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple]:
    results = collapse_runs(
        create_documents_df(spark, list(enumerate(texts))), rule
    ).collect()
    assert len(results) == len(texts)
    for result in results:
        words = split(texts[result.doc_id])
        runs = brute_force_runs(words, rule)
        assert (result.n_words, result.runs, split(result.collapsed)) == (
            len(words),
            runs,
            remove_repeated_words(words, runs),
        )
    return [run for result in results for run in result.runs]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 12))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 6)[: rng.randint(2 * len(unit), 6 * len(unit))] + rng.choices(
        "abc", k=rng.randrange(3)
    )


@pytest.mark.parametrize(
    "rule",
    [
        PeriodicRunConfig(),
        PeriodicRunConfig(min_repeats=3, min_words=1),
        PeriodicRunConfig(5, 40),
    ],
)
def test_detects_nested_and_overlapping_runs_with_small_vocabulary(spark, rule):
    rng = random.Random(3)
    runs = assert_matches_brute_force(
        spark, [" ".join(generate_nested_repeats(rng, 3)) for _ in range(120)], rule
    )
    assert {min(run.period.bit_length(), 8) for run in runs} >= set(range(4, 9))


def test_detects_each_period_at_four_repeats_but_not_one_word_fewer(spark):
    rng, texts = random.Random(5), []
    for period in [*range(2, 70), 127, 128, 129, 255, 256, 1023, 1024]:
        # A repeating unit that is constant except for one word is the worst case for minimizers.
        for unit in (["x"] * (period - 1) + ["y"], [f"w{i}" for i in range(period)]):
            for length in (4 * period, 4 * period - 1):
                prefix, suffix = (["edge"] * rng.randrange(3) for _ in range(2))
                texts.append(
                    " ".join(
                        prefix + (unit * 5)[rng.randrange(period) :][:length] + suffix
                    )
                )
    assert {run.period for run in assert_matches_brute_force(spark, texts)} >= {
        *range(1, 70),
        1023,
        1024,
    }


def test_with_collapsed_text_preserves_rows_and_columns(spark, no_documents):
    documents_df = create_documents_df(
        spark, [(1, "go on " * 5 + "now"), *make_edge_case_rows()], clashing=True
    )
    cleaned_df = with_collapsed_text(documents_df)
    assert cleaned_df.columns == documents_df.columns and collect_multiset(
        cleaned_df.drop("text")
    ) == collect_multiset(documents_df.drop("text"))
    texts = collect_multiset(cleaned_df.select("doc_id", "text"))
    assert (1, "go on now") in texts and texts == collect_multiset(
        collapse_runs(documents_df).select("doc_id", "collapsed")
    )
    assert with_collapsed_text(no_documents).collect() == []


def test_handles_polynomial_hash_collisions_and_near_runs(spark):
    thue_morse = [str(i.bit_count() % 2) for i in range(2048)]
    previous, fibonacci = ["a"], ["a", "b"]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [" ".join(thue_morse * 3), " ".join(fibonacci)]
    assert assert_matches_brute_force(spark, texts, PeriodicRunConfig(min_repeats=3))


def test_sample_matches_brute_force(spark, sample):
    assert assert_matches_brute_force(
        spark, [row["text"] for row in read_sample_rows(sample)]
    )


def test_preserves_remaining_whitespace_and_compares_words_exactly(spark):
    texts = [
        "Menu\n\n" + "buy  now\n" * 5 + "\tThe énd ",
        "ha ha ha Ha ha ha",
        "ha\xa0ha " * 5,
        "ha ha ha",
        "ha ha ha",
    ]
    results = sorted(
        collapse_runs(
            create_documents_df(spark, list(enumerate(texts))).coalesce(1)
        ).collect()
    )
    assert results[0][1:] == (13, [(1, 10, 2)], "Menu\n\nbuy  now\n\tThe énd ")
    assert [(result.runs, result.collapsed) for result in results[1:]] == [
        ([], text) for text in texts[1:]
    ]


def test_collapses_very_long_runs(spark):
    unit = generate_text(7, 50_000)
    results = sorted(
        collapse_runs(
            create_documents_df(spark, [(1, "no " * 500_000), (2, f"{unit} " * 5)])
        ).collect()
    )
    assert [result[2:] for result in results] == [
        ([(0, 500_000, 1)], "no "),
        ([(0, 250_000, 50_000)], f"{unit} "),
    ]


def test_edge_case_rows_are_unchanged_and_plan_has_no_shuffle(
    odd_documents, no_documents, capsys
):
    result_df = collapse_runs(odd_documents)
    expected = [
        (doc_id, len(split(text)), [], text) for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert collapse_runs(no_documents).collect() == []
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_config_rejects_too_low_min_repeats():
    with pytest.raises(ValueError, match="min_repeats"):
        PeriodicRunConfig(min_repeats=2)


def test_run_spans_report_byte_offsets(spark, no_documents):
    rows = [
        (1, None),
        (2, ""),
        (3, "no loop"),
        *[(None, " é: " + "ü\tb  " * 4 + "end")] * 2,
        (5, "x " * 200_000),
    ]
    expected = {
        (None, 1, 8, 2, 5, 27, "ü b"): 2,
        (5, 0, 200_000, 1, 0, 399_999, "x"): 1,
    }
    assert (
        collect_multiset(find_run_spans(create_documents_df(spark, rows, True)))
        == expected
    )
    assert find_run_spans(no_documents).collect() == []
