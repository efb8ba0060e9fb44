"""Tests for benchmark decontamination. The benchmark items and leaks built here are synthetic."""

import functools
import random

import numpy as np
import pytest

from gapscout.llm.decontamination import (
    ContaminationConfig,
    clause_subsequences,
    find_leaks,
    mark_contaminated,
    weighted_subsequences,
)
from gapscout.llm.latent_index import TermBlocks, fit_latent_index, hash_terms
from gapscout.llm.queries import benchmark_contamination
from gapscout.sources.literals import create_literal_df
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_leaks_match_case_insensitive_substring_search(spark, data_root):
    data_dir = data_root / "sf0.1"
    items = {
        item["item_id"]: item["text"].upper()
        for item in read_sample_rows(data_dir, "benchmark")
    }
    actual = {
        row.doc_id: row
        for row in benchmark_contamination(spark, str(data_dir)).collect()
    }
    for document in read_sample_rows(data_dir):
        text = document["text"].upper()
        expected = sorted(item_id for item_id, item in items.items() if item in text)
        assert actual[document["doc_id"]][1:3] == (bool(expected), expected)


def test_detects_paraphrases_when_benchmark_size_far_exceeds_index_rank(spark):
    rng = random.Random(0)
    items = [generate_text(i, rng.randint(15, 90)) for i in range(1_200)]
    leaks = [
        apply_random_edits(rng, item, len(item.split()) // 7).upper().replace(" ", ", ")
        for item in items[:300]
    ]
    texts = [
        f"{generate_text(5_000 + i, rng.randrange(200))} {leak} {generate_text(6_000 + i, 50)}"
        for i, leak in enumerate(leaks)
    ]
    texts += [generate_text(7_000 + i, 300) for i in range(300)]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_literal_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    pairs = set(collect_multiset(leaks_df.select("doc_id", "item_id")))
    assert all(doc_id == item_id for doc_id, item_id in pairs) and len(pairs) >= 294


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = [f"term{i}" for i in range(30)]
    paraphrase = " ".join(
        "other" if i % 5 < 2 else term for i, term in enumerate(question)
    )
    shuffled = " ".join(random.Random(0).sample(question, 30))
    texts = [
        f"{paraphrase}? Forty two.",
        f"{paraphrase}? Nobody knows.",
        f"{shuffled} forty two",
        " ".join(question),
    ]
    benchmark = create_literal_df(
        spark,
        [(1, " ".join(question), "forty-two")],
        f"{BENCHMARK_SCHEMA}, answer string",
    )
    documents = create_documents_df(
        spark, enumerate([*texts, generate_text(1, 20_000)])
    )
    assert set(
        collect_multiset(
            find_leaks(documents, benchmark).select("doc_id", "has_answer")
        )
    ) == {(0, True), (3, False)}


def test_long_quote_is_flagged_at_any_offset_in_item(spark):
    item = [f"term{i}" for i in range(128)]
    quotes = [item[24:104], *(item[start : start + 49] for start in range(80))]
    texts = [
        f"{generate_text(i, 30 + i)} {' '.join(quote)} {generate_text(100 + i, 30)}"
        for i, quote in enumerate(quotes)
    ]
    clean_texts = [" ".join(item[54:74]), generate_text(1, 50_000)]
    benchmark = create_literal_df(
        spark, [(1, " ".join(item), "forty-two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    result_df = mark_contaminated(
        create_documents_df(spark, enumerate(texts + clean_texts)), benchmark
    )
    assert sorted(
        row.doc_id for row in result_df.collect() if row.is_contaminated
    ) == list(range(len(quotes)))


def test_short_item_is_flagged_on_exact_match_with_nearby_answer(spark, caplog):
    question = "Which river runs through old Tarvelin town?"
    saying = "Slow geese never cross wet bridges"
    items = [
        (1, question, "The Orm"),
        (2, "Teal or mauve?", "teal"),
        (3, saying, None),
        (4, generate_text(1, 30), None),
    ]
    benchmark = create_literal_df(
        spark,
        [*items, (5, "the Orm", None), (6, None, "teal")],
        f"{BENCHMARK_SCHEMA}, answer string",
    )
    cases = [
        (
            f"{generate_text(2, 50)} {question.upper()} It is the Orm. {generate_text(3, 50)}",
            [1],
        ),
        (
            f"Teal. That answers: teal or mauve? {saying}! {generate_text(1, 30)}",
            [2, 3, 4],
        ),
        (f"{question} Nobody knows.", []),
        (f"{question} {generate_text(4, 300)} the Orm", []),
        ("Which road runs through old Tarvelin town? The Orm.", []),
        ("Teal or mauve?", []),
        ("Slow geese never", []),
        ("cross wet bridges", []),
        (None, []),
    ]
    result_df = mark_contaminated(
        create_documents_df(spark, enumerate(text for text, _ in cases)).coalesce(1),
        benchmark,
    )
    assert [row.item_ids for row in sorted(result_df.collect())] == [
        item_ids for _, item_ids in cases
    ]
    assert sorted(
        row.doc_id for row in result_df.collect() if row.weak_item_ids == [5]
    ) == [0, 3, 4]
    assert "1 benchmark items can't be matched" in caplog.text


def test_four_term_item_is_reported_as_weak_match(spark):
    documents = create_documents_df(
        spark, enumerate(["Well, slow geese never cross.", "slow geese never"])
    )
    result_df = mark_contaminated(
        documents,
        create_literal_df(spark, [(1, "Slow geese never cross")], BENCHMARK_SCHEMA),
    )
    assert [
        (row.is_contaminated, row.weak_item_ids) for row in sorted(result_df.collect())
    ] == [(False, [1]), (False, [])]


@pytest.mark.parametrize("n_items", [200, 20_000])
def test_approximates_all_pairs_alignment_in_three_scans_for_any_benchmark_size(
    spark, n_items
):
    def paraphrase_item(item_index: int) -> str:
        terms = apply_random_edits(
            rng, items[item_index], item_index // 2 % 2 * 3
        ).split()
        split_index = len(terms) // 2 * (item_index % 2)
        return " ".join(
            [
                generate_text(90_000 + item_index, rng.randrange(30)),
                *terms[split_index:],
                *terms[:split_index],
            ]
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rng = random.Random(0)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(i, rng.randint(15, 60)) for i in range(n_items)]
    texts = [
        *map(paraphrase_item, range(80)),
        *(generate_text(80_000 + i, 90) for i in range(40)),
    ]
    documents = create_documents_df(spark, enumerate(texts)).coalesce(1)
    leaks_df = find_leaks(
        documents.mapInArrow(count_rows, documents.schema),
        create_literal_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert rows_read.value == 3 * len(texts)

    term_hashes, lengths = hash_terms(items[:200] + texts)
    padded_ids = np.zeros((len(lengths), lengths.max()), int)
    padded_ids[np.arange(lengths.max()) < lengths[:, None]] = (
        np.unique_inverse(term_hashes).inverse_indices + 1
    )
    weights, expected = np.sign(np.arange(padded_ids.max() + 1), dtype="f4"), set()
    for doc_id, region in enumerate(padded_ids[200:]):
        overlaps = (
            clause_subsequences(
                padded_ids[:200, :60], np.tile(region, (200, 1)), weights
            )
            / lengths[:200]
        )
        expected |= {
            (doc_id, item_id) for item_id in np.flatnonzero(overlaps >= 0.8).tolist()
        }
    pairs = set(collect_multiset(leaks_df.select("doc_id", "item_id")))
    for variant in range(4):
        variant_pairs = {pair for pair in expected if pair[0] % 4 == variant}
        assert len(variant_pairs) == 20 and len(variant_pairs & pairs) >= 18
    assert pairs <= expected


def test_randomized_svd_recovers_leading_singular_vectors(spark):
    rng = random.Random(0)

    def generate_topic_text(topic: int, n_terms: int) -> str:
        return " ".join(f"t{topic}x{i}" for i in rng.sample(range(20), n_terms))

    passages = [generate_topic_text(i % 3, 14) for i in range(60)]
    texts = [generate_topic_text(i % 3, 16) for i in range(90)]
    index = fit_latent_index(
        create_documents_df(spark, enumerate(texts)),
        [hash_terms([passage])[0] for passage in passages],
        rank=3,
    )
    matrix = np.zeros((150, len(index.idf)))
    for row, text in zip(matrix, passages + texts):
        columns = index.vocabulary.columns[hash_terms([text])[0]]
        row[columns] = index.idf[columns] / np.linalg.norm(index.idf[columns])
    matrix[60:] *= np.sqrt(60 / 90)
    expected = np.linalg.svd(matrix[:, 2:]).Vh[:3]
    actual = index.term_vectors[2:] / index.idf[2:, None]
    assert np.linalg.svd(expected @ actual).S.min() > 0.99


def test_add_to_terms_is_transpose_of_passage_sums():
    rng = np.random.default_rng(0)
    blocks = TermBlocks(rng.integers(1, 30, 140), np.array([0, 5, 16, 100, 19]))
    values = rng.normal(size=(len(blocks.passages), 3))
    sums = np.zeros((30, 3))
    blocks.add_to_terms(sums, values)
    assert sums[2:] == pytest.approx(
        (blocks.passage_sums(np.eye(30)).T @ values)[2:], abs=1e-4
    )


def test_weighted_subsequences_match_recursive_reference():
    rng = np.random.default_rng(0)
    passages = rng.integers(5, size=(50, 7))
    regions = rng.integers(5, size=(50, 11))
    weights = rng.random(5)

    @functools.cache
    def weighted_lcs(left: tuple, right: tuple) -> float:
        if not (left and right):
            return 0.0
        match_score = weighted_lcs(left[1:], right[1:]) + weights[left[0]] * (
            left[0] == right[0]
        )
        return max(
            match_score, weighted_lcs(left[1:], right), weighted_lcs(left, right[1:])
        )

    expected = [
        weighted_lcs(tuple(passage), tuple(region))
        for passage, region in zip(passages, regions)
    ]
    assert weighted_subsequences(passages, regions, weights) == pytest.approx(
        expected, abs=1e-5
    )


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    long_text_suffix = " ".join(generate_text(904, 150_000).split()[-30:])
    items = [
        (1, generate_text(902, 40)),
        (1, generate_text(902, 40)),
        (2, long_text_suffix),
        (None, generate_text(901, 20)),
    ]
    benchmark = create_literal_df(
        spark,
        [*items, (3, None), (4, ""), (5, generate_text(903, 3))],
        BENCHMARK_SCHEMA,
    )
    rows = mark_contaminated(
        odd_documents, benchmark, ContaminationConfig(characters_per_index=400)
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    contaminated = [
        (row.doc_id, row.item_ids, row.overlap) for row in rows if row.is_contaminated
    ]
    assert sorted(contaminated, key=str) == [
        (-4, [1], 1.0),
        (-4, [1], 1.0),
        (-6, [2], 1.0),
        (None, [], 1.0),
    ]


def test_handles_empty_documents_or_benchmark(spark, odd_documents, no_documents):
    benchmark = create_literal_df(spark, [(1, generate_text(1, 30))], BENCHMARK_SCHEMA)
    assert mark_contaminated(no_documents, benchmark).collect() == []
    assert {
        row.is_contaminated
        for row in mark_contaminated(odd_documents, benchmark.limit(0)).collect()
    } == {False}
