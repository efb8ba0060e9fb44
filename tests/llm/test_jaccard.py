import itertools
import random
from collections import Counter

import numpy as np
import pytest

from gapscout.llm import jaccard
from gapscout.llm.jaccard import ShingleConfig, find_near_duplicate_groups
from gapscout.llm.queries import NEAR_DUPLICATE_CONFIG, close_copy_groups
from gapscout.llm.skip_join import SkipIndex, find_similar_sets
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    n_shared = len(left & right)
    return n_shared > 0 and 100 * n_shared >= percent * (
        len(left) + len(right) - n_shared
    )


def brute_force_clusters(rows, rule: ShingleConfig) -> list[tuple]:
    """Return each row's ID, shingle count, connected component ID and degree, computed by comparing all pairs."""
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            b" ".join(words[start : start + rule.n_words])
            for start in range(max(len(words) - rule.n_words + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for i, j in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if 100 * min_size >= rule.min_percent * max_size and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], rule.min_percent
        ):
            degrees.update((i, j))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicates around the threshold, an edit chain, exact duplicates, a shared passage and short texts."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(rng, generate_text(seed, 90), rng.randint(0, 4))
        for seed in (1, 1, 1, 2, 3)
        for _ in range(25)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(4, 150),
    )
    texts += [f"{generate_text(5, 100)} {generate_text(100 + i, i)}" for i in range(30)]
    texts += ["One", "one", "one two", "ONE\tTWO", "one two one", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def make_star_cluster(seed: int) -> list[str]:
    """Build an original and variants that match it at 0.9 Jaccard on 3-word shingles but rarely match each other."""
    rng = random.Random(seed)
    original = generate_text(seed, 200).split()
    edits = [[], *(rng.sample(range(200), 3) for _ in range(150))]
    return [
        " ".join(
            f"new{seed}x{variant}" if i in edited_positions else word
            for i, word in enumerate(original)
        )
        for variant, edited_positions in enumerate(edits)
    ]


def make_sparse_cluster(n_copies: int) -> list[tuple]:
    """Build variants of one text, most of which match only lightly edited variants whose edit overlaps their own."""
    rng = random.Random(2)
    original = generate_text(1, 200)
    return [
        (doc_id, apply_random_edits(rng, original, 4 if doc_id % 4 else 1))
        for doc_id in range(n_copies)
    ]


@pytest.mark.parametrize("percent", [30, 60, 80, 90, 100])
def test_skip_join_matches_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(120), rng.randint(1, 50))) for _ in range(8)]
    sets = [
        (rng.choice(base_sets) ^ set(rng.sample(range(120), rng.randint(0, 6)))) or {0}
        for _ in range(200)
    ]
    query_mask = np.array([rng.random() < 0.8 for _ in sets])
    elements = np.array([token for tokens in sets for token in tokens])
    sizes = np.array([len(tokens) for tokens in sets])
    actual = sorted(
        (i, matches.tolist())
        for i, matches in find_similar_sets(elements, sizes, query_mask, percent)
    )
    assert actual == [
        (
            i,
            [
                j
                for j in range(len(sets))
                if meets_jaccard_threshold(sets[i], sets[j], percent)
            ],
        )
        for i in np.flatnonzero(query_mask)
    ]


def test_near_duplicates_reuse_single_index_probe(monkeypatch):
    probes = []
    original_candidates = SkipIndex.candidates
    monkeypatch.setattr(
        SkipIndex,
        "candidates",
        lambda index, set_id: probes.append(set_id)
        or original_candidates(index, set_id),
    )
    sets = np.array([[*range(99), 1_000 + i] for i in range(300)])
    results = list(
        find_similar_sets(sets.ravel(), np.full(300, 100), np.ones(300, bool), 90)
    )
    assert [len(matches) for _, matches in results] == [300] * 300 and len(probes) == 1


def test_sample_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    assert collect_multiset(close_copy_groups(spark, str(sample))) == Counter(
        row[:3] for row in brute_force_clusters(rows, NEAR_DUPLICATE_CONFIG)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_multi_block_clusters_and_edge_case_rows_match_brute_force(spark, count_links):
    rows = make_near_duplicate_corpus()
    config = ShingleConfig(shingles_per_block=1_000)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows, clashing=True), config, count_links
    )
    assert collect_multiset(groups_df) == Counter(
        row[: 3 + count_links] for row in brute_force_clusters(rows, config)
    )


def test_star_clusters_are_connected_across_blocks(spark):
    rows = list(
        enumerate(text for seed in range(6) for text in make_star_cluster(seed))
    )
    config = ShingleConfig(n_words=3, min_percent=90, shingles_per_block=5_000)
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows), config)
    assert collect_multiset(groups_df) == Counter(
        row[:3] for row in brute_force_clusters(rows, config)
    )


@pytest.fixture
def n_placed(monkeypatch) -> list[int]:
    """Record the number of sets that each pass sends to its tasks."""
    counts, join_tiles = [], jaccard._join_tiles

    def join_tiles_spy(*args):
        result_df = join_tiles(*args)
        counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(jaccard, "_join_tiles", join_tiles_spy)
    return counts


def test_near_duplicates_missed_by_anchor_scale_roughly_linearly(spark, n_placed):
    config = ShingleConfig(shingles_per_block=9_000)
    baseline_rows = make_sparse_cluster(800)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, baseline_rows), config
    )
    assert (
        collect_multiset(groups_df)
        == Counter(row[:3] for row in brute_force_clusters(baseline_rows, config))
        and len(n_placed) > 2
    )
    baseline_count = sum(n_placed)
    find_near_duplicate_groups(
        create_documents_df(spark, make_sparse_cluster(4 * len(baseline_rows))), config
    )
    assert sum(n_placed) - baseline_count < 5 * baseline_count


def test_large_near_duplicate_cluster_scales_linearly(spark, n_placed):
    rng = random.Random(1)
    rows = [
        (doc_id, apply_random_edits(rng, generate_text(1, 200), 1))
        for doc_id in range(2_000)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), ShingleConfig(shingles_per_block=20_000)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(n_placed) < 1.5 * len(rows)


def test_handles_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
