"""Test ranked search against a brute-force reference that scores every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from gapscout.llm import lexical_search
from gapscout.llm.lexical_search import (
    BagOfWordsIndex,
    RankingConfig,
    TaskLimits,
    group_identical_bags,
    rank_documents,
)
from gapscout.llm.queries import benchmark_hits
from gapscout.sources.literals import create_literal_df
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"
TERM_VECTORS_SCHEMA = "doc_id long, norm long, terms array<int>, counts array<int>"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limits", [TaskLimits(), TaskLimits(0, 40, 500)], ids=["broadcast", "joined"]
)


def terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_search(
    documents: list[tuple], items: list[tuple], ranking: RankingConfig = RankingConfig()
) -> Counter:
    doc_vectors = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in doc_vectors)
    doc_freqs = Counter(term for _, tf in doc_vectors for term in tf)
    terms_by_item, hits = defaultdict(set), Counter()
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def bm25_score(tf: Counter, query_terms: set) -> int:
        norm = (
            100
            - ranking.length_percent
            + ranking.length_percent * tf.total() * len(doc_vectors) // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_vectors) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + ranking.saturation_tenths * norm))
            for term in query_terms & tf.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        scored = [(doc_id, bm25_score(tf, query_terms)) for doc_id, tf in doc_vectors]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))
        hits.update(
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[: ranking.n_hits], 1)
            if hit[1] > 0
        )
    return hits


def test_sample_matches_reference_sql(spark, sample):
    reference_sql = files("gapscout.llm").joinpath("benchmark_hits.sql").read_text()
    assert_same_table(
        benchmark_hits(spark, str(sample)), run_sql(sample, reference_sql)
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_cases_in_documents_and_items(spark, limits):
    documents = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(60)
    ]
    documents += [(100, "Éclair ÉCLAIR snake_case A1-b2"), (101, "éclair\xa0snake")]
    items = [
        *make_edge_case_rows(),
        (1, "Éclair"),
        (2, "CASE, a1!"),
        (3, "nowhere"),
        (4, "ba ba ba ke"),
    ]
    hits_df = rank_documents(
        create_documents_df(spark, documents, True),
        create_literal_df(spark, items, ITEMS_SCHEMA),
        limits=limits,
    )
    assert collect_multiset(hits_df) == brute_force_search(documents, items)


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize(
    "ranking",
    [RankingConfig(), RankingConfig(n_hits=3, saturation_tenths=0, length_percent=0)],
)
def test_ties_across_groups_are_broken_by_doc_id(spark, limits, ranking):
    rng = random.Random(2)
    vocabulary = "red green blue black white".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 6)) + [f"own{n}"])
        for n in range(1500)
    ]
    documents = list(zip(rng.sample(range(10_000), 2500), texts + ["red green"] * 1000))
    items = [
        (item_id, " ".join(rng.sample(vocabulary, rng.randint(1, 4))))
        for item_id in range(40)
    ]
    hits_df = rank_documents(
        create_documents_df(spark, documents),
        create_literal_df(spark, items, ITEMS_SCHEMA),
        ranking,
        limits,
    )
    assert collect_multiset(hits_df) == brute_force_search(documents, items, ranking)


def test_scores_many_items_in_multiple_batches(spark):
    documents = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(150)]
    items = [(item_id, generate_text(-item_id, 4)) for item_id in range(1, 5000)]
    hits_df = rank_documents(
        create_documents_df(spark, documents),
        create_literal_df(spark, items, ITEMS_SCHEMA),
        RankingConfig(n_hits=2),
    )
    assert collect_multiset(hits_df) == brute_force_search(
        documents, items, RankingConfig(n_hits=2)
    )


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(
        lexical_search.F, "xxhash64", lambda *columns: F.col("norm") * 0
    )
    rows = [(doc_id, 90, [1, 2], [1, 1]) for doc_id in (9, 3, 5)] + [
        (4, 90, [1, 2], [1, 2]),
        (1, 91, [1, 2], [1, 1]),
    ]
    groups_df = group_identical_bags(
        create_literal_df(spark, rows, TERM_VECTORS_SCHEMA), n_members=2
    )
    assert sorted(row.members for row in groups_df.collect()) == [[1], [3, 5], [4]]


def test_group_limit_is_applied_before_shuffle(spark, capsys):
    group_identical_bags(
        create_literal_df(
            spark, [(doc_id, 90, [1], [1]) for doc_id in range(50)], TERM_VECTORS_SCHEMA
        ),
        10,
    ).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out


def test_returns_no_hits_for_inputs_without_rows_or_terms(spark, no_documents):
    items_df = create_literal_df(spark, [(1, "word")], ITEMS_SCHEMA)
    documents_df = create_documents_df(spark, [(1, "word")])
    assert rank_documents(no_documents, items_df).collect() == []
    assert (
        rank_documents(
            create_documents_df(spark, [(1, None), (2, "?!")]), items_df
        ).collect()
        == []
    )
    assert rank_documents(documents_df, items_df.limit(0)).collect() == []


def test_index_supports_multiple_ranking_configs_and_explains_scores(spark):
    documents = [
        (doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(40)
    ] + [(40, None), (41, "rare " * 3_000)] * 2
    items = [(1, generate_text(3, 6)), (2, "Rare nowhere"), (3, None)]
    index = BagOfWordsIndex(
        create_documents_df(spark, documents, True),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    )
    for ranking in (RankingConfig(), RankingConfig(3, 15, 40)):
        expected = brute_force_search(documents, items, ranking)
        assert collect_multiset(hits_df := index.rank(ranking)) == expected
        totals_df = (
            index.explain(hits_df, ranking).groupBy("item_id", "doc_id").sum("points")
        )
        assert set(collect_multiset(totals_df)) == {
            (item_id, doc_id, score) for item_id, _, doc_id, score in expected
        }
    pairs_df = create_literal_df(
        spark,
        [(2, 41), (2, 40), (2, None), (None, 41), (3, 41)],
        "item_id long, doc_id long",
    )
    assert collect_multiset(index.explain(pairs_df).select("doc_id", "term", "tf")) == {
        (41, "rare", 3_000): 1
    }
