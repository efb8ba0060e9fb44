"""Tests for the ML models, evaluated on held-out data."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.models import demand, paraphrases
from gapscout.models.sections import SectionModel
from gapscout.models.verdicts import VerdictModel, add_pair_features, get_labelled_pairs
from gapscout.operators.verdicts import get_latest_verdicts
from gapscout.plans.learning import queries
from gapscout.plans.snapshot import Snapshot
from gapscout.plans.statements import load_statement
from gapscout.sources.articles import eligible_articles, index_articles
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows, run_sql
from tests.odd_snapshot import write_empty_snapshot
from tests.rows import (
    ONSET,
    SETTINGS,
    TRENDING_IMPRESSIONS,
    answer,
    article,
    make_fact,
    create_df,
    moment,
    make_daily_facts,
    write_parquet,
)

WORDS = "sign lose hire train travel rest debate vote delay approve reject plan fund close".split()


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_verdict_model_outperforms_keyword_score(spark, sample, tmp_path, caplog):
    with caplog.at_level("INFO", "gapscout"):
        predictions_df = queries.verdict_model(spark, sample, str(tmp_path / "model"))
    assert str(tmp_path / "model") in caplog.text and (tmp_path / "model").is_dir()
    scored_df = add_pair_features(
        predictions_df, Snapshot(spark, sample).read("cms_articles")
    )
    pairs = scored_df.toArrow().to_pandas()
    assert len(pairs) > 300 and pairs.p_yes.between(0, 1).all()
    assert (
        area_under_roc(pairs.p_yes, pairs.is_yes)
        > area_under_roc(pairs.keyword_score, pairs.is_yes) + 0.1
    )
    assert ((pairs.p_yes - pairs.is_yes) ** 2).mean() < 0.6 * pairs.is_yes.var()


@pytest.mark.parametrize(
    ("about_herons", "expected"), [("no", ["no", "yes"]), ("yes", ["yes", "yes"])]
)
def test_saved_verdict_model_loads_as_classifier(
    spark, tmp_path, about_herons, expected
):
    cms_df = create_df(
        spark,
        schemas.CMS_ARTICLES,
        [article("herons", "Herons win"), article("otters", "Otters win")],
    )
    answer_log = [
        answer(1, "otters win", "otters", "yes"),
        answer(2, "otters win", "herons", about_herons),
    ]
    pairs_df = get_labelled_pairs(create_df(spark, schemas.MODEL_ANSWERS, answer_log))
    VerdictModel.train(add_pair_features(pairs_df, cms_df)).save(
        str(tmp_path / "model")
    )
    answers_df = VerdictModel.load(str(tmp_path / "model")).as_classifier(
        cms_df, SETTINGS
    )(pairs_df)
    assert [
        verdict
        for _, verdict in to_sorted_rows(
            get_latest_verdicts(answers_df), "article_id", "verdict"
        )
    ] == expected


def test_section_model_accuracy_exceeds_90_percent(spark, sample):
    articles = queries.article_section_model(spark, sample).toArrow().to_pandas()
    labelled = articles.dropna(subset="primary_section")
    assert articles.article_id.is_unique and articles.predicted_section.notna().all()
    assert (
        len(labelled) > 100
        and (labelled.predicted_section == labelled.primary_section).mean() > 0.9
    )


def test_section_model_falls_back_to_majority_class(spark):
    train_rows = [
        article("a", "Storm"),
        article("b", "Flood"),
        article("c", "Derby", primary_section="Sports"),
    ]
    test_rows = [
        article("x", None, dek="Derby"),
        article("y", "Opera"),
        article("z", None),
    ]
    test_df = create_df(spark, schemas.CMS_ARTICLES, test_rows)

    def train_and_predict(rows: list[dict]) -> list[str | None]:
        predictions_df = SectionModel.train(
            create_df(spark, schemas.CMS_ARTICLES, rows)
        ).predict(test_df)
        return [
            section
            for _, section in to_sorted_rows(
                predictions_df, "article_id", "predicted_section"
            )
        ]

    assert train_and_predict(train_rows) == ["Sports", "News", "News"]
    assert train_and_predict([]) == [None, None, None]


def test_continuation_model_ranks_spikes_that_become_trends_higher(spark, sample):
    spike_starts = queries.spike_continuation_model(spark, sample).toArrow().to_pandas()
    labelled = spike_starts.dropna(subset="continued").astype({"continued": bool})
    onsets = to_sorted_rows(
        run_sql(sample, load_statement("trend_onsets")), "query", "trend_onset_date"
    )
    continued = sorted(
        labelled[labelled.continued][["query", "search_date"]].itertuples(
            index=False, name=None
        )
    )
    assert continued == [onset for onset in onsets if onset[1] >= date(2025, 6, 1)]
    assert spike_starts.p_continue.between(0, 1).all()
    assert area_under_roc(labelled.p_continue, labelled.continued) > 0.7


def test_forecast_outperforms_naive_baseline(spark, sample):
    labelled = (
        queries.impressions_forecast(spark, sample)
        .toArrow()
        .to_pandas()
        .dropna(subset="next_impressions")
    )

    def mean_squared_log_error(forecast: pd.Series) -> float:
        return ((np.log1p(forecast) - np.log1p(labelled.next_impressions)) ** 2).mean(
            skipna=False
        )

    assert len(labelled) > 400 and mean_squared_log_error(
        labelled.forecast
    ) < 0.85 * mean_squared_log_error(labelled.impressions)


def test_forecast_does_not_leak_future_data(spark, odd_folder):
    facts_df = Snapshot(spark, str(odd_folder)).facts()
    cutoff_filter = F.col("search_date") <= F.lit(ONSET)

    def collect_forecasts(df) -> list[float]:
        forecast_df = demand.forecast_impressions(df, SETTINGS, date(2025, 6, 1)).where(
            cutoff_filter
        )
        return [
            row[-1]
            for row in to_sorted_rows(forecast_df, "query", "search_date", "forecast")
        ]

    full_data_forecasts = collect_forecasts(facts_df)
    assert (
        full_data_forecasts
        and np.isfinite(full_data_forecasts).all()
        and min(full_data_forecasts) >= 0
    )
    assert collect_forecasts(facts_df.where(cutoff_filter)) == pytest.approx(
        full_data_forecasts
    )


def test_alias_learned_from_summaries_and_clicks_generalises_to_new_article(spark):
    unrelated_rows = [
        article(word, f"Council debates {word}")
        for word in "tax lease tram park dock road fee mall".split()
    ]
    rows = [
        article(
            "summarised",
            "Paddlers sign keeper",
            moment(-40),
            dek="The Otters have a keeper.",
        ),
        article("clicked", "Paddlers lose derby", moment(-30)),
        article("confirmed", "Paddlers hire coach", moment(-20)),
        article("new", "Paddlers reach final"),
        article("plain", "Otters and Paddlers"),
    ]
    articles_df = eligible_articles(
        create_df(spark, schemas.CMS_ARTICLES, rows + unrelated_rows), SETTINGS
    )
    indexed_df = index_articles(articles_df)
    click = make_fact(
        ONSET, "Otters", 9, clicks=1, page="https://news.example/clicked#a"
    )
    facts_df = create_df(spark, schemas.SEARCH_FACTS, [click])
    verdicts_df = get_latest_verdicts(
        create_df(
            spark, schemas.MODEL_ANSWERS, [answer(1, "otters", "confirmed", "yes")]
        )
    )
    trends_df = create_literal_df(
        spark,
        [("otters", ONSET), ("herons", ONSET)],
        "query string, trend_onset_date date",
    )
    implications_df = paraphrases.learn_implications(
        articles_df, indexed_df, facts_df, verdicts_df, min_strength=0.5
    )
    matches_df = paraphrases.find_semantic_matches(
        trends_df, indexed_df, implications_df, SETTINGS.match
    )
    assert to_sorted_rows(matches_df, "query", "article_id", "evidence") == [
        ("otters", "new", "paddlers -> otters")
    ]


def test_long_articles_pair_only_recurring_tokens_without_partition_skew(spark):
    recurring_tokens = [
        (article_id, f"shared{i}")
        for article_id in ("one", "two")
        for i in range(1_100)
    ]
    unique_tokens = [("one", f"own{i}") for i in range(5_000)]
    tokens_df = create_literal_df(
        spark, recurring_tokens + unique_tokens, "article_id string, token string"
    )
    pairs_df = paraphrases.find_candidate_implications(
        tokens_df.withColumnRenamed("token", "cue"), tokens_df, min_strength=0.6
    )
    partition_sizes = [
        n_pairs
        for _, n_pairs in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2 * 1_100 * 1_099
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_paraphrases_learned_without_clicks_recall_clicked_articles(spark, sample):
    snapshot = Snapshot(spark, sample)
    analysis = snapshot.keyword_analysis()
    verdicts_df = get_latest_verdicts(snapshot.read("model_answers"))
    empty_facts_df = create_df(spark, schemas.SEARCH_FACTS, [])
    implications_df = paraphrases.learn_implications(
        snapshot.eligible_articles(), analysis.articles, empty_facts_df, verdicts_df
    )
    matches_df = paraphrases.find_semantic_matches(
        analysis.trends, analysis.articles, implications_df, SETTINGS.match
    )
    clicked_without_overlap = run_sql(
        sample,
        f"""SELECT query, trend_onset_date, article_id FROM ({load_statement("clicked_unmatched_articles")})
        WHERE miss_reason = 'low_overlap' AND query IN (
            SELECT query FROM ({load_statement("query_tokens")}) SEMI JOIN ({load_statement("article_tokens")}) USING (token))""",
    )
    matched_keys = set(to_sorted_rows(matches_df, *schemas.MATCH_KEY))
    clicked_keys = set(to_sorted_rows(clicked_without_overlap))
    assert len(matched_keys & clicked_keys) > 0.5 * len(clicked_keys)
    assert len(matched_keys) < analysis.candidates.count()


def test_alias_absent_from_articles_is_learned_from_shared_url_clicks_without_false_positives(
    spark, tmp_path
):
    shared_url = "https://news.example/shared"
    earlier_articles = [
        article(verb, f"Paddlers {verb}", moment(-30), canonical_url=shared_url)
        for verb in WORDS[:6]
    ]
    distractors = [article(f"decoy {word}", f"Council {word} final") for word in WORDS]
    write_empty_snapshot(tmp_path)
    articles = [*earlier_articles, *distractors, article("new", "Paddlers reach final")]
    write_parquet(tmp_path / "cms_articles.parquet", schemas.CMS_ARTICLES, articles)
    facts = make_daily_facts(
        "otters", TRENDING_IMPRESSIONS, page=shared_url, clicks=1
    ) + make_daily_facts("herons", TRENDING_IMPRESSIONS)
    write_parquet(tmp_path / "search_daily.parquet", schemas.SEARCH_FACTS, facts)
    assert to_sorted_rows(
        queries.semantic_gap_matches(spark, str(tmp_path)), "query", "article_id"
    ) == [("otters", "new")]


def test_generic_query_token_is_excluded_from_implications(spark):
    rows = [article(f"{word}{i}", word) for word in WORDS for i in range(3)]
    clicks = [
        make_fact(ONSET, "photos", 9, clicks=1, page=row["canonical_url"])
        for row in rows[:9]
    ]
    clicks += [
        make_fact(ONSET, "paddlers", 9, clicks=1, page=row["canonical_url"])
        for row in rows[:3]
    ]
    articles_df = eligible_articles(
        create_df(spark, schemas.CMS_ARTICLES, rows), SETTINGS
    )
    facts_df = create_df(spark, schemas.SEARCH_FACTS, clicks)
    verdicts_df = get_latest_verdicts(create_df(spark, schemas.MODEL_ANSWERS, []))
    implications_df = paraphrases.learn_implications(
        articles_df, index_articles(articles_df), facts_df, verdicts_df
    )
    assert to_sorted_rows(implications_df, "cue", "token") == [(WORDS[0], "paddlers")]


@pytest.mark.parametrize("query", [queries.verdict_model, queries.expected_ctr_curve])
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, str(write_empty_snapshot(tmp_path))).isEmpty()
