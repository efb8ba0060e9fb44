import numpy as np
import pytest
from pyspark.sql import functions as F

from gapscout.llm.corpus import read_table
from gapscout.llm.language import (
    UNDETERMINED,
    fit_text_model,
    identify_languages,
    extract_visible_texts,
)
from gapscout.llm.queries import page_languages
from gapscout.sources.literals import create_literal_df
from tests.llm.corpora import read_sample_rows

# These sentences and all URLs below are synthetic test data.
ENGLISH = "the weather will be fine and there is nothing that should keep the children from walking home"
GERMAN = "das wetter wird schön und es gibt nichts was die kinder davon abhalten sollte nach hause zu gehen"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "de"), ("sans langue", None)]
    return fit_text_model(create_literal_df(spark, rows, "text string, lang string"))


def create_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def test_sample_languages_match_url_paths(spark, sample):
    expected = {
        row["page_id"]: row["url"].split("/")[3]
        for row in read_sample_rows(sample, "pages")
    }
    results = page_languages(spark, str(sample)).collect()
    assert len(results) == len(expected)
    assert np.mean([row.lang == expected[row.page_id] for row in results]) >= 0.99


def test_text_model_accuracy_on_held_out_documents(spark, sample):
    model = fit_text_model(
        read_table(spark, str(sample), "documents").filter(F.col("doc_id") % 2 == 0)
    )
    held_out = [row for row in read_sample_rows(sample) if row["doc_id"] % 2]
    predictions = model.log_likelihoods([row["text"] for row in held_out]).argmax(
        axis=1
    )
    assert (
        np.mean(
            [
                model.languages[lang_idx] == row["lang"]
                for lang_idx, row in zip(predictions, held_out)
            ]
        )
        >= 0.98
    )


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    background = [(f"https://news{n}.example.com/{n}", ENGLISH) for n in range(80)]
    background += [(f"https://site{n}.example{n}.de/", GERMAN) for n in range(20)]
    hosts = ["https://de.example.com", "http://a.verein.co.uk:80"]
    background += [(f"{host}/{n}", GERMAN) for host in hosts for n in range(20)]
    cases = [
        ("de", "https://DE.example.com/empty", ""),
        ("de", "https://user@b.verein.co.uk/", ""),
        ("de", "https://unseen.de/", ""),
        ("en", "https://unseen.com/", ""),
        ("de", "https://unseen.org/", '<html class="a" lang="de-AT"></html>'),
        ("en", "https://unseen.org/", "<HTML LANG=EN></HTML>"),
        (
            "en",
            "https://de.example.com/guest",
            f'<html lang="de"><nav>{GERMAN}</nav>{ENGLISH}',
        ),
    ]
    rows = [(page_id, *case[1:]) for page_id, case in enumerate(cases)] + [
        (-1, *page) for page in background
    ]
    results = (
        identify_languages(create_pages_df(spark, rows), model)
        .filter("page_id >= 0")
        .orderBy("page_id")
        .collect()
    )
    assert [row.lang for row in results] == [case[0] for case in cases]
    assert all(0.5 < row.confidence <= 1 for row in results)


def test_extracts_visible_text_and_separates_main_content_from_boilerplate():
    pages = [
        "<title>t</title><script>a='</p>'</script><nav>menu</nav><!-- c --><p>fish &amp; chips<style>p{}",
        "<div>ad</div><article>one</article><p>and</p><ARTICLE class=x>two</article><div>ad</div>",
    ]
    full_texts, main_texts = (
        [" ".join(text.split()) for text in texts]
        for texts in extract_visible_texts(pages)
    )
    assert (full_texts, main_texts) == (
        ["t menu fish & chips", "ad one and two ad"],
        ["t fish & chips", "one and two"],
    )


def test_foreign_language_teaser_does_not_change_page_language(spark, model):
    body = f"{GERMAN} " * 30
    teaser = f"<article>{ENGLISH}</article>"
    pages = [
        f"<main>{teaser}{body}</main>",
        f"{body}<aside>{teaser}</aside>",
        f"{body}{teaser}",
    ]
    results = identify_languages(
        create_pages_df(spark, [(1, "a.com", page) for page in pages]), model
    ).collect()
    assert [(row.lang, row.text_lang) for row in results] == [("de", "de")] * 3


def test_posterior_matches_reference_when_signals_conflict(spark, model):
    rng = np.random.default_rng(0)
    hosts = ["a.one.de", "b.one.de", "a.two.de", "a.one.com", "b.one.com"]
    choices = (
        hosts,
        ["de", "en", ""],
        ["", "was", "will", "he", "es the", GERMAN, ENGLISH],
    )
    pages = [tuple(str(rng.choice(options)) for options in choices) for _ in range(60)]
    likelihoods = np.exp(model.log_likelihoods([text for _, _, text in pages]))
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * [[bool(text)] for _, _, text in pages]
    )

    def compute_posterior(page_id: int) -> np.ndarray:
        (host, declared_lang, _), prior = pages[page_id], np.full(2, 0.5)
        level_masks = [
            np.array([page[0].endswith(suffix) for page in pages])
            for suffix in ("", host[5:], host[1:], host)
        ]
        for parent_mask, child_mask in zip(
            level_masks, [*level_masks[1:], np.arange(60) == page_id]
        ):
            prior = (
                votes[parent_mask & ~child_mask].sum(axis=0) + 5 * prior / prior.sum()
            )
        if declared_lang:
            other_langs = np.array(
                [page[1] if i != page_id else "" for i, page in enumerate(pages)]
            )
            pseudo_counts = 5 * (
                0.8 * (np.array(model.languages) == declared_lang) + 0.1
            )
            prior *= (
                votes[other_langs == declared_lang].sum(axis=0) + pseudo_counts
            ) / (votes[other_langs != ""].sum(axis=0) + 5)
        return prior * likelihoods[page_id] / (prior @ likelihoods[page_id])

    rows = [
        (n, f"//{host}/{n}", f'<html lang="{declared_lang}">{text}')
        for n, (host, declared_lang, text) in enumerate(pages)
    ]
    results = identify_languages(
        create_pages_df(spark, rows + rows[:5] * 9), model
    ).collect()
    assert len(results) == 105 and any(
        row.text_lang not in (None, row.lang) for row in results
    )
    for row in results:
        assert row.lang == model.languages[compute_posterior(row.page_id).argmax()]
        assert row.confidence == pytest.approx(
            compute_posterior(row.page_id).max(), abs=1e-6
        )


def test_ties_are_broken_alphabetically(spark, model):
    assert identify_languages(
        create_pages_df(spark, [(1, "a.com", "")]), model
    ).first()[1:3] == ("de", 0.5)


def test_assigns_language_to_all_edge_case_pages(spark, model):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", ""),
        (2, "::", '<html lang="xx">42'),
        (3, "a", GERMAN * 9_000),
    ]
    pages_df = create_pages_df(spark, rows).selectExpr(
        "*", "1 host", "2 vote", "3 lang", "4 text"
    )
    results = identify_languages(pages_df, model).collect()
    assert [row.lang for row in results] == ["de"] * 5
    assert [row.page_id for row in results if row.text_lang] == [3]


def test_handles_empty_pages_and_empty_training_set(spark, model, no_documents):
    assert identify_languages(create_pages_df(spark, []), model).collect() == []
    (row,) = identify_languages(
        create_pages_df(spark, [(1, "a.de", GERMAN)]), fit_text_model(no_documents)
    ).collect()
    assert row.lang == UNDETERMINED
