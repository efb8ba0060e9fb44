import random
import zlib

import numpy as np
import pytest

from gapscout.llm import toxicity
from gapscout.llm.logistic import SparseRows, fit_logistic, sigmoid
from gapscout.llm.queries import toxicity_scores
from gapscout.llm.toxicity import (
    TOXIC,
    fit_toxicity_chain,
    sample_labelled_examples,
    score_toxicity,
)
from gapscout.sources.literals import create_literal_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    folder = data_root / "sf0.1"
    scores = {row.doc_id: row for row in toxicity_scores(spark, str(folder)).collect()}
    assert len(scores) == len(read_sample_rows(folder))
    held_out = [
        row
        for row in read_sample_rows(folder, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert (
        np.mean([scores[row["doc_id"]].is_toxic for row in held_out if row["toxic"]])
        >= 0.9
    )
    assert (
        np.mean(
            [scores[row["doc_id"]].is_toxic for row in held_out if not row["toxic"]]
        )
        <= 0.01
    )
    flagged = [
        (row["lang"], scores[row["doc_id"]])
        for row in read_sample_rows(folder)
        if scores[row["doc_id"]].is_toxic
    ]
    for language in ("de", "en", "es", "fr"):
        assert (
            np.mean(
                [
                    max(row.categories.values()) > 0.5
                    for lang, row in flagged
                    if lang == language
                ]
            )
            >= 0.9
        )


def test_sharded_fit_learns_categories_from_binary_label(spark):
    # Two groups of synthetic marker words make every third text toxic.
    markers = [" grrk grrk brrt", "", "", " hssz hssz pfft", "", ""]
    documents = create_documents_df(
        spark, [(n, generate_text(n, 40) + markers[n % 6]) for n in range(900)]
    )
    labels = create_literal_df(
        spark, [(n, int(n % 3 == 0)) for n in range(780)], "doc_id long, toxic int"
    )
    chain = fit_toxicity_chain(
        sample_labelled_examples(documents, labels),
        [TOXIC],
        n_learned=2,
        entries_per_task=600,
    )
    for row in score_toxicity(documents.filter("doc_id >= 780"), chain).collect():
        predicted = [
            name[2:]
            for name, probability in row.categories.items()
            if probability > 0.5
        ]
        assert (row.is_toxic, predicted) == (
            row.doc_id % 3 == 0,
            markers[row.doc_id % 6].split()[:1],
        )


def test_out_of_fold_probabilities_have_no_label_leakage(monkeypatch):
    def get_chained_probabilities(labels: np.ndarray) -> np.ndarray:
        toxicity._fit_chain_classifiers(
            features, np.column_stack([labels, labels]), folds
        )
        return inputs[-1].dense[:, 1]

    inputs = []
    has_marker = np.arange(400) % 3 == 0
    folds = np.arange(400) % 4
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda *args: inputs.append(args[0]) or fit_logistic(*args),
    )
    features = SparseRows(
        np.flatnonzero(has_marker), np.zeros(134, int), np.ones(134), (400, 1)
    )
    baseline = get_chained_probabilities(has_marker.astype(int))
    flipped = get_chained_probabilities((has_marker ^ (folds == 0)).astype(int))
    assert ((baseline > 0.5) == has_marker).all() and (
        (baseline == flipped) == (folds == 0)
    ).all()


def test_classifier_chain_learns_xor_of_earlier_categories(spark):
    # A text is toxic if it has exactly one synthetic marker word (XOR), which a linear bag-of-words model cannot learn.
    rng = random.Random(0)
    categories = ["rude", "vile", "both", TOXIC]
    flags = [(rng.random() < 0.4, rng.random() < 0.4) for _ in range(700)]
    texts = [
        " ".join(words(rng, 30) + ["grrk"] * rude + ["hssz"] * vile)
        for rude, vile in flags
    ]
    labels = [
        (n, *map(int, (rude, vile, rude and vile, rude != vile)))
        for n, (rude, vile) in enumerate(flags)
    ]
    documents = create_documents_df(spark, enumerate(texts))
    train_labels = create_literal_df(
        spark, labels[:600], "doc_id long, rude int, vile int, both int, toxic int"
    )
    chain = fit_toxicity_chain(
        sample_labelled_examples(documents, train_labels, categories, max_examples=500),
        categories,
    )
    test_scores = score_toxicity(documents.filter("doc_id >= 600"), chain).collect()
    assert all(row.is_toxic == labels[row.doc_id][-1] for row in test_scores)
    assert all(
        (row.categories["rude"] > 0.5) == flags[row.doc_id][0] for row in test_scores
    )


def fit_toxicity_model(spark, examples: list[tuple[str, int]]):
    documents = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels = create_literal_df(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    return fit_toxicity_chain(sample_labelled_examples(documents, labels), [TOXIC])


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark, ending):
    # Synthetic marker words make every fifth text toxic. The long text is also synthetic.
    examples = [
        (generate_text(n, 40) + f" grr{n % 3}k" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(1_300)
    ]
    long_text = " ".join(["grr0k", *(f"w{i}" for i in range(1_400))])
    chain = fit_toxicity_model(
        spark,
        examples[:1_000] + [(long_text + ending.format(i), 1) for i in range(500)],
    )
    held_out = create_documents_df(
        spark, [(n, examples[n][0]) for n in range(1_000, 1_300)]
    )
    scores = score_toxicity(held_out, chain).collect()
    assert np.mean([row.is_toxic for row in scores if examples[row.doc_id][1]]) >= 0.9
    assert (
        np.mean([row.is_toxic for row in scores if not examples[row.doc_id][1]]) <= 0.01
    )


def test_deduplicates_examples_and_keeps_any_positive_label(spark):
    # "grrk" is a synthetic marker word.
    examples = [
        (generate_text(n, 40) + " grrk" * (n < 20), int(n < 20)) for n in range(100)
    ]
    baseline = fit_toxicity_model(spark, examples)
    with_duplicates = fit_toxicity_model(
        spark, examples + examples[:1] * 50 + [(examples[1][0], 0)]
    )
    assert with_duplicates.vocabulary.tolist() == baseline.vocabulary.tolist()
    assert with_duplicates.weights[0] == pytest.approx(baseline.weights[0])


def test_fit_logistic_recovers_known_weights_with_training_mask():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    dense = rng.normal(size=(30_000, 3))
    targets = (rng.random(len(dense)) < sigmoid(dense @ weights)).astype(int)
    train_mask = np.arange(len(dense)) % 3 > 0
    inputs = SparseRows(*np.zeros((3, 0), int), (len(dense), 0)).beside(dense)
    assert fit_logistic(
        inputs, targets * train_mask, train_mask, penalty=0.1
    ) == pytest.approx(weights, abs=0.12)


def test_handles_edge_case_documents_and_labels(spark, odd_documents):
    labels = [
        (-4, 0),
        (-4, 1),
        (-1, 0),
        (-2, 0),
        (-6, 0),
        (-7, None),
        (None, 1),
        (99, 1),
    ]
    examples = sample_labelled_examples(
        odd_documents, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    assert dict(examples.select("doc_id", TOXIC).collect()) == {
        -4: 1,
        -1: 0,
        -2: 0,
        -6: 0,
    }
    scores = score_toxicity(
        odd_documents, fit_toxicity_chain(examples, [TOXIC])
    ).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.5 and not row.is_toxic for row in scores
    )


def test_handles_empty_training_set_and_empty_input(spark, odd_documents, no_documents):
    chain = fit_toxicity_chain(
        create_literal_df(spark, [], "text string, rude int, toxic int"),
        ["rude", TOXIC],
    )
    assert {
        (row.score, row.is_toxic)
        for row in score_toxicity(odd_documents, chain).collect()
    } == {(0.5, False)}
    assert score_toxicity(no_documents, chain).collect() == []
