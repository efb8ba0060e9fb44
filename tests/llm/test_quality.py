import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapscout.llm.quality import (
    fit_quality_model,
    isotonic_fit,
    filter_by_quality,
    score_quality,
)
from gapscout.llm.queries import quality_scores
from gapscout.llm.text_statistics import (
    RATIO_STATISTICS,
    SIZE_STATISTICS,
    text_statistics,
)
from gapscout.sources.literals import create_literal_df
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    scores = quality_scores(spark, str(sample)).collect()
    assert len(scores) == len(read_sample_rows(sample))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out = [
        (row, label_by_id[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in label_by_id
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) >= 0.96
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.03


def test_kernel_model_learns_nonlinear_decision_boundary(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (1_200, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int).tolist()
    rows = enumerate(
        np.tile(points, (len(SIZE_STATISTICS + RATIO_STATISTICS) // 2)).tolist()
    )
    statistics_df = create_literal_df(
        spark, rows, "doc_id long, statistics array<double>"
    )
    model = fit_quality_model(
        statistics_df,
        create_literal_df(spark, enumerate(labels[:1_000]), LABELS_SCHEMA),
    )
    held_out_scores = (
        statistics_df.filter("doc_id >= 1000")
        .select("doc_id", model.score("statistics"))
        .collect()
    )
    assert (
        np.mean([(score > 0.5) == labels[doc_id] for doc_id, score in held_out_scores])
        > 0.93
    )

    features = model.features(
        np.tile(points[:1_000], len(SIZE_STATISTICS + RATIO_STATISTICS) // 2)
    )
    ridge_matrices = (
        features.T @ features + penalty * np.eye(features.shape[1])
        for penalty in (0.001, 0.01, 0.1, 1.0, 10.0)
    )
    solutions = (
        np.linalg.solve(matrix, features.T @ labels[:1_000])
        for matrix in ridge_matrices
    )
    assert any(
        model.weights == pytest.approx(solution, abs=1e-5) for solution in solutions
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    labels = read_sample_rows(sample_dir := data_root / "sf0.001", "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    for name, rows in (("labels", labels), ("documents", read_sample_rows(sample_dir))):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert labels != read_sample_rows(sample_dir, "labels")
    assert collect_multiset(quality_scores(spark, str(tmp_path))) == collect_multiset(
        quality_scores(spark, str(sample_dir))
    )


def test_text_statistics_match_hand_computed_values(spark):
    documents_df = create_documents_df(
        spark, [(1, "Go go 42!\nword #\nword #"), (2, None)]
    )
    (text_stats,), (null_stats,) = documents_df.select(text_statistics()).collect()
    sizes = [7, 17 / 7, 7 / 3]
    ratios = [
        1 / 17,
        2 / 17,
        0,
        1 / 17,
        2 / 17,
        5 / 7,
        3 / 7,
        1 / 7,
        3 / 7,
        1 / 7,
        1 / 3,
    ]
    assert text_stats == pytest.approx([*np.log1p(sizes), *np.sqrt(ratios)])
    assert not any(null_stats)


def test_isotonic_fit_pools_violators_by_weight():
    assert isotonic_fit(
        np.array([0.0, 1.0, 0.0, 0.2, 0.9]), np.array([1, 1, 3, 1, 1])
    ) == pytest.approx([0, 0.24, 0.24, 0.24, 0.9])


def test_edge_case_rows_are_scored_by_text(spark, odd_documents):
    labels_df = create_literal_df(
        spark,
        [(-4, 1), (-4, 1), (-4, 0), (-7, 0), (-6, 1), (-1, None), (None, 1), (5, 0)],
        LABELS_SCHEMA,
    )
    scores = score_quality(odd_documents, labels_df).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (-1, -2)}) == 1


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(-4, 0)], 0.0)])
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, odd_documents, labels, expected
):
    scores_df = score_quality(
        odd_documents, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert {row.score for row in scores_df.collect()} == {expected}


def test_empty_input_returns_no_scores(spark, no_documents):
    assert (
        score_quality(
            no_documents, create_literal_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_filter_by_quality_matches_score_quality_predictions(spark, sample):
    documents_df, labels_df = (
        spark.read.parquet(str(sample / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    expected_df = (
        score_quality(documents_df, labels_df).filter("predicted = 1").select("doc_id")
    )
    assert collect_multiset(
        filter_by_quality(documents_df, labels_df).select("doc_id")
    ) == collect_multiset(expected_df)
