"""Tests for the discriminant classifier: parity with a NumPy reference and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from spokewise.llm import queries
from spokewise.llm.quality_classifier import (
    QualityModel,
    extract_document_features,
    fit,
)
from tests.llm.samples import documents, prose, text, with_extra_columns
from tests.support import collect_by_key, rows, table

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic documents: odd ids are normal prose, even ids are all-caps or repetitive low-quality text.
TEXTS = [
    (
        text(prose(n, 60 + 7 * n)) + "."
        if n % 2
        else text(prose(n, 8 + n) * 9) if n % 4 else text(prose(n, 90)).upper()
    )
    for n in range(40)
]


@pytest.fixture(scope="module")
def features(spark):
    return extract_document_features(documents(spark, enumerate(TEXTS)))


@pytest.fixture(scope="module")
def model(spark, features):
    return fit(
        features,
        table(spark, [(n, n % 2) for n in range(30)], LABELS_SCHEMA),
        pooling=0.2,
        shrinkage=0.1,
    )


def test_scores_match_numpy_reference_with_covariance_shrinkage(features, model):
    vectors = np.array(list(collect_by_key(features).values()))
    labels = np.arange(30) % 2
    class_samples = [vectors[:30][labels == label] for label in (0, 1)]
    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    log_densities = []
    for samples, covariance in zip(class_samples, class_covariances):
        blended_cov = (
            0.8 * covariance + 0.2 * (class_covariances[0] + class_covariances[1]) / 2
        )
        shrunk_cov = 0.9 * blended_cov + np.diag(0.1 * vectors[:30].var(axis=0) + 1e-4)
        centered = vectors - samples.mean(axis=0)
        squared_distances = (centered * np.linalg.solve(shrunk_cov, centered.T).T).sum(
            axis=1
        )
        log_densities.append(
            -(squared_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    log_odds, scores = np.array(list(collect_by_key(model.score(features)).values())).T
    assert log_odds == pytest.approx(log_densities[1] - log_densities[0], rel=1e-6)
    assert scores[30:].round().tolist() == [0, 1] * 5


def test_fit_ignores_duplicate_conflicting_and_invalid_labels(
    spark, features, model, either_size
):
    labels = [(n, n % 2) for n in range(30)] + [
        (0, 0),
        (30, 0),
        (30, 1),
        (31, None),
        (32, 7),
        (None, 1),
        (99, 1),
    ]
    refitted = fit(
        features, table(spark, labels, LABELS_SCHEMA), pooling=0.2, shrinkage=0.1
    )
    assert (
        np.allclose(refitted.poor.covariance, model.poor.covariance)
        and refitted.good.prior == model.good.prior
    )


def test_deserialized_model_scores_all_edge_case_rows(spark, model):
    records = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, TEXTS[1]),
        (3, TEXTS[1]),
        (4, "#" * 9999),
        (5, text(prose(1, 100_000))),
    ]
    docs_df = with_extra_columns(documents(spark, records), "score", "length", "label")
    scores = rows(
        QualityModel.from_json(model.to_json())
        .score(extract_document_features(docs_df))
        .select("doc_id", "score")
    )
    assert [doc_id for doc_id, _ in scores] == [1, 2, 3, 3, 4, 5, None]
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] and scores[2][1] == scores[3][1] > 0.9


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, features, labels, prior
):
    scores_df = (
        fit(features, table(spark, labels, LABELS_SCHEMA))
        .score(features)
        .select("score")
    )
    assert [score for (score,) in rows(scores_df)] == pytest.approx(
        [prior] * len(TEXTS)
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = extract_document_features(documents(spark, []))
    assert (
        rows(fit(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA)).score(empty_df)) == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    scored_df = queries.quality_scores(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    results = rows(scored_df.select("doc_id", "held_out", "quality", "predicted"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in results
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    y_pred == label
                    for _, held_out, y_true, y_pred in results
                    if held_out and y_true == label
                ]
            )
            >= 0.9
        )
