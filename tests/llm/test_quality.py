import numpy as np
import pytest

from tablewright.llm.quality import (
    MIN_VARIANCE,
    FEATURE_NAMES,
    fit_quality_model,
    filter_by_quality,
    score_documents,
    text_statistics,
)
from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, get_physical_plan

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: "\n".join([text.split("\n")[0]] * 20),
)


def test_scores_match_reference_regularized_discriminant_analysis(table):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 300)
    features = (
        rng.normal(size=(300, len(FEATURE_NAMES))) * (1 + 0.3 * labels[:, None])
        + 0.2 * labels[:, None]
    )
    examples = table(
        zip(features.tolist(), labels.tolist()), "statistics array<double>, label int"
    ).repartition(3)
    model = fit_quality_model(examples, pooling=0.2, shrinkage=0.1)

    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled_covariance = (1 - labels.mean()) * class_covariances[
        0
    ] + labels.mean() * class_covariances[1]
    joint_densities = []
    for label in (0, 1):
        covariance = 0.9 * (
            0.8 * class_covariances[label] + 0.2 * pooled_covariance
        ) + np.diag(0.1 * features.var(axis=0) + MIN_VARIANCE)
        centered = features - features[labels == label].mean(axis=0)
        density = np.exp(
            -np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1) / 2
        )
        joint_densities.append(
            (np.sum(labels == label) + 1) * density / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(features) == pytest.approx(
        joint_densities[1] / sum(joint_densities)
    )


def test_filter_generalizes_to_unlabelled_documents(table):
    texts = [generate_text(n, 40 + n, line_words=8 + n % 9) for n in range(300)]
    docs = [
        (n, TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300) if n % 5] + [
        (1, 1),
        (5, None),
        (None, 0),
        (999, 0),
    ]
    assert_rows(
        filter_by_quality(table(docs, DOC_SCHEMA), table(labels, LABEL_SCHEMA)),
        [doc for doc in docs if doc[0] % 4],
    )


def test_filter_fits_model_with_one_python_worker_per_task(table, monkeypatch):
    fit_inputs = []

    def record_and_fit(examples):
        fit_inputs.append(examples)
        return fit_quality_model(examples)

    monkeypatch.setattr("tablewright.llm.quality.fit_quality_model", record_and_fit)
    texts = [generate_text(n, 40 + n) for n in range(6)]
    filter_by_quality(
        table(enumerate(texts), DOC_SCHEMA),
        table([(n, n % 2) for n in range(4)], LABEL_SCHEMA),
    )
    (examples,) = fit_inputs
    assert "EvalPython" not in get_physical_plan(examples)
    expected = [(text_statistics(texts[n].encode()), n % 2) for n in range(4)]
    assert sorted(
        map(tuple, examples.select("statistics", "label").collect())
    ) == sorted(expected)


@pytest.mark.parametrize("text", [b"", b" \n", b"a", b"\xff\x00", b"a a a"])
def test_statistics_are_finite(text):
    assert np.isfinite(text_statistics(text)).sum() == len(FEATURE_NAMES)


def test_edge_case_scores_depend_only_on_text(odd_docs, table):
    scored = score_documents(
        odd_docs, table([(2, 0), (4, 1), (6, 1)], LABEL_SCHEMA)
    ).collect()
    scores = dict(scored)
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert 0 <= scores[1] == scores[2] < 0.3 < scores[4] == scores[5] <= 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(4, 1)], 2 / 3), ([(1, 0), (2, 0)], 0.25)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    odd_docs, table, labels, score
):
    scored = score_documents(odd_docs.distinct(), table(labels, LABEL_SCHEMA))
    assert_rows(scored.select("score").distinct(), [(score,)])


def test_handles_empty_inputs(odd_docs, table):
    assert_rows(filter_by_quality(odd_docs, table([], LABEL_SCHEMA)), odd_docs)
    assert (
        score_documents(table([], DOC_SCHEMA), table([(1, 1)], LABEL_SCHEMA)).collect()
        == []
    )
