"""The toxic texts here are synthetic test data."""

import random

import numpy as np
import pytest

from homeledger.llm import ordinal
from homeledger.llm.queries import toxicity_severities
from homeledger.llm.toxicity import Lexicon, SeverityModel, grade_by_intensity
from homeledger.sources.literal_tables import literal_table
from tests.helpers import rows
from tests.llm.brute_force import read_stored_rows

WORD_BY_GRADE = {0: "", 1: "silly", 2: "nasty", 5: "vile"}


def _make_examples(spark, pairs):
    return literal_table(spark, pairs, "text string, grade int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    filler_words = "the a house garden walk blue tree".split()
    pairs = [
        (" ".join([*rng.choices(filler_words, k=8), word]), grade)
        for grade, word in list(WORD_BY_GRADE.items()) * 100
    ]
    return SeverityModel.fit(_make_examples(spark, [*pairs, (None, 0), ("vile", None)]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = np.append(rng.normal(size=12), [-1, 0.5, 2])
    levels = np.arange(12) % 4

    def evaluate(x):
        return ordinal.loss_and_gradients(x[:12], x[12:], levels)

    numerical_grad = [
        (evaluate(params + h)[0] - evaluate(params - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(15)
    ]
    assert np.allclose(np.concatenate(evaluate(params)[1:]), numerical_grad, atol=1e-6)


def test_fit_recovers_shared_weights_and_zeroes_uninformative_ones():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    true_params = np.array([2, -1, 0, -1, 0.5, 2])
    levels = np.searchsorted(
        true_params[3:], features @ true_params[:3] + rng.logistic(size=20_000)
    )

    def objective(params):
        if (np.diff(params[3:]) <= 0).any():
            return np.inf, params
        loss, score_grad, threshold_grad = ordinal.loss_and_gradients(
            features @ params[:3], params[3:], levels
        )
        return loss, np.append(score_grad @ features, threshold_grad)

    initial_params = np.array([0.0, 0, 0, -1, 0, 1])
    penalties = np.repeat([120, 0], 3)
    fitted = ordinal.minimize(
        objective, initial_params, penalties, np.full(6, 1e-4), 100, 1e-9
    )
    assert np.allclose(fitted, true_params, atol=0.15) and fitted[2] == 0


def test_severity_increases_with_grade(model, documents):
    scored = model.score(
        documents([f"A {word.upper()}, blue!" for word in WORD_BY_GRADE.values()])
    )
    _, severities, grades, probabilities = zip(
        *rows(scored, "doc_id", "severity", "grade", "toxic_probability")
    )
    assert list(grades) == list(WORD_BY_GRADE)
    assert np.allclose(severities, grades, atol=0.3)
    assert probabilities[0] < 0.1 and min(probabilities[1:]) > 0.9
    assert (np.diff(model.thresholds) > 0).all()


def test_handles_edge_case_rows_and_conflicting_columns(model, documents):
    texts = [None, "", "123", "tree " * 500_000 + "vile", "vile", "vile"]
    scored = model.score(
        documents(texts, ids=[None] * 6, extra=["Severity", "computed"])
    )
    actual = rows(scored, "severity", "computed")
    assert len(set(actual[:3])) == len(set(actual[3:])) == 1
    assert actual[0][0] < 0.3 and actual[-1][0] > 4.5 and actual[0][1] == "mine"
    assert model.score(documents([])).collect() == []


@pytest.mark.parametrize("pairs, grade", [([], 0), ([("a", 2), ("b", 2)], 2)])
def test_fewer_than_two_grades_yield_constant_model(spark, documents, pairs, grade):
    scored = SeverityModel.fit(_make_examples(spark, pairs)).score(documents(["a"]))
    assert rows(scored, "severity", "grade", "toxic_probability") == [(grade, grade, 0)]


def test_tie_resolves_to_lower_grade(spark, documents):
    scored = SeverityModel.fit(_make_examples(spark, [("a", 0), ("a", 1)])).score(
        documents(["a"])
    )
    assert rows(scored, "severity", "grade") == [(0.5, 0)]


def test_binary_labels_are_graded_by_abusive_word_count(spark):
    pairs = [("fine day", 0), *(("day " + "vile " * n, 1) for n in (2, 3, 8))] * 20
    examples = _make_examples(spark, pairs)
    graded = grade_by_intensity(examples, Lexicon.learn(examples)).distinct()
    assert [
        (text.count("vile"), grade) for grade, text in rows(graded, "grade", "text")
    ] == [
        *[(0, 0), (2, 1)],
        *[(3, 2), (8, 3)],
    ]


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row for row in read_stored_rows(large_sample_dir, "labels")
    }
    scored = toxicity_severities(spark, large_sample_dir).collect()
    assert len(scored) == len(read_stored_rows(large_sample_dir, "documents"))
    held_out = [
        (labels[r.doc_id], r.toxic) for r in scored if r.held_out and r.doc_id in labels
    ]

    def flagged_rate(**filters) -> float:
        return np.mean(
            [
                prediction
                for label, prediction in held_out
                if filters.items() <= label.items()
            ]
        )

    assert flagged_rate(toxic=0) <= 0.01 and flagged_rate(toxic=1, quality=1) >= 0.95
    # Some garbled texts are still labelled toxic even though no abusive words remain in them.
    assert flagged_rate(toxic=1) >= 0.9
