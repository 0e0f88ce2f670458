import random
import zlib

import numpy as np
import pytest

from homeledger.llm.language import LanguageModel
from homeledger.llm.queries import document_languages
from homeledger.sources.literal_tables import literal_table
from tests.helpers import rows
from tests.llm.brute_force import read_stored_rows

# Synthetic languages. The second uses two scripts, so a single centroid cannot represent it.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi tu"),
    ("bb", "sch en ber ung"),
    ("bb", "жа по ти ку"),
]


def _random_text(rng, syllables: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def _fit(spark, examples, **options):
    return LanguageModel.fit(
        literal_table(spark, examples, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (_random_text(rng, syllables, rng.randint(2, 80)), lang)
        for lang, syllables in LANGUAGE_SYLLABLES * 40
    ]
    edge_cases = [(None, "aa"), ("123", "cc"), ("漢字 かな", None)]
    return _fit(spark, examples + edge_cases + examples[:3] * 50, max_clustered=50)


def test_held_out_accuracy_and_clean_document_rejection_rate(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    clean_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"]
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([row.rejected for row in predictions if row.doc_id in clean_ids])
        <= 0.005
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_classifies_each_script_and_rejects_unknown_languages(model, documents):
    rng = random.Random(2)
    texts = [
        _random_text(rng, syllables, 50) for _, syllables in LANGUAGE_SYLLABLES
    ] + ["漢字 かな" * 20, "xyz qwv " * 30]
    predictions = rows(
        model.predict(documents(texts)), "doc_id", "lang_pred", "score", "rejected"
    )
    assert [lang for _, lang, _, _ in predictions[:3]] == ["aa", "bb", "bb"]
    assert min(score for _, _, score, _ in predictions[:3]) > 0.9
    assert [rejected for *_, rejected in predictions] == [False] * 3 + [True] * 2
    assert (
        set(model.languages) == {"aa", "bb"} >= {lang for _, lang, _, _ in predictions}
    )


def test_texts_without_letters_are_undetermined(model, documents):
    predictions = model.predict(documents([None, "", "12 !? 😀"], ids=[None, 1, 1]))
    assert (
        rows(predictions, "lang_pred", "score", "rejected") == [("und", 0.0, True)] * 3
    )


def test_long_text_is_not_truncated(model, documents):
    rng = random.Random(3)
    text = (
        _random_text(rng, LANGUAGE_SYLLABLES[0][1], 20_000)
        + " "
        + _random_text(rng, LANGUAGE_SYLLABLES[1][1], 200_000)
    )
    assert rows(model.predict(documents([text, text])), "lang_pred") == [("bb",)] * 2


def test_ties_are_broken_alphabetically(spark, documents):
    model = _fit(spark, [("same text", "zz"), ("same text", "yy")])
    assert rows(model.predict(documents(["SAME text"])), "lang_pred") == [("yy",)]


def test_predict_overwrites_conflicting_columns_and_preserves_others(model, documents):
    predictions = model.predict(
        documents(["kalomi"], extra=["SCORE", "computed", "a.b"])
    )
    assert predictions.columns[2:] == [
        "score",
        "computed",
        "a.b",
        "lang_pred",
        "rejected",
    ]
    assert rows(predictions, "computed", "lang_pred") == [("mine", "aa")]


def test_empty_input_and_empty_training_set(spark, model, documents):
    assert model.predict(documents([])).count() == 0
    untrained_predictions = _fit(spark, []).predict(documents(["words"]))
    assert rows(untrained_predictions, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False)
    ]
