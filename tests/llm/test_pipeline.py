"""All documents here, including the email address in one of them, are synthetic test data."""

import random

import numpy as np
import pytest

import corpus_pipeline
from homeledger.llm.packing import assemble_sequences
from homeledger.sources.literal_tables import literal_table
from homeledger.workspace import materialize
from tests.helpers import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "node",
    "kept",
    "replaced",
    "carried_5",
    "length",
)


def _random_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ka lo mi tu né".split(), k=4)) for _ in range(n_words)
    )


TEXTS = {
    1: _random_text(1),
    2: _random_text(1),
    3: _random_text(1) + " kalo",
    4: f"{_random_text(4)}<{_random_text(0, 60)}>",
    5: f"({_random_text(0, 60)}){_random_text(5)}",
    6: _random_text(0, 60),
    7: f"{_random_text(7)} jo@example.org",
    8: "совсем другой язык " * 30,
    9: None,
    10: "",
    11: _random_text(11, 60_000),
    None: _random_text(12),
}


@pytest.fixture(scope="module")
def outputs(spark):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    records = [
        (doc_id, text, None if doc_id == 7 else "xx", None, None)
        for doc_id, text in TEXTS.items()
    ]
    docs = literal_table(spark, records + records[:1], SCHEMA).coalesce(2)
    tables = {
        "input": (
            docs := docs.selectExpr(
                "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = materialize(stage(spark, docs, ""))
    return tables


def _collect_ids(docs) -> list:
    return [doc_id for (doc_id,) in rows(docs, "doc_id")]


def _collect_texts(docs) -> dict:
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    return dict(docs.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert set(rows(outputs[name], *CONFLICTING_COLUMNS)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_removes_rejected_and_duplicate_documents(outputs):
    assert _collect_ids(outputs["language_id"]) == [None, 1, 1, 2, 3, 4, 5, 6, 7, 11]
    assert set(rows(outputs["language_id"], "lang")) == {("xx",)}
    assert _collect_ids(outputs["near_duplicates"]) == [None, 1, 4, 5, 6, 7, 11]


def test_removes_repeated_passages_and_redacts_pii(outputs):
    deduped = {n: TEXTS[n] for n in (None, 1, 7, 11)} | {
        4: f"{_random_text(4)}<>",
        5: f"(){_random_text(5)}",
    }
    assert _collect_texts(outputs["repeated_passages"]) == deduped
    redacted = _collect_texts(outputs["personal_data"])
    assert {n for n in deduped if redacted[n] != deduped[n]} == {
        7
    } and "jo@example" not in redacted[7]


def test_packed_lengths_match_cleaned_text_token_counts(outputs, tokenizer):
    texts = _collect_texts(outputs["personal_data"])
    packed_lengths = dict(outputs["packing"].groupBy("doc_id").sum("length").collect())
    assert packed_lengths == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in texts.items()
    }


def test_packed_sequences_decode_to_cleaned_texts(outputs, tokenizer):
    assembled = assemble_sequences(outputs["packing"]).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4").tolist() for row in assembled
    }
    token_ids = {}
    placements = rows(
        outputs["packing"], "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        token_ids.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
    assert {
        n: tokenizer.decode(token_ids[n][:-1]) for n in token_ids
    } == _collect_texts(outputs["personal_data"])


def test_failed_run_resumes_after_last_completed_stage(spark, monkeypatch, tmp_path):
    literal_table(spark, [(1,)], "doc_id long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_pipeline(**expressions):
        stages = [
            (name, lambda _, docs, __, sql=sql: docs.selectExpr(f"{sql} AS doc_id"))
            for name, sql in expressions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    failing_expr = "bigint(raise_error('stopped'))"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(first="doc_id + 1", second=failing_expr)
    assert run_pipeline(first=failing_expr, second="doc_id * 10") == [(20,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_rows_and_empty_texts(spark, name, stage):
    docs = literal_table(spark, [(None,) * 5, (1, "", None, None, None)], SCHEMA)
    assert len(stage(spark, docs, "").collect()) == (0 if name == "language_id" else 2)


def test_empty_input_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, settings, tmp_path
):
    literal_table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings("spark.checkpoint.dir", f"{tmp_path}/shared")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("shared/*/*"))) == 1
