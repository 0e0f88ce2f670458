"""Score the severity of abusive language using ordinal regression on sparse word counts.

Longer words also count toward their stem, so inflections of a rare word share a feature.
Training examples have columns ``text, grade``, where a higher integer grade is more severe. Rows
with a null grade are ignored. There is no sampling: counts and gradients are aggregated on the
executors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from homeledger.functions.sql_text import literal
from homeledger.llm import ordinal
from homeledger.llm.arrays import pack_binary, find_runs, unpack_binary
from homeledger.llm.tasks import Columns, map_batches, with_computed_columns
from homeledger.llm.texts import extract_lowercase_words, slice_by_bytes, sanitize_text
from homeledger.workspace import materialize_sized, scratch_tables

MAX_WORDS = 20_000
# Each task returns one gradient per pass, so this bounds the data collected to the driver.
MAX_GRADIENT_TASKS = 512

_STEM_LENGTH = 5
_STEM_MARKER = "-"
_EXAMPLES_PER_TASK = 25_000
_COUNT_BATCH_BYTES = 1 << 21
_ENTRY_DTYPE = np.dtype([("word", "<i4"), ("count", "<i4")])


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Discriminative words, each with its example count and the fraction above the lowest grade."""

    words: list[str]
    n_examples: np.ndarray
    raised_share: np.ndarray

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        max_words: int = MAX_WORDS,
        min_evidence: float = 10.83,
    ) -> "Lexicon":
        """Select up to ``max_words`` words that best separate the lowest grade from the others.

        ``min_evidence`` is the minimum likelihood-ratio (G-test) statistic; the default
        corresponds to p = 0.001.
        """
        grade_counts = _count_by_grade(examples)
        if len(grade_counts) < 2:
            return cls([], np.zeros(0), np.zeros(0))
        base_rate = 1 - grade_counts[min(grade_counts)] / sum(grade_counts.values())
        texts = _select_graded_examples(examples).select(
            "text", (col("grade") > min(grade_counts)).alias("is_raised")
        )
        g_statistic = expr(
            f"2 * n * (coalesce(share * ln(share / {base_rate}D), 0)"
            f" + coalesce((1 - share) * ln((1 - share) / (1 - {base_rate}D)), 0))"
        )
        top_words = (
            map_batches(
                texts, _count_document_frequencies, "word string, n long, n_raised long"
            )
            .groupBy("word")
            .agg(expr("sum(n) AS n"), expr("sum(n_raised) / sum(n) AS share"))
            .filter(g_statistic >= min_evidence)
            .orderBy(g_statistic.desc(), "word")
            .limit(max_words)
            .toArrow()
        )
        return cls(
            top_words["word"].to_pylist(),
            top_words["n"].to_numpy(),
            top_words["share"].to_numpy(),
        )


def grade_by_intensity(
    examples: DataFrame,
    lexicon: Lexicon,
    steps: Sequence[int] = (3, 8),
    min_share: float = 0.8,
) -> DataFrame:
    """Derive severity grades from binary ``grade`` labels (0 for clean, 1 for toxic).

    A toxic text gains one grade for each threshold in ``steps`` that its abusive word count
    reaches. A word is abusive if at least ``min_share`` of the examples containing it are toxic.
    """
    toxic_terms = compress(lexicon.words, lexicon.raised_share >= min_share)
    abusive_words = [word for word in toxic_terms if not word.endswith(_STEM_MARKER)]
    words_sql = ", ".join(map(literal, abusive_words)) or "NULL"
    n_abusive = expr(
        rf"size(filter(split(lower(text), r'\P{{L}}+'), w -> w IN ({words_sql})))"
    )
    n_steps = sum((n_abusive >= step).cast("int") for step in steps)
    grade = when(col("grade") > 0, col("grade") + n_steps).otherwise(col("grade"))
    return _select_graded_examples(examples).withColumn("grade", grade)


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Ordinal regression model with one weight per word, shared across all thresholds.

    ``grades`` and the ``thresholds`` between them are sorted in ascending order.
    """

    words: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        lexicon: Lexicon | None = None,
        penalty: float = 0.25,
        max_steps: int = 60,
    ) -> "SeverityModel":
        """Fit by maximum likelihood with L1 regularization of strength ``penalty`` on the weights.

        Each word's feature value is ``log(1 + count)``. If the examples have a single grade, the
        model always predicts that grade; with no examples it predicts 0.
        """
        lexicon = lexicon or Lexicon.learn(examples)
        words = lexicon.words
        spark = examples.sparkSession
        featurize = partial(_pack_word_counts, words=words)
        with scratch_tables(spark):
            features = with_computed_columns(
                _select_graded_examples(examples),
                featurize,
                "entries binary",
                col("text"),
            )
            features, n_examples = materialize_sized(features.drop("text"))
            grades, grade_counts = np.array(
                sorted(_count_by_grade(features).items()) or [(0, 0)]
            ).T
            n_below = np.cumsum(grade_counts)[:-1]
            params = np.append(
                np.zeros(len(words)), np.log(n_below / (n_examples - n_below))
            )
            if words and len(n_below):
                n_tasks = min(
                    math.ceil(n_examples / _EXAMPLES_PER_TASK), MAX_GRADIENT_TASKS
                )
                params = ordinal.minimize(
                    partial(
                        _compute_loss_and_gradient, features.coalesce(n_tasks), grades
                    ),
                    params,
                    penalties=np.append(
                        np.full(len(words), penalty), np.zeros(len(n_below))
                    ),
                    scales=1
                    / np.append(
                        lexicon.n_examples,
                        np.minimum(grade_counts[1:], grade_counts[:-1]),
                    ),
                    max_steps=max_steps,
                )
        nonzero = np.flatnonzero(params[: len(words)])
        return cls(
            [words[i] for i in nonzero], params[nonzero], grades, params[len(words) :]
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``severity``, ``grade`` and ``toxic_probability`` columns.

        ``severity`` is the expected grade of the full text and ``grade`` is the median, with ties
        going to the lower grade. ``toxic_probability`` is the probability of any grade above the
        lowest. Null or empty text scores the same as text with no weighted words. Rows are scored
        independently without a shuffle, so duplicates are preserved and empty input gives empty
        output.
        """
        schema = "severity double, grade long, toxic_probability double"
        return with_computed_columns(docs, self._predict, schema, sanitize_text(text))

    def _predict(self, texts: pa.Array) -> Columns:
        rows, entries = _count_words(texts, self.words)
        contributions = self.weights[entries["word"]] * np.log1p(entries["count"])
        prob_above = ordinal.exceedance_probabilities(
            np.bincount(rows, contributions, len(texts)), self.thresholds
        )
        return (
            self.grades[0] + prob_above @ np.diff(self.grades),
            self.grades[(prob_above > 0.5).sum(axis=1)],
            prob_above.max(axis=1, initial=0),
        )


def _select_graded_examples(examples: DataFrame) -> DataFrame:
    columns = sanitize_text("text").alias("text"), col("grade").cast("long").alias(
        "grade"
    )
    return examples.select(*columns).filter("grade IS NOT NULL")


def _count_by_grade(examples: DataFrame, max_grades: int = 100) -> dict[int, int]:
    grades = examples.selectExpr("bigint(grade) AS grade").filter("grade IS NOT NULL")
    grade_counts = dict(grades.groupBy("grade").count().take(max_grades + 1))
    if len(grade_counts) > max_grades:
        raise ValueError(f"the examples have more than {max_grades} grades")
    return grade_counts


def _extract_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return (row indices, terms) for every word in ``texts`` and the stems of longer words."""
    rows, words = extract_lowercase_words(texts)
    words = words.dictionary_encode()
    prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, _STEM_LENGTH)
    is_long = pc.greater_equal(pc.utf8_length(words.dictionary), _STEM_LENGTH)
    stems = pc.if_else(
        is_long, pc.binary_join_element_wise(prefixes, _STEM_MARKER, ""), None
    )
    stems = stems.dictionary_encode()
    stem_indices = stems.indices.fill_null(-1).take(words.indices).to_numpy()
    has_stem = stem_indices >= 0
    indices = np.append(
        words.indices.to_numpy(), stem_indices[has_stem] + len(words.dictionary)
    )
    dictionary = pa.concat_arrays([words.dictionary, stems.dictionary])
    return np.append(rows, rows[has_stem]), pa.DictionaryArray.from_arrays(
        indices, dictionary
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document frequencies per word, overall and for texts above the lowest grade."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
            rows, words = _extract_words_and_stems(batch["text"][chunk])
            rows, entries = _count_row_word_pairs(rows, words.indices.to_numpy())
            is_raised = batch["is_raised"][chunk].to_numpy(zero_copy_only=False)[rows]
            n_raised = np.bincount(
                entries["word"][is_raised], minlength=len(words.dictionary)
            )
            yield words.dictionary, np.bincount(entries["word"]), n_raised


def _count_row_word_pairs(
    rows: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(rows << 32 | words)
    starts, counts = find_runs(keys)
    return keys[starts] >> 32, np.rec.fromarrays(
        [keys[starts] & 0xFFFFFFFF, counts], dtype=_ENTRY_DTYPE
    )


def _count_words(texts: pa.Array, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Count ``words`` in each text, returning sorted row indices and (word, count) entries."""
    vocabulary = pa.array(words, pa.string())
    chunk_counts = [(np.zeros(0, np.int64), np.zeros(0, _ENTRY_DTYPE))]
    for chunk in slice_by_bytes(texts, _COUNT_BATCH_BYTES):
        rows, terms = _extract_words_and_stems(texts[chunk])
        word_ids = (
            pc.index_in(terms.dictionary, vocabulary)
            .fill_null(-1)
            .take(terms.indices)
            .to_numpy()
        )
        chunk_counts.append(
            _count_row_word_pairs(
                rows[word_ids >= 0] + chunk.start, word_ids[word_ids >= 0]
            )
        )
    return tuple(map(np.concatenate, zip(*chunk_counts, strict=True)))


def _pack_word_counts(texts: pa.Array, words: list[str]) -> Columns:
    rows, entries = _count_words(texts, words)
    return [pack_binary(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))]


def _compute_loss_and_gradient(
    features: DataFrame, grades: np.ndarray, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient at ``point`` (weights, then thresholds) in a single pass."""
    weights, thresholds = np.split(point, [1 - len(grades)])
    if (np.diff(thresholds) <= 0).any():
        return math.inf, point

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(1 + len(point))
        for batch in batches:
            entries, offsets = unpack_binary(batch["entries"], _ENTRY_DTYPE)
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            word_ids = entries["word"]
            values = np.log1p(entries["count"])
            loss, score_grad, threshold_grad = ordinal.loss_and_gradients(
                np.bincount(rows, weights[word_ids] * values, len(batch)),
                thresholds,
                np.searchsorted(grades, batch["grade"].to_numpy()),
            )
            weight_grad = np.bincount(word_ids, score_grad[rows] * values, len(weights))
            total += np.concatenate([[loss], weight_grad, threshold_grad])
        yield [[total.tobytes()]]

    partial_sums = map_batches(features, aggregate_partition, "total binary").collect()
    total = sum(np.frombuffer(row.total) for row in partial_sums)
    return total[0], total[1:]
