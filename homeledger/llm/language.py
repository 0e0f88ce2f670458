"""Language identification with a nearest-centroid classifier and several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams (one to three
letters, with word boundaries marked). It is assigned the language of the centroid with the highest
cosine similarity, and is rejected as an outlier if it is much further from that centroid than is
typical for training texts of the same language and similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    least,
    row_number,
    stddev_pop,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm.arrays import pack_binary, find_runs, unpack_binary
from homeledger.llm.tasks import Columns, map_batches, map_groups, with_computed_columns
from homeledger.llm.texts import (
    lowercase_with_letter_mask,
    slice_by_bytes,
    sanitize_text,
    find_non_ascii_characters,
)
from homeledger.sources.literal_tables import literal_table

UNDETERMINED_LANGUAGE = "und"
MIN_COSINE_SIMILARITY = 0.1
N_FEATURES = 1 << 16
# Limits the size of the broadcast model: each centroid takes 256 kB.
MAX_CENTROIDS = 1024

_LENGTH_BANDS = 36
_KMEANS_ITERATIONS = 12
_MIN_CLUSTER_SHARE = 0.002
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("weight", "<f4")])


class _Vectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.n_rows)

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert term counts to L2-normalised TF-IDF vectors."""
        weights = self.values * idf[self.features]
        return self._replace(
            values=weights / np.sqrt(self.row_sums(weights**2))[self.rows]
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, of shape ``(n_centroids, n_rows)``."""
        return np.stack(
            [
                self.row_sums(self.values * centroid[self.features])
                for centroid in centroids
            ]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-centroid classifier. Each centroid has a language and a radius per length band."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: str = "text",
        label: str = "lang",
        centroids_per_language: int = 4,
        max_clustered: int = 2000,
        max_deviations: float = 8,
    ) -> "LanguageModel":
        """Fit on the rows that have a label and at least one letter. Other columns are ignored.

        Each language's centroids are fitted on at most ``max_clustered`` of its distinct texts.
        Document frequencies and radii are computed from all examples. A text is accepted if its
        cosine similarity is at most ``max_deviations`` standard deviations below the mean for its
        language and length. A similarity of half that mean is always accepted, unless it is below
        ``MIN_COSINE_SIMILARITY``.
        """
        examples = (
            examples.select(sanitize_text(text), col(identifier(label)).cast("string"))
            .toDF("text", "language")
            .filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
        )
        max_languages = MAX_CENTROIDS // centroids_per_language
        language_counts = dict(
            examples.groupBy("language").count().take(max_languages + 1)
        )
        if len(language_counts) > max_languages:
            raise ValueError(f"{label} has more than {max_languages} values")
        idf = _compute_idf(examples, language_counts)
        sample = _sample_per_language(examples, language_counts, max_clustered)
        languages, centroids = _fit_centroids(sample, idf, centroids_per_language)
        model = cls(idf, languages, centroids, np.ones((len(languages), _LENGTH_BANDS)))
        return replace(model, radii=1 - model._least_cosines(examples, max_deviations))

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred, score, rejected`` to ``docs``, replacing any columns with those names.

        ``score`` is the cosine similarity of the whole text to the nearest centroid; ties go to the
        language that sorts first. Texts that are null or have no letters are labelled ``und`` with
        score 0 and rejected. A model fitted on no examples labels all other texts ``und`` too, but
        does not reject them. Rows are scored independently, without a shuffle, so duplicate rows
        are preserved and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, rejected boolean"
        return with_computed_columns(
            docs,
            lambda texts: broadcast_model.value._judge(texts)[:3],
            schema,
            sanitize_text(text),
        )

    def _judge(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, score, rejection flag and length band."""
        n_grams, scores = np.zeros((2, len(texts)))
        nearest = np.zeros(len(texts), np.int64)
        for chunk in slice_by_bytes(texts):
            counts = _count_ngrams(texts[chunk])
            n_grams[chunk] = counts.row_sums(counts.values)
            if len(self.centroids):
                similarities = counts.weighted(self.idf).cosines(self.centroids)
                nearest[chunk], scores[chunk] = similarities.argmax(
                    axis=0
                ), similarities.max(axis=0)
        bands = np.ceil(np.log2(n_grams + 1)).astype(np.int64)
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        rejected = n_grams == 0
        if len(self.centroids):
            languages = np.where(rejected, languages, self.languages[nearest])
            rejected |= 1 - scores > self.radii[nearest, bands]
        return languages, scores.clip(0, 1), rejected, bands

    def _least_cosines(self, examples: DataFrame, max_deviations: float) -> np.ndarray:
        """Compute the minimum accepted cosine similarity for each centroid and length band.

        Centroids of one language share their thresholds. Bands without examples are interpolated,
        starting from a similarity of 0 at length zero.
        """
        broadcast_model = examples.sparkSession.sparkContext.broadcast(self)
        schema = "predicted string, score double, rejected boolean, band long"
        scored = with_computed_columns(
            examples,
            lambda texts: broadcast_model.value._judge(texts),
            schema,
            col("text"),
        )
        mean_score = avg("score")
        min_score = least(
            mean_score - max_deviations * stddev_pop("score"), mean_score / 2
        )
        band_thresholds = scored.groupBy("language", "band").agg(F.round(min_score, 9))
        thresholds_by_language = {language: {0: 0.0} for language in self.languages}
        for language, band, threshold in band_thresholds.collect():
            thresholds_by_language.get(language, {})[band] = max(
                threshold, MIN_COSINE_SIMILARITY
            )
        thresholds = [
            np.interp(
                range(_LENGTH_BANDS),
                *zip(*sorted(thresholds_by_language[language].items()), strict=True),
            )
            for language in self.languages
        ]
        return np.reshape(thresholds, (-1, _LENGTH_BANDS))


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count the hashed character n-grams in each text. Requires fewer than 65,536 texts."""
    data, offsets, is_letter = lowercase_with_letter_mask(texts)
    code_points = data.astype(np.uint32)
    non_ascii_positions, non_ascii_code_points, _ = find_non_ascii_characters(data)
    code_points[non_ascii_positions] = non_ascii_code_points
    is_char_start = data & 0xC0 != 0x80
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << 16, np.diff(offsets))
    code_points = (code_points * is_letter)[is_char_start]
    row_bits = row_bits[is_char_start]

    is_letter = code_points != 0
    ngram_masks = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for shift, mask in enumerate(ngram_masks):
        hashes = (hashes[:-1] + code_points[shift:] + 1) * _HASH_MULTIPLIER
        keys.append((row_bits[shift:] | hashes >> 16)[mask])
    keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(keys)
    distinct_keys = keys[starts].astype(np.int64)
    return _Vectors(len(texts), distinct_keys >> 16, distinct_keys & 0xFFFF, counts)


def _compute_idf(examples: DataFrame, language_counts: dict[str, int]) -> np.ndarray:
    """Compute inverse document frequencies, weighting all languages equally.

    Without this balancing, the most common language would get the least weight in a mixed text.
    """
    n_examples = sum(language_counts.values())
    class_weights = {
        language: n_examples / len(language_counts) / count
        for language, count in language_counts.items()
    }

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        totals = np.zeros(N_FEATURES)
        for batch in batches:
            row_weights = np.array(
                [class_weights[language] for language in batch["language"].to_pylist()]
            )
            for chunk in slice_by_bytes(batch["text"]):
                counts = _count_ngrams(batch["text"][chunk])
                totals += np.bincount(
                    counts.features, row_weights[chunk][counts.rows], N_FEATURES
                )
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        examples, count_document_frequencies, "feature long, n double"
    )
    features, counts = partial_counts.groupBy("feature").sum("n").toArrow().columns
    frequencies = np.bincount(
        features.to_numpy(), counts.to_numpy().round(3), N_FEATURES
    )
    return 1 + np.log((1 + n_examples) / (1 + frequencies))


def _sample_per_language(
    examples: DataFrame, language_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language, deterministically by hash."""
    fractions = [
        (language, 1.5 * limit / count) for language, count in language_counts.items()
    ]
    fractions = literal_table(
        examples.sparkSession, fractions, "language string, share double"
    )
    window = Window.partitionBy("language").orderBy("draw", "text")
    return (
        examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .join(broadcast(fractions), "language")
        .filter("draw <= share")
        .distinct()
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= limit)
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each language's sample and return ``(languages, centroids)``, sorted by language."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                vectors = _count_ngrams(batch["text"][chunk]).weighted(idf)
                entries = np.rec.fromarrays(
                    [vectors.features, vectors.values], dtype=_ENTRY_DTYPE
                )
                offsets = np.searchsorted(vectors.rows, np.arange(vectors.n_rows + 1))
                yield batch["language"][chunk], batch["place"][chunk], pack_binary(
                    entries, offsets
                )

    vectors = map_batches(
        sample, vectorize, "language string, place int, entries binary"
    )
    clusters = map_groups(
        vectors.filter("length(entries) > 0"),
        ["language"],
        partial(_spherical_kmeans, k=k),
        "language string, number long, centroid binary",
    )
    clusters = clusters.toArrow().sort_by(
        [("language", "ascending"), ("number", "ascending")]
    )
    centroids, _ = unpack_binary(clusters["centroid"], np.float32)
    return np.array(clusters["language"].to_pylist(), object), centroids.reshape(
        -1, N_FEATURES
    )


def _spherical_kmeans(examples: pa.Table, k: int) -> Columns:
    """Run spherical k-means on one language's vectors.

    Very small clusters are dropped as outliers, so that mislabelled texts do not get a centroid.
    """
    entries, offsets = unpack_binary(examples.sort_by("place")["entries"], _ENTRY_DTYPE)
    row_indices = np.repeat(np.arange(len(examples)), np.diff(offsets))
    vectors = _Vectors(
        len(examples),
        row_indices,
        entries["feature"].astype(np.int64),
        entries["weight"],
    )
    assignments = np.arange(len(examples)) % k
    is_outlier = np.zeros(len(examples), bool)
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = assignments[row_indices] * N_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.values * ~is_outlier[row_indices], k * N_FEATURES
        )
        sums = sums.reshape(k, N_FEATURES)[np.unique(assignments[~is_outlier])]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments, previous_assignments = (
            vectors.cosines(centroids).argmax(axis=0),
            assignments,
        )
        if np.array_equal(assignments, previous_assignments):
            break
        cluster_sizes = np.bincount(assignments, ~is_outlier)[assignments]
        is_outlier |= (cluster_sizes <= 1 + _MIN_CLUSTER_SHARE * len(examples)) & (
            cluster_sizes < cluster_sizes.max()
        )
    n_centroids = len(centroids)
    return (
        examples["language"][:n_centroids],
        np.arange(n_centroids),
        [centroid.tobytes() for centroid in centroids],
    )
