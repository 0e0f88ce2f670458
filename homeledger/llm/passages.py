"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *core* is a content-defined substring of
about half that size. The suffix array is bucketed by core, so equal windows always share a bucket.
Adjacent windows usually have the same core and are shuffled together as one *segment* of text.
Cores are counted first to skip buckets that would hold a single suffix. The other buckets are
sorted, and windows equal to a neighbour in sort order are duplicates. Hashes are used only for
partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm import arrays
from homeledger.llm.census import (
    FingerprintBucketer,
    FingerprintCounter,
    frequency_level,
    count_to_frequency_level,
)
from homeledger.llm.suffix_sort import sort_suffixes
from homeledger.llm.tasks import (
    Columns,
    map_batches,
    unique_column_name,
    rebatch_by_key,
    with_computed_columns,
)
from homeledger.llm.texts import SLICE_BYTES, slice_by_bytes
from homeledger.operators.joins import lookup
from homeledger.workspace import (
    materialize,
    materialize_sized,
    materialize_and_clean_up,
)

MAX_SEGMENTS_PER_CORE = 20_000

_ANCHOR_BYTES = 8
_COMBINED_TEXT_BYTES = 1 << 23
_SEGMENT_BATCH_SIZE = 1 << 15

# ``owner`` and ``check`` identify the source text. The core starts ``lead`` bytes into ``content``,
# which is null once the entire segment is known to be a duplicate.
_SEGMENT_SCHEMA = (
    "owner long, check int, start long, end long, lead long, core long, content binary"
)
_SPAN_SCHEMA = "owner long, check int, start long, end long"


class _Segments(NamedTuple):
    """Runs of windows sharing a core. ``starts`` and ``ends`` are byte offsets within a batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    cores: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    text: str = "text",
    key: str = "doc_id",
    whole_characters: bool = False,
    max_segments_per_core: int = MAX_SEGMENTS_PER_CORE,
) -> DataFrame:
    """Return ``docs`` with ``removed_spans`` and ``kept`` columns, overwriting any existing ones.

    A byte of UTF-8 text is removed if it lies in a ``length``-byte window that also occurs at
    another position, in the same text or another. Duplicates are detected on the original input,
    and every occurrence is removed. ``removed_spans`` lists the maximal removed ranges as
    ``start, end`` byte offsets, and ``kept`` holds the remaining bytes. With ``whole_characters``,
    spans are extended to character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and text shorter than ``length`` is kept in full. ``key`` is only
    used to distribute duplicates across tasks and may be null or non-unique; duplicate rows are
    treated like any other duplicate text. Empty input gives empty output. The texts are shuffled
    once if all columns of ``docs`` are used downstream.
    """
    if length < 2 * _ANCHOR_BYTES or max_segments_per_core < 8:
        raise ValueError(
            "length must be at least 16, and max_segments_per_core at least 8"
        )
    owner_col, check_col, matches_col = (
        unique_column_name(docs, name) for name in ("owner", "check", "found")
    )
    text_expr = col(identifier(text))
    key_expr = col(identifier(key))
    keyed_df = docs.withColumns(
        {owner_col: xxhash64(key_expr, text_expr), check_col: F.hash(text_expr)}
    )

    texts = keyed_df.select(owner_col, text_expr.cast("binary")).toDF("owner", "text")
    counter = FingerprintCounter(
        texts.select("text"), partial(_core_fingerprints, length=length)
    )
    repeated_df = materialize_and_clean_up(
        docs.sparkSession, lambda: counter.repeated(texts)
    ).table
    candidates_df = keyed_df.join(
        repeated_df.toDF(owner_col, matches_col).hint("shuffle_hash"), owner_col
    )
    columns = owner_col, check_col, docs.select(text_expr).columns[0], matches_col
    extract_segments = partial(
        _extract_candidate_segments,
        columns=columns,
        length=length,
        buckets=counter.buckets,
    )
    # Row order determines how duplicates are partitioned, so sort to keep task retries
    # deterministic: downstream tasks may already have read part of the first attempt's output.
    segments = map_batches(
        candidates_df.sortWithinPartitions(owner_col, check_col),
        extract_segments,
        _SEGMENT_SCHEMA,
    )
    max_frequency_level = (
        repeated_df.agg(frequency_level(F.max(array_max("tokens")))).first()[0] or 0
    )
    if max_frequency_level >= count_to_frequency_level(max_segments_per_core):
        segments = _split_skewed_cores(segments, length, max_segments_per_core)

    spans = (
        map_batches(
            segments.repartition("core").sortWithinPartitions("core"),
            partial(_find_repeated_spans, length=length),
            _SPAN_SCHEMA,
        )
        .groupBy(col("owner").alias(owner_col))
        .agg(collect_list(struct("check", "start", "end")).alias(matches_col))
    )
    return with_computed_columns(
        keyed_df.join(spans.hint("shuffle_hash"), owner_col, "left"),
        partial(_remove_spans, whole_characters=whole_characters),
        "removed_spans array<struct<start: long, end: long>>, kept binary",
        text_expr.cast("binary"),
        F.filter(matches_col, lambda span: span["check"] == col(check_col)),
    ).drop(owner_col, check_col, matches_col)


def _initial_lead_width(length: int) -> int:
    """Return the number of possible leads, i.e. offsets of a core within its window."""
    return (length - _ANCHOR_BYTES + 1) // 2


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[_Segments]:
    """Yield segments covering every window of the texts at ``offsets``, block by block.

    A window's anchor is its minimizer: the eight-byte substring with the smallest hash. Its core
    starts at the anchor, or ``width`` bytes earlier if the anchor is in the window's second half.
    """
    width = _initial_lead_width(length)
    for base in range(0, len(data) - length + 1, SLICE_BYTES):
        block = data[base : base + SLICE_BYTES + length - 1]
        n_windows = len(block) - length + 1
        minimizers = arrays.sliding_uint64_words(block) * arrays.GOLDEN_RATIO
        minimizers.view(np.uint32)[::2] = np.arange(len(block), dtype=np.uint32)
        covered = 1
        while step := min(covered, 2 * width - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        core_starts = minimizers[:n_windows].astype(np.int32)
        core_starts -= (
            core_starts - np.arange(n_windows, dtype=np.int32) >= width
        ) * np.int32(width)

        local_offsets = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(block)]))] - base
        )
        boundaries = np.concatenate(
            [[0, n_windows], local_offsets, local_offsets - length + 1]
        ).clip(0, n_windows)
        split_points = np.union1d(
            np.flatnonzero(core_starts[1:] != core_starts[:-1]) + 1, boundaries
        )
        starts = split_points[:-1]
        ends = split_points[1:] + length - 1
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + ends <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        core_starts = core_starts[starts].astype(np.int64)
        hashes = arrays.hash_slices(
            block, core_starts, np.full(len(core_starts), length - width + 1)
        )
        yield _Segments(rows, base + starts, base + ends, core_starts - starts, hashes)


def _core_fingerprints(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return segment row indices and core hashes. Two occurrences per text suffice for a repeat."""
    all_rows = [np.zeros(0, np.int64)]
    all_cores = [np.zeros(0, np.uint64)]
    for segments in _iter_segments(*arrays.unpack_binary(texts), length):
        order = np.lexsort((segments.cores, segments.rows))
        rows = segments.rows[order]
        cores = segments.cores[order]
        keep_mask = arrays.concat_ranges(0, arrays.find_runs(rows, cores)[1]) < 2
        all_rows.append(rows[keep_mask])
        all_cores.append(cores[keep_mask])
    return np.concatenate(all_rows), np.concatenate(all_cores)


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch],
    columns: tuple[str, ...],
    length: int,
    buckets: FingerprintBucketer,
) -> Iterator[Columns]:
    """Yield the segments whose core was counted more than once, along with their bytes."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[columns[2]], _COMBINED_TEXT_BYTES):
            owners, checks, texts, tokens = (batch[name][row_slice] for name in columns)
            candidate_keys = np.unique(
                buckets.key_of_token(tokens.flatten().to_numpy())
            )
            data, offsets = arrays.unpack_binary(texts)
            for rows, starts, ends, leads, cores in _iter_segment_batches(
                data, offsets, length, buckets, candidate_keys
            ):
                view = memoryview(data)
                bounds = zip(starts.tolist(), ends.tolist(), strict=True)
                segments = {
                    "owner": owners.take(rows),
                    "check": checks.take(rows),
                    "start": starts - offsets[rows],
                    "end": ends - offsets[rows],
                    "lead": leads,
                    "core": cores.view(np.int64),
                    "content": pa.array(
                        [view[a:b].tobytes() for a, b in bounds], pa.binary()
                    ),
                }
                yield _preaggregate_duplicates(pa.table(segments)).columns


def _iter_segment_batches(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    buckets: FingerprintBucketer,
    candidate_keys: np.ndarray,
) -> Iterator[_Segments]:
    """Yield bounded-size batches of the segments whose key is in the sorted ``candidate_keys``."""
    buffer: list[list[np.ndarray]] = []
    for segments in _iter_segments(data, offsets, length):
        keys = buckets.key(segments.cores)
        is_candidate = (
            candidate_keys.take(np.searchsorted(candidate_keys, keys), mode="clip")
            == keys
        )
        buffer.append([column[is_candidate] for column in segments])
        if sum(len(columns[0]) for columns in buffer) >= _SEGMENT_BATCH_SIZE:
            yield _Segments(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
    if buffer:
        yield _Segments(*map(np.concatenate, zip(*buffer, strict=True)))


def _preaggregate_duplicates(segments: pa.Table) -> pa.Table:
    """Keep two copies of each segment for the suffix sort and mark the rest as known duplicates.

    Known duplicates get null content and their own core value, which distributes them across tasks.
    """
    contents = segments["content"].combine_chunks()
    content_ids = contents.dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(content_ids, kind="stable")
    is_redundant = np.zeros(len(content_ids), bool)
    is_redundant[order] = (
        arrays.concat_ranges(0, arrays.find_runs(content_ids[order])[1]) >= 2
    )
    cores = pc.if_else(
        is_redundant, pc.add(segments["owner"], segments["start"]), segments["core"]
    )
    return (
        segments.drop_columns(["core", "content"])
        .append_column("core", cores)
        .append_column("content", pc.if_else(is_redundant, None, contents))
    )


def _split_skewed_cores(
    segments: DataFrame, length: int, max_segments: int
) -> DataFrame:
    """Reduce skew by lengthening cores until none is shared by more than ``max_segments`` segments.

    A frequent line is the core of many different windows. Halving the range of leads extends the
    core into the surrounding text. Eventually the core is the whole window; segments that still
    share it are exact duplicates, and each further round of salted pre-aggregation reduces them.
    """
    unskewed_dfs = []
    width = _initial_lead_width(length)
    while True:
        segments = materialize(segments)
        core_counts_df = segments.filter("content IS NOT NULL").groupBy("core").count()
        skewed_cores = materialize_sized(
            core_counts_df.filter(col("count") > max_segments)
        )
        if not skewed_cores.n_rows:
            return reduce(DataFrame.unionByName, unskewed_dfs, segments)
        flagged_df = lookup(segments, skewed_cores, ["core"])
        is_skewed = col("count").isNotNull() & col("content").isNotNull()
        unskewed_dfs.append(flagged_df.filter(~is_skewed).drop("count"))
        width = -(-width // 2)
        salt = pmod(xxhash64("owner", "start"), floor(col("count") / max_segments))
        segments = map_batches(
            _bisect_segments(flagged_df.filter(is_skewed), length, width)
            .repartition("core", salt)
            .sortWithinPartitions("core", "content")
            .drop("count"),
            lambda batches: (
                _preaggregate_duplicates(pa.table(batch)).columns for batch in batches
            ),
            _SEGMENT_SCHEMA,
        )


def _bisect_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split each segment where its windows' leads drop below ``width``, and recompute the cores."""
    n_windows = col("end") - col("start") - length + 1
    n_left_windows = greatest(lit(0), least(n_windows, col("lead") - width + 1))
    parts = array(
        array(lit(0), n_left_windows, col("lead") - width),
        array(n_left_windows, n_windows - n_left_windows, col("lead") - n_left_windows),
    )
    offset, size, lead = (col("part")[i] for i in range(3))
    return (
        segments.withColumn("part", explode(parts))
        .filter(size > 0)
        .withColumns(
            {
                "start": col("start") + offset,
                "end": col("start") + offset + size + length - 1,
                "lead": lead,
                "core": xxhash64(
                    substring("content", offset + lead + 1, length - width + 1)
                ),
                "content": substring("content", offset + 1, size + length - 1),
            }
        )
        .drop("part")
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Sort the suffixes of each core and yield the byte spans covered by duplicate windows."""
    for segments in map(_preaggregate_duplicates, rebatch_by_key(batches, "core")):
        yield segments.filter(segments["content"].is_null()).columns[:4]
        segments = segments.filter(segments["content"].is_valid())
        data, offsets = arrays.unpack_binary(segments["content"])
        n_windows = np.diff(offsets) - length + 1
        _, core_ids = np.unique(segments["core"].to_numpy(), return_inverse=True)

        # Equal windows have the same core and lead, so use that pair as the primary sort key.
        first_buckets = core_ids * length + segments["lead"].to_numpy()
        keys = np.repeat(first_buckets << 32 | offsets[:-1], n_windows)
        keys -= arrays.concat_ranges(0, n_windows) * 0xFFFFFFFF
        keys.sort()
        suffix_array, is_tied = sort_suffixes(
            data, keys & 0xFFFFFFFF, arrays.find_runs(keys >> 32)[1], length
        )

        is_duplicate = np.zeros(len(data) + 1, bool)
        is_duplicate[1:][suffix_array] = is_tied | np.roll(is_tied, -1)
        boundaries = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1])
        starts = boundaries[::2]
        ends = boundaries[1::2] + length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        owners, checks, segment_starts = (
            segments.select(["owner", "check", "start"]).take(rows).columns
        )
        shift = segment_starts.to_numpy() - offsets[rows]
        yield owners, checks, starts + shift, ends + shift


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    data, offsets = arrays.unpack_binary(texts)
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        spans.flatten().field(name).to_numpy().copy() for name in ("start", "end")
    )
    if whole_characters:
        for bound, step in [(starts, -1), (ends, 1)] * 3:
            is_interior = (bound > 0) & (offsets[rows] + bound < offsets[rows + 1])
            is_continuation_byte = (
                data.take(offsets[rows] + bound, mode="clip") & 0xC0 == 0x80
            )
            bound[is_interior & is_continuation_byte] += step
    rows, starts, ends = arrays.merge_spans(rows, starts, ends)

    boundaries = np.stack([starts, ends], axis=1) + offsets[rows, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return (
        arrays.to_list_array(
            merged_spans, np.searchsorted(rows, np.arange(len(texts) + 1))
        ),
        arrays.pack_binary(
            data[keep_mask], offsets - arrays.lengths_to_offsets(n_removed)
        ),
    )
