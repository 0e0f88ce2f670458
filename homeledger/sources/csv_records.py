"""Split CSV files into records, in parallel even within a single file.

A record ends at an unquoted line feed. If quoting is invalid, only the record's first line is
emitted as a malformed record and parsing resumes at the next line. This applies at any file size.

Spark's CSV source reads a multiline file in a single task, so a month with a third of all rows
would become a straggler. Here small files are parsed whole and large files block by block. A first
pass finds the records that cross block boundaries, and only their fragments are shuffled. Both
passes stream each block's lines, so memory use does not grow with block size.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from homeledger.functions.arrow_arrays import constant_array, to_numeric_array
from homeledger.functions.csv_text import (
    CLOSES,
    OPENS,
    STAYS_OPEN,
    quote_state_flags,
    split_records,
)
from homeledger.session import share_package_with_workers
from homeledger.sources.filesystem import FileEntry, FileSystem, escape_glob
from homeledger.workspace import materialize_sized, scratch_folder

WHOLE_FILE_BYTES = 16 * 2**20
# One narrow row per block is broadcast. At Spark's default block size, this limit covers 256 TB.
MAX_BLOCKS = 2**21
# Arrow batches are processed in chunks of about this size to avoid copying a whole batch.
PART_BYTES = 2**19
# Lines buffered while waiting for a closing quote spill to a temporary file above this size.
MAX_BUFFER_BYTES = 2 * 2**20

_BLOCK_KEYS = ["file", "block", "block_length"]
# Sentinel start index for a record that began in an earlier block.
_STARTED_IN_EARLIER_BLOCK = -1


def read_records(
    spark: SparkSession,
    files: Sequence[FileEntry],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read files from one folder as ``file_name, record_no, record_text, n_bytes`` rows.

    ``record_no`` increases within a file. ``n_bytes`` includes the LF or CRLF line terminator.
    Headers and empty lines are returned with a null ``record_text``.
    """
    dfs = []
    for prefix, paths in _readable_paths(spark, files).items():
        small_paths = [
            escape_glob(path) for path, size in paths if size <= whole_file_bytes
        ]
        large_paths = [
            escape_glob(path) for path, size in paths if size > whole_file_bytes
        ]
        dfs += [
            read_fn(spark, group_paths).withColumn(
                "file", expr(f"substr(file, {len(prefix) + 1})")
            )
            for read_fn, group_paths in (
                (_read_whole_files, small_paths),
                (_read_in_blocks, large_paths),
            )
            if group_paths
        ]
    strip_cr_sql = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return reduce(DataFrame.unionByName, dfs).selectExpr(
        "url_decode(replace(file, '+', '%2B')) AS file_name",
        "bigint(record_no) AS record_no",
        rf"IF(record_no > 0 AND text NOT IN ('', '\r'), {strip_cr_sql}, NULL) AS record_text",
        "octet_length(text) + 1 AS n_bytes",
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name."""
    return name.startswith((".", "_"))


def _readable_paths(
    spark: SparkSession, files: Sequence[FileEntry]
) -> dict[str, list[tuple]]:
    """Group ``(path, size)`` pairs by name prefix, copying hidden files to a prefixed name."""
    paths = {"": [(file.path, file.size) for file in files if not is_hidden(file.name)]}
    if hidden_files := [file for file in files if is_hidden(file.name)]:
        scratch_dir = scratch_folder(spark, "extracts")
        paths["copy"] = [
            (f"{scratch_dir}/copy{file.name}", file.size) for file in hidden_files
        ]
        for file, (path, _) in zip(hidden_files, paths["copy"]):
            FileSystem(spark, file.path).copy(file.path, path)
    return paths


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, wholetext=True).select(
        col("_metadata.file_name").alias("file"),
        posexplode(split_records("value")).alias("record_no", "text"),
    )


def _read_in_blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    share_package_with_workers(spark)
    lines = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_length").alias("block_length"),
        col("value").alias("text"),
        quote_state_flags("value").alias("effects"),
    )
    summaries = lines.drop("text").mapInArrow(
        _summarize_blocks,
        "file string, block long, block_length long, from_outside boolean, from_inside boolean,"
        " closes boolean",
    )
    boundaries, n_blocks = materialize_sized(_resolve_block_boundaries(summaries))
    if n_blocks > MAX_BLOCKS:
        raise ValueError(
            f"{n_blocks} blocks are too many; raise spark.sql.files.maxPartitionBytes"
        )
    fragment_schema = "file string, record_no long, text string, origin long"

    def split_blocks(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_cut_blocks, fragment_schema)

    lines_with_boundaries = lines.join(broadcast(boundaries), _BLOCK_KEYS, "left")
    records = (
        split_blocks(lines_with_boundaries).filter("origin IS NULL").drop("origin")
    )
    if boundaries.filter("runs_out").isEmpty():
        return records
    return records.unionByName(
        split_blocks(lines_with_boundaries.filter("runs_out OR origin IS NOT NULL"))
        .filter("origin IS NOT NULL")
        .groupBy("file", "origin")
        .agg(expr("sort_array(collect_list(struct(record_no, text))) AS p"))
        .selectExpr(
            "file", "p[0].record_no AS record_no", r"array_join(p.text, '\n') AS text"
        )
    )


def _resolve_block_boundaries(summaries: DataFrame) -> DataFrame:
    """Determine whether a record crosses the start or end of each block.

    ``origin`` is the starting block of a record that continues into this block, and ``runs_out``
    is true if a record continues into the next one.

    ``from_outside`` and ``from_inside`` indicate whether a block ends inside quotes when it starts
    outside or inside them. Each block therefore preserves, toggles or resets the quote state, so
    the cumulative state is the last reset value, toggled once per later toggle. ``closes`` is true
    if an incoming record ends with valid quoting, and null if it spans the entire block.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file").orderBy(desc("block"))
    n_toggles = count_if(expr("from_outside AND NOT from_inside")).over(file_window)
    reset_state = expr("IF(from_outside = from_inside, from_outside != flipped, NULL)")
    last_reset_state = coalesce(
        F.last(reset_state, ignorenulls=True).over(file_window), lit(False)
    )
    starts_mid_record = lag("runs_out", 1, False).over(file_window)
    is_origin = ~col("runs_in") | col("closes").isNotNull()
    return (
        summaries.withColumn(
            "ends_soundly", F.last("closes", ignorenulls=True).over(reverse_window)
        )
        .withColumn("flipped", n_toggles % 2 == 1)
        .withColumn("ends_inside", last_reset_state != col("flipped"))
        .withColumn("next_ends_soundly", lead("ends_soundly").over(file_window))
        .withColumn("runs_out", expr("ends_inside AND next_ends_soundly IS TRUE"))
        .withColumn("runs_in", starts_mid_record)
        .withColumn(
            "origin", F.max(when(is_origin, col("block"))).over(preceding_window)
        )
        .selectExpr(*_BLOCK_KEYS, "IF(runs_in, origin, NULL) AS origin", "runs_out")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group lines by block, yielding each block's metadata and an iterator over its chunks."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines_per_chunk = 1 + len(batch) * PART_BYTES // max(batch.nbytes, 1)
            offsets = set(range(0, len(batch), lines_per_chunk))
            for column in ("file", "block"):
                offsets.update(pc.run_end_encode(batch[column]).run_ends.to_pylist())
            yield from (batch[start:end] for start, end in pairwise(sorted(offsets)))

    def get_block_metadata(chunk: pa.RecordBatch) -> dict:
        return {
            c: chunk[c][0].as_py()
            for c in chunk.column_names
            if c not in ("text", "effects")
        }

    return groupby(iter_chunks(), get_block_metadata)


def _find_multiline_spans(
    quote_flags: np.ndarray, open_start: int | None
) -> tuple[list[tuple[int, int]], int | None]:
    """Return the inclusive line span of each multiline record, and the start of any unclosed one.

    ``open_start`` is the start index of a record that is already open before these lines, if any.
    """
    spans = []
    for line_idx in np.flatnonzero(quote_flags != STAYS_OPEN).tolist():
        line_flags = quote_flags.item(line_idx)
        if open_start is not None and line_flags & CLOSES:
            spans.append((open_start, line_idx))
            open_start = None
        elif open_start is None or not line_flags & STAYS_OPEN:
            open_start = line_idx if line_flags & OPENS else None
    return spans, open_start


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, chunks in _iter_blocks(batches):
        summary = {"from_outside": False, "from_inside": True, "closes": None}
        for chunk in chunks:
            quote_flags = np.from_dlpack(chunk["effects"])
            for state in ("from_outside", "from_inside"):
                _, open_start = _find_multiline_spans(
                    quote_flags, _STARTED_IN_EARLIER_BLOCK if summary[state] else None
                )
                summary[state] = open_start is not None
            terminating_flags = quote_flags[quote_flags & STAYS_OPEN == 0]
            if summary["closes"] is None and len(terminating_flags):
                summary["closes"] = bool(terminating_flags[0] & CLOSES)
        state_columns = {
            state: constant_array(value, pa.bool_()) for state, value in summary.items()
        }
        yield pa.record_batch(
            {key: chunk[key][:1] for key in _BLOCK_KEYS} | state_columns
        )


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split blocks into records, tagging cross-block fragments with their ``origin`` block."""
    line_feed = constant_array("\n", pa.string())[0]
    for block, chunks in _iter_blocks(batches):
        if block["runs_out"] is None:
            raise RuntimeError(
                f"{block['file']} was cut into other blocks on its second reading"
            )
        line_no = block["block"] + (block["block"] > 0)
        for lines, spans, origin in _iter_complete_records(block, chunks):
            is_continuation = np.zeros(len(lines) + 1, bool)
            for first, last in spans:
                is_continuation[first + 1 : last + 1] = True
            offsets = np.flatnonzero(~is_continuation)
            n_records = len(offsets) - 1
            record_lines = pa.ListArray.from_arrays(to_numeric_array(offsets), lines)
            records = {
                "file": constant_array(block["file"], pa.string(), n_records),
                "record_no": to_numeric_array(line_no + offsets[:-1]),
                "text": pc.binary_join(record_lines, line_feed),
                "origin": constant_array(origin, pa.int64(), n_records),
            }
            line_no += len(lines)
            yield pa.record_batch(records)


def _iter_complete_records(
    block: dict, chunks: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, list[tuple[int, int]], int | None]]:
    """Yield a block's lines as ``(lines, spans, origin)`` tuples aligned to record boundaries.

    See :func:`_find_multiline_spans` for ``spans``. Only lines from an unclosed quote onward are
    buffered. They form one record if the quote closes validly or the record continues into the
    next block; otherwise each line is a separate record.
    """
    origin = block["origin"]

    def flush_as_record(buffer: _LineBuffer, origin: int | None) -> tuple:
        lines = pa.concat_arrays(list(buffer.release()))
        return lines, [(0, len(lines) - 1)], origin

    with closing(_LineBuffer()) as buffer:
        for chunk in chunks:
            lines, quote_flags = chunk["text"], np.from_dlpack(chunk["effects"])
            spans, open_start = _find_multiline_spans(
                quote_flags,
                _STARTED_IN_EARLIER_BLOCK if buffer or origin is not None else None,
            )
            if open_start == _STARTED_IN_EARLIER_BLOCK:
                buffer.append(lines)
                continue
            start, end = 0, len(lines) if open_start is None else open_start
            if spans and spans[0][0] == _STARTED_IN_EARLIER_BLOCK:
                start = spans.pop(0)[1] + 1
                buffer.append(lines[:start])
                yield flush_as_record(buffer, origin)
            yield from (
                (buffered_lines, [], None) for buffered_lines in buffer.release()
            )
            if start < end:
                spans = [(first - start, last - start) for first, last in spans]
                yield lines[start:end], spans, None
            if open_start is not None:
                buffer.append(lines[end:])
            origin = None
        if block["runs_out"]:
            yield flush_as_record(buffer, block["block"] if origin is None else origin)
        yield from ((buffered_lines, [], None) for buffered_lines in buffer.release())


class _LineBuffer:
    """Spillable buffer for lines awaiting a closing quote. A stray quote can buffer a whole block."""

    def __init__(self):
        self._file = SpooledTemporaryFile(MAX_BUFFER_BYTES)
        self._runs: list[tuple[int, pa.Schema]] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def append(self, lines: pa.Array) -> None:
        batch = pa.record_batch({"text": lines})
        self._runs.append((self._file.write(batch.serialize()), batch.schema))

    def release(self) -> Iterator[pa.Array]:
        """Yield the buffered arrays in insertion order, then clear the buffer."""
        self._file.seek(0)
        for n_bytes, schema in self._runs:
            yield pa.ipc.read_record_batch(
                pa.py_buffer(self._file.read(n_bytes)), schema
            )["text"]
        self._file.seek(0)
        self._runs.clear()

    def close(self) -> None:
        self._file.close()
