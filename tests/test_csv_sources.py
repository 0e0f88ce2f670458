"""Tests for sources and sinks. All data is synthetic; malformed records are intentional."""

import csv
import io
import random
import re
import subprocess
import sys
import tracemalloc
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from homeledger.errors import RowCountError
from homeledger.functions.csv_text import CLOSES, OPENS, STAYS_OPEN, parse_record
from homeledger.sources import csv_records, versions
from homeledger.sources.csv_records import read_records
from homeledger.sources.extracts import list_extracts, read_csv, read_extract_folder
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.rates import read_rate_series
from homeledger.sources.sinks import read_export, write_csv
from homeledger.sources.versions import VersionedTable
from tests.helpers import rows, shuffled_rows, write_files
from tests.made_up_tables import EDGE_CASE_REMARKS


def test_columns_are_aligned_by_each_file_header(spark, tmp_path):
    files = {
        "01.csv": "id,price\n01,10\n\n02,NA\n",
        "02 [a+b%].csv": '\ufeff"price","id"\r\n30,03\r\n',
        "03.csv": 'id,price,note\n04,40,"a, ""b""\r\nc"\n05\n06,60,5" pipe',
        "04.csv": "id,price,price,price\n07,70,71,72\n",
        "05.csv": "id,price\n01,10\n",
        "06.csv": "id,price\n",
        "07.csv": "",
        "08.CSV": "id\n99\n",
        "notes.txt": "id\n99\n",
        "old/09.csv": "id\n99\n",
    }
    stacked = read_extract_folder(spark, write_files(tmp_path / "sold", files)).stack()
    assert stacked.columns[2:] == ["id", "price", "note", "price_1", "price_2"]
    assert rows(stacked.drop("malformed_text")) == [
        ("sold/01.csv", "01", "10", None, None, None),
        ("sold/01.csv", "02", None, None, None, None),
        ("sold/02 [a+b%].csv", "03", "30", None, None, None),
        ("sold/03.csv", "04", "40", 'a, "b"\r\nc', None, None),
        ("sold/03.csv", "05", None, None, None, None),
        ("sold/03.csv", "06", "60", '5" pipe', None, None),
        ("sold/04.csv", "07", "70", None, "71", "72"),
        ("sold/05.csv", "01", "10", None, None, None),
    ]


def test_malformed_records_keep_raw_text_and_have_null_fields(spark, tmp_path):
    text = 'a,b\n1,2,3\n"x"y,2\n4,5\n6,"never closed\n7,8'
    stacked = read_extract_folder(spark, write_files(tmp_path, {"1.csv": text})).stack()
    assert rows(stacked.drop("source_file")) == [
        (None, "4", "5"),
        (None, "7", "8"),
        ('"x"y,2', None, None),
        ("1,2,3", None, None),
        ('6,"never closed', None, None),
    ]


def test_read_csv_infers_types_and_rejects_malformed_records(spark, tmp_path):
    text = "a,b,c,d,e\n 1,1,TRUE,1,\nNA,2.5,false ,true,\n"
    write_files(tmp_path, {"good.csv": text, "bad.csv": "a\n1,2\n"})
    df = read_csv(spark, f"{tmp_path}/good.csv", infer_types=True)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert rows(df) == [(None, 2.5, False, "true", None), (1, 1, True, "1", None)]
    with pytest.raises(PySparkException, match="malformed record in .*/bad.csv: 1,2"):
        read_csv(spark, str(tmp_path)).collect()


def test_headers_can_be_read_in_snake_case(spark, tmp_path):
    header = "ClosePrice,MLSAreaMajor,ViewYN,ListPrice,ListPrice.1,ClosePrice,rate_30yr_fixed\n"
    extracts = read_extract_folder(
        spark, write_files(tmp_path, {"1.csv": header}), snake_case=True
    )
    assert extracts.column_names() == [
        *("close_price", "mls_area_major", "view_yn", "list_price", "list_price_1"),
        *("close_price_1", "rate_30yr_fixed"),
    ]


def test_folder_without_extracts_raises(spark, tmp_path):
    for folder in (
        write_files(tmp_path, {"notes.txt": "none yet"}),
        f"{tmp_path}/absent",
    ):
        with pytest.raises(FileNotFoundError, match="no file"):
            read_extract_folder(spark, folder)


def _read_records(spark, settings, folder: str, block_bytes: int | None):
    options = {}
    if block_bytes is not None:
        settings("spark.sql.files.maxPartitionBytes", block_bytes)
        options["whole_file_bytes"] = 0
    records = read_records(spark, list_extracts(spark, folder), **options)
    return records.where("record_text IS NOT NULL")


def _split_line_by_line(text: str) -> list[str]:
    """Split CSV text into records by brute force, as a reference implementation.

    Each record is the shortest well-formed run of lines, or a single line if there is none.
    """
    field = r'(?:"(?:[^"]|"")*+"|(?!")[^,\r\n]*+)'
    is_valid = re.compile(rf"{field}(?:,{field})*\r?").fullmatch
    lines, records = text.split("\n"), []
    while lines:
        size = next(
            (n for n in range(1, len(lines) + 1) if is_valid("\n".join(lines[:n]))), 1
        )
        records.append("\n".join(lines[:size]).removesuffix("\r"))
        del lines[:size]
    return [record for record in records[1:] if record]


@pytest.mark.parametrize("block_bytes", [None, 97, 1000])
def test_records_are_parsed_across_block_boundaries(
    spark, settings, tmp_path, block_bytes
):
    rng = random.Random(1)
    tokens = ["a", "é", ",", '"', "\n", "\n\n", "\r\n", " ", "\\", "1,2,3\n"]
    input_rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2))]
        for n in range(300)
    ]
    input_rows.insert(150, ["long", "no quote on this line\n" * 60, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["n", "x", "y"], *input_rows])
    folder = write_files(tmp_path, {"1.csv": buffer.getvalue(), "2.csv": "n\n\nlast"})

    records = _read_records(spark, settings, folder, block_bytes)
    actual = [
        fields for (fields,) in records.select(parse_record("record_text")).collect()
    ]
    assert sorted(actual) == sorted([*input_rows, ["last"]])


def test_block_and_whole_file_reads_match_on_fuzzed_input(spark, settings, tmp_path):
    rng = random.Random(2)
    fuzzed_texts = ["".join(rng.choices('ab,,""\n\r', k=1500)) for _ in range(6)]
    files = {f"{n}.csv": f"h\n{text}\n" for n, text in enumerate(fuzzed_texts)}
    files["open.csv"] = 'h\n1,"never closed\n2\n'
    folder = write_files(tmp_path, files)
    expected = [
        (name, text)
        for name in sorted(files)
        for text in _split_line_by_line(files[name])
    ]
    for block_bytes in (None, 211):
        actual = rows(_read_records(spark, settings, folder, block_bytes))
        assert [(name, text) for name, _, text, _ in actual] == expected


@pytest.mark.parametrize("block_bytes", [None, 300])
def test_unclosed_quote_affects_only_one_record(spark, settings, tmp_path, block_bytes):
    valid = [f"{n},sound" for n in range(2, 100)]
    texts = [
        '0,"two\nlines"',
        '1,"never closed',
        *valid,
        '100,"a\nb"',
        '101,"open too',
        *valid,
    ]
    folder = write_files(tmp_path, {"1.csv": "\n".join(["n,note", *texts])})
    assert rows(
        _read_records(spark, settings, folder, block_bytes), "record_text"
    ) == sorted(zip(texts))


def test_only_records_crossing_block_boundaries_are_shuffled(spark, settings, tmp_path):
    texts = ["plain", '"quoted"', '"two\nlines"'] * 1000
    folder = write_files(tmp_path, {"1.csv": "\n".join(["note", *texts])})
    records = _read_records(spark, settings, folder, 2000)
    assert 0 < shuffled_rows(records) <= 2 * 14
    assert rows(records, "record_text") == sorted(zip(texts))


def _make_line_batch(*lines: tuple[str, int]) -> pa.RecordBatch:
    """Build an Arrow batch for a single-block file from each line's text and quoting effects."""
    block = {
        "file": "1.csv",
        "block": 0,
        "block_length": 1,
        "origin": None,
        "runs_out": False,
    }
    return pa.RecordBatch.from_pylist(
        [block | {"text": t, "effects": e} for t, e in lines]
    )


def _measure_peak_memory(transform, n_batches: int) -> tuple[int, int]:
    """Run ``transform`` on one block and return its peak Arrow memory and output row count."""
    effects = [CLOSES, *[STAYS_OPEN] * 98, OPENS]
    baseline = pa.total_allocated_bytes()
    memory_samples = []
    n_rows = 0

    def generate_batches():
        for _ in range(n_batches):
            yield _make_line_batch(*(("x" * 500, effect) for effect in effects))
            memory_samples.append(pa.total_allocated_bytes())

    for batch in transform(generate_batches()):
        memory_samples.append(pa.total_allocated_bytes())
        n_rows += len(batch)
    return max(memory_samples) - baseline, n_rows


def test_record_splitting_memory_does_not_grow_with_block_size():
    (short_peak, _), (long_peak, n_records) = (
        _measure_peak_memory(csv_records._cut_blocks, n) for n in (5, 100)
    )
    assert long_peak < 1.5 * short_peak
    assert n_records == 100 * 100 - 99


def test_block_summary_memory_does_not_grow_with_block_size():
    (short_peak, _), (long_peak, n_rows) = (
        _measure_peak_memory(csv_records._summarize_blocks, n) for n in (5, 100)
    )
    assert long_peak < 1.5 * short_peak
    assert n_rows == 1


def test_large_batch_is_split_into_small_chunks():
    record = [
        ('"' + "é" * 250, OPENS),
        ("x" * 500, STAYS_OPEN),
        ("y" * 500 + '"', CLOSES),
    ]
    chunks = list(csv_records._cut_blocks(iter([_make_line_batch(*record * 3000)])))
    assert max(chunk.nbytes for chunk in chunks) < 2**20
    assert pa.Table.from_batches(chunks).to_pydict() == {
        "file": ["1.csv"] * 3000,
        "record_no": list(range(0, 9000, 3)),
        "text": ["\n".join(text for text, _ in record)] * 3000,
        "origin": [None] * 3000,
    }


def test_reading_blocks_does_not_import_pandas(pytestconfig):
    worker_script = """
import sys
import pyarrow as pa
from homeledger.sources.csv_records import _cut_blocks, _summarize_blocks
batches = list(pa.ipc.open_stream(sys.stdin.buffer))
n_rows = [sum(map(len, step(iter(batches)))) for step in (_summarize_blocks, _cut_blocks)]
print(*n_rows, "pandas" in sys.modules)
"""
    batches = [
        _make_line_batch(('"a', OPENS)),
        _make_line_batch(('b"', CLOSES), ("c", STAYS_OPEN)),
    ]
    with pa.ipc.new_stream(stream := io.BytesIO(), batches[0].schema) as writer:
        writer.write_table(pa.Table.from_batches(batches))
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=stream.getvalue(),
        cwd=pytestconfig.rootpath,
    )
    assert stdout.split() == [b"1", b"2", b"False"]


def test_record_spanning_batches_is_emitted_as_soon_as_it_closes():
    lines = [('"a', OPENS), ("b", STAYS_OPEN), ('c"', CLOSES), *[("d", STAYS_OPEN)] * 4]
    batches = map(_make_line_batch, lines)
    assert next(csv_records._cut_blocks(batches))["text"].to_pylist() == ['"a\nb\nc"']
    assert len(list(batches)) == 4


def test_lines_after_unclosed_quote_are_emitted_as_soon_as_quoting_is_invalid():
    lines = [('"a', OPENS), ("b", STAYS_OPEN), ('"c', OPENS), *[("d", STAYS_OPEN)] * 4]
    batches = map(_make_line_batch, lines)
    records = csv_records._cut_blocks(batches)
    assert [next(records)["text"].to_pylist() for _ in range(2)] == [['"a'], ["b"]]
    assert len(list(batches)) == 4


def _open_quote_batches(n_lines: int, *trailing_lines: tuple[str, int]):
    """Yield batches of an opening quote, ``n_lines`` numbered 5 kB lines and ``trailing_lines``."""
    yield _make_line_batch(('"a', OPENS))
    for start in range(1, n_lines, 100):
        yield _make_line_batch(
            *((f"{n:5000}", STAYS_OPEN) for n in range(start, start + 100))
        )
    yield from map(_make_line_batch, trailing_lines)


@pytest.mark.parametrize("last", [("never closed", STAYS_OPEN), ('"broken', OPENS)])
def test_lines_after_unclosed_quote_use_bounded_memory(request, last):
    # Warm up: building the first batch imports modules, which must not be measured.
    _make_line_batch(last)
    baseline = pa.total_allocated_bytes()
    memory_samples = []
    n_records = 0
    tracemalloc.start()
    request.addfinalizer(tracemalloc.stop)
    for chunk in csv_records._cut_blocks(_open_quote_batches(10_000, last)):
        memory_samples.append(
            pa.total_allocated_bytes() - baseline + tracemalloc.get_traced_memory()[0]
        )
        for record in chunk.to_pylist():
            expected_text = {0: '"a', 10_001: last[0]}.get(
                n_records, f"{n_records:5000}"
            )
            assert (record["record_no"], record["text"]) == (n_records, expected_text)
            n_records += 1
    assert n_records == 10_002
    assert max(memory_samples) < 8 * 2**20


def test_record_exceeding_memory_buffer_is_reassembled():
    batches = _open_quote_batches(1000, ('b"', CLOSES), ('"c', OPENS), ('d"', CLOSES))
    long_record = "\n".join(['"a', *(f"{n:5000}" for n in range(1, 1001)), 'b"'])
    records = pa.Table.from_batches(csv_records._cut_blocks(batches))
    assert records["text"].to_pylist() == [long_record, '"c\nd"']
    assert records["record_no"].to_pylist() == [0, 1002]


def test_records_are_parsed_across_batch_boundaries(spark, settings, tmp_path):
    text = "h\n" + "".join(random.Random(3).choices('ab,,""\n\n\r', k=3000))
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    records = _read_records(
        spark, settings, write_files(tmp_path, {"1.csv": text}), 211
    )
    assert [record for _, _, record, _ in rows(records)] == _split_line_by_line(text)


@pytest.mark.parametrize("block_bytes", [None, 300])
def test_files_spark_treats_as_hidden_are_read(spark, settings, tmp_path, block_bytes):
    names = [".1.csv", "_2 [a].csv", "copy_2 [a].csv"]
    folder = write_files(tmp_path, {name: f"name\n{name}\n" for name in names})
    actual = rows(
        _read_records(spark, settings, folder, block_bytes), "file_name", "record_text"
    )
    assert actual == list(zip(names, names))


def test_colliding_column_names_get_numeric_suffixes(spark, tmp_path):
    files = {"1.csv": "City,source_file\na,b\n", "2.csv": "city\nc\n"}
    folder = write_files(tmp_path / "in", files)
    assert read_csv(spark, folder).columns == ["City (2)", "source_file", "city"]
    stacked = read_extract_folder(spark, folder).stack().drop("malformed_text")
    assert stacked.columns == ["source_file", "City (2)", "source_file (2)", "city"]
    assert rows(stacked) == [
        ("in/1.csv", "a", "b", None),
        ("in/2.csv", None, None, "c"),
    ]


def test_suffixed_duplicate_colliding_with_existing_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="gives a name twice"):
        read_extract_folder(
            spark, write_files(tmp_path, {"1.csv": "x,x,x_1\n1,2,3\n"})
        ).stack()


def test_very_long_field_is_not_truncated(spark, tmp_path):
    remark = 'a "quoted", two-line\nremark ' * 20_000
    text = 'id,remark\n1,"' + remark.replace('"', '""') + '"\n'
    stacked = read_extract_folder(spark, write_files(tmp_path, {"1.csv": text})).stack()
    assert rows(stacked, "remark") == [(remark,)]


def test_rate_file_columns_are_read_by_position(spark, tmp_path):
    text = "DATE,SERIES\n2024-01-04, 6.62\n2024-01-11,.\n,6.5\n2024-01-04,6.62\n2024-01-18,6,62\n"
    write_files(tmp_path, {"rates.csv": text, "wide.csv": "a,b,c\n1,2,3\n"})
    series = read_rate_series(spark, f"{tmp_path}/rates.csv")
    assert rows(series) == [(datetime(2024, 1, 4), 6.62)] * 2
    with pytest.raises(ValueError, match="expected 2 columns"):
        read_rate_series(spark, f"{tmp_path}/wide.csv")


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    path = f"{tmp_path}/new/folder"
    write_csv(spark.range(100).repartition(5), path)
    texts = [*EDGE_CASE_REMARKS, 'a\0"', '""', '\\"', "007", None]
    input_rows = [
        (
            text,
            n / 7 * 1e-9,
            datetime(1, 2, 3, 4, 5, 6, n),
            date(1500, 1, 1),
            n % 2 == 0,
        )
        for n, text in enumerate(texts)
    ]
    schema = "`a.1` string, b double, c timestamp_ntz, d date, e boolean"
    df = literal_table(spark, input_rows, schema)
    assert write_csv(df, path, {"n_even": "e"}) == {"n_rows": 12, "n_even": 6}
    actual = read_export(spark, path, df.schema).orderBy("b").toArrow().to_pylist()
    expected = [(None if text == "null" else text, *rest) for text, *rest in input_rows]
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize("target", [".", "thesis.txt"])
def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"thesis.txt": "keep me"})
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_versions_are_visible_only_when_committed_and_are_write_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.write(spark.range(1))
    write_files(tmp_path, {"v000001/part-0.parquet": "half written"})
    assert rows(table.latest()) == [(0,)]
    table.write(spark.range(1, 2), version=1)
    table.write(spark.range(50, 60), version=1)
    assert rows(table.combined()) == [(0,), (1,)]
    assert rows(table.latest(before=1)) == [(0,)]


def test_compaction_preserves_rows_and_recovers_from_failure(
    spark, monkeypatch, tmp_path
):
    def raise_row_count_error(*_):
        raise RowCountError("stopped")

    table = VersionedTable(spark, str(tmp_path))
    for _ in range(3):
        table.write(spark.range(4, numPartitions=2))
    expected = rows(table.combined())
    with monkeypatch.context() as patch, pytest.raises(RowCountError):
        patch.setattr(versions, "check_row_count", raise_row_count_error)
        table.compact()
    assert table.versions() == [0, 1, 2] and rows(table.combined()) == expected

    assert [table.compact()["files_before"] for _ in range(2)] == [6, 1]
    assert [path.name for path in tmp_path.iterdir()] == ["v000002-compacted"]
    table.write(spark.range(4, 5))
    assert rows(table.combined()) == [*expected, (4,)]


def test_versions_from_previous_run_are_reported_but_not_deleted(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/v000000")
    table = VersionedTable(spark, str(tmp_path))
    assert table.compact()["obsolete_folders"] == [f"{tmp_path}/v000000"]
    assert (tmp_path / "v000000").exists() and rows(table.combined()) == [(0,), (1,)]
