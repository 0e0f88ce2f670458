import hashlib
import random

import numpy as np
import pytest

from homeledger.llm import passages
from homeledger.llm.passages import remove_repeated_passages
from homeledger.llm.queries import repeated_passages
from homeledger.llm.suffix_sort import sort_suffixes
from homeledger.llm.tasks import map_batches
from tests.helpers import executed_plan, rows
from tests.llm.brute_force import read_stored_rows, without_repeats


def _random_text(rng, length: int) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length))


def _collect_results(df) -> list[tuple]:
    collected = df.orderBy("doc_id").collect()
    return [(list(map(tuple, row.removed_spans)), bytes(row.kept)) for row in collected]


@pytest.mark.parametrize(
    "depth, shallow_depth", [(1, 24), (9, 8), (30, 0), (30, 24), (200, 24)]
)
@pytest.mark.parametrize(
    "pieces", [[b"a", b"b"], [b"\0" * 40, b"\xff", b"ab" * 70], [b"a" * 9]]
)
def test_suffixes_are_sorted_and_ties_marked(pieces, depth, shallow_depth):
    text = b"".join(random.Random(1).choices(pieces, k=400))[:3000]
    suffixes = np.random.default_rng(1).permutation(len(text) - depth + 1)
    bucket_sizes = np.array([1, 100, len(suffixes) - 101])
    data = np.frombuffer(text, np.uint8)
    order, tied = sort_suffixes(data, suffixes, bucket_sizes, depth, shallow_depth)
    for bucket in (slice(0, 1), slice(1, 101), slice(101, None)):
        windows = [text[offset : offset + depth] for offset in order[bucket]]
        assert set(order[bucket]) == set(suffixes[bucket])
        assert windows == sorted(windows)
        assert tied[bucket].tolist() == [
            a == b for a, b in zip([None, *windows], windows)
        ]


def test_removes_only_full_length_repeated_windows(documents):
    rng = random.Random(2)
    at_threshold = _random_text(rng, 200)
    too_short = _random_text(rng, 199)
    split_text = _random_text(rng, 300)
    multibyte = "é" * 3
    texts = [
        None,
        "",
        "brief",
        "brief",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        "z" * 200,
        "y" * 201,
        "xw" * 40_000,
    ]
    texts += [
        f"{_random_text(rng, 300_000)}{at_threshold}{multibyte}{_random_text(rng, 250) * 2}{at_threshold}"
    ]
    assert _collect_results(
        remove_repeated_passages(documents(texts))
    ) == without_repeats(texts, 200)


def test_skew_from_common_substring_is_split_without_losing_matches(documents):
    rng = random.Random(3)
    common_line = _random_text(rng, 34)

    def random_padding():
        return "".join(rng.choices("ab", k=14))

    texts = [random_padding() + common_line + random_padding() for _ in range(1200)] + [
        _random_text(rng, 60)
    ] * 300
    result = remove_repeated_passages(
        documents(texts), length=48, max_segments_per_core=100
    )
    assert _collect_results(result) == without_repeats(texts, 48)


def test_segment_partitioning_is_independent_of_input_order(documents, monkeypatch):
    """Partitioning must be deterministic: after executor loss, tasks may read different shuffle attempts."""

    def collect_segments(ids) -> list[tuple]:
        outputs = []

        def map_batches_spy(*args):
            outputs.append(map_batches(*args))
            return outputs[-1]

        monkeypatch.setattr(passages, "map_batches", map_batches_spy)
        remove_repeated_passages(
            documents([_random_text(random.Random(6), 250)] * len(ids), ids)
        )
        return rows(outputs[0], "owner", "start", "core", "content")

    assert collect_segments(range(60)) == collect_segments(range(60)[::-1])


def test_whole_characters_option_preserves_valid_utf8(documents):
    passage = _random_text(random.Random(4), 20)
    docs = documents([f"1é{passage}中2", f"3©{passage}丮4"])
    byte_result = remove_repeated_passages(docs, 20)
    assert [remaining for _, remaining in _collect_results(byte_result)] == [
        b"1\xc3\xad2",
        b"3\xc2\xae4",
    ]
    char_result = remove_repeated_passages(docs, 20, whole_characters=True)
    assert _collect_results(char_result) == [([(1, 26)], b"12"), ([(1, 26)], b"34")]


def test_null_and_duplicate_keys_and_conflicting_columns(documents):
    rng = random.Random(5)
    duplicate_text, unique_text, null_key_text = (
        _random_text(rng, 250) for _ in range(3)
    )
    extra_columns = ["owner", "Check", "found", "kept", "core"]
    docs = documents(
        [duplicate_text, duplicate_text, unique_text, null_key_text],
        ids=[1, 1, 1, None],
        extra=extra_columns,
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert rows(
        result.selectExpr("doc_id", "string(kept)", "owner", "check", "found")
    ) == [
        (key, text, "mine", "mine", "mine")
        for key, text in [(None, null_key_text), (1, ""), (1, ""), (1, unique_text)]
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_sample_matches_brute_force_and_reuses_shuffle(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, without_repeats([d["text"] for d in docs], 200)
        )
        for n_bytes in [len(doc["text"].encode())]
    ]
    result = repeated_passages(spark, sample_dir)
    assert rows(result) == sorted(expected)
    assert "ReusedExchange" in executed_plan(result)
