import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest

from homeledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from homeledger.llm.queries import packed_sequences
from homeledger.sources.literal_tables import literal_table
from tests.helpers import rows
from tests.llm.brute_force import read_stored_rows


def _sequence_lengths(packed_df) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    totals = []
    for _, pieces in groupby(
        rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        _, offsets, lengths = zip(*pieces)
        *starts, total = accumulate((length or 0 for length in lengths), initial=0)
        assert list(offsets) == starts
        totals.append(total)
    return totals


@pytest.mark.parametrize("fit", ["residual_norm", "dot_product"])
def test_all_limits_are_respected_and_binding(fit):
    lengths = -np.sort(-np.random.default_rng(1).geometric(0.04, 2000).clip(1, 60))
    sequence_ids, _ = pack_best_fit(
        lengths, SequenceLimits(100, documents=5, attention=4000, fit=fit)
    )
    token_counts, doc_counts, attention_costs = (
        np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)
    )
    assert (token_counts.max(), doc_counts.max()) == (
        100,
        5,
    ) and 3900 < attention_costs.max() <= 4000
    assert len(token_counts) <= 1.25 * max(
        lengths.sum() / 100, 2000 / 5, (lengths**2).sum() / 4000
    )


def test_weights_select_among_sequences_with_capacity():
    def get_last_assignment(lengths, **options):
        return pack_best_fit(np.array(lengths), SequenceLimits(10, 4, **options))[0][-1]

    assert get_last_assignment([8, 4, 3, 2], weights=(1, 0, 0)) == 0
    assert get_last_assignment([8, 4, 3, 2], weights=(0, 1, 0)) == 1
    assert get_last_assignment([8, 4, 3, 2], weights=(1, 0, 0), fit="dot_product") == 1
    assert get_last_assignment([6, 6, 2]) == 0


def test_sample_is_split_correctly_and_packed_near_optimally(
    spark, tokenizer, sample_dir
):
    expected = []
    for doc in read_stored_rows(sample_dir, "documents"):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            expected.append((doc["doc_id"], piece_index, start, end - start, checksum))
    packed_df = packed_sequences(spark, sample_dir)
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    lengths = _sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_packing_preserves_tokens_of_edge_case_documents(vocabulary, documents):
    texts = [None, "", " a" * 7, " a" * 8, " a" * 8, " a" * 20_000]
    docs = documents(
        texts, ids=[None, 1, 2, 3, 3, 4], extra=["length", "piece", "tokens"]
    )
    pieces = split_into_pieces(docs, vocabulary, max_tokens=8)
    assert rows(
        pieces.filter("doc_id IS DISTINCT FROM 4"), "doc_id", "start", "length"
    ) == [
        *[(None, 0, 1), (1, 0, 1), (2, 0, 8)],
        *[(3, 0, 1), (3, 0, 1), (3, 1, 8), (3, 1, 8)],
    ]
    sequences = assemble_sequences(
        pack_pieces(pieces, SequenceLimits(8), pool_size=900)
    ).collect()
    assert all(len(row.tokens) == 4 * sum(row.lengths) <= 32 for row in sequences)
    token_ids = np.frombuffer(b"".join(row.tokens for row in sequences), "<u4")
    assert np.unique(token_ids, return_counts=True)[1].tolist() == [6, 20_023]


def test_edge_case_lengths_conflicting_columns_and_empty_input(
    spark, vocabulary, documents
):
    pieces = literal_table(spark, [(None,), (30,), (5,), (5,)], "length int")
    pieces = pieces.selectExpr(
        "*", "'mine' AS piece_number", "'mine' AS pool", "'old' AS Offset"
    )
    packed_df = pack_pieces(pieces, SequenceLimits(10))
    assert packed_df.columns == [
        "length",
        "piece_number",
        "pool",
        "sequence_id",
        "offset",
    ]
    assert sorted(_sequence_lengths(packed_df)) == [10, 30]
    assert pack_pieces(split_into_pieces(documents([]), vocabulary)).collect() == []
