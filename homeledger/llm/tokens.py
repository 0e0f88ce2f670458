"""Encode text columns as token ids and decode token ids back to text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from homeledger.functions.sql_text import identifier
from homeledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from homeledger.llm.bpe import StreamingDecoder, StreamingEncoder, Vocabulary
from homeledger.llm.tasks import Columns, with_computed_columns
from homeledger.llm.texts import sanitize_text

# Maximum input size per call to the streaming encoder or decoder, regardless of text length.
_BLOCK_SIZE = 1 << 22


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add or replace the ``output`` column with the token ids of each text, without truncation.

    The ids match those of the ``tokenizers`` library with no special tokens added; a special token
    that appears in the text is encoded as its id. Null or empty text yields an empty list. Rows are
    encoded independently without a shuffle, so duplicates are preserved and empty input gives
    empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        lambda texts: [to_list_array(*encode_texts(texts, broadcast_vocab.value))],
        f"{identifier(output)} array<int>",
        sanitize_text(text),
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add or replace the ``output`` column with the text decoded from each list of token ids.

    Special tokens decode to their text. A null list yields an empty string, null and unknown ids
    are skipped, and invalid UTF-8 sequences become U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        lambda token_lists: [_decode_token_lists(token_lists, broadcast_vocab.value)],
        f"{identifier(output)} string",
        col(identifier(ids)),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_lists = to_list_array(*encode_texts(texts, broadcast_vocab.value))
        return token_lists, _decode_token_lists(token_lists, broadcast_vocab.value)

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(docs, encode_and_decode, schema, sanitize_text(text))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
    data, offsets = unpack_binary(texts)
    encoder = StreamingEncoder(vocabulary)
    id_blocks, id_offsets, n_ids = [], [], 0
    for start in range(0, len(data) + 1, _BLOCK_SIZE):
        text_ends = offsets[
            slice(*np.searchsorted(offsets, [start, start + _BLOCK_SIZE]))
        ]
        ids, id_ends = encoder.feed(
            data[start : start + _BLOCK_SIZE].tobytes(), text_ends - start
        )
        id_blocks.append(ids)
        id_offsets.append(n_ids + id_ends)
        n_ids += len(ids)
    return np.concatenate(id_blocks), np.concatenate(id_offsets)


def _decode_token_lists(token_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = token_lists.flatten()
    ids = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(token_lists).fill_null(0).to_numpy()
    )
    decoder = StreamingDecoder(vocabulary)
    buffer = bytearray()
    text_offsets = [0]
    for start, end in pairwise(offsets.tolist()):
        for block_start in range(start, end, _BLOCK_SIZE):
            buffer += decoder.feed(
                ids[block_start : min(block_start + _BLOCK_SIZE, end)]
            ).encode()
        buffer += decoder.finish().encode()
        text_offsets.append(len(buffer))
    return pack_binary(np.frombuffer(buffer, np.uint8), np.array(text_offsets)).view(
        pa.string()
    )
