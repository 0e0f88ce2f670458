import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    compute_required_lookahead,
)
from homeledger.llm.queries import token_round_trips
from homeledger.llm.tokens import decode, encode
from tests.helpers import rows
from tests.llm.brute_force import read_stored_rows

TEXT_FRAGMENTS = [
    *"ab'sd 1²!é中😀\n\t\x1c\x85\xa0\u3000\u0301",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


def _token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@deterministic_settings
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=40),
    st.integers(7, 60),
)
def test_token_ids_are_independent_of_chunk_size(
    vocabulary, tokenizer, fragments, chunk_size
):
    text = "".join(fragments)
    data = text.encode()
    encoder = StreamingEncoder(vocabulary)
    id_chunks = [
        encoder.feed(data[start : start + chunk_size])[0]
        for start in range(0, len(data), chunk_size)
    ]
    assert np.concatenate([*id_chunks, encoder.finish()]).tolist() == _token_ids(
        tokenizer, text
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "中文字", " ", "\n\u3000", "0123", "-=*'"]
)
def test_very_long_word_is_encoded_with_bounded_memory(vocabulary, tokenizer, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=15_000)) + "s end"
    data = text.encode()
    encoder = StreamingEncoder(vocabulary)
    ids = []
    for start in range(0, len(data), 1001):
        ids += encoder.feed(data[start : start + 1001])[0].tolist()
        assert len(encoder.pending) <= 5 * vocabulary.lookahead
    assert ids + encoder.finish().tolist() == _token_ids(tokenizer, text)


def test_lookahead_spans_merge_chains_of_decreasing_priority():
    right_to_left_merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_required_lookahead(right_to_left_merges) == 4
    assert compute_required_lookahead(right_to_left_merges[::-1]) == 1
    with pytest.raises(ValueError, match="comes after"):
        compute_required_lookahead([(b"ab", b"a"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [bytes([b]) for b in range(256)]
    mergeable_ids = list(b"abc")
    merges = []
    while len(merges) < 8:
        left, right = rng.choices(mergeable_ids, k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right))
            mergeable_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    small_vocab = Vocabulary(tokens, merges)
    word = b"".join(tokens[token_id] for token_id in rng.choices(mergeable_ids, k=80))
    word_ids = small_vocab.merge(word)
    for end in range(len(word)):
        prefix_ids = small_vocab.merge(word[:end])
        n_stable = (
            np.cumsum([len(tokens[t]) for t in prefix_ids])
            <= end - small_vocab.lookahead
        ).sum()
        assert prefix_ids[:n_stable] == word_ids[:n_stable]


@deterministic_settings
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_even_for_invalid_utf8(
    vocabulary, tokenizer, ids
):
    decoder, text = StreamingDecoder(vocabulary), ""
    for token_id in ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.pending) <= 3
    assert text + decoder.finish() == tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(vocabulary, tokenizer, documents):
    texts = [
        None,
        "",
        "it'",
        "s ",
        " x",
        "<|endof",
        "text|>",
        "twice",
        "twice",
        "<|endoftext|>",
    ]
    docs = documents(
        texts, ids=[None] * len(texts), extra=["token_ids", "Decoded", "computed"]
    )
    result = decode(encode(docs, vocabulary), vocabulary)
    assert result.columns == ["doc_id", "text", "token_ids", "decoded", "computed"]
    assert [tuple(row)[1:] for row in result.collect()] == [
        (text, _token_ids(tokenizer, text), text or "", "mine") for text in texts
    ]


def test_text_longer_than_one_block_is_fully_encoded(vocabulary, tokenizer, documents):
    phrase = " Größe, it's 中"
    docs = documents([phrase]).selectExpr("repeat(text, 600000) AS text")
    result = decode(encode(docs, vocabulary), vocabulary)
    assert rows(result.selectExpr("size(token_ids)", "decoded = text")) == [
        (600_000 * len(_token_ids(tokenizer, phrase)), True)
    ]


def test_handles_null_ids_and_empty_tables(spark, vocabulary, documents):
    token_ids_df = spark.sql(
        "SELECT * FROM VALUES (array(64, NULL, -5)), (NULL) AS t(token_ids)"
    )
    assert rows(decode(token_ids_df, vocabulary), "decoded") == [("",), ("a",)]
    assert decode(encode(documents([]), vocabulary), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_digests_match_tokenizers_library(spark, tokenizer, sample_dir):
    def compute_digests(doc):
        ids = _token_ids(tokenizer, doc["text"])
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(map(compute_digests, read_stored_rows(sample_dir, "documents")))
    assert rows(token_round_trips(spark, sample_dir)) == expected
