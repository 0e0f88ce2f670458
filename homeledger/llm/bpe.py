"""Streaming byte-level byte-pair encoding (BPE) and decoding in constant memory.

Later input can change a token only through a chain of merges of decreasing priority, each
extending one token further left. The longest such chain bounds the lookahead an encoder needs
(Berglund and van der Merwe, 2023), so tokens further than that from the end of the input are final.
"""

import codecs
import json
import os
import re
from collections.abc import Sequence
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from homeledger.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from homeledger.llm.texts import CharacterClassifier

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Suffixes that the byte-level pre-tokenizer regex splits off together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# A word boundary depends on a character and at most the next three, of up to four bytes each.
_WORD_LOOKAHEAD = 16

# Words up to this many bytes use vectorized batch merging; longer ones use a sliding window.
_SHORT_WORD_BYTES = 128


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer.

    ``tokens`` holds the bytes of each token id, ``merges`` the id pairs in descending priority, and
    ``special_ids`` the ids of special tokens, which are matched verbatim anywhere in the text.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_ids: Sequence[int] = (),
    ):
        self.tokens = list(tokens)
        self.special = {tokens[idx]: idx for idx in special_ids}
        token_to_id = {
            token: idx for idx, token in enumerate(tokens) if idx not in special_ids
        }
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._merged = [
            token_to_id[tokens[left] + tokens[right]] for left, right in merges
        ]
        self.lookahead = compute_required_lookahead(
            [(tokens[a], tokens[b]) for a, b in merges]
        )
        self._stride = max(3 * self.lookahead, *map(len, tokens))

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        tokens = {
            idx: bytes(map(char_to_byte.__getitem__, token))
            for token, idx in vocab.items()
        }
        special_tokens = {
            added["id"]: added["content"].encode() for added in spec["added_tokens"]
        }
        tokens |= special_tokens
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            [tokens.get(idx, b"") for idx in range(max(tokens) + 1)],
            [(vocab[left], vocab[right]) for left, right in pairs],
            list(special_tokens),
        )

    @cached_property
    def token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index([left << 32 | right for left, right in self._ranks], np.int64)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each complete word or special token as a binary value of packed int32 ids."""
        data, offsets = unpack_binary(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self.special, pa.binary()))
        is_short = (lengths <= _SHORT_WORD_BYTES) & ~is_special.to_numpy(
            zero_copy_only=False
        )
        padded_ids = self._merge_together(data, starts[is_short], lengths[is_short])
        for idx in np.flatnonzero(~is_short).tolist():
            word = words[idx].as_py()
            if word in self.special:
                ids = [self.special[word]]
            else:
                ids, n_consumed = self.stable_prefix(word)
                ids += self.merge(word[n_consumed:])
            padded_ids[starts[idx] : starts[idx] + len(ids)] = ids
        return pack_binary(
            padded_ids[padded_ids >= 0], lengths_to_offsets(padded_ids >= 0)[offsets]
        )

    def stable_prefix(self, word: bytes) -> tuple[list[int], int]:
        """Return the leading ids no continuation of ``word`` can change, and the bytes consumed."""
        ids, n_consumed = [], 0
        while (stable_end := n_consumed + self._stride) + self.lookahead <= len(word):
            for token_id in self.merge(word[n_consumed : stable_end + self.lookahead]):
                if n_consumed + len(self.tokens[token_id]) > stable_end:
                    break
                ids.append(token_id)
                n_consumed += len(self.tokens[token_id])
        return ids, n_consumed

    def merge(self, window: bytes) -> list[int]:
        """Apply the merges to ``window`` in priority order, breaking ties from left to right."""
        ranks = self._ranks
        ids = [None, *map(self._byte_ids.__getitem__, window), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self._merged[rank], None
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (prev_pos[left], left):
                if (rank := ranks.get((ids[pos], ids[next_pos[pos]]))) is not None:
                    heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]

    def _merge_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Vectorized :meth:`merge`: return each word's ids at its start offset, padded with -1.

        The words of ``data`` with the highest current token count form a matrix. Each row applies
        its best merge or is written out if it has none, then the next shorter words are appended.
        """

        def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            indices = self._pair_index.get_indexer(
                (left.astype(np.int64) << 32 | right).ravel()
            )
            return indices.astype(np.uint32).reshape(left.shape)

        byte_ids = np.array(self._byte_ids, np.int32)[data]
        merged_ids = np.array(self._merged, np.int32)
        padded_ids = np.full(len(data), -1, np.int32)
        max_length = lengths.max(initial=1)
        active_starts = np.zeros(0, np.int64)
        ids = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length - 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_ids = byte_ids[new_starts[:, None] + np.arange(width)]
            active_starts = np.append(active_starts, new_starts)
            ids = np.vstack([ids, new_ids])
            if width == 1:
                break
            ranks = np.vstack([ranks, lookup_ranks(new_ids[:, :-1], new_ids[:, 1:])])
            rows, left = np.arange(len(ids)), ranks.argmin(axis=1)
            best_ranks = ranks[rows, left]
            can_merge = best_ranks < len(merged_ids)
            padded_ids[active_starts[~can_merge, None] + np.arange(width)] = ids[
                ~can_merge
            ]

            keep_mask = np.repeat(can_merge[:, None], width, axis=1)
            keep_mask[rows, left] = False
            active_starts, left = active_starts[can_merge], left[can_merge]
            ids = ids[keep_mask].reshape(len(active_starts), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(active_starts), width - 2)
            ids[np.arange(len(ids)), left] = merged_ids[best_ranks[can_merge]]
            for pair_pos in (left - 1, left):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                pair_pos = pair_pos[rows]
                ranks[rows, pair_pos] = lookup_ranks(
                    ids[rows, pair_pos], ids[rows, pair_pos + 1]
                )
        padded_ids[active_starts] = ids[:, 0]
        return padded_ids


def compute_required_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of trailing bytes of a word whose tokens further input can still change.

    ``lookahead[token]`` is the maximum distance from the end at which ``token`` can start and be
    unstable after the merges so far. A merge makes its left operand unstable if that operand ends
    the input, or if the right operand begins with an unstable token. Raises :class:`ValueError` if
    a merge produces a token used by an earlier merge, since the lookahead could then be unbounded.
    """
    lookahead: dict[bytes, int] = {}
    used_tokens: set[bytes] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge that makes {left + right!r} comes after one that uses it"
            )
        used_tokens.update((left, right))
        right_lookahead = max(
            lookahead.get(right[:n], 0) for n in range(1, len(right) + 1)
        )
        lookahead[left] = max(lookahead.get(left, 0), len(left) + right_lookahead)
    return max(lookahead.values(), default=0)


class StreamingEncoder:
    """Encodes a UTF-8 byte stream as token ids, buffering only bytes whose ids may still change."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._margin = _WORD_LOOKAHEAD + max(map(len, longest_first), default=0)
        self.pending = b""

    def feed(
        self, data: bytes, text_ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the next chunk, where ``text_ends`` lists the ascending end offsets of its texts.

        Returns the newly finalized ids, and the number of them that precede each text end.
        """
        buffer = self.pending + data
        ends = np.asarray(text_ends, np.int64) + len(self.pending)
        stable_end = max(len(buffer) - self._margin, ends.max(initial=0))
        starts = self._word_starts(buffer, ends)
        starts = starts[: np.searchsorted(starts, stable_end, "right")]

        words = pack_binary(np.frombuffer(buffer, np.uint8), starts).dictionary_encode()
        encoded = self._vocabulary.encode_words(words.dictionary)
        ids, offsets = unpack_binary(encoded.take(words.indices), np.int32)

        prefix_ids, n_consumed = self._vocabulary.stable_prefix(
            buffer[starts[-1] : stable_end]
        )
        self.pending = buffer[starts[-1] + n_consumed :]
        return (
            np.append(ids, np.array(prefix_ids, np.int32)),
            offsets[np.searchsorted(starts, ends)],
        )

    def finish(self) -> np.ndarray:
        """End the current text, flush the buffer and return the remaining ids."""
        return self.feed(b"", [0])[0]

    def _word_starts(self, buffer: bytes, ends: np.ndarray) -> np.ndarray:
        """Return the offsets at which a word or special token starts, or a text ends."""
        special_spans = []
        if self._special.search(buffer):
            text_spans = pairwise([0, *ends.tolist(), len(buffer)])
            special_spans = [
                m.span()
                for span in text_spans
                for m in self._special.finditer(buffer, *span)
            ]
        is_break = np.zeros(len(buffer) + 1, bool)
        is_break[
            np.concatenate([[0], ends, np.array(special_spans, np.int64).ravel()])
        ] = True
        is_start = _mark_word_starts(np.frombuffer(buffer, np.uint8), is_break)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)


class StreamingDecoder:
    """Decodes a stream of token ids to text, buffering only an incomplete UTF-8 sequence.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.token_array
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        data, _ = unpack_binary(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        buffer = self.pending + data.tobytes()
        text, n_consumed = codecs.utf_8_decode(buffer, "replace", False)
        self.pending = buffer[n_consumed:]
        return text

    def finish(self) -> str:
        """End the current text and flush the buffer, treating an incomplete sequence as invalid."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")


def _mark_word_starts(data: np.ndarray, is_break: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word. No word spans a position in ``is_break``.

    A word is a run of letters, numbers or other symbols, including a leading space; a run of
    whitespace, excluding its last character if a word follows; or an English contraction.
    """
    classes = _get_character_classes().of_bytes(data)
    # Within a long word, the stream may resume in the middle of a multibyte character.
    if len(char_starts := np.flatnonzero(data[:4] & 0xC0 != 0x80)):
        classes[: char_starts[0]] = classes[char_starts[0]]
    is_start = is_break.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == _SPACE
    is_space_end = is_space[:-1] & ~is_space[1:] & ~is_break[1:-1]
    is_multibyte = data[:-1] >= 0x80
    is_start[:-2] |= is_space_end & ~is_multibyte
    multibyte_ends = np.flatnonzero(is_space_end & is_multibyte)
    is_start[multibyte_ends - 1 - (data[multibyte_ends - 1] < 0xC0)] = True
    is_start[1:-1] &= ~(is_space_end & (data[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) < len(data)]
        for offset, byte in enumerate(contraction, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_break[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(contraction)] = True
    return is_start


@cache
def _get_character_classes() -> CharacterClassifier:
    """Return a classifier that matches ``tokenizers``, whose Unicode version is not Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    return CharacterClassifier(classify)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary file to the byte it represents."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    unprintable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            added.get(name) for added in spec["added_tokens"] for name in token_options
        )
    )
