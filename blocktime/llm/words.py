"""Vectorized word tokenization of UTF-8 texts into arrays of offsets and hashes."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blocktime.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    find_segment_indices,
)

SPACE = 0x20
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
_NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Non-ASCII punctuation and spaces: U+00A0 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81].|\xe3\x80.")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Splits on ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Splits on any non-alphanumeric ASCII character.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def lower_case(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase Unicode text with a one-to-one code point mapping, preserving code point offsets."""
    return (
        pc.utf8_lower(pa.array(texts, pa.large_string()))
        .cast(pa.large_binary())
        .to_pylist()
    )


class TokenizedTexts:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``bounds[t]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @classmethod
    def folded(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize texts ignoring case and punctuation, including typographic quotes and dashes."""

        def replace_unicode_punctuation(text: bytes) -> bytes:
            may_have_punctuation = b"\xc2" in text or b"\xe2" in text or b"\xe3" in text
            return (
                _UNICODE_PUNCTUATION.sub(b" ", text) if may_have_punctuation else text
            )

        return cls(
            [replace_unicode_punctuation(text) for text in lower_case(texts)],
            ALPHANUMERIC_TABLE,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded uint64."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.view(np.uint64)
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            chunks = (
                uint64_view[self.starts[pending_idx] + offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(mix64(hashes[pending_idx]) ^ chunks)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def spans(
        self, first_word_idx: np.ndarray, last_word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range, in code points from the start of its text."""
        if not len(first_word_idx):
            return first_word_idx, last_word_idx
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_starts[find_segment_indices(first_word_idx, self.bounds)],
                self.starts[first_word_idx],
                self.ends[last_word_idx],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``ngram_size`` words."""
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _NGRAM_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
