"""Batch byte-level BPE tokenization that encodes each distinct word only once.

Byte-level BPE never merges across the space before a word, so a text's token ids are its words' ids concatenated.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from blocktime.llm.arrays import sizes_to_offsets

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A short word in Latin, Greek or Cyrillic letters, with its leading space and any punctuation.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{C0}-\x{4FF}][\n!-~\x{C0}-\x{4FF}]{0,63}$"


class WordEncoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    Plain words are encoded by ``tiktoken`` with the same vocabulary; all others fall back to ``tokenizers``. Token
    ids for up to ``max_cached_words`` words are cached across calls.
    """

    def __init__(self, tokenizer_json: str, max_cached_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._max_words = max_cached_words
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = {
            token: id_
            for token, id_ in self._tokenizer.get_vocab().items()
            if token not in self._specials
        }
        byte_decoder = _build_byte_decoder()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocabulary.items()
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(special.encode()[0] for special in self._specials),
            ]
        ] = False
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, "<u4")
        self._counts = np.empty(0, int)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = b"".join([*texts, b" "])
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = byte_values == 0x20
        space_offsets = np.flatnonzero(is_boundary[:-1])
        is_boundary[space_offsets] = self._begins_word[byte_values[space_offsets + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )

        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()[len(self._words) :]
        new_ids, new_counts = self._encode_words(
            dict_encoded.dictionary[len(self._words) :]
        )
        ids = np.append(self._ids, new_ids)
        counts = np.append(self._counts, new_counts)
        id_offsets = sizes_to_offsets(counts)
        tokens_per_word = counts[word_indices]
        cache_size = min(len(counts), self._max_words)
        self._words, self._ids, self._counts = (
            dict_encoded.dictionary[:cache_size],
            ids[: id_offsets[cache_size]],
            counts[:cache_size],
        )
        flat_ids = (
            pa.LargeListArray.from_arrays(id_offsets, ids)
            .take(word_indices)
            .flatten()
            .to_numpy()
        )
        return (
            flat_ids,
            sizes_to_offsets(tokens_per_word)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count for each word."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for special in self._specials:
            is_plain &= ~pc.match_substring(words, special).to_numpy(
                zero_copy_only=False
            )
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(~is_plain).to_pylist()
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(plain_words)], plain_words),
            pa.scalar("", plain_words.type),
        )
        plain_ids = self._merger.encode_to_numpy(
            joined[0].as_py(), disallowed_special=()
        )
        word_offsets = sizes_to_offsets(pc.binary_length(plain_words).to_numpy())
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in fallback_words
        ]

        counts = np.empty(len(words), np.int64)
        counts[is_plain] = np.diff(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[plain_ids]), word_offsets
            )
        )
        counts[~is_plain] = [len(token_ids) for token_ids in fallback_ids]
        ids = np.empty(counts.sum(), "<u4")
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, [
            id_ for token_ids in fallback_ids for id_ in token_ids
        ]
        return ids, counts


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless :class:`WordEncoder` can reproduce the tokenizer's output exactly."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or config.get("normalizer") or "merges" not in model:
        raise ValueError(
            "The tokenizer must be byte-level BPE, without a normalizer or a prefix space."
        )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "The tokenizer must number its tokens in the order of its merges."
        )


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 onward to the non-printable bytes they represent in a byte-level vocabulary."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(non_printable)}
