"""Vectorized word tokenization and hashing for batches of texts."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsignal.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separator_codes = set(separators)
    return bytes(_SPACE if code in separator_codes else code for code in range(256))


# Byte translation tables that map word separators to spaces.
VERBATIM = _build_translation_table(string.whitespace.encode())
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
).lower()


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts stored in one contiguous byte buffer.

    Text ``i`` starts at byte ``origins[i]`` of ``data`` and contains words ``offsets[i]`` up to but
    excluding ``offsets[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        acc = chunks[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        acc += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        starts = (
            np.repeat(self.starts[long_words], extra_chunk_counts) + 8 * chunk_indices
        )
        sizes = np.minimum(
            np.repeat(self.ends[long_words], extra_chunk_counts) - starts, 8
        )
        chunk_hashes = mix64(
            (chunks[starts] & _LEADING_BYTE_MASKS[sizes])
            + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64
        )
        acc[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(acc)


class SpanHashes:
    """Hashes of arbitrary word spans, computed from prefix sums of a polynomial rolling hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._scales = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64_INVERSE))

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans of ``length`` words that begin at ``starts``."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts]
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using one of the translation tables above. A null text yields no words."""
    return _split_on_spaces(*_concat_texts(texts, translation_table))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts with Unicode lowercasing, dropping ASCII and typographic punctuation."""
    data, text_starts = _concat_texts(pc.utf8_lower(texts), ALPHANUMERIC)
    # In UTF-8, C2 prefixes Latin-1 symbols; E2 80 prefixes dashes, curly quotes and special spaces.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    data[np.concatenate((symbols, symbols + 1, punct, punct + 1, punct + 2))] = _SPACE
    return _split_on_spaces(data, text_starts)


def _concat_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated texts as one space-delimited buffer, with their start offsets.

    The buffer is padded so that an 8-byte read from any position in a text stays in bounds.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = (
        bytearray(b" ")
        .join([b"", *encoded.to_pylist(), b" " * 8])
        .translate(translation_table)
    )
    text_starts = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
    return np.frombuffer(data, np.uint8), text_starts


def _split_on_spaces(data: np.ndarray, text_starts: np.ndarray) -> TokenizedTexts:
    is_space = data == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(
        data, text_starts, np.searchsorted(starts, text_starts), starts, ends
    )
