"""Vectorized word splitting and 64-bit hashing of words and word shingles."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: str | bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps each separator byte to a space."""
    separators = separators.encode() if isinstance(separators, str) else separators
    return bytes.maketrans(separators, b" " * len(separators))


_WHITESPACE_TABLE = build_translation_table(string.whitespace).lower()
_PUNCTUATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def translate_and_pad(texts: pa.Array, table: bytes) -> Ragged:
    """Return each text's translated bytes, padded with one leading and eight trailing spaces."""
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " " * 8, "")
    )
    return Ragged(
        np.frombuffer(bytearray(padded.values).translate(table), np.uint8),
        padded.offsets,
    )


def normalize_texts(texts: pa.Array) -> Ragged:
    """Lowercase texts, replace punctuation with spaces, and pad as in ``translate_and_pad``."""
    text = translate_and_pad(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
    data = text.values
    lead_offsets = np.flatnonzero(data >= 0xC2)
    # Match the UTF-8 encodings of U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F: quotes, dashes and wide spaces.
    two_byte = lead_offsets[data[lead_offsets] == 0xC2]
    three_byte = lead_offsets[
        ((data[lead_offsets] | 1) == 0xE3) & (data[lead_offsets + 1] == 0x80)
    ]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = SPACE
    return text


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``text``. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    text: Ragged
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, text: Ragged, splits: np.ndarray | None = None) -> "Words":
        """Split the output of ``translate_and_pad`` on spaces, and also at the distinct byte offsets in ``splits``."""
        in_word = text.values != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if splits is not None and splits.size:
            boundaries = np.sort(
                np.append(
                    boundaries,
                    np.tile(splits[in_word[splits - 1] & in_word[splits]], 2),
                )
            )
        starts = boundaries[::2].copy()
        return cls(
            text,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text.offsets),
        )

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and lowercase ASCII letters."""
        return cls.of(translate_and_pad(texts, _WHITESPACE_TABLE))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Normalize texts and split them into words. Chinese and Japanese have no spaces, so are split per character."""
        text = normalize_texts(texts)
        # Find the UTF-8 lead bytes of U+3000-U+9FFF.
        lead_offsets = np.flatnonzero(text.values - np.uint8(0xE3) <= 0xE9 - 0xE3)
        return cls.of(text, np.union1d(lead_offsets, lead_offsets + 3))

    def heads(self, width: int) -> np.ndarray:
        """Pack the first ``width`` bytes (at most eight) of each word into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, width))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads(8) + self.lengths.view(np.uint64) * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = concat_ranges(1, n_extra_blocks) * 8
        block_hashes = mix64(
            self._read(
                self.starts[word_idx] + offsets,
                np.minimum(self.lengths[word_idx] - offsets, 8),
            )
            ^ mix64(offsets)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return Ragged(hashes, self.offsets)

    def shingles(self, width: int) -> Ragged:
        """Hash each ``width``-word shingle, in order. Shorter texts yield one shingle, or none if they have no words."""
        word_hashes = self.hashes()
        n_words = word_hashes.lengths
        offsets = lengths_to_offsets(n_words + width - 1)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], n_words)] = word_hashes.values
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes = (
                rolling_hashes * _HASH_MULTIPLIER + padded[step : step + offsets[-1]]
            )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return Ragged(
            mix64(rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]),
            lengths_to_offsets(n_shingles),
        )

    def _read(self, byte_offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        data = self.text.values
        return (
            np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[byte_offsets]
            & _LOW_BYTE_MASKS[n_bytes]
        )


class HashPrefilter:
    """Fast approximate membership test for a small set of hashes, with a low false positive rate."""

    def __init__(self, members: np.ndarray):
        self._mask = (64 << len(members).bit_length()) - 1
        self._slots = np.zeros(self._mask + 1, bool)
        self._slots[members.view(np.int64) & self._mask] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask with no false negatives and a false positive rate of at most 1 in 64."""
        return self._slots[hashes.view(np.int64) & self._mask]


def to_code_point_offsets(text: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets within a single text to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((text & 0xC0) == 0x80), byte_offsets
    )
