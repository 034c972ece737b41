"""Vectorised tokenisation of texts into 64-bit word hashes, without allocating a Python object per word.

Operators compare words, lines and shingles by these hashes. The collision probability is about 1 in 10^19 per pair.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE_BYTE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# Tables for `bytes.translate`. Any byte mapped to a space acts as a word delimiter.
PRESERVE_CASE_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    SPACE_BYTE if chr(byte) in string.punctuation else byte for byte in LOWERCASE_TABLE
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_utf8(texts: pa.Array, terminator: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by `terminator`, and return the buffer and the text offsets."""
    binary = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary), pa.scalar(b"", binary), pa.scalar(terminator, binary)
    )
    if not len(terminated):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorised path that processes eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * _GOLDEN_GAMMA
        ^ mix64(chunks[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        next_chunks = (
            chunks[starts[active] + offset]
            & _LOW_BYTE_MASKS[(lengths[active] - offset).clip(max=8)]
        )
        hashes[active] = mix64(hashes[active] ^ next_chunks)
    long_idx = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
    spans = zip(starts[long_idx].tolist(), lengths[long_idx].tolist(), strict=True)
    hashes[long_idx] = np.array(
        [xxh3_64_intdigest(data[start : start + length]) for start, length in spans],
        np.uint64,
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. The words of text `i` are at `offsets[i]:offsets[i + 1]`.

    `starts` and `lengths` are measured in bytes and refer to the buffer returned by `concat_utf8`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def windows(self, width: int) -> np.ndarray:
        """Hash the shingle of `width` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= _GOLDEN_GAMMA
            combined[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(combined)


def split_words(
    texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
) -> Words:
    """Apply `translation_table` to each text and split it on spaces. `texts` must not contain nulls."""
    data, text_offsets = concat_utf8(texts)
    data = data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE_BYTE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        hash_spans(data, starts, lengths),
        starts,
        lengths,
        np.searchsorted(starts, text_offsets),
    )
