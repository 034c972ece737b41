"""Batched byte-level BPE tokenizer that loads a public vocabulary in the `tiktoken` rank format."""

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from kerbside.llm.words import SPACE_BYTE, concat_utf8

# Pre-tokenization pattern used by byte-level BPE vocabularies in the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in valid UTF-8, so it is safe to use as an end-of-text marker.
_END_MARKER = b"\xff"
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64

# The encoder's regex engine overflows on a million consecutive spaces, so longer pieces than this are chunked.
_MAX_PIECE_LENGTH = 250_000


class Tokenizer:
    """Lossless text encoder and decoder. Each text ends with `end_id`, the first id after the vocabulary."""

    def __init__(self, rank_file: str | Path):
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = max(self._ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._remembered: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        """Exclude cached pieces, so each copy starts with its own empty cache, which is freed with the copy."""
        return {
            "_ranks": self._ranks,
            "end_id": self.end_id,
            "dtype": self.dtype,
            "_remembered": {},
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text, including `end_id`.

        Texts are split into pieces at spaces where the split pattern is guaranteed to split too, and each distinct
        piece is encoded only once. This produces the same ids several times faster.
        """
        data, text_offsets = concat_utf8(texts, _END_MARKER)
        splits = _find_safe_split_points(np.frombuffer(data, np.uint8), text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_array = pieces.dictionary_encode()
        unique_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._remembered.get(piece) or self._merge(piece) for piece in unique_pieces
        ]
        ids, id_offsets = concat_utf8(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices), b""
        )
        lengths = (
            np.diff(id_offsets[np.searchsorted(splits, text_offsets)])
            // self.dtype.itemsize
        )
        return np.frombuffer(ids, self.dtype), lengths

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping end-of-text and padding tokens."""
        return self._encoding.decode(ids[ids != self.end_id].tolist())

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "kerbside",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _merge(self, piece: bytes) -> bytes:
        text, ids = (
            ("", [self.end_id]) if piece == _END_MARKER else (piece.decode(), [])
        )
        for start in range(0, len(text), _MAX_PIECE_LENGTH):
            ids += self._encoding.encode_ordinary(
                text[start : start + _MAX_PIECE_LENGTH]
            )
        encoded = np.array(ids, self.dtype).tobytes()
        if (
            len(piece) <= _MAX_CACHED_PIECE_LENGTH
            and len(self._remembered) < _PIECE_CACHE_SIZE
        ):
            self._remembered[piece] = encoded
        return encoded


def _find_safe_split_points(
    byte_values: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return split offsets around each end marker and before each space adjacent to a visible ASCII character."""
    is_visible = (byte_values > SPACE_BYTE) & (byte_values < 0x7F)
    is_split = np.zeros(len(byte_values) + 1, bool)
    is_split[1:-2] = (byte_values[1:-1] == SPACE_BYTE) & (
        is_visible[:-2] | is_visible[2:]
    )
    is_split[text_offsets] = True
    is_split[text_offsets[1:] - 1] = True
    return np.flatnonzero(is_split)
