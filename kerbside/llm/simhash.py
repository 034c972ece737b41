"""SimHash fingerprints of sliding windows (Charikar, 2002), and exact search within a Hamming radius."""

from functools import cache

import numpy as np

from kerbside.llm.batches import lengths_to_offsets, concat_ranges

MAX_WEIGHT = 8

# A window's vote sum for each bit position must fit in 16 bits.
MAX_WINDOW = (1 << 16) // (2 * MAX_WEIGHT) - 1

_BLOCKS = 4
_VALUES_PER_BLOCK = 1 << 16


def cumulative_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute prefix sums of the feature votes for each of 64 bits. Subtracting two rows gives a window's vote sums.

    Each feature votes `MAX_WEIGHT` plus or minus its weight. Four counters are packed into each 64-bit integer, which
    makes summation four times faster; carries between counters cancel out on subtraction.
    """
    weights = weights.clip(max=MAX_WEIGHT).astype(np.uint16)[:, None]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = bits * (2 * weights)
    votes += MAX_WEIGHT - weights
    prefix_sums = np.zeros((len(hashes) + 1, 16), np.uint64)
    np.cumsum(votes.view(np.uint64), axis=0, out=prefix_sums[1:])
    return prefix_sums


def window_fingerprints(prefix_sums: np.ndarray, width: int) -> np.ndarray:
    """Compute the fingerprint of every window of `width` features from the output of `cumulative_bit_votes`."""
    votes = (prefix_sums[width:] - prefix_sums[:-width]).view(np.uint16)
    return np.packbits(votes > MAX_WEIGHT * width).view(np.uint64)


@cache
def _bit_flip_masks(most_bits: int) -> np.ndarray:
    values = np.arange(_VALUES_PER_BLOCK, dtype=np.uint16)
    return values[np.bitwise_count(values) <= most_bits]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within Hamming distance `radius` differ by at most `radius // 4` bits in at least one of their four
    blocks. Each fingerprint is indexed under all such neighbours of its blocks, so a search needs four lookups and
    has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _bit_flip_masks(radius // _BLOCKS)
        slots = (self._slots(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(slots) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._sizes = np.bincount(slots, minlength=_BLOCKS * _VALUES_PER_BLOCK).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._is_used = self._sizes > 0

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs within the radius, as positions in the query and indexed arrays. May contain duplicates."""
        slots = self._slots(fingerprints)
        hits = np.flatnonzero(self._is_used.take(slots))
        slots = slots.take(hits)
        sizes = self._sizes.take(slots)
        query_indices = np.repeat(hits // _BLOCKS, sizes)
        candidate_indices = self._entries.take(
            concat_ranges(self._starts.take(slots), sizes)
        )
        distances = np.bitwise_count(
            fingerprints.take(query_indices)
            ^ self._fingerprints.take(candidate_indices)
        )
        matches = np.flatnonzero(distances <= self._radius)
        return query_indices[matches], candidate_indices[matches]

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        table_offsets = np.tile(
            np.arange(_BLOCKS) * _VALUES_PER_BLOCK, len(fingerprints)
        )
        return table_offsets + fingerprints.view(np.uint16)
