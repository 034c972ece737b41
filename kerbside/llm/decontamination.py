"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Each document is scanned with sliding windows sized to the benchmark items. The windows' SimHash fingerprints are
looked up in a Hamming index of item fingerprints, and each candidate is verified by the exact weighted Jaccard
similarity of word bigrams between the item and a passage of the same length. Words are weighted by byte length to
reduce the influence of short, common words. Case and ASCII punctuation are ignored.

Window sizes are rounded down to a geometric sequence, and each item is indexed by a few of its windows of that size.
The number of passes is therefore logarithmic in the longest item's length, and exact copies are still always found.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.batches import make_text_udf
from kerbside.llm.rows import document_key, unwrap_rows, join_by_document_key, wrap_rows
from kerbside.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    cumulative_bit_votes,
    window_fingerprints,
)
from kerbside.llm.words import STRIP_PUNCTUATION_TABLE, Words, split_words
from kerbside.operators.frames import union_by_name
from kerbside.sources.scratch import materialise, materialise_and_clean_up

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
_CHUNK_WORDS = 4096
_WINDOWS_PER_ITEM = 3


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and benchmark block size.

    A passage is a candidate if the 64-bit fingerprint of one of its windows is within Hamming distance `radius` of
    an item fingerprint, and a match if its similarity is at least `min_similarity`. Items shorter than `min_words`
    words would cause false positives in ordinary prose, so they only match documents consisting of just those words.
    A `size_ratio` of 1 gives every item length its own window size. The benchmark is broadcast in blocks of about
    `block_bytes` of text, each requiring one pass over the documents.
    """

    radius: int = 11
    min_similarity: float = 0.6
    min_words: int = 5
    size_ratio: float = 1.25
    block_bytes: int = 1 << 20

    def window_for(self, n_words: int) -> int:
        """Return the largest window size in the geometric sequence that fits in `n_words`, up to `MAX_WINDOW`."""
        size = 1
        while (next_size := max(size + 1, int(size * self.size_ratio))) <= min(
            n_words, MAX_WINDOW
        ):
            size = next_size
        return size


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `matches` column with the most similar passage for each benchmark item found in a document.

    `benchmark` has the columns `item_id` and `text`. Each match contains the `item_id`, the passage's `first_word`
    and `n_words`, and the `similarity`. Ties go to the earliest passage. Texts and items that are null or have no
    words never match, and duplicate items count once. Documents are evaluated independently, so all ids and columns
    are preserved. They are shuffled only if the benchmark spans multiple blocks and the matches are too large to
    broadcast.
    """
    return unwrap_rows(
        _match_documents(documents, benchmark, config), matches=col("matches")
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the unmodified rows for which `find_contamination` finds no matches."""
    return unwrap_rows(
        _match_documents(documents, benchmark, config).filter(F.size("matches") == 0)
    )


def _match_documents(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document as `row` with its `matches`. Only matches are materialised, regardless of block count."""
    blocks = _split_benchmark(benchmark, config.block_bytes)
    if len(blocks) == 1:
        return wrap_rows(
            documents,
            matches=sort_array(_matches_column(_broadcast_index(blocks[0], config))),
        )

    def aggregate_matches() -> DataFrame:
        block_matches = union_by_name(
            *(_materialise_block_matches(documents, items, config) for items in blocks)
        )
        return block_matches.groupBy("key").agg(
            sort_array(collect_set("match")).alias("matches")
        )

    joined = join_by_document_key(
        documents, materialise_and_clean_up(documents.sparkSession, aggregate_matches)
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks of about `block_bytes` of text."""
    non_null_items = benchmark.filter(col("text").isNotNull())
    items = non_null_items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    n_blocks = (
        items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0] // block_bytes + 1
    )
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


def _broadcast_index(items: DataFrame, config: MatchConfig) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), config)
    )


def _matches_column(index: Broadcast) -> Column:
    return make_text_udf(lambda texts: index.value.match(texts), pa.list_(_MATCH_TYPE))(
        "text"
    )


def _materialise_block_matches(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Materialise each `match` for one block with its document `key`, then destroy the block's broadcast index."""
    index = _broadcast_index(items, config)
    matches = documents.select(
        document_key().alias("key"),
        explode_outer(_matches_column(index)).alias("match"),
    )
    materialised = materialise(matches.filter(col("match").isNotNull()))
    index.destroy()
    return materialised


def _split_normalised_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)


def _iter_weighted_shingles(
    words: Words, start: int, stop: int, width: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Iterate over (shingle, weight) pairs for the shingles starting at word positions in [`start`, `stop`)."""
    hashes, lengths = (
        zip(
            *(
                values[start + offset : stop + offset].tolist()
                for offset in range(width)
            ),
            strict=True,
        )
        for values in (words.hashes, words.lengths)
    )
    return zip(hashes, map(sum, lengths), strict=True)


class _SlidingJaccard:
    """Incremental weighted Jaccard similarity between an item and a window sliding forward over a text."""

    def __init__(self, item_words: Words, item: int, words: Words):
        start, stop = item_words.offsets[item : item + 2].tolist()
        self._words = words
        self._width = min(2, stop - start)
        self._lacking = Counter()
        for shingle, weight in _iter_weighted_shingles(
            item_words, start, stop - self._width + 1, self._width
        ):
            self._lacking[shingle] += weight
        self._both = self._lacking.total()
        self._shared = 0
        self._first = self._end = 0

    def slide_to(self, start: int, stop: int) -> float:
        """Advance to words [`start`, `stop`) and return the similarity, visiting only added or removed shingles."""
        end = stop - self._width + 1
        self._count(self._first, min(start, self._end), -1)
        self._count(max(start, self._end), end, +1)
        self._first, self._end = start, end
        return self._shared / (self._both - self._shared)

    def _count(self, start: int, stop: int, sign: int) -> None:
        for shingle, weight in _iter_weighted_shingles(
            self._words, start, stop, self._width
        ):
            self._both += sign * weight
            if (unmatched_weight := self._lacking.get(shingle)) is not None:
                self._lacking[shingle] = unmatched_weight - sign * weight
                self._shared += max(unmatched_weight, 0) - max(
                    unmatched_weight - sign * weight, 0
                )


@dataclass(frozen=True)
class _WindowIndex:
    """Index of item windows of one size. Entry `i` starts at word offset `shifts[i]` in item `items[i]`."""

    width: int
    index: HammingIndex
    items: list[int]
    shifts: list[int]


class BenchmarkIndex:
    """SimHash index for matching texts against one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words = _split_normalised_words(items["text"].combine_chunks())
        entries_by_width = defaultdict(list)
        for item, (start, stop) in enumerate(pairwise(self._words.offsets.tolist())):
            if stop > start:
                width = config.window_for(stop - start)
                bit_votes = cumulative_bit_votes(
                    self._words.hashes[start:stop], self._words.lengths[start:stop]
                )
                fingerprints = window_fingerprints(bit_votes, width)
                offsets = np.linspace(
                    0,
                    len(fingerprints) - 1,
                    min(len(fingerprints), _WINDOWS_PER_ITEM),
                    dtype=np.int64,
                )
                entries_by_width[width].append(
                    (fingerprints[offsets], np.full(len(offsets), item), offsets)
                )
        self._rungs = []
        for width, entries in sorted(entries_by_width.items()):
            fingerprints, item_indices, offsets = map(
                np.concatenate, zip(*entries, strict=True)
            )
            self._rungs.append(
                _WindowIndex(
                    width,
                    HammingIndex(fingerprints, config.radius),
                    item_indices.tolist(),
                    offsets.tolist(),
                )
            )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the best verified passage per item for each text."""
        words = _split_normalised_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item), starts in self._candidates(words).items():
            best = max(
                self._passages(words, text_idx, item, sorted(starts)),
                key=itemgetter("similarity"),
                default=None,
            )
            if best and best["similarity"] >= self._matching.min_similarity:
                matches[text_idx].append(best)
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions by (text, item) index, processing words in chunks that fit the CPU cache."""
        text_indices = words.owners
        remaining = words.remaining
        starts = defaultdict(set)
        for chunk_start in range(
            0, len(words.hashes) if self._rungs else 0, _CHUNK_WORDS
        ):
            chunk = slice(
                chunk_start, chunk_start + _CHUNK_WORDS + self._rungs[-1].width - 1
            )
            bit_votes = cumulative_bit_votes(words.hashes[chunk], words.lengths[chunk])
            for window_index in self._rungs:
                fingerprints = window_fingerprints(
                    bit_votes[: _CHUNK_WORDS + window_index.width], window_index.width
                )
                windows, entries = window_index.index.search(fingerprints)
                for word_idx, entry in set(
                    zip((chunk_start + windows).tolist(), entries.tolist(), strict=True)
                ):
                    if remaining[word_idx] >= window_index.width:
                        starts[
                            int(text_indices[word_idx]), window_index.items[entry]
                        ].add(word_idx - window_index.shifts[entry])
        return starts

    def _passages(
        self, words: Words, text_idx: int, item: int, starts: list[int]
    ) -> Iterator[dict]:
        """Yield the item-length passage at each start position with its exact similarity. `starts` must be ascending."""
        text_start, text_stop = words.offsets[text_idx : text_idx + 2].tolist()
        item_length = int(self._words.offsets[item + 1] - self._words.offsets[item])
        if (
            item_length < self._matching.min_words
            and item_length != text_stop - text_start
        ):
            return
        jaccard = _SlidingJaccard(self._words, item, words)
        for start in starts:
            start, stop = max(start, text_start), min(start + item_length, text_stop)
            span = {"first_word": start - text_start, "n_words": stop - start}
            yield {
                "item_id": self._ids[item],
                **span,
                "similarity": jaccard.slide_to(start, stop),
            }
