"""Metrics used by the quality rules, computed over each full text in a single pass."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from kerbside.llm.batches import sum_segments, struct_array
from kerbside.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    Words,
    hash_spans,
    concat_utf8,
    mix64,
    split_words,
)

REPEAT_WINDOW = 8

METRIC_DESCRIPTIONS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in windows of eight that occur twice or more, the first included",
    "n_lines": "lines that have a word",
    "n_finished_lines": "lines that end like a sentence",
    "n_lettered_words": "words with a letter; all that is not ASCII counts as one",
    "n_echo_words": "words that equal the word before",
    "n_top_word": "occurrences of the most frequent word",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_controls": "control characters other than white space",
    "n_insults": "words from the list of insults, in any case and with any punctuation",
}
METRICS_TYPE = pa.struct({name: pa.int64() for name in METRIC_DESCRIPTIONS})

_SYMBOLS = list(b"#*$%&|<>")
_SENTENCE_ENDS = list(b".!?\"'")
_CAPITALS = [*range(ord("A"), ord("Z") + 1)]
_DIGITS = [*range(ord("0"), ord("9") + 1)]
_CONTROLS = [*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]
_FIRST_BYTES_OF_WORD_CHARS = [*_CONTROLS, *range(0x21, 0x7F), *range(0xC0, 0x100)]
_IS_LETTER = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))


def measure(texts: pa.Array, insults: Sequence[str]) -> pa.StructArray:
    """Compute the quality metrics for each text as a `METRICS_TYPE` struct."""
    data, offsets = concat_utf8(texts)
    words = split_words(texts)
    return struct_array(
        METRICS_TYPE,
        **_compute_character_metrics(data, offsets),
        **_compute_word_metrics(data, words),
        **_compute_line_metrics(data, words),
        n_insults=_count_listed_words(texts, insults),
    )


def _salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index so that hashes only match within the same text."""
    return hashes ^ mix64(text_ids.astype(np.uint64))


def _compute_character_metrics(
    data: bytes, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    n_texts = len(offsets) - 1
    bin_indices = np.repeat(np.arange(n_texts) * 256, np.diff(offsets)) + np.frombuffer(
        data, np.uint8
    )
    histograms = np.bincount(bin_indices, minlength=n_texts * 256).reshape(n_texts, 256)
    char_classes = {
        "word_chars": _FIRST_BYTES_OF_WORD_CHARS,
        "n_symbols": _SYMBOLS,
        "n_capitals": _CAPITALS,
        "n_digits": _DIGITS,
        "n_controls": _CONTROLS,
    }
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in char_classes.items()
    }


def _compute_word_metrics(data: bytes, words: Words) -> dict[str, np.ndarray]:
    text_ids = words.owners
    keys = _salt_hashes_by_text(words.hashes, text_ids)
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_ids[first_indices], counts)
    has_letter = np.logical_or.reduceat(
        np.frombuffer(data.translate(_IS_LETTER), bool), words.starts
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": sum_segments(_in_repeated_window(words), words.offsets),
        "n_lettered_words": sum_segments(has_letter, words.offsets),
        "n_echo_words": np.bincount(
            text_ids[1:][keys[1:] == keys[:-1]], minlength=len(words.counts)
        ),
        "n_top_word": top_word_counts,
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    keys = _salt_hashes_by_text(words.windows(REPEAT_WINDOW), words.owners)[
        window_starts
    ]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[window_starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return is_repeated


def _compute_line_metrics(data: bytes, words: Words) -> dict[str, np.ndarray]:
    byte_values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n"))
    lengths = np.diff(line_ends, prepend=-1) - 1
    cumulative_words = np.searchsorted(words.starts, line_ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_word_indices = cumulative_words[has_words] - 1
    text_ids = words.owners[last_word_indices]
    keys = _salt_hashes_by_text(
        hash_spans(data, (line_ends - lengths)[has_words], lengths[has_words]), text_ids
    )
    last_bytes = byte_values[
        words.starts[last_word_indices] + words.lengths[last_word_indices] - 1
    ]
    text_ids_by_metric = {
        "n_lines": text_ids,
        "n_dup_lines": np.delete(text_ids, np.unique(keys, return_index=True)[1]),
        "n_finished_lines": text_ids[np.isin(last_bytes, _SENTENCE_ENDS)],
    }
    return {
        name: np.bincount(ids, minlength=len(words.counts))
        for name, ids in text_ids_by_metric.items()
    }


def _count_listed_words(texts: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    words = split_words(texts, STRIP_PUNCTUATION_TABLE)
    target_hashes = split_words(
        pa.array([" ".join(word_list)]), STRIP_PUNCTUATION_TABLE
    ).hashes
    return sum_segments(np.isin(words.hashes, target_hashes), words.offsets)
