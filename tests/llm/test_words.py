"""Tests for vectorised word hashing against a Python reference tokeniser."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm.batches import sum_segments, iter_text_slices
from kerbside.llm.words import LOWERCASE_TABLE, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenise

TEXTS = st.lists(st.text("aAbé\x00 \n\t", max_size=60), max_size=6)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert (
        len(set(values))
        == len(set(hashes.tolist()))
        == len(set(zip(values, hashes.tolist(), strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
@example(list(EDGE_CASE_TEXTS[1:]))
def test_words_and_ngrams_map_one_to_one_to_hashes(texts):
    expected = [tokenise(text, lower=True) for text in texts]
    words = split_words(pa.array(["skipped", *texts]).slice(1), LOWERCASE_TABLE)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert_one_to_one([word for tokens in expected for word in tokens], words.hashes)
    assert_one_to_one(
        [tuple(tokens[i : i + 3]) for tokens in expected for i in range(len(tokens))],
        words.windows(3),
    )


def test_slicing_does_not_split_texts():
    batches = [
        batch.to_pylist()
        for batch in iter_text_slices(pa.array(["ab", None, "c" * 9, "de", "f"]), 4)
    ]
    assert batches == [["ab", ""], ["c" * 9], ["de", "f"]]


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
