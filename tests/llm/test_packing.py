"""Tests for tokenisation against tiktoken, best-fit bin packing against brute force, and sequence packing round trips."""

import base64
import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm.best_fit import best_fit_decreasing
from kerbside.llm.packing import pack_documents, read_packed, write_packed
from kerbside.llm.queries import VOCABULARY_FILE
from kerbside.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    text_of,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE


@pytest.fixture(scope="module")
def tokenizer(rank_file) -> Tokenizer:
    return Tokenizer(rank_file)


@pytest.fixture(scope="module")
def plain_encoder(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.text("as'1é.   \n\t\u00a0\u2003", max_size=30), max_size=4))
@example(texts=[*EDGE_CASE_TEXTS[1:], "a  ", "b", " ", "  "])
def test_chunked_encoding_matches_whole_text_encoding(tokenizer, plain_encoder, texts):
    expected = [
        [*plain_encoder.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    token_ids, lengths = tokenizer.encode(pa.array(texts, pa.string()))
    assert (token_ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(expected_ids) for expected_ids in expected],
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_assigns_each_item_to_fullest_bin_with_enough_capacity(case):
    capacity, sizes = case
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    bin_loads = defaultdict(int)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + sizes[item] <= capacity),
            default=0,
        )
        assert offsets[item] == bin_loads[bins[item]] == best_fit_load
        bin_loads[bins[item]] += sizes[item]


def test_long_whitespace_run_round_trips(tokenizer):
    text = " " * 1_200_000 + "é\n"
    assert tokenizer.decode(tokenizer.encode(pa.array([text]))[0]) == text


def test_packed_shard_matches_hand_computed_example():
    shard = pack_documents(
        pa.array([7, None, 9]),
        np.arange(1, 11, dtype="<u2"),
        np.array([5, 2, 3]),
        4,
        padding_id=0,
    )
    assert shard.input_ids.tolist() == [[1, 2, 3, 4], [8, 9, 10, 5], [6, 7, 0, 0]]
    assert shard.position_ids().tolist() == [[0, 1, 2, 3], [0, 1, 2, 0], [0, 1, 0, 1]]
    assert shard.cu_seqlens.tolist() == [0, 4, 7, 8, 10, 12]
    assert shard.segments.tolist() == [
        (7, True, 0),
        (9, True, 0),
        (7, True, 1),
        (0, False, 0),
        (0, False, -1),
    ]


def test_texts_round_trip_through_packed_files(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_of(random_words(seed, seed % 40)) for seed in range(400)),
        text_of(random_words("long", 20_000)),
    ]
    output_dir = tmp_path / "packed sequences"
    documents_df = make_documents(spark, texts).coalesce(2)
    index = write_packed(
        documents_df, str(output_dir), tokenizer, 64, shard_tokens=4000
    ).collect()
    parts_by_doc = defaultdict(dict)
    for row in read_packed(spark, str(output_dir)).collect():
        token_ids, positions = (
            np.frombuffer(column, "<u2") for column in (row.input_ids, row.position_ids)
        )
        assert (
            len(token_ids) == 64
            and row.cu_seqlens[-1] == row.n_tokens
            and set(token_ids[row.n_tokens :]) <= {tokenizer.end_id}
        )
        for doc_id, part, (start, stop) in zip(
            row.doc_ids, row.parts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            parts_by_doc[doc_id][part] = token_ids[start:stop]
    for doc_id, text in enumerate(texts):
        token_ids = np.concatenate(
            [parts_by_doc[doc_id][part] for part in range(len(parts_by_doc[doc_id]))]
        )
        assert (tokenizer.decode(token_ids), token_ids[-1]) == (
            text or "",
            tokenizer.end_id,
        )
        assert len(parts_by_doc[doc_id]) == -(-len(token_ids) // 64)
    assert len(index) > 2 and sum(row.n_tokens for row in index) > 0.97 * 64 * sum(
        row.n_sequences for row in index
    )
    assert np.load(
        output_dir / f"{index[0].shard}.input_ids.npy", mmap_mode="r"
    ).shape == (index[0].n_sequences, 64)


def test_packs_duplicate_rows_and_rows_with_null_ids(spark, tokenizer, tmp_path):
    documents_df = make_df(
        spark,
        "doc_id int, text string",
        [(1, "twice"), (1, "twice"), (None, "nameless")],
    )
    write_packed(with_clashing_columns(documents_df), str(tmp_path), tokenizer)
    packed_doc_ids = [
        doc_id
        for row in read_packed(spark, str(tmp_path)).collect()
        for doc_id in row.doc_ids
    ]
    assert sorted(packed_doc_ids, key=str) == [1, 1, None]
