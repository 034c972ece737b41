"""Shared dataset fixtures for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_fleet) -> str:
    """Path to 1,000 labelled documents, a benchmark and pages, stored in the same folder as the sample fleet."""
    return sample_fleet


@pytest.fixture(scope="session")
def empty_corpus(sample_corpus, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty corpus")
    for filename in ("documents.parquet", "benchmark.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_corpus) / filename).empty_table(),
            folder / filename,
        )
    return str(folder)
