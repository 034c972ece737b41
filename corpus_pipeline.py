"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its output is
materialised to shared storage, so losing an executor recomputes at most part of one stage. Every stage except the
last passes all columns through unchanged, regardless of their names, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import decontaminate
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.packing import write_packed
from kerbside.llm.quality import filter_by_policy
from kerbside.llm.queries import (
    read_table,
    plan_standard_mix,
    load_standard_tokenizer,
    build_training_sequences,
)
from kerbside.llm.resuming import Stage, run_with_checkpoints
from kerbside.session import build_session
from kerbside.sources.scratch import materialise_and_clean_up, short_lived_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle the documents.

    Null is treated as a regular source, and duplicate rows are either all sampled or all dropped.
    """
    return plan_standard_mix(docs).rows(with_places=False)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into fixed-length sequences. Null or empty text yields only an end token."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`, and give the packed sequences."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages and return the final output. Each intermediate output is deleted once the next stage finishes."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, last_stage) = stages
    return materialise_and_clean_up(
        spark, lambda: last_stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir)
    )


def _run_stages_with_checkpoints(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str, work: str
) -> DataFrame:
    """Run the stages with checkpoints in `work`, print each stage's row count and return the final output."""
    results = run_with_checkpoints(spark, stages, sf_dir, work)
    for name, documents in results.items():
        print(f"{name}: {documents.count():,} documents")
    return results[stages[-1][0]]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of packed token ids."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's documents, so that a stopped job can resume",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    tokenizer = load_standard_tokenizer()
    run_stages = (
        partial(_run_stages_with_checkpoints, work=options.work)
        if options.work
        else _run_stages
    )
    with short_lived_steps(spark):
        index_df = write_packed(
            run_stages(STAGES[:-1], spark, options.folder), options.output, tokenizer
        )
    index_df.groupBy().sum().show()


if __name__ == "__main__":
    main()
