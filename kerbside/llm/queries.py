"""Queries that apply each corpus operator, with its production settings, to a full table in an input folder."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size

from kerbside.llm import quality
from kerbside.llm.boilerplate import remove_boilerplate
from kerbside.llm.decontamination import find_contamination
from kerbside.llm.language_model import train_language_model
from kerbside.llm.mixing import Mix, plan_mix
from kerbside.llm.near_duplicates import jaccard_join
from kerbside.llm.packing import read_packed, write_packed
from kerbside.llm.pseudonyms import pseudonymise
from kerbside.llm.tokenizer import Tokenizer
from kerbside.llm.url_filter import apply_url_rules, build_rule_table
from kerbside.llm.warc import read_pages, write_archives
from kerbside.sources.scratch import new_scratch_folder

SURROGATE_KEY_SETTING = "spark.kerbside.surrogateSecret"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")

_TRIAL_KEY = "for trial runs only"

log = logging.getLogger(__name__)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key configured in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        log.warning(
            "%s is not set: anyone can test a guessed value against these surrogates.",
            SURROGATE_KEY_SETTING,
        )
    return pseudonymise(
        read_table(spark, folder, "documents").select("doc_id", "text"), key.encode()
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that `plan_standard_mix` samples from each document."""
    return plan_standard_mix(read_table(spark, folder, "documents")).account()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and their positions."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = size("matches").cast("long")
    return contamination.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines that appear in five or more sources."""
    return remove_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    ).drop("source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences with `build_training_sequences`."""
    return build_training_sequences(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a language model trained with one seventh of the documents held out."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.filter(~_is_held_out()))
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality ledger entry and its results under the base and standard policies."""
    ledger = quality.build_quality_ledger(read_table(spark, folder, "documents"))
    policy_results = quality.apply_policy(ledger, quality.STANDARD).withColumn(
        "base_failed", ~quality.BASE.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_cols, *policy_results.drop(*leading_cols).columns
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch folder, then read back each page's record metadata."""
    archive_folder = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    return read_pages(spark, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def plan_standard_mix(documents: DataFrame) -> Mix:
    """Plan a mix with the same word count as the corpus. Source weights cycle through 1, 2, 3 in name order."""
    return plan_mix(documents, weight=col("source_rank") % 3 + 1)


def load_standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from `VOCABULARY_FILE` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into shards in the shared scratch folder, then read back the sequences."""
    shard_folder = new_scratch_folder(documents.sparkSession, "sequences")
    write_packed(documents, shard_folder, load_standard_tokenizer())
    return read_packed(documents.sparkSession, shard_folder)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
