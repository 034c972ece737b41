"""Score documents with a neural language model trained on the full corpus.

Tokens are ASCII-lowercased words, plus one `END` token per text. The `log_bilinear` network predicts *symbols*: `END`,
the most frequent words, and classes that bucket all other words by their last two bytes. A symbol's probability is
split among its words in proportion to their add-one smoothed counts. Each class reserves one pseudocount for an unseen
word, so the probabilities sum to one over an open vocabulary.

Training uses local SGD with model averaging. In each round, every task trains a model replica on its partition of that
round's documents, and Spark averages the replicas. Every training token is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.batches import (
    map_batches,
    lengths_to_offsets,
    sum_segments,
    iter_text_slices,
    struct_array,
    make_text_udf,
)
from kerbside.llm.log_bilinear import END, Hyperparameters, LogBilinear
from kerbside.llm.words import LOWERCASE_TABLE, concat_utf8, mix64, split_words
from kerbside.operators.skew import salted_join
from kerbside.sources.scratch import materialise

# A token's key is its hash, with its class in the lowest bits. Class 0 is reserved for `END`.
_NUM_CLASSES = 256
_SLICE_BYTES = 1 << 21
_LEVELS_PER_DOUBLING = 64

# Average models in fixed point so that the sums do not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 16

_COUNTS_SCHEMA = pa.schema({"token": pa.int64(), "count": pa.int64()})
_WEIGHTED_STATE_SCHEMA = pa.schema(
    {"place": pa.int32(), "value": pa.int64(), "weight": pa.int64()}
)
_PARTIAL_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_symbols": pa.float64(),
        "unlisted": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `symbols` is the network's output size and `turns` is the number of averaging rounds.

    Counts for up to `listed_words` of the most frequent words are broadcast; the rest are looked up with a join.
    """

    design: Hyperparameters = Hyperparameters()
    symbols: int = 1024
    turns: int = 4
    listed_words: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """`END` and the most frequent words, indexed by key. The arrays have an extra out-of-vocabulary (OOV) entry."""

    keys: pd.Index
    counts: np.ndarray
    own_symbols: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. OOV tokens get a count of 0."""
        indices = self.keys.get_indexer(keys)
        word_symbols = self.own_symbols[indices]
        return (
            np.where(word_symbols > 0, word_symbols, keys & (_NUM_CLASSES - 1)).astype(
                np.uint16
            ),
            self.counts[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` covers every training `token`; `shares` sums the add-one smoothed counts per symbol."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast
    shares: np.ndarray
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and scores for each row.

        `score` is the model's log10 probability of the full text, and `perplexity` is its per-token perplexity.
        `base_score` is the log10 probability under an add-one smoothed unigram model.

        Null text is treated as empty, so its only token is `END`. Rows are scored independently, so null and duplicate
        ids pass through. Other columns are ignored.
        """
        score_fn = partial(
            _score_in_vocabulary,
            lexicon=self.lexicon,
            shares=self.shares,
            network=self.network,
        )
        partial_score = make_text_udf(score_fn, _PARTIAL_SCORE_TYPE, _SLICE_BYTES)(
            "text"
        )
        scored = documents.select("doc_id", partial_score.alias("partly"))
        partial_scores_df = materialise(
            scored.select(
                "doc_id", "partly.*", monotonically_increasing_id().alias("row")
            )
        )

        oov_tokens = partial_scores_df.select("row", explode("unlisted").alias("token"))
        oov_counts = (
            salted_join(oov_tokens, self.counts, "token", spread_by="row")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") + 1)).alias("log_found"),
            )
        )
        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + zeroifnull("log_found")
        score = log_counts + col("log_symbols")
        return partial_scores_df.join(oov_counts, "row", "left").select(
            "doc_id",
            n_tokens,
            (col("n_known") + zeroifnull("n_found")).alias("n_known"),
            (
                log_counts - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train a model on the full `text` of every row, including duplicates.

    Null text is treated as empty. Empty input gives a model with no known words and uniform class probabilities.
    """
    texts = documents.select(
        "text", pmod(xxhash64("doc_id"), lit(config.turns)).alias("turn")
    )
    partial_counts = map_batches(texts.select("text"), _count_tokens, _COUNTS_SCHEMA)
    counts = materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    class_tokens, class_words = np.zeros((2, _NUM_CLASSES), np.int64)
    for class_id, *totals in (
        counts.groupBy(pmod("token", lit(_NUM_CLASSES)))
        .agg(F.sum("count"), count("*"))
        .collect()
    ):
        class_tokens[class_id], class_words[class_id] = totals
    vocab = _build_vocabulary(counts, class_tokens[END], config)
    symbol_totals = _compute_symbol_totals(vocab, class_tokens + class_words)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocab)

    network = LogBilinear.untrained(
        config.design, symbol_totals / symbol_totals.sum(), config.seed
    )
    for round_id in range(config.turns):
        train_fn = partial(
            _train_partition,
            network=network,
            lexicon=broadcast_vocab,
            seed=(config.seed, round_id),
        )
        replicas = map_batches(
            texts.where(col("turn") == round_id).select("text"),
            train_fn,
            _WEIGHTED_STATE_SCHEMA,
        )
        network = _average_replicas(replicas, network)
    return LanguageModel(
        counts,
        int(class_tokens.sum()),
        int(class_words.sum()),
        broadcast_vocab,
        symbol_totals,
        network,
    )


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys for all texts, and each text's offset into it."""
    words = split_words(texts, LOWERCASE_TABLE)
    byte_values = np.frombuffer(
        concat_utf8(texts)[0].translate(LOWERCASE_TABLE), np.uint8
    )
    ends = words.starts + words.lengths
    suffixes = byte_values[ends - 2].astype(np.uint64) << 8 | byte_values[ends - 1]
    keys = (words.hashes & ~np.uint64(_NUM_CLASSES - 1)) | (
        1 + mix64(suffixes) % (_NUM_CLASSES - 1)
    )
    return np.insert(keys.view(np.int64), words.offsets[1:], END), lengths_to_offsets(
        words.counts + 1
    )


def _build_vocabulary(
    counts: DataFrame, n_end_tokens: int, config: TrainingConfig
) -> Vocabulary:
    """Select the most frequent words, taking the cutoff from a count histogram to avoid ranking them in one task."""
    words = counts.where(col("token") != END).withColumn(
        "level", floor(_LEVELS_PER_DOUBLING * log2("count"))
    )
    histogram = sorted(words.groupBy("level").agg(count("*")).collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_levels = [
        level
        for (level, _), n_words in zip(histogram, running_totals, strict=True)
        if n_words <= config.listed_words
    ]
    top_words = (
        words.where(col("level").isin(top_levels))
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    word_symbols = np.zeros(top_words.num_rows + 2, np.uint16)
    n_word_symbols = min(top_words.num_rows, config.symbols - _NUM_CLASSES)
    word_symbols[1 : 1 + n_word_symbols] = _NUM_CLASSES + np.arange(n_word_symbols)
    keys = pd.Index(np.r_[END, top_words["token"].to_numpy()])
    return Vocabulary(
        keys, np.r_[n_end_tokens, top_words["count"].to_numpy(), 0], word_symbols
    )


def _compute_symbol_totals(lexicon: Vocabulary, class_totals: np.ndarray) -> np.ndarray:
    """Sum the add-one smoothed counts per symbol.

    Words with a dedicated symbol are excluded from their class, and each class gets one pseudocount for an unseen word.
    """
    word_indices = np.flatnonzero(lexicon.own_symbols)
    totals = np.concatenate([class_totals + 1, lexicon.counts[word_indices] + 1])
    np.subtract.at(
        totals,
        lexicon.keys.to_numpy()[word_indices] % _NUM_CLASSES,
        lexicon.counts[word_indices] + 1,
    )
    totals[END] = lexicon.counts[0] + 1
    return totals


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], 2 * _SLICE_BYTES):
            yield pa.record_batch(
                list(np.unique(compute_token_keys(texts)[0], return_counts=True)),
                _COUNTS_SCHEMA,
            )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: LogBilinear,
    lexicon: Broadcast,
    seed: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Train a replica of the network on one partition and yield its state, weighted by token count."""
    replica = network.with_state(network.state)
    rng = np.random.default_rng(seed)
    n_tokens = 0
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            symbols, _ = lexicon.value.look_up(compute_token_keys(texts)[0])
            replica.learn(symbols, rng)
            n_tokens += len(symbols)
    if n_tokens:
        values = np.rint(
            np.r_[replica.state[0], np.log(replica.state[1])] * _FIXED_POINT_SCALE
        ).astype(np.int64)
        indices = np.arange(len(values), dtype=np.int32)
        yield pa.record_batch(
            [indices, values * n_tokens, np.full(len(values), n_tokens)],
            _WEIGHTED_STATE_SCHEMA,
        )


def _average_replicas(replicas: DataFrame, network: LogBilinear) -> LogBilinear:
    mean = (
        F.sum(col("value").cast("decimal(28)")).cast("double")
        / F.sum("weight")
        / _FIXED_POINT_SCALE
    )
    means = replicas.groupBy("place").agg(mean.alias("mean")).toArrow()
    if not means.num_rows:
        return network
    parameters, log_accumulators = (
        means.sort_by("place")["mean"].to_numpy().reshape(2, -1)
    )
    return network.with_state(np.stack([parameters, np.exp(log_accumulators)]))


def _score_in_vocabulary(
    texts: pa.Array, lexicon: Broadcast, shares: np.ndarray, network: LogBilinear
) -> pa.Array:
    """Compute each text's partial score, omitting the counts of tokens outside the broadcast vocabulary."""
    keys, offsets = compute_token_keys(texts)
    symbols, counts = lexicon.value.look_up(keys)
    log_symbols = (
        network.log_probabilities(symbols) / math.log(10) - np.log10(shares)[symbols]
    )
    n_tokens = np.diff(offsets)
    n_known = sum_segments(counts > 0, offsets)
    return struct_array(
        _PARTIAL_SCORE_TYPE,
        n_tokens=n_tokens,
        n_known=n_known,
        log_counts=sum_segments(np.log10(counts + 1), offsets),
        log_symbols=sum_segments(log_symbols, offsets),
        unlisted=pa.ListArray.from_arrays(
            lengths_to_offsets(n_tokens - n_known), keys[counts == 0]
        ),
    )
