"""Exact Jaccard self-join of documents on their word shingles, and near-duplicate removal.

1. The coarsest token union, covering the rest of the corpus, gives an upper bound on each document's overlap with any
   other. This prunes most documents, which share too few tokens to reach the threshold.
2. The remaining candidates are deduplicated by shingle set, and sets that differ only in singleton shingles collapse
   into one *template*. Any number of copies, or of pages that differ by a date or serial number, cost the same as one.
3. `token_groups` links the templates using a token-group matrix, and the links are grouped into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    first,
    floor,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from kerbside.llm.batches import struct_array, make_text_udf
from kerbside.llm.rows import document_key, unwrap_rows, join_by_document_key
from kerbside.llm.token_groups import GroupSizeLimit, meets_jaccard_threshold, link_sets
from kerbside.llm.words import LOWERCASE_TABLE, split_words
from kerbside.operators.components import connected_components
from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise, materialise_and_clean_up

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

_SHINGLE_SET_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "tokens": pa.list_(pa.int64())}
)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    group_size: GroupSizeLimit = GroupSizeLimit(),
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a single
    shingle. For each input row, returns `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected
    component, including its own) and `n_links` (the number of other rows it is linked to).

    Null or blank texts have no shingles and no links. Rows with a null id have no links and no component. Rows with
    duplicate ids are treated as separate documents. Other columns are ignored. `group_size` never affects the result.
    """
    linked = _link_documents(
        documents, shingle_words, min_percent, group_size, count_links=True
    )
    return linked.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    group_size: GroupSizeLimit = GroupSizeLimit(),
) -> DataFrame:
    """Keep one row with the minimum id from each `jaccard_join` component, preserving all columns.

    Unlinked rows are always kept, including those with no words or a null id. Link counts are not needed here, so
    comparisons between documents already known to be connected are skipped.
    """
    linked = _link_documents(
        documents, shingle_words, min_percent, group_size, count_links=False
    ).filter("n_links > 0")
    is_canonical = bool_or(col("key") == col("first_key"))
    dedup_flags = materialise(
        linked.groupBy("key").agg(
            is_canonical.alias("stays"), (F.count("*") > 1).alias("repeated")
        )
    )
    flagged = join_by_document_key(documents, dedup_flags)
    deduplicated = flagged.filter(
        col("stays").isNull() | (col("stays") & ~col("repeated"))
    ).select("row")
    is_duplicated_canonical = col("stays") & col("repeated")
    if not dedup_flags.filter(is_duplicated_canonical).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_duplicated_canonical)
            .groupBy("key")
            .agg(first("row").alias("row"))
            .select("row")
        )
    return unwrap_rows(deduplicated)


def _link_documents(
    documents: DataFrame,
    shingle_words: int,
    percent: int,
    group_size: GroupSizeLimit,
    count_links: bool,
) -> DataFrame:
    """Compute the `jaccard_join` result by document `key`, including the `first_key` of each row's component."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must lie between 1 and 100 percent."
        )

    def build() -> DataFrame:
        texts = documents.select("doc_id", "text")
        texts_with_id = texts.filter(col("doc_id").isNotNull())
        digests = materialise(
            _shingle_documents(texts, shingle_words, skipped_share=1.0).drop("tokens")
        )
        candidate_ids = _find_candidate_ids(
            texts_with_id, digests, shingle_words, percent
        )
        candidate_texts = lookup_join(
            texts_with_id, candidate_ids, "doc_id", "left_semi", spread_by="text"
        )
        distinct_sets = materialise(
            _deduplicate_sets(_shingle_documents(candidate_texts, shingle_words))
        )
        pruned_sets = materialise(_drop_singleton_tokens(distinct_sets))
        templates = materialise(_select_templates(pruned_sets, percent))
        components = _assign_components(
            pruned_sets,
            templates,
            link_sets(templates, percent, group_size, count_links),
        )
        masked_digests = digests.withColumn(
            "digest", when(col("key.doc_id").isNotNull(), col("digest"))
        )
        return lookup_join(
            masked_digests, components, "digest", "left", spread_by="key"
        ).select(
            "key",
            "first_key",
            col("size").alias("n_shingles"),
            coalesce("first_key.doc_id", "key.doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    return materialise_and_clean_up(documents.sparkSession, build)


def _compute_shingle_sets(
    texts: pa.Array, width: int, skipped_share: float
) -> pa.Array:
    """Return each text's shingle set size, digest and sorted tokens, omitting the last `skipped_share` of the tokens."""
    words = split_words(texts, LOWERCASE_TABLE)
    shingles = words.windows(width).view(np.int64)
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    sets = []
    for start, count in zip(
        words.offsets[:-1].tolist(), n_windows.tolist(), strict=True
    ):
        tokens = np.sort(shingles[start : start + count])
        is_duplicate = tokens[1:] == tokens[:-1]
        sets.append(
            np.delete(tokens, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else tokens
        )
    return struct_array(
        _SHINGLE_SET_TYPE,
        size=[len(tokens) for tokens in sets],
        digest=[xxh3_128_digest(tokens) for tokens in sets],
        tokens=[
            tokens[: len(tokens) - int(len(tokens) * skipped_share)] for tokens in sets
        ],
    )


def _shingle_documents(
    texts: DataFrame, width: int, skipped_share: float = 0.0
) -> DataFrame:
    shingle_udf = make_text_udf(
        partial(_compute_shingle_sets, width=width, skipped_share=skipped_share),
        _SHINGLE_SET_TYPE,
    )
    return texts.select(
        document_key().alias("key"), shingle_udf("text").alias("set")
    ).select("key", "set.*")


def _find_candidate_ids(
    texts: DataFrame, digests: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ids of documents that overlap the rest of the corpus enough to be linked, with no false negatives.

    Uses prefix filtering: only each set's smallest tokens are counted. Linked sets share at least a fraction t of the
    larger set, so if every set skips its last 8t/9, they still share t/9.
    """
    skipped_share = 8 * percent / 900
    # Use explode_outer: with explode, Spark would first filter out empty sets and so shingle each text twice.
    prefix_tokens = _shingle_documents(texts, width, skipped_share).select(
        "key.doc_id", explode_outer("tokens").alias("token")
    )
    token_counts = prefix_tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    size = col("size")
    prefix_sizes = digests.filter(size > 0).select(
        "key.doc_id", size, (size - floor(size * skipped_share)).alias("shared")
    )
    singleton_deltas = token_counts.filter(col("n") == 1).select(
        "doc_id", -col("token").isNotNull().cast("long")
    )
    overlap_by_doc = union_by_name(
        prefix_sizes, singleton_deltas.toDF("doc_id", "shared")
    ).groupBy("doc_id")
    candidate_flags = overlap_by_doc.agg(
        (900 * F.sum("shared") >= percent * F.min("size")).alias("enough")
    )
    return materialise(candidate_flags.filter("enough").select("doc_id"))


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a `set_id` that is stable once the DataFrame is materialised."""
    sets = shingled.groupBy("digest", "size").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        first("tokens").alias("tokens"),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _drop_singleton_tokens(sets: DataFrame) -> DataFrame:
    """Drop tokens found in only one set. Sets with the same original size and remaining tokens share a `template`."""
    tokens = sets.select("set_id", explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.min("set_id").alias("set_id")
    )
    singletons = (
        token_counts.filter(col("n") == 1)
        .groupBy("set_id")
        .agg(collect_list("token").alias("private"))
    )
    shared_tokens = coalesce(array_except("tokens", "private"), "tokens")
    pruned_sets = (
        sets.join(singletons, "set_id", "left")
        .withColumn("tokens", shared_tokens)
        .drop("private")
    )
    return pruned_sets.withColumn(
        "template", struct("size", xxhash64("tokens"), xxhash64("size", "tokens"))
    )


def _select_templates(sets: DataFrame, percent: int) -> DataFrame:
    """Select one set per template with enough tokens to link. `are_linked` flags whether its sets match each other."""
    size = col("size")
    n_shared = F.size("tokens").cast("long")
    templates = (
        sets.filter(100 * n_shared >= percent * size)
        .groupBy("template", "size")
        .agg(
            F.min("set_id").alias("set_id"),
            F.sum("copies").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )
    return templates.withColumn(
        "are_linked", meets_jaccard_threshold(n_shared, size, size, percent)
    )


def _assign_components(
    sets: DataFrame, templates: DataFrame, links: DataFrame
) -> DataFrame:
    """Map each set's `digest` to its component's `first_key` and its per-document `n_links`.

    Sets that share a template are connected if they link to each other, or if they all link to another set.
    """
    template_attributes = union_by_name(
        templates.select(
            "set_id",
            "template",
            when(col("are_linked"), col("copies")).alias("n_alike"),
        ),
        links.select("set_id", "n_links"),
        connected_components(links, "set_id", "root").toDF("set_id", "component"),
    )
    template_stats = template_attributes.groupBy("set_id").agg(
        *(F.max(name).alias(name) for name in ("template", "n_alike")),
        F.sum("n_links").alias("n_links"),
        coalesce(F.max("component"), "set_id").alias("component"),
    )
    linked_templates = materialise(
        template_stats.dropna(how="all", subset=["n_alike", "n_links"]).drop("set_id")
    )
    members = materialise(
        lookup_join(
            sets, linked_templates, "template", "left", spread_by="set_id"
        ).select(
            "digest",
            "key",
            coalesce("component", "set_id").alias("component"),
            (coalesce("n_alike", "copies") - 1 + zeroifnull("n_links")).alias(
                "n_links"
            ),
        )
    )
    first_keys = materialise(
        members.groupBy("component").agg(F.min("key").alias("first_key"))
    )
    return lookup_join(members, first_keys, "component", spread_by="digest").select(
        "digest", "first_key", "n_links"
    )
