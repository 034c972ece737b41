"""Pseudonymise a corpus by replacing personal data (PII) with surrogates.

A single surrogate mapping covers the whole corpus, so all mentions of an entity, in any document or spelling, still
refer to one entity, and distinct entities remain distinct. Colliding surrogates are regenerated until none remain.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    inline_outer,
    isnotnull,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
)

from kerbside.llm import entities, surrogates
from kerbside.llm.batches import make_arrow_udf, make_text_udf
from kerbside.llm.rows import document_key, unwrap_rows, join_by_document_key
from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise, materialise_and_clean_up

MAX_ATTEMPTS = 64

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTIONS_TYPE = pa.list_(
    pa.struct({**_SPAN_FIELDS, "value": pa.string(), "gender": pa.string()})
)
_REWRITTEN_TYPE = pa.struct(
    {"text": pa.string(), "entities": pa.list_(pa.struct(_SPAN_FIELDS))}
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace names, email and IP addresses, phone, card, account and social security numbers, and secrets in `text`.

    Adds `n_entities` and `entities`, which holds each surrogate's `kind` and its `start` and `end` in the new text.
    The result is deterministic for a given corpus and key. Texts with no detected PII, including null and empty ones,
    are unchanged. All rows are preserved, even with null or duplicate ids. Intermediate tables containing the original
    values are deleted before the call returns.
    """

    def build_replacements() -> DataFrame:
        mentions = materialise(find_mentions(documents))
        mapped_mentions = lookup_join(
            mentions,
            assign_surrogates(mentions, key),
            ["kind", "value"],
            spread_by="key",
        )
        spans = collect_set(struct(*_SPAN_FIELDS, "surrogate"))
        return mapped_mentions.groupBy("key").agg(sort_array(spans).alias("spans"))

    annotated = join_by_document_key(
        documents, materialise_and_clean_up(documents.sparkSession, build_replacements)
    )
    text_with_mentions = when(col("spans").isNotNull(), make_valid_utf8("row.text"))
    return unwrap_rows(
        annotated.withColumn(
            "new",
            make_arrow_udf(_replace_mentions, _REWRITTEN_TYPE)(
                text_with_mentions, "spans"
            ),
        ),
        text=coalesce("new.text", "row.text"),
        n_entities=size("new.entities").cast("long"),
        entities=col("new.entities"),
    )


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention: the document `key`, `start`, `end`, and the entity's `kind`, `value` and `gender`."""
    mentions = documents.select(
        document_key().alias("key"),
        inline_outer(make_text_udf(_detect_mentions, _MENTIONS_TYPE)("text")),
    )
    return mentions.filter(col("kind").isNotNull())


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `value` in the materialised mentions.

    Surrogates are unique within a kind and never match a real value in the corpus. Given names are the exception:
    many people share them, so they are swapped with each other, though none maps to itself. On a collision, the
    smallest value keeps the surrogate and the others retry.
    """
    pending = materialise(
        mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    reserved_values = pending.filter(col("kind") != entities.GIVEN_NAME).select(
        "kind", col("value").alias("surrogate")
    )
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        surrogate = make_arrow_udf(
            partial(_generate_surrogates, key, attempt), pa.string()
        )("kind", "value", "gender")
        candidates = pending.select("kind", surrogate.alias("surrogate"), "value")
        by_surrogate = union_by_name(
            candidates, reserved_values, *(df.drop("value") for df in assignments)
        ).groupBy("kind", "surrogate")
        resolved = by_surrogate.agg(
            bool_and(isnotnull("value")).alias("is_free"), F.min("value").alias("value")
        )
        assignments.append(
            materialise(
                resolved.filter("is_free AND value != surrogate").drop("is_free")
            )
        )
        pending = materialise(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return union_by_name(*assignments)
    raise RuntimeError(
        f"The corpus uses up nearly all values of the kind {pending.first()['kind']} in some format."
    )


def _detect_mentions(texts: pa.Array) -> pa.Array:
    prefilter_matches = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (
            entities.STRUCTURED_PREFILTER_PATTERN,
            entities.NAME_PREFILTER_PATTERN,
        )
    )
    mentions = []
    for scalar, may_have_structured, may_have_names in zip(
        texts, *prefilter_matches, strict=True
    ):
        text = scalar.as_py() if may_have_structured or may_have_names else ""
        structured_mentions = (
            _scan_structured_mentions(text) if may_have_structured else ()
        )
        mentions.append(
            entities.drop_overlapping_mentions(
                chain(
                    structured_mentions,
                    entities.find_name_mentions(text) if may_have_names else (),
                )
            )
        )
    return pa.array(mentions, _MENTIONS_TYPE)


def _scan_structured_mentions(text: str) -> Iterator[entities.Mention]:
    lines = text.split("\n")
    line_ends = accumulate(len(line) + 1 for line in lines)
    prefilter_matches = pc.match_substring_regex(
        pa.array(lines), entities.STRUCTURED_PREFILTER_PATTERN
    ).to_pylist()
    for line, end, is_candidate in zip(
        lines, line_ends, prefilter_matches, strict=True
    ):
        if is_candidate:
            yield from entities.find_structured_mentions(
                text, end - 1 - len(line), end - 1
            )


def _generate_surrogates(key: bytes, attempt: int, *columns: pa.Array) -> pa.Array:
    entity_rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return pa.array(
        [
            surrogates.generate_surrogate(key, *entity, attempt)
            for entity in entity_rows
        ],
        pa.string(),
    )


def _replace_mentions(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    rows = []
    for scalar, spans in zip(texts, replacements, strict=True):
        text = scalar.as_py()
        parts = []
        output_spans = []
        cursor = 0
        shift = 0
        for start, end, kind, surrogate in map(dict.values, spans.as_py() or ()):
            formatted = surrogates.format_surrogate(kind, surrogate, text[start:end])
            parts += [text[cursor:start], formatted]
            output_spans.append((start + shift, start + shift + len(formatted), kind))
            cursor = end
            shift = shift + len(formatted) - (end - start)
        rows.append((text and "".join([*parts, text[cursor:]]), output_spans))
    return pa.array(rows, _REWRITTEN_TYPE)
