"""Remove boilerplate lines shared by many sites, using only Spark SQL.

Boilerplate is identified by distinct site count rather than frequency, so repeats within one site do not count.
A HyperLogLog sketch per line estimates that count in bounded memory, however common the line is. Exact distinct
counts are computed only for lines whose estimate is too close to the threshold to be conclusive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.rows import document_key, unwrap_rows, join_by_document_key
from kerbside.operators.frames import as_column, union_by_name
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise, materialise_and_clean_up

MIN_SITES = 5
SKETCH_BITS = 12

_WHITESPACE = " \t\v\f\r"
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from `text`, and add `n_lines` and `n_removed`.

    Text is split on line feeds, and lines are compared by a 64-bit hash of their trimmed content. Blank lines and
    line order are preserved. Rows are kept even if their text becomes empty; null text stays null and has zero lines.
    A null site is not counted, but its documents are still cleaned. Null and duplicate ids pass through.
    """

    def find_positions_to_remove() -> DataFrame:
        lines_df = materialise(hash_lines(documents, site))
        boilerplate_df = materialise(
            find_boilerplate_lines(lines_df, min_sites, sketch_bits).select("line")
        )
        matched_df = lookup_join(
            lines_df, boilerplate_df, "line", "left_semi", spread_by="key"
        )
        return matched_df.groupBy("key").agg(collect_set("position").alias("removed"))

    joined_df = join_by_document_key(
        documents,
        materialise_and_clean_up(documents.sparkSession, find_positions_to_remove),
    )
    split_df = joined_df.withColumn("lines", split("row.text", "\n"))
    n_lines = array_size("lines")
    clean_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), "removed"),
        lambda i: col("lines")[i],
    )
    return unwrap_rows(
        split_df,
        text=when(col("removed").isNull(), col("row.text")).otherwise(
            array_join(clean_lines, "\n")
        ),
        n_lines=zeroifnull(n_lines).cast("long"),
        n_removed=zeroifnull(array_size("removed")).cast("long"),
    )


def hash_lines(documents: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line with its document `key`, its `position`, and `line` and `site` hashes."""
    site_hash = when(as_column(site).isNotNull(), xxhash64(site))
    keyed_df = documents.select(
        document_key().alias("key"), site_hash.alias("site"), "text"
    )
    lines_df = keyed_df.select(
        "key", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(_WHITESPACE))
    return lines_df.filter(trimmed_line != "").withColumn(
        "line", xxhash64(trimmed_line)
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line` from `hash_lines` that occurs on at least `min_sites` sites, with `n_sites` and `is_exact`.

    Each task builds partial sketches, which the aggregation merges. An estimate is trusted only if it is more than
    six standard errors, and more than one site, from the threshold. Otherwise the sites are counted exactly.
    """
    margin = max(
        1.0, _MARGIN_STANDARD_ERRORS * min_sites * 1.04 / math.sqrt(2**sketch_bits)
    )
    n_sites = col("n_sites")
    estimates_df = lines_df.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    )
    candidates_df = materialise(estimates_df.filter(n_sites >= min_sites - margin))
    is_conclusive = n_sites > min_sites + margin
    borderline_df = lookup_join(
        lines_df,
        candidates_df.filter(~is_conclusive).select("line"),
        "line",
        "left_semi",
        spread_by="key",
    )
    exact_counts_df = borderline_df.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    return union_by_name(
        candidates_df.filter(is_conclusive).withColumn("is_exact", lit(False)),
        exact_counts_df.filter(n_sites >= min_sites).withColumn("is_exact", lit(True)),
    )
