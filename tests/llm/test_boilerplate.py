"""Tests for boilerplate removal on synthetic pages."""

from kerbside.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def test_removes_only_lines_reaching_distinct_site_threshold(spark):
    rows = [
        (1, "menu\nown words\n\ntwo sites\n menu\r", "a"),
        (2, "menu\ntwo sites\n\n", "b"),
        (3, "menu", ""),
        (4, "two sites\nmenu\n", None),
        *[(5, "two sites\ntwo sites", "a")] * 2,
        (5, "last\nmenu", "a"),
        (None, "\nmenu\nMenu", "b"),
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), min_sites=3
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (1, "own words\n\ntwo sites", 5, 2),
        (2, "two sites\n\n", 4, 1),
        (3, "", 1, 1),
        (4, "two sites\n", 3, 1),
        (5, "last", 2, 1),
        *[(5, "two sites\ntwo sites", 2, 0)] * 2,
        (None, "\nMenu", 3, 1),
    ]
    assert_clashing_columns_preserved(cleaned_df)
    assert_no_python_udfs(cleaned_df)


def test_low_precision_sketches_fall_back_to_exact_counts_only_near_threshold(spark):
    site_counts = (10, 97, 98, 99, 100, 101, 102, 400)
    rows = [
        (site, f"on {n_sites} sites", f"site{n_sites}.{site}")
        for n_sites in site_counts
        for site in range(n_sites)
    ]
    actual = collect_sorted_rows(
        find_boilerplate_lines(hash_lines(make_df(spark, SCHEMA, rows)), 100, 7),
        "n_sites",
        "is_exact",
    )
    assert actual[:3] == [(100, True), (101, True), (102, True)]
    assert [is_exact for _, is_exact in actual[3:]] == [False]


def test_handles_edge_case_and_long_texts_with_salted_joins(spark, as_if_large):
    unique_lines = [f"line {number}" for number in range(30_000)]
    edge_case_rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *edge_case_rows,
        (20, "\nfooter\n".join(unique_lines), "a"),
        (21, "footer", "b"),
    ]
    cleaned_rows = collect_sorted_rows(
        remove_boilerplate(make_df(spark, SCHEMA, rows), min_sites=2), "doc_id", "text"
    )
    assert cleaned_rows == [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "\n".join(unique_lines)),
        (21, ""),
    ]
