"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from kerbside.llm.near_duplicates import drop_near_duplicates, jaccard_join
from kerbside.llm.token_groups import (
    GroupSizeLimit,
    choose_anchors,
    build_groups,
    link_sets,
    find_candidate_groups,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents,
    replace_words,
    random_words,
    text_of,
    with_clashing_columns,
    tokenise,
)

SETS_SCHEMA = "set_id long, size long, copies long, tokens array<long>"


def brute_force_duplicate_groups(
    texts: list[str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    tokenised_texts = [tokenise(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenised_texts
    ]
    components, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            merged = (components[a], components[b])
            components = [
                min(merged) if component in merged else component
                for component in components
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            n_links,
            strict=True,
        )
    )


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate near and exact duplicates, a chain, nested prefixes, a shared passage, templates, and long and edge-case texts."""
    rng = Random(0)
    base_words = random_words("base", 90)
    passage = random_words("passage", 60)
    long_words = random_words("long", 30_000)
    texts = [
        *(
            text_of(
                replace_words(base_words, *rng.sample(range(90), rng.randint(1, 4)))
            )
            for _ in range(90)
        ),
        *[text_of(base_words)] * 30,
        *(
            text_of(random_words("chain", 400)[start : start + 80])
            for start in range(0, 320, 9)
        ),
        *(
            text_of(random_words("nested", length))
            for length in (5, 7, 8, 10, 12, 34, 44, 58)
        ),
        *(text_of(passage, random_words(length, length)) for length in range(1, 40)),
        *(
            text_of(
                random_words(n_unique, 60), random_words((n_unique, page), n_unique)
            )
            for n_unique in (2, 12, 13, 40)
            for page in (0, 0, 1, 2)
        ),
        text_of(random_words(12, 60)),
        text_of(replace_words(long_words, *range(0, 30_000, 3000))).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_components_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        jaccard_join(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_finds_all_links_with_small_groups_and_salted_joins(spark, as_if_large):
    rng = Random(1)
    texts = [text_of(rng.choices("abcde", k=rng.randint(1, 12))) for _ in range(120)]
    actual_df = jaccard_join(
        make_documents(spark, texts), 2, 50, GroupSizeLimit(sets=3)
    )
    assert collect_sorted_rows(actual_df) == brute_force_duplicate_groups(texts, 2, 50)


def test_prunes_candidate_groups_by_similarity_bound(spark):
    shared_tokens = list(range(100, 112))
    tokens_by_set = {
        1: [*range(10, 14), *shared_tokens],
        2: [*range(20, 24), *shared_tokens],
        3: [*range(30, 44), *shared_tokens[:2]],
    }
    rows = [
        (set_id, len(tokens), 1, tokens) for set_id, tokens in tokens_by_set.items()
    ]
    sets_df = make_df(spark, SETS_SCHEMA, rows)
    groups_df = build_groups(sets_df, choose_anchors(sets_df), 60, GroupSizeLimit())
    candidates_df = find_candidate_groups(groups_df, 60).join(
        groups_df.selectExpr("group", "members[0].set_id AS member"), "group"
    )
    assert collect_sorted_rows(candidates_df, "set_id", "member") == [(1, 2), (2, 1)]


def test_skips_intra_cluster_comparisons_when_not_counting_links(spark):
    rows = [
        (set_id, 200, 1, [token for token in range(201) if token != set_id])
        for set_id in range(4, 197)
    ]
    links_df = link_sets(
        make_df(spark, SETS_SCHEMA, rows),
        75,
        GroupSizeLimit(sets=12),
        count_links=False,
    )
    # One row from a set's own group and one linking it to the cluster. Each candidate group compared would add another.
    assert collect_sorted_rows(links_df.groupBy("set_id").count()) == [
        (set_id, 2) for set_id, *_ in rows
    ]


def test_skipping_intra_cluster_links_keeps_the_same_documents(spark):
    texts = make_near_duplicate_corpus()
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts), group_size=GroupSizeLimit(sets=4)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(component,) for _, _, component, _ in brute_force_duplicate_groups(texts)}
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    words_a, words_b, words_c = (random_words(seed, 100) for seed in "abc")
    rows = [
        *[(1, text_of(words_a))] * 2,
        (2, text_of(replace_words(words_a, 50))),
        (2, text_of(words_b)),
        (None, text_of(words_a)),
        (3, text_of(words_c)),
        *[(4, None)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        rows[3],
        rows[5],
        rows[6],
        rows[7],
        rows[4],
    ]
    assert_clashing_columns_preserved(deduplicated_df)


def test_rejects_out_of_range_similarity_threshold(spark):
    with pytest.raises(ValueError, match="between 1 and 100"):
        jaccard_join(make_documents(spark, []), min_percent=0)
