"""Tests for quality metrics against a Python reference, and for quality policies on synthetic low-quality text."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm import quality
from kerbside.llm.measurements import measure
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents,
    random_words,
    text_of,
    with_clashing_columns,
    tokenise,
)

CLEAN_WORDS = random_words("clean", 60)

# One text per rule that fails only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": text_of(CLEAN_WORDS[:19]),
    "repeated_passages": text_of(CLEAN_WORDS, CLEAN_WORDS[:12], ["end"]),
    "repeated_lines": "Read more.\n" * 4 + text_of(CLEAN_WORDS),
    "many_symbols": text_of(f"#{word}" for word in CLEAN_WORDS),
    "odd_word_length": text_of(word * 3 for word in CLEAN_WORDS),
    "few_letters": text_of(
        f"{word} {'-' * (i % 5 + 1)}" for i, word in enumerate(CLEAN_WORDS)
    ),
    "many_digits": text_of(f"{word}123" for word in CLEAN_WORDS),
    "shouting": text_of(CLEAN_WORDS).upper(),
    "echoed_words": text_of(f"{word} {word}" for word in CLEAN_WORDS),
    "one_word_dominates": text_of(f"buy {word}" for word in CLEAN_WORDS),
    "control_characters": text_of(f"{word}\x01" for word in CLEAN_WORDS),
    "insults": text_of(CLEAN_WORDS, ["(Idiot!)"]),
}


def brute_force_quality_metrics(text: str) -> dict[str, int]:
    words = tokenise(text)
    lines = [line for line in text.split("\n") if tokenise(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_finished_lines": sum(tokenise(line)[-1][-1] in ".!?\"'" for line in lines),
        "n_lettered_words": sum(
            any(char.isalpha() or not char.isascii() for char in word) for word in words
        ),
        "n_echo_words": sum(left == right for left, right in pairwise(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_capitals": sum("A" <= char <= "Z" for char in text),
        "n_digits": sum("0" <= char <= "9" for char in text),
        "n_controls": sum(
            char < " " or char == "\x7f" for word in words for char in word
        ),
        "n_insults": 0,
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a a a a ", "B\n", "é.", "\n", "#1", "\r"])
        ).map("".join)
    )
)
@example(
    [
        *EDGE_CASE_TEXTS[1:],
        *LOW_QUALITY_TEXTS.values(),
        "a " * 9,
        text_of(random_words("long", 50_000) * 2),
    ]
)
def test_metrics_match_python_reference(texts):
    assert measure(pa.array(texts, pa.string()), []).to_pylist() == [
        brute_force_quality_metrics(text) for text in texts
    ]


def test_each_rule_flags_its_example_and_policies_differ(spark):
    texts = [
        *(text + "." for text in LOW_QUALITY_TEXTS.values()),
        text_of(CLEAN_WORDS),
        text_of(CLEAN_WORDS[:20]) + ".",
        None,
    ]
    ledger_df = quality.build_quality_ledger(make_documents(spark, texts))
    failed_rules = [
        rules
        for _, rules in sorted(
            quality.apply_policy(ledger_df).select("doc_id", "failed_rules").collect()
        )
    ]
    assert failed_rules == [
        *([name] for name in LOW_QUALITY_TEXTS),
        ["unfinished_lines"],
        [],
        ["too_short"],
    ]
    retained_ids = [
        collect_sorted_rows(ledger_df.filter(policy.keeps()), "doc_id")
        for policy in quality.POLICIES
    ]
    assert retained_ids == [
        [(doc_id,) for doc_id in ids] for ids in (range(2, 14), (11, 12, 13), (13,))
    ]


def test_ablations_use_only_failure_bitmask_and_word_count(spark):
    ledger_df = make_df(
        spark,
        "failure_bits long, n_words long",
        [(0, 100), (0b1, 5), (0b1001, 7), (0b1000, 40)],
    )
    baseline_df = (
        quality.compute_rule_ablations(ledger_df)
        .filter("policy_version = 1 AND n_failed > 0")
        .drop("policy_version")
    )
    assert collect_sorted_rows(baseline_df) == [
        ("many_symbols", False, 2, 2, 1, 140, 100, 0b1000),
        ("too_short", True, 2, 2, 4, 140, 152, 0b1),
    ]


def test_filter_leaves_rows_unchanged_and_evaluates_udf_once(spark):
    rows = [
        *[(1, text_of(CLEAN_WORDS))] * 2,
        (None, text_of(CLEAN_WORDS)),
        (2, None),
        (3, LOW_QUALITY_TEXTS["shouting"]),
    ]
    filtered_df = quality.filter_by_policy(
        with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[:3]
    assert_clashing_columns_preserved(filtered_df)
    assert get_physical_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
