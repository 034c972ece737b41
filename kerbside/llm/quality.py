"""Document quality rules, with results recorded in a bitmask ledger.

Each rule is evaluated once per document. The ledger stores the metrics and one failure bit per rule, and a policy is
a bitmask of the rules it enforces. A persisted ledger can therefore be used to evaluate another policy, or measure
the impact of each rule, without rereading the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    col,
    count,
    expr,
    lit,
    shiftleft,
    when,
)

from kerbside.llm.batches import make_text_udf
from kerbside.llm.measurements import METRIC_DESCRIPTIONS, METRICS_TYPE, measure
from kerbside.llm.rows import unwrap_rows, wrap_rows
from kerbside.operators.frames import explode_variants


@dataclass(frozen=True)
class Rule:
    """A SQL predicate (`fails_if`) over the metrics. Persisted ledgers rely on `bit`, so a changed rule needs a new one."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(5, "few_letters", "100 * n_lettered_words < 70 * n_words"),
    Rule(6, "many_digits", "100 * n_digits > 30 * word_chars"),
    Rule(7, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(8, "echoed_words", "100 * n_echo_words > 20 * n_words"),
    Rule(9, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule(10, "control_characters", "100 * n_controls > word_chars"),
    Rule(11, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    Rule(12, "insults", "1000 * n_insults > n_words"),
)

# Common English insults. Pass a custom list for other languages or content standards.
INSULTS = tuple(
    "asshole bastard bitch cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid worthless".split()
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules to enforce. Any change after release requires a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        masks = {rule.name: rule.mask for rule in RULES}
        return sum({masks[name] for name in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true when a ledger row's `failure_bits` pass this policy."""
        return ~_fails_any_rule(self.mask)


BASE = Policy(1, ("too_short", "repeated_passages"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "many_digits",
        "shouting",
        "echoed_words",
        "one_word_dominates",
        "control_characters",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "unfinished_lines", "insults"))
POLICIES = (BASE, STANDARD, STRICT)


def build_quality_ledger(
    documents: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return each row's `doc_id`, full-text metrics and `failure_bits`, without a shuffle.

    Null text is treated as empty: all its metrics are 0 and it fails `too_short`. Rows are evaluated independently, so
    null and duplicate ids pass through. Other columns are ignored.
    """
    return _evaluate_rules(documents, insults).select(
        "row.doc_id", *METRIC_DESCRIPTIONS, "failure_bits"
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add `failed_rules` (the names of all failed rules, enforced or not), `policy_version` and the `kept` flag."""
    failed_rules = array_compact(
        array(*(when(_fails_any_rule(rule.mask), rule.name) for rule in RULES))
    )
    return ledger.withColumns(
        {
            "failed_rules": failed_rules,
            "policy_version": lit(policy.version),
            "kept": policy.keeps(),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged and without a shuffle. See `build_quality_ledger`."""
    return unwrap_rows(_evaluate_rules(documents, insults).filter(policy.keeps()))


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of toggling each rule individually in each policy. An empty ledger produces no rows.

    `n_failed` counts the documents that fail the rule. `n_kept` and `words_kept` count the documents and words the
    policy keeps; `n_kept_if_toggled` and `words_kept_if_toggled` are the same counts with the rule toggled.
    `implied_bits` is the mask of rules failed by every document that fails this rule.
    """
    counts_by_mask = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        {
            "policy_version": lit(policy.version),
            "rule": lit(rule.name),
            "enforced": lit(rule.name in policy.rules),
            "failed": _fails_any_rule(rule.mask),
            "kept": policy.keeps(),
            "kept_if_toggled": ~_fails_any_rule(policy.mask ^ rule.mask),
        }
        for policy in policies
        for rule in RULES
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        explode_variants(counts_by_mask, counts_by_mask.columns, *ablations)
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            *(
                sum_if("documents", outcome).alias(f"n_{outcome}")
                for outcome in ("failed", "kept", "kept_if_toggled")
            ),
            *(
                sum_if("words", outcome).alias(f"words_{outcome}")
                for outcome in ("kept", "kept_if_toggled")
            ),
            bit_and(when(col("failed"), col("failure_bits"))).alias("implied_bits"),
        )
    )


def _fails_any_rule(mask: int) -> Column:
    return col("failure_bits").bitwiseAND(mask) != 0


def _evaluate_rules(documents: DataFrame, insults: Sequence[str]) -> DataFrame:
    with_metrics = wrap_rows(
        documents,
        measured=make_text_udf(partial(measure, insults=insults), METRICS_TYPE)("text"),
    )
    rule_bits = (
        shiftleft(expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
    )
    return with_metrics.select("row", "measured.*").withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), rule_bits)
    )
