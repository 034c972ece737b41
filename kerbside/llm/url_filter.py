"""Match URLs against an arbitrarily large list of allow and block rules, using only Spark SQL.

Each distinct host and path is expanded into the lookup expressions that a rule could match: a host suffix followed by
a path prefix. These are first joined with the rules' four-byte hash prefixes, which are small enough to broadcast for
millions of rules. Candidates are then verified by their full SHA-256 digest, and the longest match takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    right,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from kerbside.llm.rows import unwrap_rows, wrap_rows
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of rules from short lists of expressions such as `example.com/en/`."""
    rule_dfs = []
    for verdict, expressions in ((ALLOW, allow), (BLOCK, block)):
        df = spark.range(0, 1, 1, 1).select(
            explode(lit(list(expressions)).cast("array<string>")).alias("rule")
        )
        host, path = (
            regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
        )
        rule_dfs.append(
            df.select(
                host.alias("host"), path.alias("path"), lit(verdict).alias("verdict")
            )
        )
    return rule_dfs[0].union(rule_dfs[1])


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, includes any port, and has A-Z lowercased. The path
    continues up to `?` or `#`. A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest rule takes precedence; ties prefer block rules, then the longer host. If no
    rule matches, `rule` is null and the verdict is `default`.

    A null URL or one without `://` has an empty host and path, and matches no rule. Rules without a host or verdict
    are ignored, and a rule with a null path covers its whole host. All input rows are preserved, including duplicates.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = wrap_rows(pages, host=_ascii_lower(host), path=path, url=col("url"))
    verdicts = materialise(
        _resolve_matching_rules(
            parsed.select("host", "path").distinct(), _compile_rules(rules)
        )
    )
    return unwrap_rows(
        lookup_join(parsed, verdicts, ["host", "path"], "left", spread_by="url"),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _ascii_lower(text: Column | str) -> Column:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(text, uppercase, uppercase.lower())


def _with_hashes(df: DataFrame, host_col: str, path_col: str) -> DataFrame:
    hashed = df.withColumn(
        "digest", unhex(sha2(concat_ws("/", host_col, path_col), 256))
    )
    return hashed.withColumn(
        "prefix",
        conv(F.hex(substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("long"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct rule expression with its hashes and `decision`, a struct that sorts by precedence."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    decision = struct(
        F.length(rule),
        col("verdict") == BLOCK,
        F.length("host"),
        rule.alias("rule"),
        "verdict",
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max(decision).alias("decision")
    )
    return materialise(_with_hashes(deduplicated, "host", "path"))


def _generate_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate the hashed lookup expressions for each URL.

    Only expressions whose host label count, path length and last path character occur in the rules are generated, so
    their number is bounded by the longest rule regardless of URL length.
    """
    depths, lengths, last_chars = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        collect_set(right("path", lit(1))),
    ).first()
    suffixes = array(
        *(substring_index("host", ".", -depth) for depth in sorted(depths))
    ).cast("array<string>")
    valid_lengths = F.filter(
        lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    prefixes = transform(valid_lengths, lambda length: left("path", length))
    prefixes = F.filter(prefixes, lambda prefix: right(prefix, lit(1)).isin(last_chars))
    expanded = urls.withColumn("start", explode(prefixes)).withColumn(
        "end", explode(array_distinct(suffixes))
    )
    return _with_hashes(expanded, "end", "start").select(
        "host", "path", "prefix", "digest"
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each URL that matches at least one rule."""
    url_key = struct("host", "path")
    prefixes = rules.select("prefix").distinct()
    candidates = lookup_join(
        _generate_lookup_expressions(urls, rules),
        prefixes,
        "prefix",
        "left_semi",
        spread_by=url_key,
    )
    matches = lookup_join(
        candidates, rules.select("digest", "decision"), "digest", spread_by=url_key
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max("decision").alias("decision")
    )
    return best_matches.select("host", "path", "decision.rule", "decision.verdict")
