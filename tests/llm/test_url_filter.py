"""Tests for URL rule matching against a brute-force scan of all rules. All URLs are synthetic."""

from itertools import product
from random import Random

from kerbside.llm.queries import ALLOWED_URLS, BLOCKED_URLS
from kerbside.llm.url_filter import apply_url_rules, build_rule_table
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/fr" * 20_000

CASES = [
    (
        "https://Blog.EXAMPLE.com/en/x?a=/b#c",
        "blog.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("https://É.net/es", "É.net", "/es", None, "allow"),
    ("://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = make_df(
        spark, "page_id long, url string", enumerate(url for url, *_ in CASES * 2)
    )
    result_df = apply_url_rules(
        with_clashing_columns(pages_df),
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == CASES * 2
    assert_clashing_columns_preserved(result_df)
    assert_no_python_udfs(result_df)


def test_random_rules_with_salted_joins(spark, as_if_large):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("ab", repeat=depth)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for length in range(4)
            for chars in product("x/", repeat=length)
        ),
    ]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]
    url_parts = [*product(hosts, paths), *[("a.b", "/x")] * 100]

    def get_expected_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(host_suffix + path_prefix),
                verdict,
                len(host_suffix),
                host_suffix + path_prefix,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return (max(matches)[3], max(matches)[1]) if matches else (None, "undecided")

    pages_df = make_df(
        spark,
        "page_id long, url string",
        enumerate(f"http://{host}{path}" for host, path in url_parts),
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), default="undecided"
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "page_id", "rule", "verdict")
    ] == [get_expected_match(*pair) for pair in url_parts]


def test_hash_prefix_collision_does_not_match(spark):
    hashes_df = spark.range(300_000).selectExpr(
        "'h' || id AS host", "left(sha2(host || '//', 256), 8) AS p"
    )
    colliding_hosts = (
        hashes_df.groupBy("p")
        .agg({"host": "collect_list"})
        .toDF("p", "hosts")
        .filter("size(hosts) = 2")
        .first()
        .hosts
    )
    pages_df = make_df(
        spark,
        "page_id long, url string",
        enumerate(f"http://{host}/" for host in colliding_hosts),
    )
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, block=[f"{colliding_hosts[0]}/"])
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_handles_null_rule_fields_and_empty_rule_table(spark):
    pages_df = make_df(
        spark,
        "url string, verdict int",
        [("http://a.org", 1), ("http://b.org/x", 2), (None, 3)],
    )
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [("A.org", None, "block"), (None, "", "block"), ("b.org", "/", None)],
    )
    verdicts = collect_sorted_rows(
        apply_url_rules(pages_df, rules_df), "url", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == ["block", "allow", "allow"]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, build_rule_table(spark)), "verdict"
        )
        == [("allow",)] * 3
    )
