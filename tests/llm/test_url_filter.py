from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import classify_urls, build_rule_table

PAGES_SCHEMA = "page_id long, url string"


def test_parses_and_classifies_example_urls(spark):
    # Synthetic URLs with manually derived expected results.
    cases = {
        "https://WWW.Example.com/en/1?x=/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?to=http://x.net/fr/": ("example.com", "", None, "block"),
        "ftp://É.net/fr//\n": ("É.net", "/fr//\n", "net/fr/", "block"),
        "http://x.net:80/fr/": ("x.net:80", "/fr/", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "a://"
        + "a." * 50_000
        + "com"
        + "/" * 50_000: ("a." * 50_000 + "com", "/" * 50_000, "com/", "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, URL_RULES), default="block"
    )
    assert to_multiset(classified_df) == {
        (None, url, *expected): 2 for url, expected in cases.items()
    }


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_brute_force(spark, no_broadcast, prefix_bytes):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba"], repeat=depth)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for length in range(4)
            for chars in product("x/", repeat=length)
        ),
    ]
    rules = list(product(["allow", "block"], hosts, paths))[::3]
    urls = list(product([*hosts, "c.a.a.a", "c"], [*paths, "/y", "/x/x/x"]))

    expected = Counter()
    for host, path in urls:
        matching_rules = [
            (len(h + p), verdict, len(h), h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected[host, path, rule, verdict] += 1

    pages_df = table(
        spark, [(1, f"http://{host}{path}") for host, path in urls], PAGES_SCHEMA
    )
    rules_df = table(spark, rules, "verdict string, host string, path string")
    assert (
        to_multiset(
            classify_urls(pages_df, rules_df, prefix_bytes=prefix_bytes).drop(
                "page_id", "url"
            )
        )
        == expected
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages_df = table(spark, [(1, "http://a.org"), (2, "http://b.org/x")], PAGES_SCHEMA)
    invalid_rules = [
        (None, "org", "/"),
        ("block", None, "/"),
        ("block", "b.or", "g/"),
        ("maybe", "b.org", "/"),
    ]
    rules_df = build_rule_table(
        spark,
        [
            ("allow", "a.org", ""),
            ("block", "A.org", None),
            ("block", "A.org", None),
            *invalid_rules,
        ],
    )
    assert to_multiset(classify_urls(pages_df, rules_df).select("rule", "verdict")) == {
        ("a.org", "block"): 1,
        (None, "allow"): 1,
    }
    assert to_multiset(
        classify_urls(pages_df, build_rule_table(spark, [])).select("rule", "verdict")
    ) == {(None, "allow"): 2}
    assert classify_urls(table(spark, [], PAGES_SCHEMA), rules_df).collect() == []
