"""Tests that token-indexed URL rule matching agrees with a brute-force scan of all rules."""

import random
from fnmatch import fnmatchcase

from dealprism.llm.url_filter import index_rules, apply_url_rules
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns
from tests.tables import make_df

RULES_SCHEMA = "verdict string, host string, path string"


def reference_verdict(host, path, rules):
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if fnmatchcase(f".{host}", f"*.{rule_host}")
        and fnmatchcase(path, f"{rule_path}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return rule, verdict


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("allow", "com", "/"),
        ("block", "A.com", "/en/"),
        ("allow", "www.a.com", "/en/"),
    ]
    rules += [
        ("allow", "tie", None),
        ("block", "tie", None),
        ("block", None, "/"),
        (None, "b", ""),
    ]
    long_path = "/en/" + "x/" * 50_000
    expected = [
        ("http://M.A.com/en/1?x=/y#z", "m.a.com", "/en/1", "a.com/en/", "block"),
        *[("https://www.a.com/en/", "www.a.com", "/en/", "www.a.com/en/", "allow")] * 2,
        ("http://ba.com/en/", "ba.com", "/en/", "com/", "allow"),
        ("http://a.com/EN/", "a.com", "/EN/", "com/", "allow"),
        ("http://a.com?next=http://a.com/en/", "a.com", "", None, "unknown"),
        ("http://a.com:80/en/", "a.com:80", "/en/", None, "unknown"),
        ("http://axcom/en/", "axcom", "/en/", None, "unknown"),
        ("://É.b/.a.com/en/\n", "É.b", "/.a.com/en/\n", None, "unknown"),
        ("x://tie", "tie", "", "tie", "block"),
        (f"x://a.com{long_path}", "a.com", long_path, "a.com/en/", "block"),
        *((url, "", "", None, "unknown") for url in (None, "", "a.com/en/")),
    ]
    pages_df = make_df(spark, "url string", *(row[:1] for row in expected))
    pages_df = add_conflicting_columns(
        pages_df, "host", "rule", "verdict", "token", "pattern"
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, *rules), default="unknown"
    )
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_wildcard_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def join_random_segments(separator, choices):
        return separator.join(rng.choices(choices, k=rng.randint(1, 3)))

    segments = ["a", "ab", "b-c", "b", "c+"]
    patterns = [*segments, "*", "a*", "*b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_segments(".", patterns),
            f"/{join_random_segments('/', patterns)}",
        )
        for _ in range(120)
    ]
    host_paths = [
        (join_random_segments(".", segments), f"/{join_random_segments('/', segments)}")
        for _ in range(400)
    ]
    pages_df = make_df(
        spark, "url string", *((f"http://{host}{path}",) for host, path in host_paths)
    )
    verdicts_df = apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, *rules)).drop(
        "url"
    )
    assert_rows_equal(
        verdicts_df,
        [
            (*host_path, *reference_verdict(*host_path, rules))
            for host_path in host_paths
        ],
    )


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", *zip([""] * 4 + ["shop", "ads"] * 2 + ["com"])
    )
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        ("block", "shop.com", "/ads/rare"),
        ("block", "*pills*", ""),
    )
    assert_rows_equal(
        index_rules(rules_df, tokens_df).select("rule", "token"),
        [("shop.com/ads/rare", "com"), ("*pills*", "")],
    )


def test_handles_empty_pages_or_rules(spark):
    assert_rows_equal(
        apply_url_rules(
            make_df(spark, "url string"),
            make_df(spark, RULES_SCHEMA, ("block", "a", "")),
        ),
        [],
    )
    verdicts_df = apply_url_rules(
        make_df(spark, "url string", ("x://a/",)), make_df(spark, RULES_SCHEMA)
    )
    assert_rows_equal(verdicts_df, [("x://a/", "a", "/", None, "allow")])
