"""Compare indexed URL rule matching with a brute-force reference. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from hustings.llm import url_rules
from hustings.llm.url_rules import UrlRule, apply_url_rules, create_rules_df
from tests.llm import corpora
from tests.llm.corpora import ascii_lower, collect_rows


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def matches(rule, url):
    core = re.sub(r"^\|\|?|\|$", "", rule.pattern)
    body = "".join(
        {"*": ".*", "^": r"(?:\A|[^A-Za-z0-9]|\Z)"}.get(char, re.escape(char))
        for char in core
    )
    start = (
        r"\A(?:[^/?]*\.)?"
        if rule.pattern.startswith("||")
        else r"\A" * rule.pattern.startswith("|")
    )
    flags = re.DOTALL | re.ASCII | (0 if rule.match_case else re.IGNORECASE)
    return re.search(start + body + r"\Z" * rule.pattern.endswith("|"), url, flags)


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    expected = {
        "http://example.net/de/1": ("example.net", "/de/1", "||net/", "block"),
        "HTTPS://WWW.Example.NET/en/1?q=/de/#top": (
            "www.example.net",
            "/en/1",
            "||example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "||net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "||net/", "block"),
        "http://net/": ("net", "/", "||net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "||example.com/de/",
            "block",
        ),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "||org/fr/",
            "allow",
        ),
        "http://casino-x.example.org/en/": (
            "casino-x.example.org",
            "/en/",
            "^casino^",
            "block",
        ),
        "http://casinos.example.org/en/": (
            "casinos.example.org",
            "/en/",
            None,
            "allow",
        ),
        "a://example.org/go?to=http://x.net/": ("example.org", "/go", None, "allow"),
        f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "||net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_df = corpora.with_clashing_columns(
        pages(spark, [*expected, *expected])
    ).withColumn("host", F.lit("stale"))
    result_df = apply_url_rules(input_df, create_rules_df(spark))
    rows = collect_rows(result_df)
    assert len(rows) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["pattern"], row["verdict"])
        for row in rows
    } == expected
    corpora.assert_clashing_columns_kept(rows)
    corpora.assert_native_plan(result_df)


def test_indexed_matching_equals_brute_force(spark, either_scale):
    rng = random.Random(1)
    tokens = ["ad", "ads", "Shop", "news", "x1", "(a)", "a+b", "$"]

    def join_random_tokens(separators, count):
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(count)
        )[:-1]

    def make_pattern():
        start = rng.choice(["", "", "|", "||", "^", "/"])
        end = rng.choice(["", "|", "^", "*"])
        return start + join_random_tokens("./-^*", rng.randint(2, 3)) + end

    rules = [
        UrlRule(make_pattern(), rng.choice(["allow", "block"]), i % 3, i % 2 == 0)
        for i in range(200)
    ]
    urls = {
        f"{ascii_lower(join_random_tokens('.-', 3))}/{join_random_tokens('/-.?', 3)}"
        for _ in range(500)
    }
    invalid_rules = [
        (None, "block", 9, None),
        ("", "block", 9, None),
        ("*", None, 9, None),
    ]
    rules_df = spark.createDataFrame(
        [*rules, *invalid_rules], create_rules_df(spark).schema
    )
    for row in collect_rows(
        apply_url_rules(pages(spark, [f"http://{url}" for url in urls]), rules_df)
    ):
        matched = [
            rule for rule in rules if matches(rule, row["url"].removeprefix("http://"))
        ]
        best = max(
            ((r.priority, len(r.pattern), r.verdict, r.pattern) for r in matched),
            default=(0, 0, "allow", None),
        )
        assert (row["verdict"], row["pattern"]) == best[2:]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = spark.createDataFrame(
        [("example",)] * 5 + [("com",), ("",)] * 9 + [("de",)] * 2, "token string"
    )
    rules = create_rules_df(
        spark,
        [UrlRule("||example.com/de/"), UrlRule("rare.com/unseen*"), UrlRule("ban*ner")],
    )
    actual = {
        row["rules"][0]["pattern"]: row["token"]
        for row in collect_rows(url_rules._index(rules, tokens).table)
    }
    assert actual == {
        "||example.com/de/": "de",
        "rare.com/unseen*": "com",
        "ban*ner": "",
    }


def test_handles_empty_input_and_empty_rules(spark):
    assert apply_url_rules(pages(spark, []), create_rules_df(spark)).collect() == []
    assert (
        apply_url_rules(
            pages(spark, ["http://a.net/"]), create_rules_df(spark, []), "block"
        )
        .first()
        .verdict
        == "block"
    )
