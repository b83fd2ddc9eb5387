"""Test column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.figures import parse_figure
from hustings.functions.labels import CLASSES, argmax_class, polarity
from hustings.functions.links import link_domain, register_sql_functions
from hustings.functions.payloads import hot_post, json_strings
from hustings.functions.times import floor_time, time_label, utc_date
from hustings.session import configured
from tests.support import at, collect_sorted_tuples

LINKS = {
    "https://www.a.org/x": "a.org",
    "http://m.a.org": "m.a.org",
    "https://a.org:81?x=1": "a.org:81?x=1",
    "https://WWW.A.org/": "WWW.A.org",
    "see http://www.www.a.org/https://b.org": "www.a.org",
    **dict.fromkeys(["/c/x", "ftp://a.org", "HTTPS://a.org", "http://", "", None]),
}
SENTENCE = "Go https://a.org/x?y=1. #now @me"
EXAMPLES = [
    (link_domain, LINKS),
    (
        parse_figure,
        {
            "-3": -3,
            " +5 ": 5,
            "3000000000": 3_000_000_000,
            "12.7": None,
            "4\n": None,
            "9" * 20: None,
        },
    ),
    (
        polarity,
        {
            "positive": 1.0,
            "neutral": 0.0,
            "negative": -1.0,
            "Positive": -1.0,
            None: -1.0,
        },
    ),
    (
        text.strip_addresses,
        {
            "a http://b.c/d~e": "a  ~e",
            "ftp://é.fr,": " ,",
            "http://nodot/x": "http://nodot/x",
        },
    ),
    (text.strip_punctuation, {"a_b\\c’d[e]": "a b\\c’d e "}),
    (text.strip_tags, {"a#b_é @c # d": "a    # d"}),
    (text.clean_text, {SENTENCE: "Go     now  me"}),
    (
        text.tokens,
        {
            SENTENCE: ["Go", "now", "me"],
            "a_b cafe\u0301 x²": ["a", "b", "cafe", "x²"],
            None: [],
        },
    ),
    (
        text.terms,
        {
            "A café Café ok": ["café", "café", "ok"],
            "İs ΟΔΟΣ": ["i\u0307s", "οδος"],
            "": [],
        },
    ),
    (
        text.sentences,
        {
            "One. Two.Three!  Four?\r\n\tFive \n": [
                "One.",
                "Two.Three!",
                "Four?",
                "\tFive",
            ]
        },
    ),
    (
        text.name_phrases,
        {
            "Mira Arden  Jr meets O'Bree, iPhone A Team": [
                "mira arden",
                "jr",
                "bree",
                "team",
            ]
        },
    ),
    (text.hashtags_and_handles, {"#A b#c http://d.e/#f @G_1": ["#a", "#c", "@g_1"]}),
]


def apply_column_function(spark, function, inputs):
    input_df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return [row[0] for row in input_df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "examples"),
    EXAMPLES,
    ids=[function.__name__ for function, _ in EXAMPLES],
)
def test_column_function_returns_expected_values(spark, function, examples):
    assert apply_column_function(spark, function, examples) == list(examples.values())


def test_sql_extract_domain_matches_column_function(spark):
    register_sql_functions(spark)
    assert apply_column_function(
        spark, lambda column: F.expr(f"extract_domain({column})"), LINKS
    ) == list(LINKS.values())


def test_occurrences_are_literal_and_do_not_overlap(spark):
    counts = apply_column_function(
        spark,
        lambda column: text.occurrences(column, F.lit("é.é")),
        ["é.é.é é.é", "éxé É.É", None],
    )
    assert counts == [2, 0, 0]


def test_long_texts_do_not_cause_stack_overflow(spark):
    repeats = 50_000
    assert apply_column_function(
        spark, text.strip_addresses, ["http://a" + ".b" * repeats]
    ) == [" "]
    assert apply_column_function(
        spark, lambda column: F.size(text.name_phrases(column)), ["Ab " * repeats]
    ) == [1]
    assert (
        len(
            apply_column_function(
                spark, json_strings, ["[" + '"\\"",' * repeats + '""]']
            )[0]
        )
        == repeats + 1
    )
    assert (
        apply_column_function(
            spark, hot_post, ["{'text': '" + "\\n" * repeats + "', 'upvotes': 1.50}"]
        )[0].upvotes
        == "1.50"
    )


def test_argmax_returns_first_class_on_tie(spark):
    scores_df = spark.createDataFrame(
        [(1.0, 1.0, 1.0), (0.0, 1.0, 1.0), (0.0, 0.0, 1.0)], CLASSES
    )
    predictions_df = scores_df.select(
        argmax_class({name: F.col(name) for name in CLASSES})
    )
    assert tuple(row[0] for row in predictions_df.collect()) == CLASSES


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamp = F.lit(at(days=6, hours=2, minutes=31, seconds=59))
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        actual = collect_sorted_tuples(
            spark.range(1).select(
                utc_date(timestamp), time_label(timestamp), floor_time(timestamp, 120)
            )
        )
    assert actual == [
        (date(2024, 3, 10), "2024-03-10_02-31-59", at(days=6, hours=2, minutes=30))
    ]
