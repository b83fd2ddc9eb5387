"""Fuzz tests comparing the Spark parsers with Python reference parsers on randomly corrupted synthetic payloads."""

import json
import random

import pytest
from pyspark.sql import functions as F

from hustings.operators.dict_text import recover_posts
from hustings.operators.labeled_csv import parse_labeled_records
from hustings.operators.messages import parse_hot_posts
from tests.plain_readers import (
    parse_csv_records,
    parse_dict_post,
    extract_post_fields,
    lenient_post,
    parse_strict_json,
)
from tests.support import assert_same_rows

FUZZ_TOKENS = [
    *"\"'\\{}[],: \n\t\x0cé🙂x0-.e",
    "null",
    "None",
    "\\u00e9",
    "\\x41",
    "\\'",
    '\\"',
    "1.50",
    "//",
]
POST = {
    "title": 'It\'s "so" \\ é',
    "url": "http://a/b",
    "upvotes": 120,
    "comments": "7",
}


def corrupt_payloads(payloads, splinters=FUZZ_TOKENS, count=1_500):
    rng = random.Random(11)
    corrupted = set()
    for text in rng.choices(payloads, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *splinters])
                + text[position + rng.choice([0, 0, 1, 3]) :]
            )
        corrupted.add(text)
    return [(text,) for text in sorted(corrupted)]


def test_hot_post_parser_matches_reference(spark):
    values = corrupt_payloads([json.dumps(POST), repr(POST)])
    expected = [(value, *(lenient_post(value) or [None] * 5)) for (value,) in values]
    assert_same_rows(
        parse_hot_posts(spark.createDataFrame(values, ["value"])).drop(
            "readable", "corrupt"
        ),
        expected,
    )


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_dict_literal_parser_matches_reference(spark):
    values = corrupt_payloads(
        [json.dumps(POST), repr(POST), repr({**POST, "text": None})]
    )
    parsed = [
        (value, extract_post_fields(parse_strict_json(value)) or parse_dict_post(value))
        for (value,) in values
    ]
    recovered_df = recover_posts(spark.createDataFrame(values, ["value"])).filter(
        "recovered"
    )
    expected = [(value, *fields[:3]) for value, fields in parsed if fields]
    assert_same_rows(recovered_df.select("value", "title", "text", "url"), expected)


def test_csv_parser_matches_reference(spark):
    bodies = corrupt_payloads(
        ['a b,positive\n"c,""d""\ne",neutral\n\nf,\n'], splinters=[*'",\n \\', '""']
    )
    contents = [
        f"clean_text,sentiment\n{body}".replace("\n", eol)
        for (body,) in bodies
        for eol in ("\n", "\r\n")
    ]
    files_df = spark.createDataFrame([(content,) for content in contents], ["content"])
    expected = [
        (content, *record)
        for content in contents
        for record in parse_csv_records(content)
    ]
    assert_same_rows(
        parse_labeled_records(files_df.withColumn("file_id", F.col("content"))),
        expected,
    )
