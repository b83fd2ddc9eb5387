"""Standard-library reference parsers for individual payloads and CSV files, used to verify the Spark readers."""

import ast
import csv
import io
import json
import re

from hustings.functions.payloads import POST_FIELDS

QUOTED_STRING_PATTERN = re.compile(r""""((?:[^"\\]|\\.)*)"|'((?:[^'\\]|\\.)*)'""")


def as_written(digits):
    return "number", digits


def refuse(constant):
    raise ValueError(constant)


def parse_strict_json(text):
    """Parse JSON, preserving the source text of numbers. Return None for invalid input."""
    try:
        return json.loads(
            text, parse_int=as_written, parse_float=as_written, parse_constant=refuse
        )
    except (TypeError, ValueError):
        return None


def extract_post_fields(parsed):
    if not isinstance(parsed, dict):
        return None
    return [
        value[1] if isinstance(value, tuple) else value
        for value in map(parsed.get, POST_FIELDS)
    ]


def lenient_post(text):
    """Extract post fields from a JSON object, allowing single-quoted strings."""

    def normalize_quotes(match):
        content = match[1] if match[1] is not None else match[2]
        return (
            '"'
            + re.sub(
                r'\\.|"',
                lambda token: {"\\'": "'", '"': '\\"'}.get(token[0], token[0]),
                content,
            )
            + '"'
        )

    return extract_post_fields(
        parse_strict_json(QUOTED_STRING_PATTERN.sub(normalize_quotes, text or ""))
    )


def parse_dict_post(text):
    try:
        parsed = ast.literal_eval((text or "").strip())
    except (SyntaxError, ValueError):
        return None
    is_flat = isinstance(parsed, dict) and {
        type(value) for value in parsed.values()
    } <= {str, int, float, type(None)}
    return extract_post_fields(parsed) if is_flat else None


def figure(value):
    is_valid = (
        re.fullmatch(r" *[+-]?[0-9]+ *", str(value)) and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_valid else None


def content_size(topic, value):
    if topic == "line_messages":
        return len(value) if value.decode(errors="ignore").encode() == value else None
    if topic == "hot_post_messages":
        return lenient_post(value) and 1
    parsed = parse_strict_json(value)
    item_type = dict if topic.endswith("envelopes") else str
    return (
        len(parsed)
        if isinstance(parsed, list)
        and all(isinstance(item, item_type) for item in parsed)
        else None
    )


def parse_csv_records(content):
    """Parse labelled CSV records. Return None if the header is missing a required column."""
    header, *rows = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    if not {"clean_text", "sentiment"} <= set(header):
        return None
    row_dicts = [dict(zip(header, row)) for row in rows if row != header]
    pairs = [
        (row.get("clean_text") or None, row.get("sentiment") or None)
        for row in row_dicts
    ]
    return [
        (text, label, {"positive": 1.0, "neutral": 0.0}.get(label, -1.0))
        for text, label in pairs
    ]
