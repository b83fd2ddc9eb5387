"""Recover top-post messages that were serialised as Python dict literals instead of JSON."""

import ast
import json
import warnings

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions import payloads
from hustings.functions.evaluation import with_expensive_column
from hustings.operators.messages import with_integer_figures

# Dict literals that Spark's JSON reader parses the same way as Python: plain strings, integers and common escapes.
_PLAIN_STRING = (
    r"""(?:'(?:[^'\\\x00-\x1f]++|\\[\\'nrt])*+'|"(?:[^"\\\x00-\x1f]++|\\[\\"nrt])*+")"""
)
_PLAIN_ITEM = rf"{_PLAIN_STRING}: (?:{_PLAIN_STRING}|0|-?[1-9][0-9]{{0,30}}+)"
_PLAIN_DICT = rf"\A\{{{_PLAIN_ITEM}(?:, {_PLAIN_ITEM})*+\}}\z"


def recover_posts(messages: DataFrame) -> DataFrame:
    """Parse JSON or dict literals into a ``recovered`` flag and the five post fields, with metrics as integers.

    Spark parses JSON and simple dict literals natively. The rest, such as those containing ``None`` or a hex
    escape, fall back to a Python UDF that inspects the AST and never evaluates the input.
    """
    value = F.col("value")
    parsed_dict = F.from_json(
        value,
        payloads.HOT_POST_SCHEMA,
        {**payloads.UNLIMITED_STRING_OPTIONS, "allowSingleQuotes": "true"},
    )
    native = F.when(value.rlike(_PLAIN_DICT), parsed_dict).otherwise(
        payloads.parse_json_object(value, payloads.HOT_POST_SCHEMA)
    )

    @F.pandas_udf("string")
    def convert_to_json(texts: pd.Series) -> pd.Series:
        with warnings.catch_warnings(action="ignore"):
            return texts.map(dict_text_to_json, na_action="ignore")

    fallback = F.from_json(
        convert_to_json(F.when(F.col("_direct").isNull(), value)),
        payloads.HOT_POST_SCHEMA,
        payloads.UNLIMITED_STRING_OPTIONS,
    )
    posts = with_expensive_column(
        with_expensive_column(messages, "_direct", native),
        "_post",
        F.coalesce("_direct", fallback),
    )
    recovered = F.col("_post").isNotNull().alias("recovered")
    return with_integer_figures(posts.select(*messages.columns, recovered, "_post.*"))


def dict_text_to_json(text: str) -> str | None:
    """Convert a dict literal of strings, numbers and ``None`` to a JSON object of strings and nulls.

    Return ``None`` for any other input.
    """
    source = text.strip()
    try:
        literal = ast.parse(source, mode="eval").body
        if not isinstance(literal, ast.Dict):
            return None
        items = zip(literal.keys, literal.values)
        return json.dumps(
            {
                _parse_scalar(key, source): _parse_scalar(value, source)
                for key, value in items
            }
        )
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


def _parse_scalar(node: ast.expr | None, source: str) -> str | None:
    """Return the value of a string or ``None`` literal, or the source text of a numeric literal."""
    if isinstance(node, ast.Constant) and (
        node.value is None or isinstance(node.value, str)
    ):
        return node.value
    is_signed = isinstance(node, ast.UnaryOp) and isinstance(
        node.op, (ast.UAdd, ast.USub)
    )
    number = node.operand if is_signed else node
    if isinstance(number, ast.Constant) and type(number.value) in (int, float):
        return ast.get_source_segment(source, node)
    raise ValueError("not a string, a number or None")
