"""Strict parsers for message payloads. Each returns null if the payload is truncated or has the wrong structure."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.evaluation import as_column, evaluate_once

# Schemas of the records published to topics.
POST_FIELDS = ("title", "text", "url", "upvotes", "comments")
HOT_POST_SCHEMA = ", ".join(f"{name} string" for name in POST_FIELDS)
TAGGED_LINE_SCHEMA = "ID string, line string"
TAGGED_POST_SCHEMA = f"ID string, post_data struct<{HOT_POST_SCHEMA}>"
TAGGED_METRICS_SCHEMA = (
    "ID string, post_data struct<url string, upvotes string, comments string>"
)
ENGAGEMENT_RECORD_SCHEMA = "ID string, `sum(upvotes)` bigint, `sum(comments)` bigint"
DOMAIN_RECORD_SCHEMA = "ID string, domain string, count bigint"

# Use possessive quantifiers so that Java's regex engine matches long payloads without recursion.
_SPACE = r"[ \t\r\n]*+"
_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_ARRAY = (
    rf"\A{_SPACE}\[(?:{_SPACE}{_DOUBLE_QUOTED}{_SPACE},?)*+{_SPACE}\]{_SPACE}\z"
)
_FLAT_OBJECT = rf'\A\{{(?:{_DOUBLE_QUOTED}|[^"{{}}\[\]]++)*+\}}\z'
_UP_TO_NUMBER = rf"""\G((?:{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}|[^"':]++|:(?!\s*+{_NUMBER}\s*+[,}}]))*+:\s*+)({_NUMBER})"""

# By default Spark reads a JSON string of over 20 million characters as a corrupt record.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Randomise the envelope's field names so that a payload cannot close the envelope or spoof its end marker.
_VALUES, _CLOSED = (f"{name}_{secrets.token_hex(8)}" for name in ("values", "closed"))


def _parse_single_json_value(
    payload: Column | str, data_type: str, options: dict[str, str]
) -> Column:
    """Parse exactly one JSON value.

    Plain ``from_json`` ignores trailing text and coerces a single object to an array. Wrapping the payload in an
    envelope prevents that coercion and requires an end marker right after the value. ``from_json`` also skips fields
    that fail to parse, which is correct for type mismatches but not for syntax errors, so only the payloads flagged
    as corrupt are parsed again to distinguish the two.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_VALUES}":{{"":'),
        payload,
        F.lit(f',"{_CLOSED}":null}},"{_CLOSED}":true}}'),
    )
    marker_schema = f"{_CLOSED} boolean"
    schema = f"{_VALUES} map<string, {data_type}>, {marker_schema}, flawed string"

    def unwrap(envelope: Column) -> Column:
        is_single_value = F.map_keys(envelope[_VALUES]) == F.lit(["", _CLOSED])
        is_well_formed = (
            envelope["flawed"].isNull()
            | F.from_json(envelope["flawed"], marker_schema, options)[_CLOSED]
        )
        return F.when(
            envelope[_CLOSED] & is_single_value & is_well_formed, envelope[_VALUES][""]
        )

    return evaluate_once(
        F.from_json(
            wrapped, schema, {**options, "columnNameOfCorruptRecord": "flawed"}
        ),
        unwrap,
    )


def parse_json_object(payload: Column | str, schema: str) -> Column:
    """Parse a complete JSON object into a struct with the given ``schema``. Missing or mistyped fields are null."""
    return _parse_single_json_value(payload, f"struct<{schema}>", _STRICT_JSON_OPTIONS)


def parse_json_objects(payload: Column | str, schema: str) -> Column:
    """Parse a complete JSON array of objects into an array of structs."""
    parsed = _parse_single_json_value(
        payload, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed,
        lambda items: F.when(F.forall(items, lambda item: item.isNotNull()), items),
    )


def json_strings(payload: Column | str) -> Column:
    """Parse a complete JSON array that contains only strings."""
    return F.when(
        as_column(payload).rlike(_STRING_ARRAY),
        F.from_json(payload, "array<string>", _STRICT_JSON_OPTIONS),
    )


def parse_json_records(payload: Column | str, schema: str) -> Column:
    """Parse a complete JSON array of strings into structs. A string that is not a JSON object becomes null.

    Parser setup costs more than parsing a small record, so flat records are first tried in a single batched call.
    """

    def parse(strings: Column) -> Column:
        all_flat = F.forall(strings, lambda record: record.rlike(_FLAT_OBJECT))
        batched = parse_json_objects(
            F.concat(F.lit("["), F.array_join(strings, ","), F.lit("]")), schema
        )
        return F.coalesce(
            F.when(all_flat, batched),
            F.transform(strings, lambda record: parse_json_object(record, schema)),
        )

    return evaluate_once(json_strings(payload), parse)


def hot_post(payload: Column | str) -> Column:
    """Parse a top-post message into five string fields, allowing single quotes and preserving number formatting."""
    payload = as_column(payload)
    needs_quoting = payload.rlike(r":\s*+(?:-0|-?[0-9]++[.eE])")
    quoted = F.when(
        needs_quoting, F.regexp_replace(payload, _UP_TO_NUMBER, '$1"$2"')
    ).otherwise(payload)
    return _parse_single_json_value(
        quoted,
        f"struct<{HOT_POST_SCHEMA}>",
        {**_STRICT_JSON_OPTIONS, "allowSingleQuotes": "true"},
    )


def to_json_record(*fields: Column | str) -> Column:
    """Serialise the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
