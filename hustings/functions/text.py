"""Concatenation, cleaning and tokenisation of post text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.evaluation import as_column

WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Patterns stripped during classifier preprocessing; \w is any Unicode letter, number or underscore.
# The possessive "++" in the host matches the same text as "+", but avoids recursion on hosts with many dots.
URL_PATTERN = r"(https?|ftp)://[\w-]+(\.[\w-]+)++([\w.,@?^=%&:/+#-]*[\w@?^=%&/+#-])?"
TAG_PATTERN = r"[#@]\w+"
PUNCTUATION = string.punctuation.replace("\\", "")

SENTENCE_BREAK_PATTERN = r"[\r\n]| (?<=[.!?] )"
NAME_PHRASE_PATTERN = r"\p{Lu}(?<!\p{L}\p{Lu})\p{L}++(?: \p{Lu}\p{L}++)*+"

# Java's lookbehind steps by whole code points only if the rest of the pattern contains a supplementary character.
WHOLE_CODE_POINTS = "\U00010000{0}"


def _to_unicode_pattern(pattern: str) -> str:
    return pattern.replace(r"\w", WORD_CHARACTER)


def _matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def _lower_each(parts: Column) -> Column:
    """Lower-case each element. Apply after matching, as a letter can expand into a letter and a combining mark."""
    return F.transform(parts, lambda part: F.lower(part))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def concat_post_text(
    title: Column | str = "title", body: Column | str = "selftext"
) -> Column:
    """Concatenate a post's title and body with a single space, without trimming."""
    return F.concat(null_to_empty(title), F.lit(" "), null_to_empty(body))


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(value).cast("string"))


def occurrences(text: Column | str, substring: Column | str) -> Column:
    """Count literal, case-sensitive, non-overlapping occurrences of ``substring``. Return 0 for null text."""
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return F.coalesce(
        F.try_divide(matched_bytes, F.octet_length(substring)).cast("bigint"), F.lit(0)
    )


def strip_addresses(text: Column | str) -> Column:
    """Replace each http, https or ftp URL with a space."""
    text = as_column(text)
    return F.when(
        text.contains("://"),
        F.regexp_replace(text, _to_unicode_pattern(URL_PATTERN), " "),
    ).otherwise(text)


def strip_tags(text: Column | str) -> Column:
    """Replace each ``#hashtag`` and ``@handle`` with a space."""
    return F.regexp_replace(text, _to_unicode_pattern(TAG_PATTERN), " ")


def strip_punctuation(text: Column | str) -> Column:
    """Replace each ASCII punctuation character except the backslash with a space."""
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION))


def clean_text(text: Column | str, drop_tags: bool = False) -> Column:
    """Strip URLs and punctuation, plus hashtags and handles if ``drop_tags`` is set."""
    text = strip_addresses(text)
    return strip_punctuation(strip_tags(text) if drop_tags else text)


def tokens(text: Column | str) -> Column:
    """Extract alphanumeric tokens outside URLs, preserving order and case."""
    return _matches(strip_addresses(text), r"[\p{L}\p{N}]+")


def terms(text: Column | str) -> Column:
    """Extract the classifier's terms: lower-cased tokens of two or more characters."""
    return _lower_each(_matches(strip_addresses(text), r"[\p{L}\p{N}]{2,}"))


def extract_content_words(text: Column | str) -> Column:
    """Extract the words used in summary scoring: lower-cased alphanumeric tokens of four or more characters."""
    return _lower_each(_matches(text, r"[\p{L}\p{N}]{4,}"))


def extract_whole_words(text: Column | str) -> Column:
    """Extract words from the lower-cased text, using the same word boundaries as whole-word tagging."""
    return _matches(F.lower(text), f"{WORD_CHARACTER}+")


def hashtags_and_handles(text: Column | str) -> Column:
    """Extract lower-cased hashtags and handles outside URLs, keeping the ``#`` or ``@`` prefix."""
    return _lower_each(
        _matches(strip_addresses(text), _to_unicode_pattern(TAG_PATTERN))
    )


def sentences(text: Column | str) -> Column:
    """Split text into trimmed, non-empty sentences at line breaks and after sentence-ending punctuation."""
    return F.array_remove(
        F.transform(
            F.split(text, SENTENCE_BREAK_PATTERN), lambda sentence: F.trim(sentence)
        ),
        "",
    )


def name_phrases(text: Column | str) -> Column:
    """Extract and lower-case runs of capitalised words separated by single spaces, as a model-free NER heuristic."""
    return _lower_each(_matches(text, NAME_PHRASE_PATTERN + WHOLE_CODE_POINTS))
