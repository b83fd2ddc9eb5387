"""Keyword-based tagging of the tracked entities (people) mentioned in text."""

import json
import operator
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.functions.text import WHOLE_CODE_POINTS, WORD_CHARACTER

# Every task holds the full watchlist, so its size is capped.
MAX_KEYWORDS = 200_000
# Affects only the query plan: up to this many keywords are matched individually; larger watchlists use a single pass.
MAX_SEPARATE_SEARCHES = 128

# Java regexes can also match in the middle of a surrogate pair, which must not count as a word boundary.
_WORD_END = rf"(?!{WORD_CHARACTER}|\p{{Cs}})"


class Watchlist:
    """Tracked entities and the keywords that identify a mention of each.

    Keywords are case-insensitive literals, matched as substrings by default; an empty keyword matches every text.
    Tagging runs entirely in the JVM without a shuffle, so it works on both batch and streaming DataFrames.
    """

    def __init__(self, keywords: Mapping[str, Iterable[str]]):
        self.keywords = {
            entity: sorted({word.lower() for word in keywords[entity]})
            for entity in sorted(keywords)
        }
        self.entities = list(self.keywords)
        self._is_short = sum(map(len, self.keywords.values())) <= MAX_SEPARATE_SEARCHES

    @classmethod
    def from_table(cls, table: DataFrame) -> "Watchlist":
        """Build a watchlist from a table with ``entity`` and ``keyword`` columns."""
        rows = table.select("entity", "keyword").limit(MAX_KEYWORDS + 1).collect()
        if len(rows) > MAX_KEYWORDS:
            raise ValueError(
                f"a watchlist holds at most {MAX_KEYWORDS} keywords; split it and run each part"
            )
        keywords: dict[str, list[str]] = {}
        for entity, keyword in rows:
            keywords.setdefault(entity, []).append(keyword)
        return cls(keywords)

    def by_name_only(self) -> "Watchlist":
        """Return a watchlist that uses each entity's name as its only keyword."""
        return Watchlist({entity: [entity] for entity in self.entities})

    @cached_property
    def entity_array(self) -> Column:
        """A constant array column of all tracked entities, sorted by code point."""
        return F.from_json(F.lit(json.dumps(self.entities)), "array<string>")

    def is_tracked(self, entity: Column) -> Column:
        """Return whether ``entity`` exactly matches a tracked name; false for null."""
        return F.coalesce(entity.isin(self.entities), F.lit(False))

    def tag(
        self,
        rows: DataFrame,
        text: str = "line",
        whole_word: bool = False,
        name: str = "tags",
    ) -> DataFrame:
        """Add an array column of the entities mentioned in ``text``, sorted by code point."""
        if self._is_short:
            matched_entities = [
                F.when(_matches(words, whole_word), entity)
                for entity, words in self.keywords.items()
            ]
            null_entity = F.lit(None).cast("string")
            tags = F.array_except(
                F.array(*matched_entities, null_entity), F.array(null_entity)
            )
        else:
            tags = _tags_in_one_pass(self.keywords, whole_word)
        return with_expensive_column(
            rows.withColumn("_lowered", F.lower(text)), name, tags
        ).drop("_lowered")

    def mentions(
        self, rows: DataFrame, text: str = "line", whole_word: bool = False
    ) -> DataFrame:
        """Return one row per input row and mentioned ``entity``, retaining the full ``tags`` array."""
        return explode_tags(self.tag(rows, text, whole_word))

    def relevant(self, rows: DataFrame, text: str = "line") -> DataFrame:
        """Keep rows that mention at least one tracked entity, without duplicating them."""
        if not self._is_short:
            return (
                self.tag(rows, text, name="_tags")
                .filter(F.size("_tags") > 0)
                .drop("_tags")
            )
        has_mention = _matches(
            sorted({word for words in self.keywords.values() for word in words}),
            whole_word=False,
        )
        flagged = with_expensive_column(
            rows.withColumn("_lowered", F.lower(text)), "_relevant", has_mention
        )
        return flagged.filter("_relevant").drop("_lowered", "_relevant")

    def complete(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Zero-fill per-entity counts so that every tracked entity has a row in each ``by`` group."""
        measures = [name for name in counts.columns if name not in (*by, "entity")]
        zeros = [F.lit(0).cast("bigint").alias(name) for name in measures]
        grouped = counts.groupBy(*by).agg(
            F.collect_list(F.struct("entity", *measures)).alias("seen")
        )
        missing_entities = F.array_except(self.entity_array, F.col("seen.entity"))
        zero_rows = F.transform(
            missing_entities, lambda entity: F.struct(entity.alias("entity"), *zeros)
        )
        return grouped.select(*by, F.inline(F.concat("seen", zero_rows)))


def explode_tags(rows: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``entity``, dropping untagged rows."""
    return rows.withColumn("entity", F.explode("tags"))


def _matches(keywords: Sequence[str], whole_word: bool) -> Column:
    """Return whether ``_lowered`` matches any keyword. Keywords containing another need no separate substring check."""
    lowered = F.col("_lowered")
    minimal_keywords = [
        word
        for word in keywords
        if not any(other != word and other in word for other in keywords)
    ]
    has_substring = (
        reduce(operator.or_, [lowered.contains(word) for word in minimal_keywords])
        if minimal_keywords
        else F.lit(False)
    )
    if not whole_word:
        return has_substring
    # Put the lookbehind after each keyword so that it runs only on a match rather than at every character.
    alternation = "|".join(
        f"{word}(?<!{WORD_CHARACTER}{word})" for word in map(re.escape, keywords)
    )
    return has_substring & lowered.rlike(
        f"(?:{alternation}){_WORD_END}{WHOLE_CODE_POINTS}"
    )


def _tags_in_one_pass(
    keywords: Mapping[str, Sequence[str]], whole_word: bool
) -> Column:
    """Extract tags from ``_lowered`` at a per-text cost that does not grow with the number of keywords.

    A trie regex finds the longest keyword at each position. Each match also covers keywords that are its prefixes.
    """
    entities_by_keyword: dict[str, set[str]] = {}
    for entity, words in keywords.items():
        for word in words:
            entities_by_keyword.setdefault(word, set()).add(entity)
    # Spark map lookups are linear scans, so hash the keywords into many small maps.
    buckets: list[dict[str, list[str]]] = [{} for _ in entities_by_keyword]
    for word in entities_by_keyword:
        prefix_ends = [
            end
            for end in range(len(word) + 1)
            if not (whole_word and re.match(r"\w", word[end : end + 1]))
        ]
        entities = {
            entity
            for end in prefix_ends
            for entity in entities_by_keyword.get(word[:end], ())
        }
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = sorted(entities)
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), "array<map<string, array<string>>>"
    )

    left_boundary, right_boundary = (
        (f"(?<!{WORD_CHARACTER})", _WORD_END) if whole_word else ("", "")
    )
    pattern = f"{left_boundary}(?=({_build_trie_regex(sorted(entities_by_keyword))}){right_boundary}){WHOLE_CODE_POINTS}"
    matched_keywords = F.array_distinct(
        F.regexp_extract_all("_lowered", F.lit(pattern), 1)
    )
    tags = F.transform(
        matched_keywords,
        lambda word: hash_table[(F.crc32(word) % len(buckets)).cast("int")][word],
    )
    return F.coalesce(F.sort_array(F.array_distinct(F.flatten(tags))), F.array())


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a regex for sorted, distinct ``words`` that factors out common prefixes and prefers the longest match."""
    prefix = commonprefix(words)
    if len(words) == 1:
        return re.escape(prefix)
    suffix_groups = groupby(
        (word[len(prefix) :] for word in words), key=lambda suffix: suffix[:1]
    )
    branches = [_build_trie_regex(list(suffixes)) for _, suffixes in suffix_groups]
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"
