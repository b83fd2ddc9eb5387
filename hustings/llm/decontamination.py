"""Detect benchmark text in a training corpus using suffix arrays, and remove the contaminated documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix of
every benchmark item. Document text is never shuffled; tasks emit only the matches.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import null_to_empty
from hustings.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    InputTable,
    doc_id,
    select_keyed_texts,
    stored,
    with_key,
)
from hustings.llm.spans import SPANS_SCHEMA, merge_spans
from hustings.llm.suffix_array import SuffixArray
from hustings.llm.words import (
    HashIndex,
    TokenizedTexts,
    to_list_array,
    beside,
    build_fold_table,
    pieces,
)
from hustings.scale.joins import Lookup
from hustings.scale.ordering import first_per_group, running_sum, add_running_aggregates

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_PUNCTUATION_FOLD_TABLE = build_fold_table(r"\x00-\x2F\x3A-\x60\x7B-\x7F")
_MATCH_SCHEMA = "item_id string, item_start int, start int, length int"


class Contamination:
    """Find exact matches between ``docs`` and a ``benchmark`` with ``item_id`` and ``text`` columns.

    Matching ignores ASCII case and punctuation. A match must span at least ``window`` words, or the entire item if it
    is shorter. Items without words never match, a null ``item_id`` is treated as an empty string, and items with the
    same ID count as one. The benchmark is processed in blocks of ``block_bytes``, so it can be any size.
    Null texts and IDs, long texts, duplicate rows, empty tables and extra columns follow the package conventions.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window: int = WINDOW,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._docs = docs
        schema = f"{KEY_SCHEMA}, n_words bigint, matches array<struct<{_MATCH_SCHEMA}>>"
        block_results = [
            stored(
                select_keyed_texts(docs).mapInArrow(
                    partial(_search_shards, items=items, window=window), schema
                )
            )
            for items in _split_benchmark(benchmark, block_bytes)
        ]
        self._sizes = block_results[0].drop("matches")
        self._matches = reduce(DataFrame.union, block_results).select(
            *KEY_COLUMNS, F.inline("matches")
        )

    def matches(self) -> DataFrame:
        """Return all maximal matches with ``doc_id``, ``item_id``, the starting word offset in each, and ``length``."""
        return self._matches.distinct().select(
            doc_id(), "item_id", "start", "item_start", "length"
        )

    def longest_per_item(self) -> DataFrame:
        """Return the longest match for each matched item, breaking ties by earliest corpus position."""
        order = [F.desc("length"), F.asc_nulls_last("doc_id"), "start", "item_start"]
        return first_per_group(self.matches(), ["item_id"], order)

    def report(self) -> DataFrame:
        """Return contamination statistics for each input row.

        The columns are ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), ``spans``, ``item_ids`` and
        ``longest_match``.
        """
        spans = merge_spans(
            self._matches.withColumn("end", F.col("start") + F.col("length")),
            KEY_COLUMNS,
        )
        span_stats = spans.groupBy(*KEY_COLUMNS).agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
        item_stats = self._matches.groupBy(*KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("length").alias("longest_match"),
        )
        doc_stats = Lookup(
            span_stats.join(item_stats, list(KEY_COLUMNS)), KEY_COLUMNS
        ).attach(self._sizes, "left")
        return doc_stats.select(
            doc_id(),
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.zeroifnull("longest_match").alias("longest_match"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the rows of ``docs`` that have no benchmark match, unchanged."""
        input_table = InputTable(self._docs, "doc_id", "text")
        contaminated_keys = Lookup(
            self._matches.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS
        )
        return input_table.restore(
            contaminated_keys.attach(with_key(input_table.rows), "left_anti")
        )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks.

    Each block is sent to every task and exceeds ``block_bytes`` by at most one item.
    """
    item_id = null_to_empty(F.col("item_id").cast("string"))
    items = benchmark.select(
        item_id.alias("item_id"), null_to_empty("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    indexed_items = add_running_aggregates(
        items,
        [],
        ["item_id", "text"],
        {"offset": running_sum(item_bytes)},
        inclusive=False,
    )
    indexed_items = stored(
        indexed_items.withColumn("block", F.floor(F.zeroifnull("offset") / block_bytes))
    )
    for block_id in sorted(
        row.block for row in indexed_items.select("block").distinct().collect()
    ) or [0]:
        yield indexed_items.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _search_shards(
    batches: Iterator[pa.RecordBatch], items: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    item_words = TokenizedTexts(items["text"], _PUNCTUATION_FOLD_TABLE)
    vocabulary = HashIndex(np.unique(item_words.hashes))
    item_tokens, item_offsets = _encode_words(item_words, vocabulary)
    item_ids = items["item_id"].combine_chunks()
    # Skip suffixes shorter than the minimum match length.
    min_lengths = np.minimum(item_words.counts, window)[item_words.owners]
    suffixes = np.flatnonzero(
        np.arange(len(item_words)) + min_lengths
        <= item_words.offsets[item_words.owners + 1]
    )
    min_lengths = min_lengths[suffixes]
    suffixes = suffixes + item_words.owners[suffixes]

    for shard in pieces(batches, SHARD_BYTES):
        words = TokenizedTexts(shard["text"], _PUNCTUATION_FOLD_TABLE)
        doc_tokens, doc_offsets = _encode_words(words, vocabulary)
        starts, item_starts, lengths = SuffixArray(doc_tokens).maximal_matches(
            item_tokens, suffixes, min_lengths
        )
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        item_indices = np.searchsorted(item_offsets, item_starts, "right") - 1
        int_fields = [
            item_starts - item_offsets[item_indices],
            starts - doc_offsets[doc_indices],
            lengths,
        ]
        fields = [
            item_ids.take(item_indices),
            *(field.astype(np.int32) for field in int_fields),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "item_start", "start", "length"]
        )
        yield beside(
            shard,
            n_words=words.counts,
            matches=to_list_array(
                matches, np.bincount(doc_indices, minlength=len(shard))
            ),
        )


def _encode_words(
    words: TokenizedTexts, vocabulary: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words encoded as benchmark vocabulary IDs, and the start offset of each text.

    Out-of-vocabulary words and end-of-text separators are encoded as 0.
    """
    tokens = np.insert(vocabulary.find(words.hashes) + 1, words.offsets[1:], 0)
    return tokens, words.offsets + np.arange(len(words.offsets))
