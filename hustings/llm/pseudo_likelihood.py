"""Score documents by masked pseudo-likelihood: the sum over words of log P(word | left and right context).

The probability is factored as P(class | context) * P(word | class) (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). A window network estimates the first factor and exact corpus counts give the second, so every word
has its own probability with no limit on vocabulary size. Both factors are fitted on the full corpus.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id,
    select_keyed_texts,
    stored,
)
from hustings.llm.window_network import NetworkShape, WindowNetwork
from hustings.llm.words import HashIndex, TokenizedTexts, to_list_array, beside, pieces
from hustings.scale.joins import salted_join

# Maximum number of word counts sent to every task. Counts for the remaining words are looked up with a join.
MAX_VOCABULARY_SIZE = 1 << 18
# Each common word has its own context embedding. All other words are hashed into at most this many extra buckets.
RARE_BUCKETS = 1 << 16
ROUNDS_PER_EPOCH = 3
LEARNING_RATE = 0.1

_WORD_COUNT_BATCH_SIZE = 1 << 22
_WEIGHT_BLOCKS = 256
_BORDER, _HASHED = 0, -1
# A task sees only part of the vocabulary, so it sends a sparse update: a bitmask and only the changed weights.
_REPLICA_SCHEMA = "block bigint, words bigint, changed binary, weights array<float>"


class Vocabulary(NamedTuple):
    """Common words sorted by hash. Every array except ``hashes`` ends with an out-of-vocabulary entry."""

    hashes: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    """Log P(word | class) for each word. The last entry assumes a count of one."""

    buckets: range
    """Input ids used as hash buckets for words without a dedicated embedding."""


class MaskedModel(NamedTuple):
    """A trained masked language model. ``rare_counts`` is a materialized ``word``/``count`` table of rare words."""

    shape: NetworkShape
    weights: np.ndarray
    lexicon: Vocabulary
    rare_counts: DataFrame

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, total ``log_likelihood`` (natural log) and ``pseudo_perplexity``.

        Text is tokenized on whitespace with ASCII letters lowercased. Tokens unseen in training get a count of
        one. Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Null ids, long texts,
        duplicate rows, empty tables and extra columns follow the package conventions.
        """
        predict = partial(
            _score_batches, shape=self.shape, weights=self.weights, lexicon=self.lexicon
        )
        scored_df = select_keyed_texts(docs_df).mapInArrow(
            predict, f"{KEY_SCHEMA}, n_tokens bigint, sum double, rare array<bigint>"
        )
        scored_df = stored(scored_df.withColumn("row", F.monotonically_increasing_id()))
        rare_tokens_df = scored_df.select("row", F.explode("rare").alias("word"))
        rare_counts_df = salted_join(
            rare_tokens_df, self.rare_counts.filter(F.col("count") > 1), ["word"]
        )
        corrections_df = rare_counts_df.groupBy("row").agg(
            F.sum(F.log("count")).alias("gain")
        )
        log_likelihood = F.col("sum") + F.zeroifnull("gain")
        perplexity = F.exp(F.try_divide(-log_likelihood, "n_tokens"))
        return scored_df.join(corrections_df, "row", "left").select(
            doc_id(),
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("pseudo_perplexity"),
        )


def train_masked_model(
    docs_df: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    common_words: int = MAX_VOCABULARY_SIZE,
    seed: int = 0,
) -> MaskedModel:
    """Compute word counts for ``docs_df`` and train the network on all its tokens for ``epochs`` epochs.

    Each epoch splits the documents by hash into ``ROUNDS_PER_EPOCH`` rounds. In a round, each task trains a model
    replica on its partition, and the replicas are then averaged, weighted by token count. Duplicate rows count each
    time, and an empty table gives an untrained model. If ``shape`` specifies too few inputs for the vocabulary, the
    most frequent words get up to half of them and all other words are hashed into the rest.
    """
    texts_df = select_keyed_texts(docs_df)
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    counts_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    max_rare_count, n_rare_words, n_rare_tokens = _compute_rare_word_stats(
        counts_df, common_words
    )
    common_counts = counts_df.filter(F.col("count") > max_rare_count).toArrow()
    if shape.inputs is None:
        shape = shape._replace(
            inputs=1 + len(common_counts) + min(n_rare_words + 1, RARE_BUCKETS)
        )
    lexicon, class_priors = _build_vocabulary(
        common_counts, n_rare_words, n_rare_tokens, shape
    )

    weights = WindowNetwork.untrained(shape, class_priors, seed).weights
    for round_idx in range(epochs * ROUNDS_PER_EPOCH):
        round_df = texts_df.filter(
            F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(ROUNDS_PER_EPOCH))
            == round_idx % ROUNDS_PER_EPOCH
        ).select("text")
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(weights)
        train = partial(
            _train_partition,
            shape=shape,
            start=broadcast_weights,
            lexicon=lexicon,
            rate=LEARNING_RATE / (1 + round_idx) ** 0.5,
        )
        weights = _averaged(
            round_df.mapInArrow(train, _REPLICA_SCHEMA), broadcast_weights
        )
        broadcast_weights.destroy()
    return MaskedModel(
        shape, weights, lexicon, counts_df.filter(F.col("count") <= max_rare_count)
    )


def _compute_rare_word_stats(
    counts_df: DataFrame, common_words: int
) -> tuple[int, int, int]:
    """Return the rare-word count threshold, the number of distinct rare words and their total count.

    At most ``common_words`` words have a count above the threshold.
    """
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct count values.
    histogram = sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    rare_bins = histogram[
        np.searchsorted(
            np.cumsum([n_words for _, n_words in histogram]), common_words, "right"
        ) :
    ]
    return (
        rare_bins[0][0] if rare_bins else 0,
        sum(n_words for _, n_words in rare_bins),
        sum(count * n_words for count, n_words in rare_bins),
    )


def _build_vocabulary(
    common_counts: pa.Table, n_rare_words: int, n_rare_tokens: int, shape: NetworkShape
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and class priors.

    Half of the classes each hold one of the most frequent words, one class holds all rare words, and the others
    split the remaining words into bins of equal probability mass.
    """
    hashes = common_counts["word"].to_numpy().view(np.uint64)
    counts = common_counts["count"].to_numpy()
    count_order = np.lexsort((hashes, -counts))
    hashes, counts, ranks = (
        hashes[count_order],
        counts[count_order],
        np.arange(len(counts)),
    )
    n_singleton_classes = shape.classes // 2
    binned_counts = np.where(ranks < n_singleton_classes, 0, counts)
    bin_ids = (
        (np.cumsum(binned_counts) - binned_counts)
        * (shape.classes - n_singleton_classes - 1)
        // max(binned_counts.sum(), 1)
    )
    classes = np.append(
        np.where(ranks < n_singleton_classes, ranks, n_singleton_classes + bin_ids),
        shape.classes - 1,
    )
    vocab_fits = 1 + len(counts) + min(n_rare_words + 1, RARE_BUCKETS) <= shape.inputs
    n_dedicated_inputs = (
        len(counts) if vocab_fits else min(len(counts), (shape.inputs - 1) // 2)
    )
    input_ids = np.append(
        np.where(ranks < n_dedicated_inputs, ranks + 1, _HASHED), _HASHED
    )
    class_totals = np.bincount(
        classes, np.append(counts, n_rare_tokens + 1), shape.classes
    )
    word_log_probs = np.log(np.append(counts, 1) / class_totals[classes])
    hash_order = np.append(np.argsort(hashes), len(hashes))
    downcast_arrays = input_ids[hash_order].astype(np.int32), classes[
        hash_order
    ].astype(np.int16)
    lexicon = Vocabulary(
        np.sort(hashes),
        *downcast_arrays,
        word_log_probs[hash_order],
        range(1 + n_dedicated_inputs, shape.inputs),
    )
    return lexicon, np.maximum(class_totals / class_totals.sum(), 1e-12)


def _averaged(copies: DataFrame, start: Broadcast) -> np.ndarray:
    """Average the replicas' weights block by block on the executors, collecting only the result to the driver."""
    average = partial(_average_blocks, start=start)
    merged = stored(
        copies.repartition("block").mapInArrow(
            average, "block bigint, weights array<float>"
        )
    ).toArrow()
    return (
        merged.sort_by("block")["weights"].combine_chunks().flatten().to_numpy()
        if merged
        else start.value
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered_words() -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique_counts(np.concatenate(hash_buffer).view(np.int64))),
            ["word", "count"],
        )

    hash_buffer: list[np.ndarray] = []
    for chunk in pieces(batches):
        hash_buffer.append(TokenizedTexts(chunk["text"]).hashes)
        if sum(map(len, hash_buffer)) >= _WORD_COUNT_BATCH_SIZE:
            yield count_buffered_words()
            hash_buffer = []
    if hash_buffer:
        yield count_buffered_words()


def _encode_sequence(
    words: TokenizedTexts, vocab_indices: np.ndarray, lexicon: Vocabulary, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    pad_positions = np.repeat(words.offsets, reach)
    input_ids = lexicon.inputs[vocab_indices]
    hashed_positions = np.flatnonzero(input_ids == _HASHED)
    input_ids[hashed_positions] = lexicon.buckets.start + words.hashes[
        hashed_positions
    ] % len(lexicon.buckets)
    return np.insert(input_ids, pad_positions, _BORDER), np.insert(
        lexicon.classes[vocab_indices], pad_positions, -1
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    start: Broadcast,
    lexicon: Vocabulary,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(shape, start.value.copy())
    hash_index = HashIndex(lexicon.hashes)
    n_tokens = 0
    for chunk in pieces(batches):
        words = TokenizedTexts(chunk["text"])
        network.learn(
            *_encode_sequence(
                words, hash_index.find(words.hashes), lexicon, shape.reach
            ),
            rate,
        )
        n_tokens += len(words)
    if n_tokens:
        blocks = np.array_split(network.weights, _WEIGHT_BLOCKS)
        change_masks = np.array_split(network.weights != start.value, _WEIGHT_BLOCKS)
        yield pa.record_batch(
            {
                "block": range(len(blocks)),
                "words": [n_tokens] * len(blocks),
                "changed": [np.packbits(mask).tobytes() for mask in change_masks],
                "weights": pa.array(
                    [block[mask] for block, mask in zip(blocks, change_masks)],
                    pa.list_(pa.float32()),
                ),
            }
        )


def _average_blocks(
    batches: Iterator[pa.RecordBatch], start: Broadcast
) -> Iterator[pa.RecordBatch]:
    block_totals: dict[int, tuple[np.ndarray, int]] = {}
    initial_blocks = np.array_split(start.value, _WEIGHT_BLOCKS)
    for batch in batches:
        metadata_columns = (
            batch[name].to_pylist() for name in ("block", "words", "changed")
        )
        for block_id, n_tokens, packed_mask, weights in zip(
            *metadata_columns, batch["weights"]
        ):
            replica_block = initial_blocks[block_id].astype(np.float64)
            mask = np.unpackbits(
                np.frombuffer(packed_mask, np.uint8), count=len(replica_block)
            )
            replica_block[mask.view(bool)] = weights.values.to_numpy()
            weighted_sum, total_tokens = block_totals.get(block_id, (0, 0))
            block_totals[block_id] = (
                weighted_sum + n_tokens * replica_block,
                total_tokens + n_tokens,
            )
    if block_totals:
        means = [
            (weighted_sum / total_tokens).astype(np.float32)
            for weighted_sum, total_tokens in block_totals.values()
        ]
        yield pa.record_batch({"block": list(block_totals), "weights": means})


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    weights: np.ndarray,
    lexicon: Vocabulary,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's log-likelihood assuming rare words have count one, plus those words for later correction."""
    network = WindowNetwork(shape, weights)
    hash_index = HashIndex(lexicon.hashes)
    for chunk in pieces(batches):
        words = TokenizedTexts(chunk["text"])
        vocab_indices = hash_index.find(words.hashes)
        class_log_probs = network.log_probabilities(
            *_encode_sequence(words, vocab_indices, lexicon, shape.reach)
        )
        log_likelihoods = np.bincount(
            words.owners,
            class_log_probs + lexicon.log_shares[vocab_indices],
            len(chunk),
        ).astype(np.float64)
        is_rare = vocab_indices < 0
        rare_hashes = to_list_array(
            words.hashes[is_rare].view(np.int64),
            np.bincount(words.owners[is_rare], minlength=len(chunk)),
        )
        yield beside(
            chunk, n_tokens=words.counts, sum=log_likelihoods, rare=rare_hashes
        )
