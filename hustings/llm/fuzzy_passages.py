"""Remove near-duplicates of passages in earlier documents using seed-chain-align matching.

The search runs in three passes, each targeting text that the previous passes left uncovered:

1. Join sparse seeds to their first occurrence in the corpus. This finds most duplicates cheaply, and the number of
   pairs is linear rather than quadratic in the number of documents containing a passage.
2. Join each remaining candidate n-gram and each full passage-length window to its first occurrence.
3. Where an uncovered span could still contain a passage, join its rarest n-grams to all their earlier occurrences.
   Repeat n-grams (runs of a single word) can occur in very many texts, so the rarest ones are combined with a nearby
   n-gram to form the join key.

The seeds of each document pair are chained using positions only. Words are fetched afterwards, and only the excerpts
around each chain are aligned.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.chaining import (
    X_DROP,
    Match,
    Passage,
    align_chain,
    find_collinear_chains,
    min_anchor_words,
    merge_seeds,
)
from hustings.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id,
    select_keyed_texts,
    stored,
)
from hustings.llm.occurrences import POSITION_COLUMNS, with_occurrence_stats
from hustings.llm.shared_grams import MatchCriteria, find_shared_ngrams
from hustings.llm.spans import remove_duplicate_spans
from hustings.llm.words import (
    CHUNK_BYTES,
    HashIndex,
    TokenizedTexts,
    to_binary_array,
    beside,
    mix,
    counts_to_offsets,
    pieces,
    run_start_mask,
    expand_group_indices,
    window_hashes,
)
from hustings.scale.joins import Lookup, salted_join
from hustings.scale.ordering import first_per_group

MIN_WORDS = 50
MAX_EDIT_RATE = 0.2
# The first pass samples one six-word seed from each twenty-word window.
SEED_WORDS = 6
SEED_WINDOW = 20

_SOURCE_COLUMNS = ("source_doc", "source_version")
_PAIR_COLUMNS = (*KEY_COLUMNS, *_SOURCE_COLUMNS)
_PAIR_SCHEMA = ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
_SEED_SCHEMA = f"{KEY_SCHEMA}, seed bigint, position int, length int"
_WORD_HASH_DTYPE = np.dtype(np.uint32)


class FuzzyPassages:
    """Find passages of at least ``min_words`` words that are near-duplicates of text in an earlier document.

    Text is split on whitespace and ASCII letters are lowercased. A passage may have up to ``max_edit_rate``
    insertions, deletions and substitutions per word. It must start and end with enough matching words to offset one
    edit (four by default). Exact duplicates are removed in full. Up to half of ``max_edit_rate``, seeding never misses
    a passage entirely, regardless of which other documents contain parts of it; above that rate, some are missed. An
    alignment is split after ``X_DROP`` edits without a score improvement, and each part is evaluated separately.

    Null, empty and short texts have no passages. Duplicate rows count as one document and do not match each other.
    Null IDs, ties, long texts, empty tables and extra columns follow the package conventions.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_words: int = MIN_WORDS,
        max_edit_rate: float = MAX_EDIT_RATE,
    ):
        if min_words < 2 or not 0 < max_edit_rate < 1:
            raise ValueError(
                "a passage has at least two words, and an edit rate between 0 and 1"
            )
        self._docs = docs
        texts = select_keyed_texts(docs)
        density = MatchCriteria(
            min(min_anchor_words(max_edit_rate), min_words), min_words, max_edit_rate
        )
        ngrams = find_shared_ngrams(texts, density)
        chains = _find_sparse_chains(texts, min_words)
        words = _get_packed_words(
            texts,
            ngrams.select(*KEY_COLUMNS)
            .union(chains.select(*KEY_COLUMNS))
            .union(chains.select(*_SOURCE_COLUMNS)),
        )
        align = partial(_align_chains, words=words, max_edit_rate=max_edit_rate)
        self._passages = align(chains, density=density)

        candidates = ngrams.join(words.hint("merge"), list(KEY_COLUMNS))
        strict_density = density._replace(edit_rate=max_edit_rate / 2)
        for select_seeds, pass_density, join_all in (
            (_uncovered_seeds, density, False),
            (_rarest_seeds, strict_density, True),
        ):
            covered_spans = self._passages.groupBy(*KEY_COLUMNS).agg(
                F.flatten(F.collect_set(F.array("start", "end"))).alias("cuts")
            )
            probes = stored(
                _generate_candidate_seeds(
                    candidates.join(
                        covered_spans.hint("merge"), list(KEY_COLUMNS), "left"
                    ),
                    select_seeds,
                    pass_density,
                )
            )
            if probes.isEmpty():
                break
            all_seeds = _generate_candidate_seeds(
                candidates,
                _all_ngram_and_repeat_seeds if join_all else _all_seeds,
                pass_density,
            )
            occurrences = Lookup(probes.select("seed").distinct(), ["seed"]).attach(
                all_seeds
            )
            occurrences = occurrences.select(
                "seed", F.struct(*POSITION_COLUMNS, "length").alias("holder")
            )
            pairs = (
                _with_all_holders(probes, occurrences)
                if join_all
                else _with_first_source(probes, occurrences)
            )
            new_passages = align(
                _build_chains(_anchor_runs_at_both_ends(pairs)),
                density=pass_density,
                dense_only=join_all,
            )
            self._passages = self._passages.union(new_passages)

    def passages(self) -> DataFrame:
        """Return one row per passage: ``doc_id``, ``source_id`` (the earlier document), both word spans and ``edits``."""
        return self._passages.distinct().select(
            doc_id(), doc_id("source_doc").alias("source_id"), *Passage._fields
        )

    def cut(self) -> DataFrame:
        """Return every row of ``docs`` with duplicate passages removed and source passages retained.

        The output has the same columns as that of ``remove_duplicate_spans``.
        """
        duplicate_spans = self._passages.select(
            *KEY_COLUMNS, "start", "end", F.lit(True).alias("is_copy")
        )
        source_spans = self._passages.select(
            *_SOURCE_COLUMNS, "source_start", "source_end", F.lit(False)
        )
        return remove_duplicate_spans(self._docs, duplicate_spans.union(source_spans))


class _Seeds(NamedTuple):
    """A document's seed hashes and the word span that each one covers."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class _Suspects(NamedTuple):
    """Candidate documents concatenated at ``offsets``, with padding so that no seed spans two documents.

    Holds their ``find_shared_ngrams`` rows, their word hashes, and prefix counts of uncovered words and of word runs.
    """

    positions: np.ndarray
    rivals: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    uncut_before: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, density: MatchCriteria) -> "_Suspects":
        hashes, counts = _unpack_words(rows["words"])
        tile_counts = (counts + X_DROP * density.gram) // density.min_words + 1
        offsets = counts_to_offsets(tile_counts * density.min_words)
        words = np.zeros(offsets[-1], np.uint64)
        words[
            np.arange(len(hashes))
            + np.repeat((offsets - counts_to_offsets(counts))[:-1], counts)
        ] = hashes
        is_uncovered = np.ones(len(words), bool)
        if "cuts" in rows.column_names:
            covered_spans = (
                rows["cuts"].flatten().to_numpy()
                + offsets[_parent_row_indices(rows["cuts"])]
            )
            for start, end in covered_spans.reshape(-1, 2).tolist():
                is_uncovered[start:end] = False
        positions, match_counts = (
            rows[name].flatten().to_numpy() for name in ("positions", "rivals")
        )
        doc_indices = _parent_row_indices(rows["positions"])
        run_ids = np.cumsum(run_start_mask(words))
        return cls(
            positions + offsets[doc_indices],
            match_counts,
            doc_indices,
            offsets,
            words,
            counts_to_offsets(is_uncovered),
            run_ids,
        )

    def allowed(self, ngram_indices: np.ndarray, density: MatchCriteria) -> np.ndarray:
        """Filter ``ngram_indices`` to those that could form a passage using only the given n-grams."""
        return ngram_indices[
            density.allows_each(
                self.positions[ngram_indices],
                run_start_mask(self.owners[ngram_indices]),
            )
        ]

    def are_rarest(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the given n-grams that are less than twice as frequent as the rarest one in their document."""
        is_doc_start = run_start_mask(self.owners[ngram_indices])
        match_counts = self.rivals[ngram_indices]
        return (
            match_counts // 2
            < np.minimum.reduceat(match_counts, np.flatnonzero(is_doc_start))[
                np.cumsum(is_doc_start) - 1
            ]
        )

    def are_tiles(self, ngram_indices: np.ndarray, length: int) -> np.ndarray:
        """Return a mask selecting a subset of n-grams that overlap neither each other nor any outside ``ngram_indices``.

        A separate edit is therefore needed to break each selected n-gram.
        """
        positions = self.positions[ngram_indices]
        overlap = length - 1
        padded = np.pad(
            positions, overlap, constant_values=(-2 * length, len(self.words) + length)
        )
        is_interior = (
            padded[2 * overlap :] - padded[: len(ngram_indices)] == 2 * overlap
        )
        return is_interior & (
            (positions - self.offsets[self.owners[ngram_indices]]) % length == 0
        )

    def lone_stutters(
        self, repeat_indices: np.ndarray, density: MatchCriteria
    ) -> _Seeds:
        """Build seeds for repeat n-grams that could form a passage using only repeats of the same word.

        The hashes are inverted to distinguish these seeds from regular n-gram seeds.
        """
        sorted_by_word = repeat_indices[
            np.argsort(self.words[self.positions[repeat_indices]], kind="stable")
        ]
        starts = self.positions[sorted_by_word]
        is_group_start = run_start_mask(self.words[starts]) | run_start_mask(
            self.owners[sorted_by_word]
        )
        seeds = self.seeds(
            np.sort(starts[density.allows_each(starts, is_group_start)]), density.gram
        )
        return seeds._replace(hashes=~seeds.hashes)

    def uncut(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.uncut_before[starts + length] - self.uncut_before[starts]

    def stutters(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.runs[starts] == self.runs[starts + length - 1]

    def seeds(self, starts: np.ndarray, length: int, tiled: bool = False) -> _Seeds:
        """Build seeds at ``starts``, merging consecutive seeds of a repeated word.

        If ``tiled``, limit each merged seed to a span that two unmerged seeds can cover.
        """
        if not len(starts):
            return _Seeds(np.zeros(0, np.int64), starts, starts)
        if len(starts) * length < len(self.words):
            hashes = window_hashes(
                self.words[starts[:, None] + np.arange(length)].ravel(), length
            )[::length]
        else:
            hashes = window_hashes(self.words, length)[starts]
        is_run_start = run_start_mask(hashes) | run_start_mask(
            starts - np.arange(len(starts))
        )
        run_starts = np.flatnonzero(
            is_run_start | run_start_mask(starts // length) if tiled else is_run_start
        )
        lengths = np.diff(run_starts, append=len(starts)) + length - 1
        return _Seeds(
            hashes[run_starts].view(np.int64),
            starts[run_starts],
            lengths.astype(np.int32),
        )


_SeedSelector = Callable[[_Suspects, MatchCriteria], Iterator[_Seeds]]


def _all_seeds(suspects: _Suspects, density: MatchCriteria) -> Iterator[_Seeds]:
    for length, starts in _seed_starts_by_length(suspects.positions, density).items():
        yield suspects.seeds(starts, length, tiled=length == density.min_words)


def _uncovered_seeds(suspects: _Suspects, density: MatchCriteria) -> Iterator[_Seeds]:
    """Yield seeds for n-grams and windows that could belong to a duplicate and contain an uncovered word."""
    candidate_starts = suspects.positions[
        suspects.allowed(np.flatnonzero(suspects.rivals), density)
    ]
    for length, starts in _seed_starts_by_length(candidate_starts, density).items():
        yield suspects.seeds(
            starts[suspects.uncut(starts, length) > 0],
            length,
            tiled=length == density.min_words,
        )


def _all_ngram_and_repeat_seeds(
    suspects: _Suspects, density: MatchCriteria
) -> Iterator[_Seeds]:
    ngram_seeds = suspects.seeds(suspects.positions, density.gram)
    yield ngram_seeds
    yield from _paired_ngram_seeds(
        ngram_seeds, suspects.stutters(ngram_seeds.starts, density.gram), density.gram
    )
    # A source passage is shorter than its duplicate by at most the number of edits.
    min_length_ratio = 1 - density.edit_rate
    source_density = MatchCriteria(
        density.gram,
        int(min_length_ratio * density.min_words),
        density.edit_rate / min_length_ratio,
    )
    yield suspects.lone_stutters(
        np.flatnonzero(suspects.stutters(suspects.positions, density.gram)),
        source_density,
    )


def _rarest_seeds(suspects: _Suspects, density: MatchCriteria) -> Iterator[_Seeds]:
    """Yield seeds such that every uncovered passage contains at least one of them unedited.

    Non-repeat n-grams are selected rarest first until the remaining ones cannot form a passage. Among consecutive
    n-grams, non-overlapping tiles take priority. Any remaining passage either consists of repeats of a single word or
    has a different n-gram near its rarest repeat. Repeats are therefore also selected rarest first, and two frequent
    repeats are paired into a seed only if they could occur in a passage without a rarer one.
    """
    positions, gram = suspects.positions, density.gram
    is_eligible = (suspects.rivals > 0) & (suspects.uncut(positions, gram) == gram)
    is_selected = np.zeros(len(positions), bool)
    is_repeat = suspects.stutters(positions, gram)
    remaining = np.flatnonzero(is_eligible & ~is_repeat)
    while len(remaining := suspects.allowed(remaining, density)):
        is_rarest = suspects.are_rarest(remaining)
        doc_indices = suspects.owners[remaining]
        is_tile = is_rarest & suspects.are_tiles(remaining, gram)
        is_selected[remaining] = np.where(
            np.isin(doc_indices, doc_indices[is_tile]), is_tile, is_rarest
        )
        remaining = remaining[~is_selected[remaining]]
    yield suspects.seeds(positions[is_selected], gram)

    remaining = suspects.allowed(np.flatnonzero(is_eligible & ~is_selected), density)
    yield suspects.lone_stutters(remaining[is_repeat[remaining]], density)
    while len(anchors := remaining[is_repeat[remaining]]):
        anchors = anchors[suspects.are_rarest(anchors)]
        ngram_seeds = suspects.seeds(positions[remaining], gram)
        is_anchor = np.zeros(len(ngram_seeds.starts), bool)
        is_anchor[
            np.searchsorted(ngram_seeds.starts, positions[anchors], "right") - 1
        ] = True
        yield from _paired_ngram_seeds(ngram_seeds, is_anchor, gram)
        remaining = suspects.allowed(
            remaining[~np.repeat(is_anchor, ngram_seeds.lengths - gram + 1)], density
        )


def _paired_ngram_seeds(
    ngram_seeds: _Seeds, is_anchor: np.ndarray, gram: int
) -> Iterator[_Seeds]:
    """Hash each anchor n-gram with every different n-gram within alignment range, yielding a seed for each of the two."""
    hashes, starts, lengths = ngram_seeds
    ends, max_gap = starts + lengths, X_DROP * gram
    first_neighbors = np.searchsorted(ends, starts[is_anchor] - max_gap)
    group_indices, offsets = expand_group_indices(
        np.searchsorted(starts, ends[is_anchor] + max_gap, "right") - first_neighbors
    )
    anchors = np.flatnonzero(is_anchor)[group_indices]
    neighbors = first_neighbors[group_indices] + offsets
    keep_mask = (hashes[anchors] != hashes[neighbors]) & (
        (anchors < neighbors) | ~is_anchor[neighbors]
    )
    earlier = np.minimum(anchors, neighbors)[keep_mask]
    later = np.maximum(anchors, neighbors)[keep_mask]
    pair_hashes = mix(hashes[earlier].view(np.uint64)).view(np.int64) ^ hashes[later]
    yield _Seeds(pair_hashes, starts[earlier], lengths[earlier])
    yield _Seeds(~pair_hashes, starts[later], lengths[later])


def _seed_starts_by_length(
    ngram_starts: np.ndarray, density: MatchCriteria
) -> dict[int, np.ndarray]:
    """Map seed length to start positions, for the n-grams and for ``min_words`` windows made up entirely of them."""
    last_ngram_offset = density.min_words - density.gram
    starts = ngram_starts[: max(len(ngram_starts) - last_ngram_offset, 0)]
    return {
        density.gram: ngram_starts,
        density.min_words: starts[
            ngram_starts[last_ngram_offset:] - starts == last_ngram_offset
        ],
    }


def _generate_candidate_seeds(
    suspects: DataFrame, choose: _SeedSelector, density: MatchCriteria
) -> DataFrame:
    return suspects.mapInArrow(
        partial(_extract_selected_seeds, choose=choose, density=density), _SEED_SCHEMA
    )


def _with_first_source(probes: DataFrame, holders: DataFrame) -> DataFrame:
    return Lookup(
        holders.groupBy("seed").agg(F.min("holder").alias("holder")), ["seed"]
    ).attach(probes)


def _with_all_holders(probes: DataFrame, holders: DataFrame) -> DataFrame:
    return salted_join(probes, holders, ["seed"])


def _anchor_runs_at_both_ends(pairs: DataFrame) -> DataFrame:
    """Emit two matches for repeated-word runs of unequal length: one aligned at the start and one at the end."""
    length = F.least("length", "holder.length")
    at_end = F.explode(
        F.sequence(F.lit(0), (F.col("length") != F.col("holder.length")).cast("int"))
    )
    position = F.col("position") + F.col("at_end") * (F.col("length") - length)
    source_position = F.col("holder.position") + F.col("at_end") * (
        F.col("holder.length") - length
    )
    updated_columns = {
        "position": position,
        "holder": F.col("holder").withField("position", source_position),
        "length": length,
    }
    return pairs.withColumn("at_end", at_end).withColumns(updated_columns)


def _find_sparse_chains(texts: DataFrame, min_words: int) -> DataFrame:
    """Find the first-pass chains. Short chains are mostly common phrases, so they are deferred to later passes."""
    long_seed_words = min_words // 2 + 1
    extract_seeds = partial(
        _extract_minimiser_seeds,
        shapes=[(SEED_WORDS, SEED_WINDOW), (long_seed_words, min_words)],
    )
    seeds = with_occurrence_stats(
        stored(texts.mapInArrow(extract_seeds, _SEED_SCHEMA)), ["seed"]
    )
    return _build_chains(
        seeds.withColumnRenamed("first", "holder"),
        min_span=min(SEED_WINDOW, long_seed_words),
    )


def _build_chains(seeds: DataFrame, min_span: int = 0) -> DataFrame:
    """Chain the seed matches between each document and an earlier source (``holder``), returning one row per chain."""
    source_key = [
        F.col("holder")[name].alias(alias)
        for name, alias in zip(KEY_COLUMNS, _SOURCE_COLUMNS)
    ]
    pairs = (
        seeds.select(
            *KEY_COLUMNS,
            *source_key,
            "position",
            "length",
            F.col("holder.position").alias("source_position"),
        )
        .filter(F.array(*_SOURCE_COLUMNS) < F.array(*KEY_COLUMNS))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.flatten(
                F.sort_array(
                    F.collect_set(F.array("position", "source_position", "length"))
                )
            ).alias("seeds"),
            (F.max(F.col("position") + F.col("length")) - F.min("position")).alias(
                "span"
            ),
        )
        .filter(F.col("span") >= min_span)
    )
    return stored(
        pairs.mapInArrow(
            partial(_chain_seed_batches, min_span=min_span),
            f"{_PAIR_SCHEMA}, chain array<array<int>>",
        )
    )


def _get_packed_words(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the packed word hashes (``words``) of the documents in ``keys``, deduplicated by key."""
    packed = (
        Lookup(keys.distinct(), KEY_COLUMNS)
        .attach(texts)
        .mapInArrow(_pack_words, f"{KEY_SCHEMA}, words binary")
    )
    return stored(first_per_group(packed, KEY_COLUMNS, KEY_COLUMNS))


def _align_chains(
    chains: DataFrame,
    words: DataFrame,
    density: MatchCriteria,
    max_edit_rate: float,
    dense_only: bool = False,
) -> DataFrame:
    """Align the excerpts around each chain and return the matching passages.

    If ``dense_only``, skip pairs whose shared n-grams cannot satisfy ``density``.
    """
    align = partial(
        _align_batches,
        density=density,
        max_edit_rate=max_edit_rate,
        dense_only=dense_only,
    )
    schema = ", ".join([_PAIR_SCHEMA, *(f"{name} int" for name in Passage._fields)])
    return stored(
        _with_excerpts(chains, words, margin=2 * density.min_words).mapInArrow(
            align, schema
        )
    )


def _with_excerpts(chains: DataFrame, packed: DataFrame, margin: int) -> DataFrame:
    """Add both documents' packed excerpts around each chain, with the starting word offset of each excerpt."""
    first_match = F.col("chain")[0]
    last_match = F.element_at("chain", -1)
    for join_keys, side, name in (
        (_SOURCE_COLUMNS, 1, "theirs"),
        (KEY_COLUMNS, 0, "ours"),
    ):
        start = F.greatest(first_match[side] - margin, F.lit(0))
        length = last_match[side] + last_match[2] + margin - start
        excerpt = F.substring(
            "words",
            start * _WORD_HASH_DTYPE.itemsize + 1,
            length * _WORD_HASH_DTYPE.itemsize,
        )
        joined = salted_join(chains, packed.toDF(*join_keys, "words"), join_keys)
        chains = joined.withColumns({name: excerpt, f"{name}_from": start}).drop(
            "words"
        )
        chains = stored(chains) if join_keys == _SOURCE_COLUMNS else chains
    return chains


def _extract_minimiser_seeds(
    batches: Iterator[pa.RecordBatch], shapes: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = TokenizedTexts(batch["text"])
        for length, window in shapes:
            starts, hashes, *_ = words.minimisers(length, window)
            row_indices = words.owners[starts]
            positions = (starts - words.offsets[row_indices]).astype(np.int32)
            # A run of one repeated word would produce a seed at every position; one per seed length is enough.
            keep_mask = (
                run_start_mask(hashes)
                | run_start_mask(row_indices)
                | run_start_mask(positions // length)
            )
            lengths = np.full(keep_mask.sum(), length, np.int32)
            yield beside(
                batch,
                row_indices[keep_mask],
                seed=hashes[keep_mask],
                position=positions[keep_mask],
                length=lengths,
            )


def _extract_selected_seeds(
    batches: Iterator[pa.RecordBatch], choose: _SeedSelector, density: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, text="words"):
        candidates = _Suspects.of(batch, density)
        hashes, starts, lengths = map(np.concatenate, zip(*choose(candidates, density)))
        row_indices = np.searchsorted(candidates.offsets, starts, "right") - 1
        span_columns = (starts - candidates.offsets[row_indices]).astype(
            np.int32
        ), lengths.astype(np.int32)
        keys = batch.select(KEY_COLUMNS).take(row_indices).columns
        yield pa.record_batch(
            [*keys, hashes, *span_columns], [*KEY_COLUMNS, "seed", "position", "length"]
        )


def _parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _unpack_words(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all rows and the word count per row."""
    rows = packed.to_pylist()
    counts = np.fromiter(map(len, rows), np.int64) // _WORD_HASH_DTYPE.itemsize
    return (
        mix(np.frombuffer(b"".join(rows), _WORD_HASH_DTYPE).astype(np.uint64)),
        counts,
    )


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = TokenizedTexts(batch["text"])
        yield beside(
            batch,
            words=to_binary_array(words.hashes.astype(_WORD_HASH_DTYPE), words.counts),
        )


def _chain_seed_batches(
    batches: Iterator[pa.RecordBatch], min_span: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, chains = [], []
        for row_index, seeds in enumerate(batch["seeds"]):
            for chain in find_collinear_chains(
                merge_seeds(seeds.values.to_numpy().reshape(-1, 3).tolist())
            ):
                if chain[-1].start + chain[-1].length - chain[0].start >= min_span:
                    row_indices.append(row_index)
                    chains.append(chain)
        pairs = batch.select(_PAIR_COLUMNS).take(pa.array(row_indices, pa.int64()))
        yield pairs.append_column(
            "chain", pa.array(chains, pa.list_(pa.list_(pa.int32())))
        )


def _hash_ngrams_by_row(
    packed: pa.Array, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's hash (salted by row), row index and start position within the row."""
    words, counts = _unpack_words(packed)
    row_indices, starts = expand_group_indices(np.maximum(counts - gram + 1, 0))
    return (
        window_hashes(words, gram)[counts_to_offsets(counts)[row_indices] + starts]
        ^ mix(row_indices.view(np.uint64)),
        row_indices,
        starts,
    )


def _shared_ngram_positions(excerpts: pa.RecordBatch, gram: int) -> list[np.ndarray]:
    """For each row, return the start positions of the n-grams in ``ours`` that also occur in ``theirs``."""
    hashes, row_indices, starts = _hash_ngrams_by_row(excerpts["ours"], gram)
    source_hashes = np.sort(_hash_ngrams_by_row(excerpts["theirs"], gram)[0])
    is_shared = (
        HashIndex(source_hashes[run_start_mask(source_hashes)]).find(hashes) >= 0
    )
    return np.split(
        starts[is_shared],
        np.searchsorted(row_indices[is_shared], np.arange(1, excerpts.num_rows)),
    )


def _shares_enough_words(
    doc_words: list[int],
    source_words: list[int],
    ngram_starts: np.ndarray,
    density: MatchCriteria,
) -> bool:
    """Check whether the given n-grams could form a passage, counting each word missing from the source as an edit."""
    is_in_source = np.fromiter(map(set(source_words).__contains__, doc_words), bool)
    return density.allows(
        ngram_starts, lost=np.diff(counts_to_offsets(~is_in_source)[ngram_starts])
    ).any()


def _align_batches(
    batches: Iterator[pa.RecordBatch],
    density: MatchCriteria,
    max_edit_rate: float,
    dense_only: bool,
) -> Iterator[pa.RecordBatch]:
    relaxed_density = density._replace(edit_rate=max_edit_rate)
    for batch in pieces(batches, CHUNK_BYTES // 4, "ours"):
        passages = []
        columns = (
            batch.select(["chain", "ours", "theirs", "ours_from", "theirs_from"])
            .to_pydict()
            .values()
        )
        for row_index, values in enumerate(
            zip(_shared_ngram_positions(batch, density.gram), *columns)
        ):
            shared_starts, chain, *excerpts, offset, source_offset = values
            # A passage cannot extend beyond the outermost shared n-grams.
            low = chain[0][0] - offset
            high = chain[-1][0] + chain[-1][2] - offset
            if len(shared_starts):
                low = min(low, int(shared_starts[0]))
                high = max(high, int(shared_starts[-1]) + density.gram)
            if high - low < density.min_words:
                continue
            doc_words, source_words = (
                np.frombuffer(excerpt, _WORD_HASH_DTYPE).tolist()
                for excerpt in excerpts
            )
            if dense_only and not (
                _shares_enough_words(
                    doc_words, source_words, shared_starts, relaxed_density
                )
                and density.allows(shared_starts).any()
            ):
                continue
            doc_words, offset = doc_words[low:high], offset + low
            matches = [
                Match(start - offset, source_start - source_offset, length)
                for start, source_start, length in chain
            ]
            for start, end, source_start, source_end, edits in align_chain(
                matches, doc_words, source_words, max_edit_rate
            ):
                if end - start >= density.min_words:
                    spans = (
                        start + offset,
                        end + offset,
                        source_start + source_offset,
                        source_end + source_offset,
                    )
                    passages.append((row_index, *spans, edits))
        row_indices, *passage_columns = (
            np.array(passages, np.int32).reshape(-1, 1 + len(Passage._fields)).T
        )
        yield pa.record_batch(
            [*batch.select(_PAIR_COLUMNS).take(row_indices).columns, *passage_columns],
            [*_PAIR_COLUMNS, *Passage._fields],
        )
