"""Chaining and alignment of the seed matches between two documents."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Gap penalty for each word a chain skips in either document; a matched word scores 1.
GAP_COST = 0.05
# Maximum consecutive edits without a score improvement before alignment stops, both in gaps and when extending ends.
X_DROP = 16

# Scanning up to this many words is cheaper than running an alignment until the X-drop cutoff.
_MAX_LOOKAHEAD_WORDS = 4 * X_DROP**2


class Match(NamedTuple):
    """A run of identical words beginning at ``start`` in one document and ``source_start`` in the other."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Aligned spans of two documents, with the number of word insertions, deletions and substitutions between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(value, index)`` entries in logarithmic time."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, idx: int, entry: tuple[float, int]) -> None:
        idx += 1
        while idx < len(self._nodes):
            self._nodes[idx] = max(self._nodes[idx], entry)
            idx += idx & -idx

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self.NOTHING
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into matches. Seeds must be sorted by start."""
    matches: list[list[int]] = []
    last_by_diagonal: dict[int, list[int]] = {}
    for start, source_start, length in seeds:
        match = last_by_diagonal.get(start - source_start)
        if match and start <= match[0] + match[2]:
            match[2] = max(match[2], start + length - match[0])
        else:
            last_by_diagonal[start - source_start] = match = [
                start,
                source_start,
                length,
            ]
            matches.append(match)
    return [Match(*match) for match in matches]


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float = GAP_COST
) -> Iterator[list[Match]]:
    """Partition matches, which must be sorted by start, into collinear chains. Yield the highest-scoring chain first.

    A sweep over one document inserts each match into the tree once it has ended, keyed by its end in the other. The
    gap cost separates into one term for each of the two matches, so the best predecessor is a prefix maximum
    (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005).
    """
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda idx: -matches[idx].start - matches[idx].length
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while (
            pending
            and matches[pending[-1]].start + matches[pending[-1]].length <= match.start
        ):
            idx = pending.pop()
            start, source_start, length = matches[idx]
            value = scores[idx] + gap_cost * (start + source_start + 2 * length)
            tree.offer(bisect_left(source_ends, source_start + length), (value, idx))
        value, idx = tree.best(bisect_right(source_ends, match.source_start))
        gain = value - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else None)

    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def min_anchor_words(max_edit_rate: float) -> int:
    """Return the number of matching words required at each end of a passage: the fewest that offset one edit."""
    return math.ceil(1 / max_edit_rate) - 1


def align_chain(
    chain: Sequence[Match], ours: list[int], theirs: list[int], max_edit_rate: float
) -> Iterator[Passage]:
    """Align the words between and around a chain's matches, splitting the chain where a gap needs too many edits."""
    edit_cost = 1 / max_edit_rate

    def extend_passage(core: Passage) -> Passage:
        start, end, source_start, source_end, edits = core
        slack = end - start - edit_cost * edits
        left_extensions = _reaches(
            ours, theirs, start - 1, source_start - 1, -1, max_edit_rate
        )
        right_extensions = _reaches(ours, theirs, end, source_end, 1, max_edit_rate)
        *_, left, right = max(
            (
                min(left[:2]) + min(right[:2]) - left[2] - right[2],
                -left[2] - right[2],
                left,
                right,
            )
            for left in left_extensions
            for right in right_extensions
            if edit_cost * (left[2] + right[2]) <= max(slack, 0) + left[0] + right[0]
        )
        return Passage(
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
            edits + left[2] + right[2],
        )

    core = None
    for start, source_start, length in chain:
        anchor = Passage(start, start + length, source_start, source_start + length, 0)
        if core:
            gap_edits = _edit_distance(
                ours[core.end : start],
                theirs[core.source_end : source_start],
                edit_cost,
            )
            if gap_edits is not None and core.edits + gap_edits <= max_edit_rate * (
                anchor.end - core.start
            ):
                core = core._replace(
                    end=anchor.end,
                    source_end=anchor.source_end,
                    edits=core.edits + gap_edits,
                )
                continue
            yield extend_passage(core)
        core = anchor
    yield extend_passage(core)


def _edit_distance(ours: list[int], theirs: list[int], edit_cost: float) -> int | None:
    """Return the word-level edit distance, or None if a long dissimilar region triggers the X-drop cutoff."""
    for offset, source_offset, edits in _wavefront(ours, theirs, 0, 0, 1, edit_cost):
        if offset == len(ours) and source_offset == len(theirs):
            return edits
    return None


def _reaches(
    ours: list[int],
    theirs: list[int],
    at: int,
    source_at: int,
    step: int,
    max_edit_rate: float,
) -> list[tuple[int, int, int]]:
    """Return candidate passage extensions in one direction as ``(offset, source_offset, edits)``, shortest first."""
    points = _wavefront(ours, theirs, at, source_at, step, 1 / max_edit_rate)
    extensions = [next(points)]
    anchor_length = min_anchor_words(max_edit_rate)
    max_offset = _max_extension(ours, theirs, at, source_at, step, anchor_length)
    for offset, source_offset, edits in points:
        if extensions[-1][0] >= max_offset:
            break
        if (
            offset > extensions[-1][0]
            and offset >= anchor_length
            and source_offset >= anchor_length
        ):
            for lookback in range(1, anchor_length + 1):
                if (
                    ours[at + step * (offset - lookback)]
                    != theirs[source_at + step * (source_offset - lookback)]
                ):
                    break
            else:
                extensions.append((offset, source_offset, edits))
    return extensions


def _max_extension(
    ours: list[int], theirs: list[int], at: int, source_at: int, step: int, n: int
) -> int:
    """Return an offset in one direction beyond which ``ours`` shares no n-gram with ``theirs`` in that direction."""
    remaining, source_remaining = (
        (len(ours) - at, len(theirs) - source_at)
        if step > 0
        else (at + 1, source_at + 1)
    )
    if min(remaining, source_remaining) < n:
        return 0
    if remaining + source_remaining > _MAX_LOOKAHEAD_WORDS:
        return remaining
    tails = ours[at::step], theirs[source_at::step]
    ngrams, source_ngrams = (
        zip(*(words[shift:] for shift in range(n))) for words in tails
    )
    ngram_ends = dict(zip(ngrams, range(n, remaining + 1)))
    return max(map(ngram_ends.get, ngram_ends.keys() & source_ngrams), default=0)


def _wavefront(
    ours: list[int],
    theirs: list[int],
    at: int,
    source_at: int,
    step: int,
    edit_cost: float,
) -> Iterator[tuple[int, int, int]]:
    """Yield each diagonal's furthest-reaching point after 0, 1, 2... edits (Ukkonen, 1985), until the X-drop cutoff."""
    remaining, source_remaining = (
        (len(ours) - at, len(theirs) - source_at)
        if step > 0
        else (at + 1, source_at + 1)
    )
    front = {0: 0}
    edits = 0
    best_score = 0.0
    edits_at_best = 0
    while front and edits - edits_at_best <= X_DROP:
        next_front: dict[int, int] = {}
        get_next_offset = next_front.get
        cost = edit_cost * edits
        # This loop dominates the search time, so the three edit operations are unrolled.
        for diagonal, offset in front.items():
            source_limit = source_remaining - diagonal
            limit = remaining if remaining < source_limit else source_limit
            while (
                offset < limit
                and ours[at + step * offset]
                == theirs[source_at + step * (offset + diagonal)]
            ):
                offset += 1
            yield offset, offset + diagonal, edits
            if (
                score := (offset + diagonal if diagonal < 0 else offset) - cost
            ) > best_score:
                best_score, edits_at_best = score, edits
            if offset < limit and get_next_offset(diagonal, -1) <= offset:
                next_front[diagonal] = offset + 1
            if offset < remaining and get_next_offset(diagonal - 1, -1) <= offset:
                next_front[diagonal - 1] = offset + 1
            if offset < source_limit and get_next_offset(diagonal + 1, -1) < offset:
                next_front[diagonal + 1] = offset
        front, edits = next_front, edits + 1
