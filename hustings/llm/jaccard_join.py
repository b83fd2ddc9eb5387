"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root and prune nothing there. The corpus is
therefore first partitioned into bounded cells, using steps that never lose a similar pair:

1. Identical sets are deduplicated into one node.
2. A set is pruned if it contains too many shingles that appear in no other set.
3. With shingles ordered by ascending frequency, similar sets share a shingle in their prefixes (the prefix filter of
   Chaudhuri et al., 2006). A set is routed to the leader of each prefix shingle: the smallest node containing it.
4. Each leader's group is split into tiles, and a cell is a pair of tiles. Sets so close to a common core that they
   must all be similar form a clique, which is linked and counted without pairwise comparison.

Each cell builds the trees for its tiles and traverses them together. It returns link counts and a spanning forest,
so the pairs in a large group are never materialized as rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    InputTable,
    doc_id,
    select_keyed_texts,
    stored,
    with_key,
)
from hustings.llm.signature_tree import Level, build_bitmaps, similar_pairs
from hustings.llm.words import (
    TokenizedTexts,
    to_list_array,
    beside,
    mix,
    counts_to_offsets,
    pieces,
    run_start_mask,
    expand_group_indices,
)
from hustings.scale.graphs import contract_to_stars, connected_components
from hustings.scale.joins import Lookup, salted_join
from hustings.scale.ordering import first_per_group

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of sets per tile. Each set counts as max(1, size / SHINGLES_PER_SET) sets.
TILE_SETS = 256
SHINGLES_PER_SET = 2048

_SET_KEY_COLUMNS = ("set_id", "set_check")
_SHINGLE_SET_SCHEMA = (
    "size bigint, set_id bigint, set_check bigint, shingles array<bigint>"
)


class SimilarDocuments:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on whitespace and ASCII-lowercased. A text with fewer than ``width`` words is a single shingle;
    a null or blank text has no shingles and matches nothing. The threshold is inclusive. Shingles are compared by
    64-bit hashes and whole sets by 128-bit hashes. Null ids, long texts, duplicate rows, empty tables and extra
    columns follow the package conventions.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        tile_sets: int = TILE_SETS,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._docs = docs
        self._width = width
        self._tile_sets = tile_sets
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        # Sampling 1.5 times the fraction of shingles that a similar set may lack is enough to prune most sets.
        sampled_sets = stored(
            self._shingle_sets(select_keyed_texts(docs), share=1.5 * (1 - threshold))
        )
        classes = stored(self._classes(sampled_sets))
        candidates = Lookup(
            classes.filter("may_link").select("first.*", "node", "copies"), KEY_COLUMNS
        ).attach(select_keyed_texts(docs))
        sets = self._shingle_sets(candidates, share=1.0).select(
            "node", "copies", "size", "shingles"
        )
        sets = stored(first_per_group(sets, ["node"], ["size"]))
        routes = stored(self._routes(sets))
        links = stored(
            self._compare(self._cells(routes), sets).unionByName(
                _build_clique_edges(routes)
            )
        )
        self._members = Lookup(
            _find_connected_components(classes, links), _SET_KEY_COLUMNS
        ).attach(sampled_sets.drop("shingles"), "left")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, including its own. ``n_links`` counts
        the other documents that the row is directly similar to.
        """
        members = self._members.withColumn("least", F.coalesce("least._doc", "_doc"))
        output_columns = [
            F.col("size").alias("n_shingles"),
            doc_id("least").alias("component_id"),
        ]
        return members.select(
            doc_id(), *output_columns, F.zeroifnull("links").alias("n_links")
        )

    def one_of_each(self) -> DataFrame:
        """Return the first row of ``docs`` in each component, unchanged. Duplicate rows are returned only once."""
        input_table = InputTable(self._docs, "doc_id", "text")
        is_first = F.coalesce(F.col("least") == F.struct(*KEY_COLUMNS), F.lit(True))
        key_counts = self._members.groupBy(
            *KEY_COLUMNS, is_first.alias("is_first")
        ).count()
        duplicates = Lookup(
            key_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count"),
            KEY_COLUMNS,
        )
        flagged = duplicates.attach(with_key(input_table.rows), "left")
        deduplicated = flagged.filter(F.col("is_first").isNull())
        if not duplicates.table.filter("is_first").isEmpty():
            row_hash = F.xxhash64(F.struct(*input_table.rows.columns).cast("string"))
            deduplicated = deduplicated.unionByName(
                first_per_group(flagged.filter("is_first"), KEY_COLUMNS, [row_hash])
            )
        return input_table.restore(deduplicated)

    def _reaches(self, overlap: Column, size: Column) -> Column:
        return overlap * self._threshold.denominator >= size * self._threshold.numerator

    def _shingle_sets(self, texts: DataFrame, share: float) -> DataFrame:
        extra_fields = [
            f"{name} bigint"
            for name in texts.columns
            if name not in (*KEY_COLUMNS, "text")
        ]
        schema = ", ".join([KEY_SCHEMA, *extra_fields, _SHINGLE_SET_SCHEMA])
        return texts.mapInArrow(
            partial(_shingle_batches, width=self._width, share=share), schema
        )

    def _classes(self, sampled_sets: DataFrame) -> DataFrame:
        """Return each distinct non-empty set with its ``node``, ``first`` document, ``copies`` and ``may_link`` flag."""
        unshared_counts = (
            sampled_sets.select("set_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder"))
            .filter(F.col("set_id") == F.col("last_holder"))
            .groupBy("set_id")
            .count()
        )
        return (
            sampled_sets.filter(F.col("size") > 0)
            .groupBy(*_SET_KEY_COLUMNS, "size")
            .agg(
                F.min(F.struct(*KEY_COLUMNS)).alias("first"),
                F.count_distinct(*KEY_COLUMNS).alias("copies"),
            )
            .join(unshared_counts, "set_id", "left")
            .withColumn(
                "may_link",
                self._reaches(F.col("size") - F.zeroifnull("count"), F.col("size")),
            )
            .select(
                *_SET_KEY_COLUMNS,
                "first",
                "copies",
                "may_link",
                F.monotonically_increasing_id().alias("node"),
            )
        )

    def _routes(self, sets: DataFrame) -> DataFrame:
        """Return each node with the sorted ``leaders`` of its prefix shingles and its ``clique``, if any.

        A leader's core consists of its shingles that appear in more than ``tile_sets`` sets. Two sets containing a and
        b of the c core shingles overlap in at least a + b - c, so each can be tested independently for half the bound.
        """
        postings = sets.select("node", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("leader")
        )
        shared_shingles = stored(shingle_stats.filter(F.col("holders") > 1))
        in_core = F.col("holders") > self._tile_sets
        core_sizes = Lookup(
            shared_shingles.filter(in_core)
            .groupBy("leader")
            .agg(F.count("*").alias("core")),
            ["leader"],
        )
        counts = (
            salted_join(postings, shared_shingles, ["shingle"])
            .groupBy("node", "holders", "leader")
            .count()
        )
        counts = core_sizes.attach(counts, "left").join(
            sets.select("node", "copies", "size").hint("merge"), "node"
        )

        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("leader")
        )
        core_overlap = F.sum(F.when(in_core, F.col("count"))).over(
            Window.partitionBy("node", "leader")
        )
        min_overlap = 2 * core_overlap - F.col("core")
        flag_columns = {
            "in_prefix": self._reaches(
                F.sum("count").over(frequency_window), F.col("size")
            ),
            "in_clique": self._reaches(min_overlap, 2 * F.col("size") - min_overlap),
        }
        leaders = F.sort_array(
            F.collect_set(F.when(F.col("in_prefix"), F.col("leader")))
        ).alias("leaders")
        clique = F.min(F.when(F.col("in_clique"), F.col("leader"))).alias("clique")
        return (
            counts.withColumns(flag_columns)
            .groupBy("node", "copies", "size")
            .agg(leaders, clique)
        )

    def _cells(self, routes: DataFrame) -> DataFrame:
        """Return each node's tile assignments (``seats``): the ``leader``, ``tile``, ``partners`` count and ``met`` list.

        ``met`` lists the node's smaller leaders and its clique; pairs that share one of these are handled there. The
        largest subgroup (``party``) of such sets in a group fills the last tiles, which are not paired with each other.
        """
        smaller_leaders = F.filter("leaders", lambda leader: leader < F.col("leader"))
        prior_groups = F.array_compact(
            F.array_append(smaller_leaders, -1 - F.col("clique"))
        )
        members = routes.withColumn("leader", F.explode("leaders")).withColumn(
            "met", prior_groups
        )
        members = members.withColumn("party", F.get("met", 0))

        capacity = self._tile_sets * SHINGLES_PER_SET
        subgroups = members.groupBy("leader", "party").agg(
            F.sum(F.greatest("size", F.lit(SHINGLES_PER_SET))).alias("load"),
            F.count("*").alias("sets"),
        )
        largest = F.max(
            F.when(F.col("party").isNotNull(), F.struct("load", "party"))
        ).alias("largest")
        groups = subgroups.groupBy("leader").agg(
            F.sum("load").alias("load"), F.sum("sets").alias("sets"), largest
        )
        groups = groups.filter(
            (F.col("sets") > 1) & ~F.col("load").eqNullSafe(F.col("largest.load"))
        )
        closed_subgroup = F.when(F.col("load") > capacity, F.col("largest"))
        tile_layout = groups.select(
            "leader",
            closed_subgroup["party"].alias("closed_party"),
            F.ceil(F.zeroifnull(closed_subgroup["load"]) / capacity).alias("closed"),
            F.ceil(
                (F.col("load") - F.zeroifnull(closed_subgroup["load"])) / capacity
            ).alias("open"),
        )

        is_closed = F.col("party") == F.col("closed_party")
        node_hash = F.xxhash64("node")
        tile = F.when(is_closed, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
            F.pmod(node_hash, "open")
        )
        n_partners = F.when(is_closed, F.col("open")).otherwise(
            F.col("open") + F.col("closed")
        )
        assignment = F.struct(
            "leader", tile.alias("tile"), n_partners.alias("partners"), "met"
        )
        return (
            Lookup(tile_layout, ["leader"])
            .attach(members)
            .groupBy("node")
            .agg(F.collect_list(assignment).alias("seats"))
        )

    def _compare(self, cells: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges: ``node``, a ``neighbour`` in its component and a partial count of ``links`` to other sets' documents."""
        cell_members = (
            sets.join(cells.hint("merge"), "node")
            .select(*sets.columns, F.inline("seats"))
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
            )
            .withColumns(
                {
                    "low": F.least("tile", "partner"),
                    "high": F.greatest("tile", "partner"),
                }
            )
        )
        threshold = self._threshold

        def compare(cell: pa.Table) -> pa.Table:
            return _compare_cell(cell, threshold)

        schema = "node bigint, neighbour bigint, links bigint"
        return cell_members.groupBy("leader", "low", "high").applyInArrow(
            compare, schema
        )


def _build_clique_edges(routes: DataFrame) -> DataFrame:
    members = routes.filter(F.col("clique").isNotNull())
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return (
        Lookup(cliques, ["clique"])
        .attach(members)
        .select("node", "neighbour", link_count)
    )


def _find_connected_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component's smallest document key (``least``) and ``links`` count for each duplicated or linked set."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = stored(
        classes.join(
            link_counts.join(connected_components(links), "node"), "node", "left"
        )
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("links") > 0)
        .select(
            *_SET_KEY_COLUMNS,
            "first",
            "links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = Lookup(
        linked_sets.groupBy("component").agg(F.min("first").alias("least")),
        ["component"],
    )
    return representatives.attach(linked_sets).select(
        *_SET_KEY_COLUMNS, "least", "links"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set size and fingerprint, plus its shingles in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for chunk in pieces(batches):
        shingles, row_indices = _distinct_shingles(TokenizedTexts(chunk["text"]), width)
        hash_sums = np.zeros((2, len(chunk)), np.uint64)
        np.add.at(hash_sums[0], row_indices, shingles)
        np.add.at(hash_sums[1], row_indices, mix(shingles))
        set_id, set_check = hash_sums.view(np.int64)
        is_sampled = shingles <= max_hash
        shingle_lists = to_list_array(
            shingles[is_sampled].view(np.int64),
            np.bincount(row_indices[is_sampled], minlength=len(chunk)),
        )
        size = np.bincount(row_indices, minlength=len(chunk))
        yield beside(
            chunk, size=size, set_id=set_id, set_check=set_check, shingles=shingle_lists
        )


def _distinct_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.window_hashes(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_indices, positions = expand_group_indices(words.counts[short_rows])
    starts = words.offsets[short_rows]
    hashes[starts] = 0
    np.add.at(
        hashes,
        starts[short_indices],
        mix(
            words.hashes[starts[short_indices] + positions]
            + positions.astype(np.uint64)
        ),
    )

    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    row_indices, positions = expand_group_indices(shingle_counts)
    shingles = hashes[words.offsets[row_indices] + positions]
    for row_shingles in np.split(shingles, counts_to_offsets(shingle_counts)[1:-1]):
        row_shingles.sort()
    is_first = run_start_mask(shingles) | (positions == 0)
    return shingles[is_first], row_indices[is_first]


def _compare_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    node, copies, size, tile = (
        cell[name].to_numpy() for name in ("node", "copies", "size", "tile")
    )
    bitmaps, prior_groups = (
        build_bitmaps(cell[name].combine_chunks()) for name in ("shingles", "met")
    )
    # Similar sets tend to have the same first shared shingle, so this sort clusters them in the same subtrees.
    first_word = (bitmaps != 0).argmax(axis=1)
    order = np.lexsort((size, bitmaps[np.arange(len(node)), first_word], first_word))
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left_rows = order[tile[order] == low]
    right_rows = order[tile[order] == high]
    left = Level(bitmaps[left_rows], size[left_rows], size[left_rows])
    right = (
        left
        if low == high
        else Level(bitmaps[right_rows], size[right_rows], size[right_rows])
    )

    link_counts = np.zeros(len(node), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    for left_matches, right_matches in similar_pairs(left, right, threshold):
        pairs = np.stack([left_rows[left_matches], right_rows[right_matches]])
        pairs = pairs[:, ~(prior_groups[pairs[0]] & prior_groups[pairs[1]]).any(axis=1)]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        edges.append(pairs)
    stars = contract_to_stars(
        pa.table(list(np.concatenate(edges, axis=1)), ["node", "neighbour"])
    )
    neighbour = node.copy()
    neighbour[stars["node"].to_numpy()] = node[stars["neighbour"].to_numpy()]
    return pa.table(
        {"node": node, "neighbour": neighbour, "links": link_counts}
    ).filter(link_counts > 0)
