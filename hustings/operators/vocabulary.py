"""Build a corpus vocabulary as a table of any size, and count terms against it.

``documents`` always have a ``terms`` column, as produced by ``hustings.functions.text.terms``.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.evaluation import with_expensive_column
from hustings.scale.joins import Lookup
from hustings.scale.lineage import materialize
from hustings.scale.ordering import number_rows

_COUNTS_TYPE = "array<struct<index: int, n: int>>"


def distinct_terms(documents: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` in the documents."""
    return documents.select(
        F.explode(F.array_distinct("terms")).alias("term")
    ).distinct()


def build_vocabulary(documents: DataFrame, keep: Column | None = None) -> DataFrame:
    """Return each term with its ``term_id``, total ``occurrences`` and document frequency (``texts``).

    IDs start at 0 in code point order. ``keep`` optionally filters on the terms and their counts before IDs are assigned.
    """
    # Prepend the distinct terms so that one pass counts both document frequency and occurrences.
    tokens = documents.select("terms", F.array_distinct("terms").alias("distinct"))
    tokens = tokens.select(
        F.size("distinct").alias("n_distinct"),
        F.posexplode(F.concat("distinct", "terms")),
    )
    is_occurrence = F.col("pos") >= F.col("n_distinct")
    counts = tokens.groupBy(F.col("col").alias("term"))
    counts = counts.agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("texts"),
    )
    numbered = number_rows(
        counts if keep is None else counts.where(keep), ["term"], "place"
    )
    return numbered.select(
        "term", (F.col("place") - 1).alias("term_id"), "occurrences", "texts"
    )


class TermTable:
    """A lookup table with one row per ``term``, to be applied to documents.

    A small enough table is broadcast to avoid a shuffle. Lookups then use an Arrow UDF, since Spark's own maps are
    searched linearly. A larger table is joined to the documents' exploded terms.

    No join is needed for a model that MLlib has already sent in full to every task. With ``by_hash``, the table is
    always broadcast, with 64-bit hashes in place of its terms.
    """

    def __init__(self, table: DataFrame, by_hash: bool = False):
        self._lookup = Lookup(table, ["term"])
        self.table = self._lookup.table
        self.size = self._lookup.row_count
        self._by_hash = by_hash
        self._is_joined = not (by_hash or self._lookup.fits_broadcast)

    def add_sums(self, documents: DataFrame, *weights: str) -> DataFrame:
        """Add ``known_terms``, the number of in-vocabulary tokens, and the sum of each ``weights`` column over them."""
        if self._is_joined:
            keyed, matches = self._joined(documents)
            totals = [
                F.count("*").alias("known_terms"),
                *[F.sum(name).alias(name) for name in weights],
            ]
            summed = keyed.join(
                matches.groupBy("_document").agg(*totals), "_document", "left"
            )
            return summed.fillna(0, ["known_terms", *weights]).drop("_document")

        broadcast_table = self._shared

        @F.arrow_udf(
            ", ".join(["known_terms bigint", *[f"{name} double" for name in weights]])
        )
        def sum_weights(terms: pa.Array) -> pa.Array:
            doc_indices, rows = _find(terms, broadcast_table.value)
            totals = [
                np.bincount(
                    doc_indices,
                    broadcast_table.value[name].to_numpy()[rows],
                    len(terms),
                )
                for name in weights
            ]
            columns = [
                np.bincount(doc_indices, minlength=len(terms)),
                *[total.astype(float) for total in totals],
            ]
            return pa.StructArray.from_arrays(columns, ["known_terms", *weights])

        return self._looked_up(documents, "_sums", sum_weights).select(
            *documents.columns, "_sums.*"
        )

    def width(self, limit: int) -> int:
        """Return the feature vector size. It must not exceed ``limit``, as MLlib holds full vectors in memory."""
        if self.size > limit:
            raise ValueError(
                f"a model of {self.size} terms exceeds max_features={limit}; raise it if memory allows"
            )
        return max(1, self.size)

    def add_counts(self, documents: DataFrame) -> DataFrame:
        """Add ``counts``: the ``term_id`` (``index``) and frequency (``n``) of each known term, sorted by ``index``."""
        if self._is_joined:
            keyed, matches = self._joined(documents)
            entries = matches.groupBy(
                "_document", F.col("term_id").alias("index")
            ).count()
            sorted_counts = F.sort_array(
                F.collect_list(F.struct("index", "count"))
            ).cast(_COUNTS_TYPE)
            counted = keyed.join(
                entries.groupBy("_document").agg(sorted_counts.alias("counts")),
                "_document",
                "left",
            )
            return counted.withColumn("counts", F.coalesce("counts", F.array())).drop(
                "_document"
            )

        broadcast_table = self._shared
        width = max(1, self.size)

        @F.arrow_udf(_COUNTS_TYPE)
        def count_known_terms(terms: pa.Array) -> pa.Array:
            doc_indices, rows = _find(terms, broadcast_table.value)
            keys, n = np.unique(
                doc_indices * width + broadcast_table.value["term_id"].to_numpy()[rows],
                return_counts=True,
            )
            doc_indices, term_ids = np.divmod(keys, width)
            entries = pa.StructArray.from_arrays(
                [term_ids.astype(np.int32), n.astype(np.int32)], ["index", "n"]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(terms) + 1)), entries
            )

        return self._looked_up(documents, "counts", count_known_terms)

    def _looked_up(
        self,
        documents: DataFrame,
        output_col: str,
        lookup_udf: Callable[[Column | str], Column],
    ) -> DataFrame:
        if not self._by_hash:
            return documents.withColumn(output_col, lookup_udf("terms"))
        # Spark interprets a higher-order function's whole input expression. A separate terms column still gets codegen.
        hashes = F.transform("terms", lambda term: F.xxhash64(term))
        return with_expensive_column(documents, "terms", F.col("terms")).withColumn(
            output_col, lookup_udf(hashes)
        )

    @cached_property
    def _shared(self) -> Broadcast:
        table = (
            self.table.withColumn("term", F.xxhash64("term"))
            if self._by_hash
            else self.table
        )
        return table.sparkSession.sparkContext.broadcast(
            table.toArrow().to_pandas().set_index("term")
        )

    def _joined(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        keyed = materialize(
            documents.withColumn("_document", F.monotonically_increasing_id())
        )
        return keyed, self._lookup.attach(
            keyed.select("_document", F.explode("terms").alias("term"))
        )


def _find(terms: pa.Array, table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and table row index of each in-vocabulary token in a batch of documents."""
    tokens = terms.flatten().dictionary_encode()
    rows = table.index.get_indexer(tokens.dictionary.to_numpy(zero_copy_only=False))[
        tokens.indices.to_numpy()
    ]
    doc_indices = np.repeat(
        np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy()
    )
    return doc_indices[rows >= 0], rows[rows >= 0]


def sparse_vector(width: int) -> Column:
    """Convert a document's ``counts`` to an MLlib sparse vector."""

    @F.arrow_udf(VectorUDT())
    def to_vector(counts: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(counts.value_lengths().to_numpy())])
        indices, n = counts.flatten().flatten()
        fields = {
            "type": np.zeros(len(counts), np.int8),
            "size": np.full(len(counts), width, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, n.cast(pa.float64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return to_vector("counts")


def count_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document and vocabulary term in it, with the ``term_id`` and term frequency ``n``.

    Terms are counted within each row, as run lengths of the sorted terms, so counting needs no aggregation or shuffle.
    """
    other_cols = [name for name in documents.columns if name != "terms"]
    sorted_terms = F.array_join(F.sort_array("terms"), " ")
    term_runs = F.regexp_extract_all(sorted_terms, F.lit(r"(\S++)(?: \1(?!\S))*+"), 0)
    runs = documents.select(*other_cols, F.explode(term_runs).alias("run"))
    term = F.substring_index("run", " ", 1)
    n = ((F.octet_length("run") + 1) / (F.octet_length(term) + 1)).cast("int")
    counts = runs.select(*other_cols, term.alias("term"), n.alias("n"))
    term_ids = Lookup(vocabulary.select("term", "term_id"), ["term"])
    # A shuffle join reads its input twice, so materialise it to tokenise only once.
    return term_ids.attach(
        counts if term_ids.fits_broadcast else materialize(counts)
    ).select(*other_cols, "term_id", "term", "n")


def compute_vocabulary_coverage(
    documents: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count the out-of-vocabulary tokens, and the posts with no ``vocabulary`` terms, per ``community``."""
    counted = TermTable(vocabulary.select("term")).add_sums(
        documents.select("community", "terms")
    )
    token_count = F.sum(F.size("terms"))
    unknown_count = F.sum(F.size("terms") - F.col("known_terms"))
    return counted.groupBy("community").agg(
        F.count("*").alias("posts"),
        token_count.alias("terms"),
        unknown_count.alias("unknown_terms"),
        F.try_divide(unknown_count, token_count).alias("unknown_share"),
        F.count_if(F.col("known_terms") == 0).alias("blind_posts"),
    )
