"""Resample the sources of a corpus to target weights, using hash thresholds instead of a sort.

If a source's target is 2.4 times its size, every document is emitted twice, and those whose hash is below a threshold
are emitted a third time. The threshold is chosen so that they hold 0.4 of the source's words. It is found by histogram
refinement: each pass sums word counts by hash bucket, and the next subdivides only the bucket where the budget ran out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.corpus import (
    KEY_COLUMNS,
    WORD,
    InputTable,
    count_matches,
    doc_id,
    stored,
    with_key,
)
from hustings.scale.joins import Lookup
from hustings.scale.ordering import number_rows, running_sum, add_running_aggregates

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name (zero if unlisted), or a sequence assigned round-robin to sources in code point order."""

WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3
HASH_BITS = 60
BUCKET_BITS = 12


def plan_mix(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each input row.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. A source's
    ``taken`` words differ from its ``target`` by at most half a document. Mixes with the same ``seed`` are nested: a
    larger budget includes every copy that a smaller one does.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0. Duplicate rows each
    count and are sampled together. Null ids, empty tables and extra columns follow the package conventions.
    """
    doc_sizes = _sizes(docs, seed)
    plan = (
        _compute_quotas(doc_sizes, weights, budget, max_epochs)
        .attach(doc_sizes)
        .withColumn("copies", _copy_count())
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per copy with a 1-based ``epoch``."""
    input_table = InputTable(docs, "doc_id", "text", "source")
    joined = _compute_quotas(_sizes(docs, seed), weights, budget, max_epochs).attach(
        _with_hash(input_table.rows, seed)
    )
    epochs = F.when(_copy_count() > 0, F.sequence(F.lit(1), _copy_count()))
    return input_table.restore(joined.withColumn("epoch", F.explode(epochs)), "epoch")


def _with_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Add the document ``hash`` and ``pool``, a non-null join key for the source that sorts the null source last."""
    source_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("null")
    )
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *KEY_COLUMNS), 64 - HASH_BITS
    )
    return with_key(docs).withColumns({"pool": source_key, "hash": doc_hash})


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    hashed_docs = _with_hash(docs.select("doc_id", "text", "source"), seed)
    return stored(
        hashed_docs.select(
            doc_id(),
            "source",
            "pool",
            "hash",
            count_matches("text", WORD).alias("size"),
        )
    )


def _copy_count() -> Column:
    return (F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``pool`` with its ``source_size`` and ``target``: its weight times a common scale, up to its cap.

    This is water-filling: sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order
    and allocating the remaining budget never overestimates the scale, and the correct prefix gives the maximum.
    """
    sources = doc_sizes.groupBy("pool", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_weight(sources, weights).withColumn(
        "cap", F.col("source_size") * max_epochs
    )
    prefix_sums = {
        "caps_before": running_sum("cap"),
        "weights_before": running_sum("weight"),
    }
    order = [F.try_divide("cap", "weight").asc_nulls_last(), "pool"]
    sources = stored(
        add_running_aggregates(sources, [], order, prefix_sums, inclusive=False).fillna(
            0, list(prefix_sums)
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    scale = F.try_divide(
        budget * F.lit(total_words) - F.col("caps_before"),
        F.lit(total_weight) - F.col("weights_before"),
    )
    max_scale = sources.filter(F.col("weight") > 0).agg(F.max(scale)).first()[0] or 0.0
    return sources.select(
        "pool",
        "source_size",
        F.least("cap", F.col("weight") * max_scale).alias("target"),
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = ((F.col("turn") - 1) % len(values)).cast("int")
    return number_rows(sources, ["pool"], "turn").withColumn(
        "weight", F.lit(values)[weight_index]
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> Lookup:
    """Return each ``pool`` with its target, full ``epochs`` and the hash ``threshold`` below which a copy is added."""
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    initial_columns = {
        "epochs": full_epochs,
        "threshold": F.lit(0).cast("bigint"),
        "missing": remaining_words,
    }
    quotas = Lookup(
        _compute_targets(doc_sizes, weights, budget, max_epochs).withColumns(
            initial_columns
        ),
        ["pool"],
    )
    for low_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if quotas.table.filter(F.col("missing") > 0).isEmpty():
            break
        quotas = Lookup(_refine_thresholds(quotas, doc_sizes, low_bits), ["pool"])
    return quotas


def _refine_thresholds(
    quotas: Lookup, doc_sizes: DataFrame, low_bits: int
) -> DataFrame:
    """Advance each threshold to the start of the bucket where the cumulative word count reaches ``missing``.

    Each bucket spans ``2**low_bits`` hash values. If that bucket holds a single distinct hash, the search ends for the
    source, and the bucket is included if that brings the total closer to the target.
    """
    bucket = F.shiftright(F.col("hash") - F.col("threshold"), low_bits)
    histogram = (
        quotas.attach(doc_sizes)
        .filter(
            (F.col("missing") > 0)
            & (F.col("size") > 0)
            & bucket.between(0, 2**BUCKET_BITS - 1)
        )
        .groupBy("pool", "missing", bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            (F.min("hash") == F.max("hash")).alias("single"),
        )
    )
    cumulative_words = F.sum("words").over(Window.partitionBy("pool").orderBy("bucket"))
    boundary_buckets = (
        histogram.withColumn(
            "rest", F.col("missing") - (cumulative_words - F.col("words"))
        )
        .filter((F.col("rest") > 0) & (F.col("rest") <= F.col("words")))
        .drop("missing")
    )
    include_bucket = F.col("single") & (2 * F.col("rest") >= F.col("words"))
    updates = {
        "threshold": F.col("threshold")
        + F.zeroifnull(
            F.shiftleft(F.col("bucket") + include_bucket.cast("int"), low_bits)
        ),
        "missing": F.when(~F.col("single"), F.col("rest")).otherwise(0.0),
    }
    return (
        quotas.table.join(boundary_buckets, "pool", "left")
        .withColumns(updates)
        .select(*quotas.table.columns)
    )
