"""Approximate aggregations using bounded-size sketches that can be merged across tasks, days and batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.times import utc_date
from hustings.operators.links import with_domain
from hustings.scale.ordering import top_k

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
REACH_PRECISION = 14
REACH_MEASURES = {"posts": "post_id", "communities": "community", "links": "url"}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# With 200 counters, an estimate undercounts by less than 0.5% of the total. A 1.5% threshold therefore
# includes every domain above 2% and none below 1.5%.
HEAVY_HITTER_COUNTERS = 200
HEAVY_HITTER_MIN_SHARE = 0.015


def build_daily_reach_sketches(mentions: DataFrame) -> DataFrame:
    """Count deliveries and build HyperLogLog sketches of posts, communities and links per entity and day."""
    # Hash values first because the sketch would otherwise ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), REACH_PRECISION
        ).alias(name)
        for name, column in REACH_MEASURES.items()
    ]
    daily_groups = mentions.groupBy("entity", utc_date("created_at").alias("post_date"))
    return daily_groups.agg(F.count("*").alias("deliveries"), *sketches)


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per entity and day, plus a rollup across all days with a null ``post_date``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in REACH_MEASURES
    ]
    grouped = sketches.groupingSets(
        [["entity", "post_date"], ["entity"]], "entity", "post_date"
    )
    return grouped.agg(F.sum("deliveries").alias("deliveries"), *estimates)


def estimate_engagement_quantiles(mentions: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of upvotes and comments per entity."""
    metrics = mentions.select(
        "entity",
        F.col("score").alias("upvotes"),
        F.col("num_comments").alias("comments"),
    )
    values = metrics.unpivot(
        "entity", ["upvotes", "comments"], "metric", "value"
    ).filter(F.col("value").isNotNull())
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return values.groupBy("entity", "metric").agg(
        F.count("*").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def to_domain_counters(mentions: DataFrame) -> DataFrame:
    """Emit two counts of 1 per mention with a link: one for its domain and one (null domain) for the entity total."""
    link_mentions = with_domain(mentions).filter(F.col("domain").isNotNull())
    domain_key = F.explode(F.array("domain", F.lit(None))).alias("domain")
    return link_mentions.select("entity", domain_key, F.lit(1).alias("estimate"))


def merge_domain_counters(
    counters: DataFrame, capacity: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Sum counters and keep at most ``capacity`` domains per entity by subtracting the next largest count from each.

    This is the Misra-Gries merge operation (Agarwal et al., "Mergeable Summaries", 2012). Regardless of merge
    order, a domain is undercounted by at most the entity's total divided by ``capacity + 1``.
    """
    summed = counters.groupBy("entity", "domain").agg(
        F.sum("estimate").alias("estimate")
    )
    has_domain = F.col("domain").isNotNull()
    cutoff_rank = capacity + 2
    top_counters = top_k(
        summed, ["entity"], [has_domain, F.desc("estimate"), "domain"], cutoff_rank
    )
    decrement = F.max(
        F.when(F.col("position") == cutoff_rank, F.col("estimate")).otherwise(0)
    )
    new_estimate = F.col("estimate") - F.when(
        has_domain, decrement.over(Window.partitionBy("entity"))
    ).otherwise(0)
    return top_counters.select(
        "entity", "domain", new_estimate.alias("estimate")
    ).filter(F.col("estimate") > 0)


def heavy_domains(
    counters: DataFrame, share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the heavy hitters: domains whose estimate is at least ``share`` of the entity's exact ``total``."""
    with_totals = counters.withColumn(
        "total", F.max("estimate").over(Window.partitionBy("entity"))
    )
    return with_totals.filter(
        F.col("domain").isNotNull() & (F.col("estimate") >= share * F.col("total"))
    )
