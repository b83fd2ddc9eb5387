"""Test the skew-safe primitives against simple single-machine reference implementations."""

import random
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from hustings.scale.joins import BROADCAST_BYTES_SETTING, Lookup
from hustings.scale.lineage import materialize_with_metrics, get_shared_dir
from hustings.scale.ordering import (
    number_rows,
    order_statistics,
    running_max,
    running_sum,
    add_running_aggregates,
)
from hustings.session import configured
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows

GROUP_SIZES = {"hot": 300, None: 120, "small": 2, "single": 1}
VALUES = {
    key: random.Random(size).choices([None, -3, 0, 1, 8, 20], k=size)
    for key, size in GROUP_SIZES.items()
}


@pytest.fixture
def skewed(spark):
    rows = [
        (key, position, value)
        for key, values in VALUES.items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "key string, place int, value bigint"
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(skewed, either_scale, inclusive):
    expected = []
    for key, values in VALUES.items():
        for position, value in enumerate(values):
            prefix = [x for x in values[: position + inclusive] if x is not None]
            expected.append(
                (
                    key,
                    position,
                    value,
                    sum(prefix) if prefix else None,
                    max(prefix, default=None),
                )
            )
    aggregates = {"total": running_sum("value"), "peak": running_max("value")}
    assert_same_rows(
        add_running_aggregates(skewed, ["key"], ["place"], aggregates, inclusive),
        expected,
    )


def test_duplicate_rows_are_numbered_consecutively(spark, either_scale):
    duplicates = spark.range(0, 500, 1, 5).select((F.col("id") < 400).alias("same"))
    assert_same_rows(
        number_rows(duplicates, [F.desc("same")], "place"),
        [(i <= 400, i) for i in range(1, 501)],
    )


def test_order_statistics(skewed, either_scale):
    ranks = {
        "lowest": lambda n: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "highest": lambda n: n,
    }
    ordered = {
        key: sorted(value for value in values if value is not None)
        for key, values in VALUES.items()
    }
    expected = [
        (key, group[0], group[(len(group) - 1) // 2], group[-1])
        for key, group in ordered.items()
        if group
    ]
    histogram = skewed.groupBy("key", "value").count()
    assert_same_rows(
        order_statistics(histogram, ["key"], "value", "count", ranks), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, either_scale, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("single", 2), ("absent", 3)], "key string, extra int"
    )
    assert_same_rows(
        Lookup(lookup_df, ["key"]).attach(skewed, how),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


def test_hot_key_matches_join_key_of_wider_type(spark, either_scale):
    assert (
        Lookup(spark.range(3), ["id"])
        .attach(spark.range(50).select(F.lit(1).alias("id")))
        .count()
        == 50
    )


def test_hot_key_join_spans_multiple_partitions_without_broadcast(spark, skewed):
    with configured(spark, CLUSTER_LIKE_CONF):
        joined = Lookup(
            spark.createDataFrame([("hot",)], "key string"), ["key"]
        ).attach(skewed)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sum(partition_sizes) == GROUP_SIZES["hot"] > max(partition_sizes)


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    with configured(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert Lookup(
            spark.range(3).withColumn("text", F.lit("x")), ["id"]
        ).fits_broadcast
        assert not Lookup(
            spark.range(3).withColumn("text", F.lit("x" * 400)), ["id"]
        ).fits_broadcast


def test_collecting_metrics_does_not_break_ml_models_in_same_session(spark):
    assert materialize_with_metrics(
        spark.range(5), rows=F.count("*"), last=F.max("id")
    )[1] == {"rows": 5, "last": 4}
    assert materialize_with_metrics(
        spark.range(0), rows=F.count("*"), last=F.max("id")
    )[1] == {"rows": 0, "last": None}
    examples = spark.createDataFrame(
        [(Vectors.dense(label), label) for label in (0.0, 1.0)], ["features", "label"]
    )
    assert len(LinearSVC(maxIter=1).fit(examples).transform(examples).collect()) == 2


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    get_shared_dir(
        SimpleNamespace(
            conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
        )
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
