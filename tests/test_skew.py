"""Skew-aware joins and row numbering match plain Spark and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    row_number,
    sha1,
    spark_partition_id,
    when,
)

from lastro.operators import skew
from tests.support import assert_same_rows, get_executed_plan, table, values

ROW_COUNT = 60_000


@pytest.fixture
def hot_rows(spark):
    """Return skewed data: a third of the rows share key 0 and one value; other keys are rare."""
    is_hot = col("id") % 3 == 0
    return spark.range(ROW_COUNT, numPartitions=16).select(
        when(is_hot, 0).otherwise(col("id") % 5000 + 1).alias("key"),
        when(is_hot, 7).otherwise(F.hash("id")).alias("value"),
        sha1(col("id").cast("string")).alias("payload"),
    )


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins and lower AQE thresholds so small tables behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


def max_partition_share(df) -> float:
    histogram = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    counts = histogram.field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_lookup_matches_null_keys(spark):
    df = table(spark, "key string, value int", (None, 1), ("", 2), ("b", 3))
    lookup_df = table(spark, "key string, name string", (None, "null"), ("", "empty"))
    assert values(
        skew.join_lookup(df, lookup_df, ["key"], "left"), "value", "name"
    ) == [
        (1, "null"),
        (2, "empty"),
        (3, None),
    ]


def test_group_aggregates_use_skew_join_and_match_window(hot_rows, no_broadcast):
    actual_df = skew.with_group_aggregates(hot_rows, ["key"], total=F.sum("value"))
    assert "skew=true" in get_executed_plan(actual_df)
    assert max_partition_share(actual_df) < 0.1
    expected_df = hot_rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert (
        actual_df.exceptAll(expected_df).count()
        == expected_df.exceptAll(actual_df).count()
        == 0
    )


def test_skew_join_applies_with_downstream_group_by_on_join_key(hot_rows, no_broadcast):
    joined_df = skew.join_lookup(hot_rows, hot_rows.select("key").distinct(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("payload"))
    )


def test_top_n_limit_is_applied_before_shuffle(hot_rows):
    top_df = skew.get_top_n_per_group(hot_rows, ["key"], ["payload"], 2, "rank_no")
    plan = get_executed_plan(top_df)
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
    assert values(top_df.filter("key = 0"), "rank_no") == [1, 2]


@pytest.mark.parametrize(
    "keys, max_group_rows", [(["key"], 10_000), (["key"], 20), ([], 20)]
)
def test_row_number_matches_window_function(
    spark, many_partitions, keys, max_group_rows
):
    rng = random.Random(1)
    groups = [None] * 20 + ["hot"] * 20 + [f"k{i}" for i in range(30)]
    rows = [(rng.choice(groups), rng.choice([None, *range(40)])) for _ in range(700)]
    df = table(spark, "key string, value int", *rows).repartition(5)
    window = Window.partitionBy(*keys).orderBy("value", "key")
    expected_df = df.select("*", row_number().over(window), lag("value").over(window))
    numbered_df = skew.with_row_number(
        df,
        keys,
        ["value", "key"],
        "no",
        previous={"last": "value"},
        max_group_rows=max_group_rows,
    )
    assert numbered_df.columns == ["key", "value", "no", "last"]
    assert values(numbered_df) == values(expected_df)


def test_row_number_distributes_ties_across_partitions(hot_rows, no_broadcast):
    numbered_df = skew.with_row_number(
        hot_rows, ["key"], ["value"], "no", max_group_rows=1000
    )
    assert values(numbered_df.filter("key = 0"), "no") == list(
        range(1, ROW_COUNT // 3 + 1)
    )
    assert max_partition_share(numbered_df) < 0.2


def test_row_number_shuffles_materialized_ranges_once(hot_rows, no_broadcast):
    plan = get_executed_plan(skew.with_row_number(hot_rows, [], ["payload"], "no"))
    assert "Exchange" not in plan[: plan.index("Window [row_number()")]


def test_many_to_many_join_distributes_output_across_partitions(spark, no_broadcast):
    left_df = spark.range(300).select(lit("hot").alias("key"), col("id").alias("a"))
    right_df = left_df.toDF("key", "b").union(
        table(spark, "key string, b bigint", ("other", 1))
    )
    joined_df = skew.join_in_blocks(left_df, right_df, ["key"], block_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.25
