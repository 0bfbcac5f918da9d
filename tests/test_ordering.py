"""Tests that order-dependent operators match their single-task equivalents on multi-partition input."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
)

from tablewright.operators import ordering
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def history():
    rng = random.Random(3)
    return [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), step, rng.choice([1, 1, 2, None]))
        for step in range(2_000)
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_add_row_number_matches_window_function(table, history, by):
    events_df = table(history, "key string, step int, value int")
    sort_columns = [desc_nulls_first("value"), col("step")]
    expected = events_df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*sort_columns))
    )
    assert_rows(ordering.add_row_number(events_df, sort_columns, by), expected)


def test_add_row_number_distributes_duplicate_rows_across_partitions(spark):
    numbered_df = ordering.add_row_number(
        spark.range(40_000, numPartitions=16).select(lit("same").alias("v")), ["v"]
    )
    assert sorted(numbered_df.toArrow()["position"].to_pylist()) == list(
        range(1, 40_001)
    )
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 10_000
    )


def test_merge_sorted_preserves_duplicates(table):
    left_df = table([("aa",), ("aa",)], "v string")
    right_df = table([("bb",), (None,), ("aa",)], "v string")
    merged_df = ordering.merge_sorted([left_df, right_df], ordering.nulls_last("v"))
    assert_rows(merged_df, enumerate(["aa", "aa", "aa", "bb", None], 1))


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_consecutive_duplicates_are_dropped_across_block_boundaries(
    table, history, block_rows
):
    sorted_rows = sorted(history, key=lambda row: (str(row[0]), row[1]))
    expected = [
        next(run) for _, run in groupby(sorted_rows, key=lambda row: (row[0], row[2]))
    ]
    events_df = table(history, "key string, step int, value int")
    assert_rows(
        ordering.drop_consecutive_duplicates(
            events_df, ["key"], ["step"], "value", block_rows
        ),
        expected,
    )


def test_occurs_in_first_rows_applies_limit_before_shuffle(table):
    events_df = table(
        [("late", step, step == 3) for step in (3, 1, 2)]
        + [(None, 1, None), (None, 2, True), ("unknown", 1, None)],
        "key string, step int, hit boolean",
    )
    result_df = ordering.occurs_in_first_rows(
        events_df.repartition(2), ["key"], ["step"], col("hit"), 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(result_df)
    assert_rows(result_df, [("late", False, 3), (None, True, 2), ("unknown", False, 1)])
