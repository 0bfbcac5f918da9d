"""Tests that skew-safe joins match a plain join and distribute hot keys across salt buckets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.operators.joins import (
    JOIN_TYPES,
    SALT_COLUMN,
    Salting,
    measured_join,
    skew_join,
)
from tablewright.operators.sizing import spread
from tablewright.sources.tables import load_table
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def facts(table):
    hot_key_rows = [(1, 0)] * 300
    null_key_rows = [(None, n) for n in range(200)]
    uniform_rows = [(n % 50, n) for n in range(400)]
    return table(hot_key_rows + null_key_rows + uniform_rows, "key int, amount int")


@pytest.fixture
def lookup(table):
    return table(
        [(1, "one"), (1, "uno"), (2, "two"), (99, "unused"), (None, "nothing")],
        "key bigint, name string",
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", [skew_join, measured_join])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_joins_match_plain_join(facts, lookup, join, how):
    assert_rows(join(facts, lookup, ["key"], how), facts.join(lookup, ["key"], how))


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_hot_key_with_duplicate_rows(spark):
    skewed_df = spark.range(90_000, numPartitions=60).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    bucket_counts_df = (
        Salting.measure(skewed_df, ["key"])
        .scatter(skewed_df)
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 30_000 / 3


@pytest.mark.parametrize(("groups", "is_broadcast"), [(5, True), (5_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, configure, groups, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    df = spark.range(10_000).withColumn("key", col("id") % groups)
    joined_df = measured_join(df, df.groupBy("key").count(), ["key"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10_000


def test_unsupported_join_type_raises(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, lookup, ["key"], "full")


def test_only_mid_sized_inputs_with_few_files_are_repartitioned(spark, medium_dir):
    assert "Exchange" in get_physical_plan(
        spread(load_table(spark, medium_dir, "documents"))
    )
    assert "Exchange" not in get_physical_plan(
        spread(load_table(spark, medium_dir, "movies"))
    )
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**13)))
