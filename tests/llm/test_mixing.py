from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

from tablewright.llm.mixing import (
    count_copies,
    assign_round_robin_weights,
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
)
from tablewright.llm.texts import word_count
from tests.support import assert_rows

SOURCE_SCHEMA = "source string, source_size bigint, weight double"
RATE_SCHEMA = "source string, source_size bigint, target double, rate double"


def test_weights_cycle_in_code_point_order_with_null_last(table):
    sources = table(
        [("b",), (None,), ("B",), ("é",), ("a10",), ("a9",)], "source string"
    )
    assert_rows(
        assign_round_robin_weights(sources, (5, 2, 1)),
        [("B", 5), ("a10", 2), ("a9", 1), ("b", 5), ("é", 2), (None, 1)],
    )


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.1, [62.5, 25, 12.5]),
        (0.5, [200, 200, 100]),
        (1.5, [200, 400, 900]),
        (3.0, [200, 400, 1400]),
    ],
)
def test_redistributes_excess_from_capped_sources(table, share, targets):
    sources = table(
        [("a", 100, 5.0), ("b", 200, 2.0), (None, 700, 1.0), ("empty", 0, 5.0)],
        SOURCE_SCHEMA,
    )
    rates = compute_sampling_rates(sources, share, max_rate=2).select(
        "source", "target"
    )
    assert_rows(rates, zip(["a", "b", None, "empty"], map(float, [*targets, 0])))


def test_zero_or_null_weight_gives_zero_sampling_rate(table):
    sources = table([("a", 10, 1.0), ("b", 10, 0.0), ("c", 10, None)], SOURCE_SCHEMA)
    assert_rows(
        compute_sampling_rates(sources, 0.5, 2).select("source", "rate"),
        [("a", 1.5), ("b", 0.0), ("c", 0.0)],
    )


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(
    spark, table, as_if_large
):
    source_expr = "array('a', 'b', NULL, 'other')[id % 4] AS source"
    docs = spark.range(8_000).selectExpr("id AS doc_id", source_expr, "1 AS _salt")
    rates = table(
        [("a", 1, 1.0, 0.25), ("b", 1, 1.0, 2.0), (None, 1, 1.0, 1.6)], RATE_SCHEMA
    )
    copy_counts = (
        count_copies(docs, rates)
        .select("doc_id", "source", "_salt", "mix.copies")
        .collect()
    )
    actual = Counter((row.source, row.copies) for row in copy_counts)
    expected = {
        ("a", 0): 1500,
        ("a", 1): 500,
        ("b", 2): 2000,
        (None, 1): 800,
        (None, 2): 1200,
        ("other", 0): 2000,
    }
    assert actual == pytest.approx(expected, abs=70)
    expected_rows = [
        (*row[:3], copy) for row in copy_counts for copy in range(row.copies)
    ]
    assert_rows(mix_sources(docs.repartition(5), rates), expected_rows)


def test_handles_edge_case_rows(odd_docs):
    sizes = compute_source_sizes(odd_docs, word_count("text"))
    assert_rows(sizes, [("web", 70_120), (None, 120)])
    mixed = mix_sources(
        odd_docs, compute_sampling_rates(sizes.withColumn("weight", lit(1)), 2, 2)
    )
    assert_rows(mixed, odd_docs.withColumn("copy", explode(lit([0, 1]))))


def test_handles_empty_input(odd_docs):
    docs = odd_docs.limit(0)
    rates = compute_sampling_rates(
        assign_round_robin_weights(
            compute_source_sizes(docs, word_count("text")), (1,)
        ),
        1.5,
        2,
    )
    assert mix_sources(docs, rates).collect() == []
