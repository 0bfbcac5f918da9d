"""Mix sources to target weights by upsampling and downsampling their documents.

``compute_source_sizes`` counts the tokens in each source, ``compute_sampling_rates`` converts weights to a rate per
source, and ``mix_sources`` emits each document ``floor(rate)`` times, plus once more with probability
``rate - floor(rate)``. Sources stay in a DataFrame throughout, so this scales to millions of them. Null is treated as
a regular source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tablewright.functions.expressions import unique_column_name
from tablewright.learning.splits import deterministic_uniform
from tablewright.operators.joins import measured_join
from tablewright.operators.ordering import add_row_number
from tablewright.sources.scratch import stored

SEED = 42


def compute_source_sizes(
    docs: DataFrame, size: Column | str, source: str = "source"
) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, treating nulls as 0, and materialize the result."""
    sizes = docs.select(source, size).toDF("source", "size")
    return stored(
        sizes.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        ),
        "sources",
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code-point order, nulls last."""
    numbered = add_row_number(sources, [asc_nulls_last("source")])
    weight = get(
        array(*map(lit, weights)), ((col("position") - 1) % len(weights)).cast("int")
    )
    return stored(numbered.withColumn("weight", weight).drop("position"), "weights")


def compute_sampling_rates(
    sources: DataFrame, budget_ratio: float, max_rate: float
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``, given ``source``, ``source_size`` and ``weight``.

    A token budget of ``budget_ratio`` times the total size is allocated in proportion to weight. Each target is capped
    at ``max_rate`` times its source's size, and the excess is redistributed to uncapped sources by weight. Sources
    with no tokens or no positive weight get 0. If all other sources are capped, the mix falls short of the budget.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_rate)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        remaining_budget = F.sum("source_size") * budget_ratio - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(cap, weight * scale)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def count_copies(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = SEED,
    id_column: str = "doc_id",
    source: str = "source",
    output: str = "mix",
) -> DataFrame:
    """Add an ``output`` struct with the source's ``source_size``, ``target`` and ``rate``, and the row's ``copies``.

    The extra copy is sampled using a hash of ``seed`` and the id, so the draw is the same across reruns and for rows
    with equal or null ids. Sources missing from ``rates`` get no copies. The documents are shuffled only if ``rates``
    is too large to broadcast, in which case skewed source keys are salted.
    """
    join_key = unique_column_name(docs, f"{output}_key")
    stats_col = unique_column_name(docs, f"{output}_plan")
    lookup = rates.select(
        struct("source").alias(join_key),
        struct("source_size", "target", "rate").alias(stats_col),
    )
    joined = measured_join(
        docs.withColumn(join_key, struct(col(source).alias("source"))),
        lookup,
        [join_key],
        "left",
    )
    rate = coalesce(col(stats_col)["rate"], lit(0.0))
    copies = floor(rate) + (
        deterministic_uniform(id_column, seed) < rate - floor(rate)
    ).cast("long")
    size_fields = (
        col(stats_col)[name].alias(name) for name in ("source_size", "target")
    )
    return joined.withColumn(
        output, struct(*size_fields, rate.alias("rate"), copies.alias("copies"))
    ).drop(join_key, stats_col)


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = SEED,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs`` by its count from :func:`count_copies`, adding a zero-based ``copy`` index.

    An existing ``copy`` column is overwritten. Other columns are unchanged, and empty input gives an empty result.
    """
    mix_col = unique_column_name(docs, "mix")
    counted = count_copies(docs, rates, seed, id_column, source, mix_col)
    copies = col(mix_col)["copies"]
    return counted.withColumn(
        "copy", explode(when(copies > 0, sequence(lit(0), copies - 1)))
    ).drop(mix_col)
