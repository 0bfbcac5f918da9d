"""Candidate split thresholds for sparse features, matching those chosen by MLlib's trees."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    struct,
    udf,
)

from tablewright.learning.vectors import get_active_entries

# MLlib computes bin edges from a sample of about this many rows. Splits are then selected using all rows.
BINNING_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Cuts:
    """Candidate splits, indexed in order of ``feature`` and ``threshold``.

    A value is *beyond* a split if the threshold separates it from 0. Zeros never are, so they need not be counted.
    The splits of feature ``f`` start at ``first[f]``, and those with non-negative thresholds at ``middle[f]``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    first: np.ndarray
    middle: np.ndarray

    @classmethod
    def learn(
        cls, df: DataFrame, n_rows: int, n_features: int, max_bins: int, seed: int
    ) -> "Cuts":
        """Discretize each feature in ``features`` into at most ``max_bins`` bins of roughly equal frequency."""
        fraction = min(max(max_bins**2, BINNING_SAMPLE_ROWS) / n_rows, 1.0)
        sample_df = _sample_binning_rows(
            df.select(*get_active_entries("features")), fraction, seed
        )
        nonzero_df = sample_df.select(inline(arrays_zip("indices", "values"))).filter(
            col("values") != 0
        )
        counts_df = nonzero_df.groupBy("indices", "values").count()
        histograms_df = counts_df.groupBy("indices").agg(
            collect_list(struct("values", "count")).alias("tally")
        )
        edges_udf = udf(
            lambda counts: _compute_bin_edges(
                dict(counts), fraction * n_rows, min(max_bins, n_rows)
            ),
            "array<double>",
        )
        edges_table = histograms_df.select(
            "indices", explode(edges_udf("tally")).alias("edge")
        ).toArrow()
        feature, threshold = (column.to_numpy() for column in edges_table.columns)
        order = np.lexsort((threshold, feature))
        first = np.searchsorted(feature[order], np.arange(n_features + 1))
        middle = first[:-1] + np.bincount(feature[threshold < 0], minlength=n_features)
        return cls(feature[order], threshold[order], first, middle)

    def outermost(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each value, return the index of the split farthest from 0 that separates it from 0, or -1 if none."""
        # Complex numbers sort by their real part first, which makes this a search within each feature.
        positions = np.searchsorted(
            self.feature + 1j * self.threshold, features + 1j * values
        )
        middle = self.middle[features]
        return np.where(positions == middle, -1, positions - (positions > middle))

    def outwards(self, split_index: int) -> range:
        """Return the indices of this split and the same feature's splits beyond it, away from 0."""
        start, stop = self.first[
            self.feature[split_index] : self.feature[split_index] + 2
        ]
        return (
            range(start, split_index + 1)
            if self.threshold[split_index] < 0
            else range(split_index, stop)
        )


def _sample_binning_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` selects different rows, which would shift the bin edges."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sampler_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sampler_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _compute_bin_edges(
    value_counts: dict[float, int], n_rows: float, n_bins: int
) -> list[float]:
    """Return bin edges at midpoints between adjacent values. ``value_counts`` covers nonzero values only."""
    n_zeros = n_rows - sum(value_counts.values())
    if n_zeros > 1e-9:
        value_counts = value_counts | {0.0: n_zeros}
    values = sorted(value_counts)
    stride = n_rows / n_bins
    edges, cumulative, target = [], 0.0, stride
    for lower, upper in pairwise(values):
        cumulative += value_counts[lower]
        if len(values) <= n_bins or abs(cumulative - target) < abs(
            cumulative + value_counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += stride
    return edges
