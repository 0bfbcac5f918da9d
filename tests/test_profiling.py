"""Tests for profiling and imputation on columns with constant, missing and extreme values."""

import numpy as np

from tablewright.operators import imputation, profiling
from tablewright.plans.forest.queries import approx_forest_quantiles
from tablewright.sources.tables import load_table
from tests.support import assert_rows


def test_histogram_includes_empty_bins_and_skips_all_null_columns(table):
    df = table(
        [(0, 7, None), (1, 7, None), (9, None, None)],
        "spread int, constant int, missing int",
    )
    expected = [("spread", 0, 0, 2), ("spread", 1, 3, 0), ("spread", 2, 6, 1)]
    expected += [("constant", 0, 7, 2), ("constant", 1, 7, 0), ("constant", 2, 7, 0)]
    assert_rows(profiling.histogram(df, df.columns, 3), expected)


def test_pairwise_histogram_excludes_nulls_per_column_pair(table):
    df = table(
        [(0, 0, None, "a"), (10, 10, 5, "a")], "x int, y int, z int, kind string"
    )
    expected = [
        ("x", "y", "a", 0, 0, 1),
        ("x", "y", "a", 1, 1, 1),
        ("x", "z", "a", 1, 0, 1),
        ("y", "z", "a", 1, 0, 1),
    ]
    assert_rows(profiling.pairwise_histogram(df, ["x", "y", "z"], "kind", 2), expected)


def test_standard_deviation_is_null_for_single_value(table):
    df = table([(4, None), (None, None)], "one int, none int")
    expected = [("one", 2, 1, 4.0, None, 4, 4), ("none", 2, 0, None, None, None, None)]
    assert_rows(profiling.profile_numbers(df, df.columns), expected)


def test_nulls_and_empty_strings_are_counted_separately(table):
    df = table([("",), (None,), ("b",), ("b",), ("B",)], "v string")
    expected = [("v", "b", 2, 1), ("v", "", 1, 2), ("v", "B", 1, 3), ("v", None, 1, 4)]
    assert_rows(profiling.value_counts(df, ["v"]), expected)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(
    spark, learnable_dir
):
    plots_pdf = load_table(spark, learnable_dir, "forest_plots").toArrow().to_pandas()
    quantiles = approx_forest_quantiles(spark, learnable_dir).collect()
    assert len(quantiles) == 2 * 10 * 5
    for dataset, column, percent, n_values, quantile in quantiles:
        values = (
            plots_pdf.loc[plots_pdf.cover_type.isna() == (dataset == "score"), column]
            .dropna()
            .to_numpy()
        )
        assert n_values == len(values) and quantile in values
        assert np.sum(values <= quantile) >= (percent / 100 - 0.001) * n_values - 1
        assert np.sum(values < quantile) <= (percent / 100 + 0.001) * n_values + 1


def test_group_mean_imputation_includes_invalid_values_in_mean_and_applies_once(table):
    df = table(
        [(1, -3), (1, 3), (1, 6), (1, None), (None, -4), (None, 0)], "g int, v int"
    )
    expected = [(1, 2.0), (1, 3.0), (1, 6.0), (1, None), (None, -2.0), (None, 0.0)]
    assert_rows(imputation.impute_group_mean(df, ["v"], ["g"]), expected)


def test_global_mean_imputation_uses_reference_table_means(table):
    df = table([(-1, -1), (100, 5)], "v int, w int")
    reference_df = table([(2, None), (4, None)], "v int, w int")
    assert_rows(
        imputation.impute_global_mean(df, ["v", "w"], reference_df),
        [(3.0, None), (100.0, 5.0)],
    )
