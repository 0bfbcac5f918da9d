"""Dataset filters and feature engineering for forest plots."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, expr, when

from tablewright.functions.numbers import sum_of_squares
from tablewright.sources.tables import PLOT_INDICATORS, PLOT_MEASURES

ID, LABEL = "plot_id", "cover_type"
RAW_FEATURES = PLOT_MEASURES + PLOT_INDICATORS

WATER_DISTANCE_COLUMNS = (
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
)
DISTANCE_TO_WATER_COLUMN = "distance_to_hydro"

# Measures whose negative values are mean-imputed.
IMPUTED_MEASURES = ("aspect", "slope", *WATER_DISTANCE_COLUMNS)


def filter_labelled_plots(plots: DataFrame) -> DataFrame:
    """Return the plots with a non-null cover type."""
    return plots.filter(col(LABEL).isNotNull())


def filter_training_plots(plots: DataFrame) -> DataFrame:
    """Return the labelled plots, excluding those with a negative ``hillshade_9am``, which marks an invalid record."""
    hillshade = col("hillshade_9am")
    return filter_labelled_plots(plots).filter(hillshade.isNull() | (hillshade >= 0))


def filter_scoring_plots(plots: DataFrame) -> DataFrame:
    """Return the unlabelled plots to score, dropping the all-null label column."""
    return plots.filter(col(LABEL).isNull()).drop(LABEL)


def build_dataset_name_column() -> Column:
    """Return a column that is ``'train'`` for labelled plots and ``'score'`` otherwise."""
    return when(col(LABEL).isNotNull(), "train").otherwise("score")


def with_distance_to_water(plots: DataFrame) -> DataFrame:
    """Add the squared Euclidean distance to water."""
    return plots.withColumn(
        DISTANCE_TO_WATER_COLUMN, sum_of_squares(*map(col, WATER_DISTANCE_COLUMNS))
    )


@dataclass(frozen=True)
class FeatureSet:
    """Preprocessing options for the measures and indicators.

    Nulls are always imputed. Imputing negative values and adding the distance to water are optional.
    """

    adds_distance: bool = False
    repairs_negatives: bool = False

    @property
    def names(self) -> tuple[str, ...]:
        return (
            (*RAW_FEATURES, DISTANCE_TO_WATER_COLUMN)
            if self.adds_distance
            else RAW_FEATURES
        )

    def assemble(
        self, plots: DataFrame, means: Mapping[str, float | None]
    ) -> DataFrame:
        """Replace the raw columns with a mean-imputed ``features`` array, using 0 where a column has no mean."""
        non_negative_columns = IMPUTED_MEASURES if self.repairs_negatives else ()
        values_sql = ", ".join(
            f"IF({name} < 0, NULL, {name})" if name in non_negative_columns else name
            for name in RAW_FEATURES
        )
        fill_values_sql = ", ".join(f"{means[name] or 0.0!r}D" for name in RAW_FEATURES)
        imputed = expr(
            f"zip_with(array({values_sql}), array({fill_values_sql}), (value, fill) -> coalesce(value, fill))"
        )
        assembled = plots.withColumn("features", imputed).drop(*RAW_FEATURES)
        if not self.adds_distance:
            return assembled
        distance = sum_of_squares(
            *(
                col("features")[RAW_FEATURES.index(name)]
                for name in WATER_DISTANCE_COLUMNS
            )
        )
        return assembled.withColumn("features", array_append("features", distance))


BASE_FEATURE_SET = FeatureSet()
DISTANCE_FEATURE_SET = FeatureSet(adds_distance=True)
IMPUTED_FEATURE_SET = FeatureSet(adds_distance=True, repairs_negatives=True)
