"""Tree inference on sparse vectors, visiting only the rows where a split's feature is nonzero."""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasThresholds
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_position, arrow_udf

from tablewright.learning.vectors import get_active_entries


class Tree(NamedTuple):
    """A decision tree: ``splits`` as ``(slot, feature, threshold)``, and training row counts per leaf slot and class.

    All rows start in slot 0. Split ``n`` (1-based) moves a row from its slot to slot ``n`` if the threshold
    separates the row's value from 0. A value equal to a threshold counts as below it.
    """

    splits: list[tuple[int, int, float]]
    counts: list[list[int]]


def assign_leaf_slots(
    n_rows: int, splits: Sequence[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return each row's leaf slot, given each split's source slot and the rows its threshold separates from 0."""
    row_slots = np.zeros(n_rows, np.min_scalar_type(len(splits)))
    for new_slot, (slot, rows) in enumerate(splits, 1):
        row_slots[rows.compress(row_slots.take(rows) == slot)] = new_slot
    return row_slots


class SparseTreesModel(
    Model, HasThresholds, DefaultParamsReadable, DefaultParamsWritable
):
    """Scores ``features``, adding ``probability`` (the mean of the leaf class probabilities) and ``prediction``.

    As in MLlib, it predicts the class with the highest probability-to-threshold ratio. Ties go to the lowest class.
    """

    trees = Param(
        Params._dummy(), "trees", "each tree's splits and its rows per leaf and class"
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def setThresholds(self, value: Sequence[float]) -> "SparseTreesModel":
        return self._set(thresholds=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [Tree(*tree) for tree in self.getOrDefault(self.trees)]
        slots = [[slot for slot, _, _ in tree.splits] for tree in trees]
        # Complex numbers sort by their real part first, so these keys sort by feature, then by value.
        split_keys = np.array(
            [
                complex(feature, value)
                for tree in trees
                for _, feature, value in tree.splits
            ],
            complex,
        )
        tree_probs = [
            tree.counts / np.maximum(np.sum(tree.counts, axis=1, keepdims=True), 1)
            for tree in trees
        ]
        n_classes = tree_probs[0].shape[1]

        @arrow_udf("array<double>")
        def predict_probabilities(indices: pa.Array, values: pa.Array) -> pa.Array:
            entries = indices.flatten().to_numpy().astype(complex)
            entries.imag = values.flatten().to_numpy()
            order = np.lexsort((entries.imag, entries.real))
            entries, rows = (
                entries[order],
                indices.value_parent_indices().to_numpy()[order],
            )
            first, last = (
                np.searchsorted(entries.real, split_keys.real, side)
                for side in ("left", "right")
            )
            first_above = np.searchsorted(entries, split_keys, "right")
            spans = zip(
                *np.where(
                    split_keys.imag < 0, [first, first_above], [first_above, last]
                ).tolist()
            )
            votes = np.zeros((len(indices), n_classes))
            for source_slots, leaf_probs in zip(slots, tree_probs):
                split_rows = (
                    rows[start:stop] for start, stop in islice(spans, len(source_slots))
                )
                votes += leaf_probs.take(
                    assign_leaf_slots(
                        len(indices), list(zip(source_slots, split_rows))
                    ),
                    axis=0,
                )
            means = pa.FixedSizeListArray.from_arrays(
                votes.ravel() / len(tree_probs), n_classes
            )
            return means.cast(pa.list_(pa.float64()))

        probability = predict_probabilities(*get_active_entries("features"))
        thresholds = (
            self.getThresholds() if self.isSet(self.thresholds) else [1.0] * n_classes
        )
        scores = array(
            *(
                probability[label] / threshold
                for label, threshold in enumerate(thresholds)
            )
        )
        prediction = (array_position(scores, array_max(scores)) - 1).cast("double")
        return dataset.withColumns(
            {"probability": array_to_vector(probability), "prediction": prediction}
        )
