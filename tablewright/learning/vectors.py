"""Convert between MLlib vectors and plain arrays of indices and values."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    lit,
    sequence,
    unwrap_udt,
)


def get_active_entries(vector: Column | str) -> tuple[Column, Column]:
    """Return a vector's stored ``indices`` (ascending) and ``values``. A dense vector stores every entry."""
    fields = unwrap_udt(vector)
    indices = coalesce(
        fields["indices"], sequence(lit(0), array_size(fields["values"]) - 1)
    )
    return indices.alias("indices"), fields["values"].alias("values")


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of ``size`` from ascending ``indices`` and ``values``. Spark has no built-in for this."""

    @arrow_udf(VectorUDT())
    def to_sparse_vectors(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        return _build_sparse_vectors(size, index_lists, value_lists)

    return to_sparse_vectors(indices, values)


def drop_vector_range(vector: Column | str, size: int, index_range: range) -> Column:
    """Remove a range of indices from a vector of the given ``size``.

    Only stored values are visited, whereas MLlib's ``VectorSlicer`` scans all retained indices for every row.
    """

    @arrow_udf(VectorUDT())
    def drop_range(indices: pa.Array, values: pa.Array) -> pa.Array:
        flat_indices = indices.flatten().to_numpy()
        keep_mask = (flat_indices < index_range.start) | (
            flat_indices >= index_range.stop
        )
        shifted = np.where(
            flat_indices < index_range.start,
            flat_indices,
            flat_indices - len(index_range),
        )
        lengths = np.bincount(
            indices.value_parent_indices().to_numpy()[keep_mask], minlength=len(indices)
        )
        offsets = np.r_[0, lengths.cumsum()].astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, items[keep_mask])
            for items in (shifted, values.flatten().to_numpy())
        )
        return _build_sparse_vectors(size - len(index_range), *lists)

    return drop_range(*get_active_entries(vector))


def _build_sparse_vectors(size: int, indices: pa.Array, values: pa.Array) -> pa.Array:
    """Build sparse vectors in Spark's ``VectorUDT`` storage format."""
    type_codes = np.zeros(len(indices), np.int8)
    sizes = np.full(len(indices), size, np.int32)
    return pa.StructArray.from_arrays(
        [type_codes, sizes, indices, values], VectorUDT.sqlType().names
    )
