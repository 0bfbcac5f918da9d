"""Helpers for passing text columns to Python UDFs as UTF-8 bytes.

``bytes.split`` and ``bytes.lower`` only handle ASCII whitespace and the letters A to Z, which matches how words are
defined here, and they are several times faster than their ``str`` counterparts.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def map_text_batches(
    func: Callable[[pa.Array], Iterable], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to each Arrow batch of UTF-8 encoded texts. It must produce one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(texts)), arrow_type)

    return arrow_udf(process_batch, spark_type)(encode_utf8(text))


def map_texts(
    func: Callable[[bytes], object], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text."""
    return map_text_batches(
        lambda texts: (func(value.as_py()) for value in texts), text, result_type
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches totaling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
