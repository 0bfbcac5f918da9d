"""Edge-case documents that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_ROWS

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "count",
    "place",
    "mix_key",
    "Overlap",
    "fingerprint",
    "statistics",
    "label",
    "doc",
    "removed_runs_doc",
    "_salt",
    "position",
    "key",
    "a.b",
)


@pytest.fixture
def odd_docs(table) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with a source column and the conflicting columns, each set to the string ``extra``."""
    docs = table(EDGE_CASE_ROWS, DOC_SCHEMA).withColumn(
        "source", when(col("doc_id") % 2 == 0, "web")
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
