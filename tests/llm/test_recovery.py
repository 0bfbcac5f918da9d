"""Check that report results can be recomputed after all of their shuffle files and cached blocks are lost."""

import pytest

from tablewright.llm import queries
from tests.support import assert_rows, simulate_executor_loss


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report",
    [
        queries.deduplicated_lines,
        queries.embedding_neighbors,
        queries.archived_pages,
        queries.simhash_groups,
    ],
)
def test_results_are_recomputable_after_executor_loss(spark, small_dir, report):
    result = report(spark, small_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_rows(result.select("*"), expected)
