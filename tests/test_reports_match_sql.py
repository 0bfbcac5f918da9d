"""Test that reports with reference SQL match DuckDB and that their plans avoid cross joins and Python UDFs."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.cli import discover_reports
from tests.support import assert_matches_sql, get_physical_plan

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def load_reference_sql() -> dict[str, str]:
    """Map each report name to the matching uppercase constant in its sibling ``sql`` module, if one exists."""
    sql_by_report = {}
    for name, report in discover_reports().items():
        module = report.__module__.replace(".queries", ".sql")
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            sql_by_report[name] = sql
    return sql_by_report


REFERENCE_SQL = load_reference_sql()


@pytest.fixture(scope="module", params=["medium_dir", "messy_dir", "empty_dir"])
def outcomes(request, spark):
    """Run the selected reports concurrently to save time; return the data directory and their (plan, rows) futures.

    Auto-broadcast is disabled for the messy dataset to exercise the salted and shuffled code paths for large data.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "messy_dir":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_report(report):
        result_df = report(session, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_report, report)
            for name, report in discover_reports().items()
            if name in selected
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_sql(outcomes, name):
    data_dir, futures = outcomes
    plan, rows = futures[name].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    assert_matches_sql(rows, REFERENCE_SQL[name], data_dir)
