"""Tests for report execution plans: scan pruning, partial aggregation and tolerance of executor loss."""

import re

import pytest
from pyspark.sql.functions import count

from tablewright.cli import discover_reports
from tablewright.plans.web.cars import get_adverts_with_valuations
from tablewright.sources.tables import load_table
from tests.support import (
    assert_rows,
    counted_jobs,
    simulate_executor_loss,
    get_physical_plan,
)


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: get_physical_plan(discover_reports()[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("buyers_of_vintage", {"nb,nom,prenom", "nv,nb", "nv,mill"}),
        ("goals_per_stadium", {"game_id,stadium", "game_id,gtime"}),
        ("top_words", {"text"}),
        ("campaign_code_counts", {"project_id,country,currency"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, scans):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == scans


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("connecting_services", "In(stop_id, [149,53])"),
        ("vintage_wines_by_sql", "EqualTo(nb,2)"),
        ("film_leads", "EqualTo(ord,1)"),
        ("cast_of_title", "EqualTo(title,The)"),
        ("search_goals", "StringStartsWith(player,Mar)"),
        ("search_goals", "StringStartsWith(stadium,Old Ground, )"),
        ("stops_of_service", "EqualTo(company,QVT), EqualTo(num,1)"),
        ("quote_snapshot", "EqualTo(http_status,200)"),
        ("quote_snapshot", "StringStartsWith(url,https://quotes.example/stocks/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["country_screens", "country_name_patterns", "country_indicators"]
)
def test_row_wise_reports_scan_once_and_do_not_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    ["quote_snapshot", "extract_adverts", "extract_links", "expand_listing_pages"],
)
def test_pages_are_parsed_once_and_deduplicated_without_window(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "partial_max" in plan
        and "Window" not in plan
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["films_by_cast_size", "co_star_counts", "fewest_buses"]
)
def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, messy_dir, name
):
    expected = discover_reports()[name](spark, messy_dir).toArrow()
    result_df = discover_reports()[name](spark, messy_dir)
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("name", "most"), [("film_casts", 11), ("film_leads", 14)])
def test_salted_joins_do_not_recompute_their_inputs(spark, small_dir, name, most):
    with counted_jobs(spark) as jobs:
        discover_reports()[name](spark, small_dir).toArrow()
    assert len(jobs) <= most


@pytest.mark.usefixtures("as_if_large")
def test_adverts_with_valuations_read_each_response_once(spark, small_dir):
    responses_df = load_table(spark, small_dir, "web_responses")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        get_adverts_with_valuations(
            responses_df.mapInArrow(count_rows, responses_df.schema)
        )
        .agg(count("tel"))
        .first()[0]
        > 0
    )
    assert rows_read.value == responses_df.count()
