"""Tests for running jobs by name from the CLI with input and output paths."""

import logging

import pytest

from tablewright.cli import main, discover_reports
from tablewright.plans.web.queries import quote_snapshot
from tablewright.plans.wine.queries import vintage_wines_by_sql
from tablewright.plans.wine.questions import BOUGHT_WINES_OF_VINTAGE
from tablewright.plans.wine.sql import WINE_DATABASE_QUESTIONS
from tablewright.sources.files import write_csv
from tablewright.sources.tables import load_table
from tests.support import assert_matches_sql, assert_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide ``run(job, input_path, *options)``, which runs a job and returns its output path, ``tmp_path / job``."""

    def run_job(job, input_path, *options):
        main(
            [job, "--input", str(input_path), "--output", str(tmp_path / job), *options]
        )
        return str(tmp_path / job)

    return run_job


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in discover_reports())


def test_report_is_written_to_parquet(spark, run, small_dir):
    actual = spark.read.parquet(run("report", small_dir, "continent_totals"))
    assert_rows(actual, discover_reports()["continent_totals"](spark, small_dir))


def test_report_accepts_typed_parameters(spark, run, tmp_path):
    route_stops = [("A", "01", 1, 5), ("A", "01", 2, 6), ("A", "1", 1, 6)]
    data_dir = write_tables(
        tmp_path,
        route_stops=route_stops,
        countries=[("X", "Asia"), ("Y", "Africa"), ("Z", "Europe")],
    )
    stops_dir = run(
        "report",
        data_dir,
        "stops_of_service",
        "--param",
        "company",
        "A",
        "--param",
        "num",
        "01",
    )
    assert_rows(spark.read.parquet(stops_dir), [(5, 1), (6, 2)])
    services_dir = run(
        "report",
        data_dir,
        "connecting_services",
        "--param",
        "origin",
        "6",
        "--param",
        "destination",
        "5",
    )
    assert_rows(spark.read.parquet(services_dir), [("A", "01", 2, 1)])
    countries_dir = run(
        "report", data_dir, "countries_sharing_continent", "--param", "names", "X", "Y"
    )
    assert_rows(spark.read.parquet(countries_dir), [("X", "Asia"), ("Y", "Africa")])
    with pytest.raises(SystemExit, match="company, num"):
        run("report", data_dir, "stops_of_service", "--param", "line", "1")


def test_saved_wine_database_is_queryable_without_denormalized_tables(
    spark, run, small_dir
):
    database_dir = run("wine_database", small_dir, "--database", "cellar")
    output_dir = run(
        "wine_database_questions",
        database_dir,
        "--vintages",
        "1975",
        "1991",
        "--buyer",
        "3",
    )
    expected_sql = WINE_DATABASE_QUESTIONS.replace("1980", "1975").replace(
        "nb = 2", "nb = 3"
    )
    assert_matches_sql(spark.read.parquet(output_dir), expected_sql, small_dir)
    buyers = discover_reports()["buyers_of_vintage"](spark, database_dir)
    assert all(database_dir in file for file in buyers.inputFiles())
    assert_rows(buyers, discover_reports()["buyers_of_vintage"](spark, small_dir))


def test_word_count_writes_counts_and_logs_most_frequent_words(
    spark, run, tmp_path, caplog
):
    (tmp_path / "text.txt").write_text("Été  été,\nété été\tx été", encoding="utf-8")
    with caplog.at_level(logging.INFO, "tablewright"):
        counts = spark.read.parquet(run("word_count", tmp_path / "text.txt"))
    expected = [
        ("Été", 1, "été", 3),
        ("été", 2, "été", 3),
        ("été,", 1, "été,", 1),
        ("été\tx", 1, "été\tx", 1),
    ]
    assert_rows(counts, expected)
    assert (
        "as written: été (2)" in caplog.text and "in lower case: été (3)" in caplog.text
    )


def test_quote_snapshot_writes_only_selected_companies(spark, run, small_dir):
    actual = spark.read.parquet(
        run(
            "quote_snapshot",
            f"{small_dir}/web_responses.parquet",
            "--companies",
            "VELM.XA",
        )
    )
    assert_rows(actual, quote_snapshot(spark, small_dir).filter("ticker = 'VELM.XA'"))


def test_parameterized_sql_runs_on_normalized_tables(spark, run, small_dir):
    database_dir = run(
        "normalize_wine_purchases",
        f"{small_dir}/wine_purchases.parquet",
        "--database",
        "from_the_shell",
    )
    output_dir = run(
        "sql",
        database_dir,
        BOUGHT_WINES_OF_VINTAGE,
        "--param",
        "buyer",
        "2",
        "--param",
        "vintage",
        "1980",
    )
    assert_rows(spark.read.parquet(output_dir), vintage_wines_by_sql(spark, small_dir))


def test_evaluate_writes_metrics_for_saved_predictions(spark, run, table, tmp_path):
    table([(0, 0), (1, 0), (None, 1)], "truth int, prediction int").write.parquet(
        str(tmp_path / "predictions")
    )
    output_dir = run("evaluate", tmp_path / "predictions", "--label", "truth")
    assert_rows(
        spark.read.parquet(f"{output_dir}/confusion_matrix"),
        [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)],
    )
    assert {
        row.accuracy
        for row in spark.read.parquet(f"{output_dir}/class_scores").collect()
    } == {0.5}


def test_campaign_pipeline_end_to_end(spark, run, small_dir, tmp_path):
    write_csv(load_table(spark, small_dir, "campaigns"), str(tmp_path / "export"))
    prepared_dir = run("prepare_campaigns", tmp_path / "export")
    streaming_dir = run(
        "stream_prepare_campaigns", tmp_path / "export", "--format", "csv"
    )
    assert_rows(
        spark.read.parquet(f"{streaming_dir}/campaigns"),
        spark.read.parquet(prepared_dir),
    )

    (tmp_path / "train_campaign_classifier" / "stages").mkdir(parents=True)
    model_dir = run("train_campaign_classifier", prepared_dir, "--family", "tree")
    scores = spark.read.parquet(
        run("score_open_campaigns", prepared_dir, "--model", model_dir)
    )
    assert (
        scores.count()
        == spark.read.parquet(prepared_dir).filter("final_status IS NULL").count()
        > 0
    )
