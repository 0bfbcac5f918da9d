"""Test file I/O, catalog tables and scratch directories."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tablewright.sources.catalog import Database, run_sql
from tablewright.sources.files import read_csv, read_lines, write_csv, write_parquet
from tablewright.sources.scratch import checkpoint, create_scratch_dir
from tests.support import assert_rows

# Synthetic strings covering every character that needs escaping in a delimited file.
EDGE_CASE_STRINGS = [
    *(
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "a;b,c",
        " padded ",
        " ",
        "\t",
        "#note",
        "été ★",
        "text",
    ),
    *(
        "line\nfeed",
        "\n",
        "carriage\rreturn",
        "both\r\nends\r\n",
        "null",
        "nul\0byte",
        "\ufeffmark",
        "x" * 100_000,
    ),
]


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_round_trip_changes_only_empty_strings(spark, table, tmp_path, sep):
    schema = "text string, n bigint, x double, day date"
    records = [
        (text, -(2**63), 1e-300, date(1500, 3, 1)) for text in EDGE_CASE_STRINGS
    ] + [(None,) * 4] * 2
    write_csv(table([("replaced", 0, 0.0, None)], schema), str(tmp_path), sep)
    write_csv(
        table([*records, ("", 1, None, None)], schema).repartition(3),
        str(tmp_path),
        sep,
    )
    assert_rows(
        read_csv(spark, str(tmp_path), schema, sep), [*records, (None, 1, None, None)]
    )


def test_read_csv_infers_or_enforces_schema_per_field(spark, tmp_path):
    (tmp_path / "towns.csv").write_bytes(
        b"town;people;note\r\nAa;1200;7\r\nBb;;many\r\n"
    )
    assert read_csv(spark, str(tmp_path), sep=";").dtypes == [
        ("town", "string"),
        ("people", "int"),
        ("note", "string"),
    ]
    typed_df = read_csv(spark, str(tmp_path), "town string, people int, note int", ";")
    assert_rows(typed_df, [("Aa", 1200, 7), ("Bb", None, None)])


@pytest.mark.parametrize("write", [write_csv, write_parquet])
@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    for name in (*(f"part-{i:05d}" for i in range(3_000)), "results.xlsx"):
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="results.xlsx"):
        write_parquet(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize(("last_type", "kind"), [("int", int), ("string", str)])
def test_read_csv_preserves_quoted_newlines_with_lf_or_crlf(
    spark, tmp_path, end, last_type, kind
):
    lines = ["id,text,n", '1,"a\r\nb",7', "", '2,"c\nd\re","8"', "3,plain,", ""]
    (tmp_path / "an export.csv").write_bytes(end.join(lines).encode())
    actual_df = read_csv(spark, str(tmp_path), f"id int, text string, n {last_type}")
    assert_rows(
        actual_df, [(1, "a\r\nb", kind(7)), (2, "c\nd\re", kind(8)), (3, "plain", None)]
    )


def test_read_lines_splits_on_any_line_ending(spark, tmp_path):
    (tmp_path / "poem.txt").write_bytes("un\ndeux\r\ntrois\rété".encode())
    assert_rows(
        read_lines(spark, str(tmp_path)), [("un",), ("deux",), ("trois",), ("été",)]
    )


def test_scratch_database_drops_catalog_entry_but_keeps_data(spark):
    with Database.scratch(spark, "passing") as database:
        tables = database.replace_tables({"ids": spark.range(2)})
    assert not spark.catalog.databaseExists(database.name)
    assert_rows(tables["ids"], [(0,), (1,)])


def test_insert_matches_columns_by_name_and_recreate_empties_table(
    spark, table, tmp_path
):
    database = Database(spark, "appends", str(tmp_path))
    for _ in range(2):
        database.create_table("Stock", "item bigint, amount int")
        database.insert_into("stock", table([(5, 1), (5, 1)], "amount int, item int"))
        database.insert_into("stock", table([(2, None)], "item bigint, amount int"))
    assert_rows(database["stock"], [(1, 5), (1, 5), (2, None)])

    table([(1,)], "n int").createOrReplaceTempView("not_in_the_database")
    assert_rows(
        database.describe(),
        [("stock", 0, "item", "bigint", True), ("stock", 1, "amount", "int", True)],
    )


def test_relative_database_location_resolves_against_working_directory(spark, tmp_path):
    Database(
        spark, "relative", os.path.relpath(tmp_path / "Ann's wines")
    ).create_table_as("ids", spark.range(2))
    assert_rows(spark.read.parquet(str(tmp_path / "Ann's wines" / "ids")), [(0,), (1,)])


def test_sql_parameters_are_bound_not_interpolated(spark, table):
    tables = {"people": table([("O'Neill",), ("Ann",)], "name string")}
    query = "SELECT * FROM people WHERE name = :name"
    assert_rows(run_sql(spark, query, tables, {"name": "O'Neill"}), [("O'Neill",)])
    # Simulate a SQL injection attempt.
    assert_rows(run_sql(spark, query, tables, {"name": "' OR '1' = '1"}), [])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first_dir, second_dir = (
        Path(urlparse(create_scratch_dir(spark, "job")).path) for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.is_dir()
        and first_dir.is_relative_to(checkpoint_dir)
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "job")
