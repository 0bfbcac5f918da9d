"""Tests for the stored tables and lossless-join property of declared and inferred schema designs."""

import random
from functools import reduce
from operator import and_

import pytest

from tablewright.operators.dependencies import FunctionalDependency
from tablewright.operators.normalization import (
    audit_decomposition,
    decompose_design,
    synthesize_design,
)
from tablewright.plans.wine import questions
from tablewright.plans.wine.design import (
    DESIGN_METHODS,
    PRODUCTION_DESIGN,
    SALES_DESIGN,
    design_and_store,
    normalize,
)
from tablewright.plans.wine.queries import design_third_normal_form, idle_producers
from tablewright.sources.catalog import Database
from tablewright.sources.tables import load_table
from tests.support import assert_rows, write_tables


def layout(design):
    return {
        relation.key: relation.attributes for relation in design.dimensions
    }, design.fact.key


def test_rerun_overwrites_tables_and_files_from_interrupted_run(
    spark, small_dir, messy_dir, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "bottles"))
    database = Database(spark, "rerun", str(tmp_path))
    for data_dir in (messy_dir, small_dir):
        wide_df = load_table(spark, data_dir, "wine_harvests")
        normalize(wide_df, PRODUCTION_DESIGN, database)
    assert database.table_names() == ["bottles", "producers", "wines_produced"]
    for name, expected in PRODUCTION_DESIGN.split(wide_df).items():
        assert_rows(spark.sql(f"SELECT * FROM rerun.{name}"), expected)
    assert_rows(
        questions.get_producers_without_bottles(database),
        idle_producers(spark, small_dir),
    )


def test_conflicting_records_are_retained_and_reported(spark, tmp_path):
    harvests = [
        {"nv": 1, "cru": "A", "np": 7, "nom": "Ann"},
        {"nv": 1, "cru": "A", "np": 7, "nom": "ANN"},
        {"np": 8},
    ]
    wide_df = load_table(
        spark, write_tables(tmp_path, wine_harvests=harvests), "wine_harvests"
    )
    tables = normalize(
        wide_df, PRODUCTION_DESIGN, Database(spark, "conflicts", str(tmp_path / "db"))
    )
    assert [
        tables[name].count() for name in ("wines_produced", "producers", "bottles")
    ] == [1, 3, 2]
    assert_rows(
        spark.read.parquet(str(tmp_path / "db" / "repeated_keys")),
        [("producers", '{"np":7}', 2)],
    )


def test_audit_counts_dropped_lost_and_spurious_rows(spark, tmp_path):
    purchases = [
        {"nv": 1, "degre": 12.0, "nb": 1, "lieu": "Port", "admin_region": "West"},
        {"nv": 1, "degre": 13.0, "nb": 2, "admin_region": "West"},
        {"nv": 2, "nb": 2},
        {"nv": 2},
    ]
    wide_df = load_table(
        spark, write_tables(tmp_path, wine_purchases=purchases), "wine_purchases"
    )
    assert_rows(audit_decomposition(wide_df, SALES_DESIGN), [(4, 1, 5, 1, 3)])


def test_synthesis_removes_transitive_dependencies():
    pairs = [("car", "model"), ("car", "colour"), ("car", "maker"), ("model", "maker")]
    design = synthesize_design(
        "t",
        ["car", "model", "colour", "maker", "day"],
        [FunctionalDependency((x,), y) for x, y in pairs],
    )
    assert layout(design) == (
        {("car",): ("model", "colour"), ("model",): ("maker",)},
        ("car", "day"),
    )


def test_synthesis_merges_equivalent_keys_into_one_table():
    design = synthesize_design(
        "t",
        ["id", "code", "day"],
        [FunctionalDependency(("id",), "code"), FunctionalDependency(("code",), "id")],
    )
    assert layout(design) == ({("id",): ("code",)}, ("id", "day"))


def test_decomposition_produces_bcnf_tables():
    dependencies = [
        (("zip",), "town"),
        (("street", "town"), "zip"),
        (("town",), "state"),
        (("zip",), "state"),
    ]
    design = decompose_design(
        "t",
        ["street", "town", "zip", "state"],
        [FunctionalDependency(*pair) for pair in dependencies],
    )
    assert layout(design) == (
        {("zip",): ("town",), ("town",): ("state",)},
        ("street", "zip"),
    )


@pytest.mark.parametrize("method", DESIGN_METHODS)
def test_inferred_design_is_lossless(spark, table, tmp_path, method):
    rng = random.Random(2)
    sales = [
        (rng.randrange(40), rng.randrange(9), rng.randrange(50)) for _ in range(1_500)
    ]
    records = [
        (shop or None, f"town {shop % 8}", shop % 2 or None, item, item // 2, n)
        for shop, item, n in sales
    ]
    wide_df = table(
        records + records[:40],
        "shop int, town string, region int, item int, price int, sold int",
    )
    database = Database(spark, "discovered", str(tmp_path))
    table_metadata = {
        row.table_name: row
        for row in design_and_store(wide_df, "sales", database, method).collect()
    }
    assert set(table_metadata) == {
        "sales_by_shop",
        "sales_by_town",
        "sales_by_item",
        "sales_facts",
    }

    joined_df = database["sales_facts"]
    for name in ("sales_by_shop", "sales_by_town", "sales_by_item"):
        dimension_df, join_keys = database[name], table_metadata[
            name
        ].key_columns.split(",")
        join_condition = reduce(
            and_,
            (
                joined_df[column].eqNullSafe(dimension_df[column])
                for column in join_keys
            ),
        )
        joined_df = joined_df.join(dimension_df, join_condition).drop(
            *(dimension_df[column] for column in join_keys)
        )
    assert_rows(joined_df.select(*wide_df.columns), wide_df)


def test_dimension_is_inferred_with_only_three_rows_per_key(spark, table, tmp_path):
    wide_df = table(
        [(nv, f"cru {nv % 4}", nb) for nv in range(20) for nb in range(3)],
        "nv int, cru string, nb int",
    )
    database = Database(spark, "three_rows", str(tmp_path))
    design_df = design_and_store(wide_df, "t", database).select(
        "key_columns", "dependent_columns"
    )
    assert_rows(design_df, [("nv", "cru"), ("nv,nb", "")])
    assert_rows(database["t_by_nv"].join(database["t_facts"], "nv"), wide_df)


def test_wine_buyer_and_place_dimensions_are_inferred_from_purchases(spark, medium_dir):
    dimensions_df = design_third_normal_form(
        spark, medium_dir, min_rows_per_key=4
    ).filter("role = 'dimension'")
    expected = [
        ("nv", "cru,mill", "degre"),
        ("nb", "nom,prenom", "buyer_type"),
        ("lieu", "admin_region", ""),
    ]
    assert_rows(
        dimensions_df.select(
            "key_columns", "dependent_columns", "nearly_dependent_columns"
        ),
        expected,
    )
