"""Queries on the wide tables ``wine_harvests`` and ``wine_purchases``.

The wine, producer and buyer queries also accept the directory of a stored wine database, in which case they read
only its normalized tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, lit

from tablewright.operators import dependencies
from tablewright.operators.normalization import (
    Design,
    audit_decomposition,
    repeated_keys,
    union_tables,
)
from tablewright.operators.ordering import merge_sorted, nulls_last, get_top_k_rows
from tablewright.operators.sizing import spread
from tablewright.plans.wine import questions
from tablewright.plans.wine.design import (
    PRODUCTION_DESIGN,
    SALES_DESIGN,
    design_and_store,
    merge_catalogues,
    normalize,
    denormalize_sales,
    store_database,
)
from tablewright.session import map_concurrently
from tablewright.sources.catalog import Database, run_sql, load_stored_tables
from tablewright.sources.files import list_committed_dirs, read_csv, write_csv
from tablewright.sources.scratch import create_scratch_dir
from tablewright.sources.tables import SCHEMAS, load_table, values_table

HARVESTS = "wine_harvests"
PURCHASES = "wine_purchases"
DEFAULT_VINTAGE = 1980

# Potential keys for a purchase or one of its dimensions.
CLOSURE_ATTRIBUTE_SETS = (
    ("nv",),
    ("nb",),
    ("lieu",),
    ("nv", "nb"),
    ("nv", "dates", "lieu", "nb"),
)


def normalize_wine_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wine, producer and bottle tables to a new database and return their union."""
    with Database.scratch(spark, "wine_production") as database:
        return union_tables(
            normalize(
                load_table(spark, data_dir, HARVESTS), PRODUCTION_DESIGN, database
            )
        )


def normalize_wine_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wine, buyer, region and purchase tables to a new database and return their union."""
    with Database.scratch(spark, "wine_sales") as database:
        return denormalize_sales(
            normalize(load_table(spark, data_dir, PURCHASES), SALES_DESIGN, database)
        )


def wine_database_questions(
    spark: SparkSession,
    data_dir: str,
    vintages: tuple[int, ...] = questions.DEFAULT_VINTAGES,
    buyer_id: int = questions.DEFAULT_BUYER_ID,
    crus: tuple[str, ...] = questions.DEFAULT_CRUS,
) -> DataFrame:
    """Write all seven normalized tables to one database and run the twelve wine queries against it."""
    with Database.scratch(spark, "wine") as database:
        tables = store_database(
            load_table(spark, data_dir, HARVESTS),
            load_table(spark, data_dir, PURCHASES),
            database,
        )
        return questions.answer_all_questions(tables, vintages, buyer_id, crus)


def merge_wine_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wine table that merges the production and sales catalogues and flags their discrepancies."""
    produced_df = _load_production_tables(spark, data_dir)["wines_produced"]
    sold_df = _load_sales_tables(spark, data_dir)["wines_sold"]
    with Database.scratch(spark, "wine_catalogue") as database:
        return database.replace_tables(
            {"wines": merge_catalogues(produced_df, sold_df)}
        )["wines"]


def repeated_wine_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wine, producer, buyer and location keys that have conflicting attributes in the wide tables."""
    production_keys_df = repeated_keys(
        PRODUCTION_DESIGN, _load_production_tables(spark, data_dir)
    )
    return production_keys_df.unionByName(
        repeated_keys(SALES_DESIGN, _load_sales_tables(spark, data_dir))
    )


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting purchases dropped by the decomposition, and missing or spurious rows after rejoining."""
    return audit_decomposition(load_table(spark, data_dir, PURCHASES), SALES_DESIGN)


def design_third_normal_form(
    spark: SparkSession,
    data_dir: str,
    method: str = "decomposition",
    min_rows_per_key: float = 1.0,
) -> DataFrame:
    """Infer a 3NF schema from the purchase table's functional dependencies, then write and summarize its tables."""
    with Database.scratch(spark, "wine_design") as database:
        return design_and_store(
            load_table(spark, data_dir, PURCHASES),
            "purchases",
            database,
            method,
            min_rows_per_key,
        )


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wine schema's functional dependencies. Purchases can repeat, so they have no key to check."""
    relations_by_table = {
        HARVESTS: PRODUCTION_DESIGN.relations,
        PURCHASES: SALES_DESIGN.dimensions,
    }
    return union_tables(
        {
            name: dependencies.check_dependencies(
                load_table(spark, data_dir, name),
                {relation.key: relation.attributes for relation in relations},
            )
            for name, relations in relations_by_table.items()
        }
    )


def attribute_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attribute closure of each column set in ``CLOSURE_ATTRIBUTE_SETS`` from the purchase data."""
    purchases_df = load_table(spark, data_dir, PURCHASES)
    rows = [
        (
            ",".join(columns),
            ",".join(closure),
            len(closure),
            len(closure) == len(purchases_df.columns),
        )
        for columns, closure in dependencies.compute_attribute_closures(
            purchases_df, CLOSURE_ATTRIBUTE_SETS
        ).items()
    ]
    return values_table(
        spark,
        rows,
        "attrs string, closure string, closure_size int, is_superkey boolean",
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all minimal functional dependencies in the production table, including spurious ones."""
    minimal_fds = dependencies.discover_dependencies(
        load_table(spark, data_dir, HARVESTS)
    )
    rows = [(",".join(lhs), rhs, len(lhs)) for lhs, rhs in minimal_fds]
    return values_table(spark, rows, "lhs string, rhs string, lhs_size int")


def implied_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every determinant in the production table, minimal or not, with all its dependent columns."""
    implied_df = dependencies.enumerate_dependencies(
        load_table(spark, data_dir, HARVESTS)
    )
    return implied_df.select(
        array_join("lhs", ",").alias("lhs"), array_join("rhs", ",").alias("rhs")
    )


def find_superkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all superkeys of the production table."""
    superkeys_df = dependencies.find_superkeys(load_table(spark, data_dir, HARVESTS))
    return superkeys_df.select(
        array_join("columns", ",").alias("attrs"),
        array_size("columns").alias("n_attrs"),
    )


def find_keys(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[str, ...] = (HARVESTS, "countries", "games", "route_stops"),
) -> DataFrame:
    """Return all candidate keys of each table. Exact duplicate rows do not violate a key."""
    keys_per_table = map_concurrently(
        spark,
        lambda name: dependencies.find_candidate_keys(
            load_table(spark, data_dir, name)
        ),
        table_names,
    )
    rows = [
        (name, ",".join(key), len(key))
        for name, keys in zip(table_names, keys_per_table)
        for key in keys
    ]
    return values_table(spark, rows, "table_name string, attrs string, n_attrs int")


def approx_dependency_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate single-column dependencies in the purchase table with one scan, ahead of an exact search."""
    return dependencies.screen_dependencies(load_table(spark, data_dir, PURCHASES))


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both wide tables to a new database and list its tables and columns from the catalog."""
    with Database.scratch(spark, "wine_wide") as database:
        database.replace_tables(
            {name: load_table(spark, data_dir, name) for name in (HARVESTS, PURCHASES)}
        )
        return database.describe()


def store_alcohol_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct non-null alcohol levels to a lookup table and return it."""
    levels_df = (
        load_table(spark, data_dir, HARVESTS).select("degre").dropna().distinct()
    )
    with Database.scratch(spark, "wine_lookups") as database:
        database.create_table_as("alcohol_levels", levels_df)
        return database["alcohol_levels"]


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases to semicolon-delimited CSV and read them back. Lossless except that empty strings become null."""
    export_dir = create_scratch_dir(spark, "purchases-export")
    write_csv(spread(load_table(spark, data_dir, PURCHASES)), export_dir, sep=";")
    return read_csv(spark, export_dir, SCHEMAS[PURCHASES], sep=";")


def preview_purchases(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` purchases in date order."""
    columns = ("dates", "nv", "nb", "lieu", "qte")
    return get_top_k_rows(
        load_table(spark, data_dir, PURCHASES).select(*columns),
        nulls_last(*columns),
        limit,
    )


def merge_sorted_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge harvests and purchases, keeping duplicates, and number the rows in wine and quantity order."""
    movement_dfs = [
        load_table(spark, data_dir, name).select(
            "nv", "qte", lit(origin).alias("origin")
        )
        for name, origin in ((HARVESTS, "harvest"), (PURCHASES, "purchase"))
    ]
    return merge_sorted(movement_dfs, nulls_last("nv", "qte", "origin"))


def buyer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct buyer types, which classify buyers by purchase volume."""
    return _load_sales_tables(spark, data_dir)["buyers"].select("buyer_type").distinct()


def wines_of_vintage(
    spark: SparkSession, data_dir: str, vintage: int = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the wines produced in the given vintage."""
    return _load_production_tables(spark, data_dir)["wines_produced"].filter(
        col("mill") == vintage
    )


def regions_producing_crus(
    spark: SparkSession, data_dir: str, crus: tuple[str, str] = questions.DEFAULT_CRUS
) -> DataFrame:
    """Return the production regions that grow either of two crus, flagging those that grow both."""
    cru_by_flag = {f"grows_{cru.lower()}": cru for cru in crus}
    grows_first, grows_second = map(col, cru_by_flag)
    return questions.get_regions_growing_crus(
        _load_production_tables(spark, data_dir), cru_by_flag
    ).withColumn("grows_both", grows_first & grows_second)


def bottles_by_cru_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total bottles sold per cru and vintage."""
    return questions.aggregate_bottles_sold(_load_sales_tables(spark, data_dir))


def wines_with_many_producers(
    spark: SparkSession, data_dir: str, threshold: int = 3
) -> DataFrame:
    """Return the wines with more than ``threshold`` distinct producers."""
    return questions.get_wines_with_many_producers(
        _load_production_tables(spark, data_dir), threshold
    )


def idle_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producers who have not produced any bottles."""
    return questions.get_producers_without_bottles(
        _load_production_tables(spark, data_dir)
    )


def buyers_of_vintage(
    spark: SparkSession, data_dir: str, vintage: int = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the buyers who bought at least one wine of the given vintage."""
    return questions.get_buyers_of_vintage(_load_sales_tables(spark, data_dir), vintage)


def buyers_without_vintage(
    spark: SparkSession, data_dir: str, vintage: int = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the buyers who never bought a wine of the given vintage."""
    return questions.get_buyers_without_vintage(
        _load_sales_tables(spark, data_dir), vintage
    )


def buyers_only_vintage(
    spark: SparkSession, data_dir: str, vintage: int = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the buyers who bought wines of the given vintage and no other."""
    return questions.get_buyers_of_only_vintage(
        _load_sales_tables(spark, data_dir), vintage
    )


def buyers_of_whole_vintage(
    spark: SparkSession, data_dir: str, vintage: int = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the buyers who bought every wine produced in the given vintage."""
    return questions.get_buyers_of_whole_vintage(
        _load_production_tables(spark, data_dir) | _load_sales_tables(spark, data_dir),
        vintage,
    )


def vintage_wines_by_sql(
    spark: SparkSession,
    data_dir: str,
    buyer_id: int = questions.DEFAULT_BUYER_ID,
    vintage: int = DEFAULT_VINTAGE,
    query: str = questions.BOUGHT_WINES_OF_VINTAGE,
) -> DataFrame:
    """Run a SQL query on the sales tables. The default query returns the wines of a vintage that the buyer bought."""
    return run_sql(
        spark,
        query,
        _load_sales_tables(spark, data_dir),
        {"buyer": buyer_id, "vintage": vintage},
    )


def _load_production_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _load_normalized_tables(spark, data_dir, PRODUCTION_DESIGN, HARVESTS)


def _load_sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _load_normalized_tables(spark, data_dir, SALES_DESIGN, PURCHASES)


def _load_normalized_tables(
    spark: SparkSession, data_dir: str, design: Design, wide_table_name: str
) -> dict[str, DataFrame]:
    """Load the design's tables from ``data_dir`` if they all exist there; otherwise derive them from the wide table."""
    if {relation.name for relation in design.relations} <= set(
        list_committed_dirs(spark, data_dir)
    ):
        return load_stored_tables(spark, data_dir)
    return design.split(load_table(spark, data_dir, wide_table_name))
