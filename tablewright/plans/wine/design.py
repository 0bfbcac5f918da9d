"""Third normal form (3NF) schema designs for the two wide wine tables, and the jobs that write the normalized tables.

The column names are French: ``nv``, ``np`` and ``nb`` are the wine, producer and buyer IDs, ``cru`` is the
vineyard, ``degre`` the alcohol content, ``mill`` the vintage, ``qte`` the bottle count and ``lieu`` the location.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from tablewright.operators.dependencies import (
    discover_dependencies,
    find_approximate_dependents,
    find_low_support_dependencies,
)
from tablewright.operators.joins import skew_join
from tablewright.operators.normalization import (
    Design,
    Relation,
    decompose_design,
    repeated_keys,
    union_tables,
    synthesize_design,
)
from tablewright.sources.catalog import Database, register_temp_views
from tablewright.sources.files import write_parquet
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import values_table

log = logging.getLogger(__name__)

PRODUCTION_DESIGN = Design(
    dimensions=(
        Relation("wines_produced", ("nv",), ("cru", "degre", "mill")),
        Relation("producers", ("np",), ("nom", "prenom", "prod_region")),
    ),
    fact=Relation("bottles", ("nv", "np"), ("qte",)),
)

# The region depends on the location rather than directly on the purchase, so it has its own dimension table.
SALES_DESIGN = Design(
    dimensions=(
        Relation("wines_sold", ("nv",), ("cru", "degre", "mill")),
        Relation("buyers", ("nb",), ("nom", "prenom", "buyer_type")),
        Relation("regions", ("lieu",), ("admin_region",)),
    ),
    fact=Relation("purchases", ("nv", "nb"), ("dates", "lieu", "qte")),
)

DESIGN_METHODS = {"decomposition": decompose_design, "synthesis": synthesize_design}


def normalize(
    wide_df: DataFrame, design: Design, database: Database
) -> dict[str, DataFrame]:
    """Overwrite the design's tables in the database and return them. Each is fully rebuilt, so the job is idempotent.

    Duplicate dimension keys are written to the ``repeated_keys`` directory alongside the tables.
    The tables are also registered as temp views, so SQL in this session can use their unqualified names.
    """
    tables = database.replace_tables(design.split(wide_df))
    register_temp_views(tables)
    report_path = f"{database.location}/repeated_keys"
    report_df = write_parquet(repeated_keys(design, tables), report_path)
    log.info("Stored %s in the database %s", ", ".join(tables), database.name)
    log.info(
        "%d keys occur more than once in their table; see %s",
        report_df.count(),
        report_path,
    )
    return tables


def store_database(
    harvests_df: DataFrame, purchases_df: DataFrame, database: Database
) -> dict[str, DataFrame]:
    """Overwrite the three production tables and the four sales tables in one database, and return them."""
    return database.replace_tables(
        PRODUCTION_DESIGN.split(harvests_df) | SALES_DESIGN.split(purchases_df)
    )


def merge_catalogues(produced_df: DataFrame, sold_df: DataFrame) -> DataFrame:
    """Return every distinct wine record from either table, with ``in_production`` and ``in_sales`` flags.

    Neither source takes precedence. ``status`` is computed per wine: ``production_only``, ``sales_only``, ``same``
    if both tables contain all its variants, or ``different`` otherwise.
    """
    tagged_df = produced_df.withColumn("is_sold", lit(False)).unionByName(
        sold_df.withColumn("is_sold", lit(True))
    )
    source_flags = bool_or(~col("is_sold")).alias("in_production"), bool_or(
        "is_sold"
    ).alias("in_sales")
    variants_df = checkpoint(tagged_df.groupBy(*produced_df.columns).agg(*source_flags))
    status = (
        when(~bool_or("in_sales"), "production_only")
        .when(~bool_or("in_production"), "sales_only")
        .when(bool_and(col("in_production") & col("in_sales")), "same")
        .otherwise("different")
    )
    return skew_join(
        variants_df, variants_df.groupBy("nv").agg(status.alias("status")), ["nv"]
    )


def denormalize_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the four sales tables, with the wine, buyer, purchase and location columns in that order."""
    return union_tables(
        {
            name: tables[name]
            for name in ("wines_sold", "buyers", "purchases", "regions")
        }
    )


def design_and_store(
    wide_df: DataFrame,
    name: str,
    database: Database,
    method: str = "decomposition",
    min_rows_per_key: float = 1.0,
) -> DataFrame:
    """Infer a 3NF schema from the data, write its tables and return one summary row per table.

    Only exact functional dependencies are used, so the decomposition is lossless under null-safe joins. A column with
    conflicting values for even one key stays in the fact table; if the conflicts are rare, it is listed in
    ``nearly_dependent_columns`` as a candidate for data cleaning.

    All exact dependencies are used by default, including spurious ones from nearly unique columns. ``decomposition``
    splits tables until no dependency causes redundancy within a table; ``synthesis`` is also dependency-preserving,
    which can require dozens of tables. To ignore spurious dependencies, raise ``min_rows_per_key``, the minimum
    average number of distinct rows per determinant value. Excluded dependencies are logged.
    """
    dependencies = discover_dependencies(wide_df)
    low_support_fds = find_low_support_dependencies(
        wide_df, dependencies, min_rows_per_key
    )
    for lhs, rhs in low_support_fds:
        log.info(
            "Left out %s -> %s, which has fewer than %s rows per key",
            ",".join(lhs),
            rhs,
            min_rows_per_key,
        )
    design = DESIGN_METHODS[method](
        name, wide_df.columns, [fd for fd in dependencies if fd not in low_support_fds]
    )
    tables = database.replace_tables(design.split(wide_df))
    row_counts = dict(union_tables(tables).groupBy("table_name").count().collect())
    approx_dependents = find_approximate_dependents(
        wide_df, [dimension.key for dimension in design.dimensions], design.fact.columns
    )
    rows = [
        (
            relation.name,
            "fact" if relation is design.fact else "dimension",
            ",".join(relation.key),
            ",".join(relation.attributes),
            ",".join(approx_dependents.get(relation.key, ())),
            row_counts.get(relation.name, 0),
        )
        for relation in design.relations
    ]
    schema = (
        "table_name string, role string, key_columns string, dependent_columns string, "
        "nearly_dependent_columns string, n_rows bigint"
    )
    return values_table(wide_df.sparkSession, rows, schema)
