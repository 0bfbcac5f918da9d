"""Queries over the normalized wine tables, which are looked up by name in a database or a mapping of DataFrames.

Keys are not necessarily unique. A wine with several rows matches every vintage and cru in those rows, and a person
whose name has two spellings appears once per spelling.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    when,
)

from tablewright.operators.joins import measured_join, skew_join
from tablewright.operators.subqueries import relational_divide, get_keys_where_all_match
from tablewright.sources.catalog import Database, run_sql

Tables = Mapping[str, DataFrame] | Database

DEFAULT_VINTAGES = (1980, 1991)
DEFAULT_BUYER_ID = 2
DEFAULT_CRUS = ("Valdorne", "Brumelac")

ANSWER_COLUMNS = "question vintage nv cru mill degre np nb nom prenom buyer_type prod_region bottles producers".split()

BOUGHT_WINES_OF_VINTAGE = """
SELECT nv, cru, mill, degre
FROM wines_sold
WHERE mill = :vintage AND nv IN (SELECT DISTINCT nv FROM purchases WHERE nb = :buyer)
"""


def answer_all_questions(
    tables: Tables,
    vintages: Sequence[int] = DEFAULT_VINTAGES,
    buyer_id: int = DEFAULT_BUYER_ID,
    crus: Sequence[str] = DEFAULT_CRUS,
) -> DataFrame:
    """Union the results of all twelve queries, numbered by ``question``. Columns that do not apply are null.

    The queries cover buyer types (1), regions growing each of the ``crus`` (2) or all of them (3), bottles sold (4),
    wines with over three producers (5) and idle producers (6). For each of the ``vintages``, they cover buyers of
    some (7), none (8), only (9) or all (12) of its wines, wines produced (10) and wines bought by ``buyer_id`` (11).
    """
    cru_by_flag = {
        f"grows_{index}": cru for index, cru in enumerate(dict.fromkeys(crus))
    }
    regions = get_regions_growing_crus(tables, cru_by_flag)
    grown_crus = array_compact(
        array(*(when(col(flag), cru) for flag, cru in cru_by_flag.items()))
    )
    general_answers = {
        1: tables["buyers"].select("buyer_type").distinct(),
        2: regions.select("prod_region", explode(grown_crus).alias("cru")),
        3: regions.filter(size(grown_crus) == len(cru_by_flag)).select("prod_region"),
        4: aggregate_bottles_sold(tables),
        5: get_wines_with_many_producers(tables, more_than=3),
        6: get_producers_without_bottles(tables),
    }
    sales = {name: tables[name] for name in ("wines_sold", "purchases")}

    def get_answers(vintage: int) -> dict[int, DataFrame]:
        return {
            7: get_buyers_of_vintage(tables, vintage),
            8: get_buyers_without_vintage(tables, vintage),
            9: get_buyers_of_only_vintage(tables, vintage),
            10: tables["wines_produced"].filter(col("mill") == vintage),
            11: run_sql(
                regions.sparkSession,
                BOUGHT_WINES_OF_VINTAGE,
                sales,
                {"buyer": buyer_id, "vintage": vintage},
            ),
            12: get_buyers_of_whole_vintage(tables, vintage),
        }

    answer_dfs = (
        df.withColumns({"question": lit(question), "vintage": lit(vintage).cast("int")})
        for vintage, answers in (
            {None: general_answers}
            | {vintage: get_answers(vintage) for vintage in vintages}
        ).items()
        for question, df in answers.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), answer_dfs
    ).select(*ANSWER_COLUMNS)


def get_regions_growing_crus(
    tables: Tables, cru_by_flag: Mapping[str, str]
) -> DataFrame:
    """Return the regions that grow any of the crus. ``cru_by_flag`` maps each output flag column to its cru."""
    wines = (
        tables["wines_produced"]
        .filter(col("cru").isin(*cru_by_flag.values()))
        .select("nv", "cru")
        .distinct()
    )
    producer_crus = (
        measured_join(tables["bottles"].select("nv", "np"), wines, ["nv"])
        .select("np", "cru")
        .distinct()
    )
    by_region = skew_join(
        tables["producers"].select("np", "prod_region"), producer_crus, ["np"]
    ).groupBy("prod_region")
    return by_region.agg(
        *(bool_or(col("cru") == cru).alias(flag) for flag, cru in cru_by_flag.items())
    )


def aggregate_bottles_sold(tables: Tables) -> DataFrame:
    """Total the purchases and bottles per cru and vintage, pre-aggregating by wine to avoid join skew."""
    wine_totals = (
        tables["purchases"]
        .groupBy("nv")
        .agg(count("*").alias("purchases"), F.sum("qte").alias("bottles"))
    )
    joined = skew_join(
        tables["wines_sold"].select("nv", "cru", "mill").distinct(), wine_totals, ["nv"]
    )
    return joined.groupBy("cru", "mill").agg(
        F.sum("purchases").alias("purchases"), F.sum("bottles").alias("bottles")
    )


def get_wines_with_many_producers(tables: Tables, more_than: int) -> DataFrame:
    """Return the wines whose distinct producer count exceeds ``more_than``."""
    aggregations = [
        count_distinct("np").alias("producers"),
        count("*").alias("harvests"),
    ]
    return (
        tables["bottles"]
        .groupBy("nv")
        .agg(*aggregations)
        .filter(col("producers") > more_than)
    )


def get_producers_without_bottles(tables: Tables) -> DataFrame:
    """Return the producers who have no harvest with a positive quantity."""
    active_ids = tables["bottles"].filter(col("qte") > 0).select("np").distinct()
    return skew_join(
        tables["producers"].select("np", "nom", "prenom").distinct(),
        active_ids,
        ["np"],
        "left_anti",
    )


def get_buyers_of_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return the buyers who bought at least one wine of the vintage."""
    return skew_join(
        _get_buyer_names(tables),
        _get_vintage_buyer_ids(tables, vintage),
        ["nb"],
        "left_semi",
    )


def get_buyers_without_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return the buyers who bought no wine of the vintage, including those with no purchases."""
    return skew_join(
        _get_buyer_names(tables),
        _get_vintage_buyer_ids(tables, vintage),
        ["nb"],
        "left_anti",
    )


def get_buyers_of_only_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return the buyers who bought this vintage and no other. Wines with a null vintage are ignored."""
    wines = (
        tables["wines_sold"]
        .groupBy("nv")
        .agg(bool_and(col("mill") == vintage).alias("is_vintage"))
    )
    purchases = measured_join(tables["purchases"].select("nv", "nb"), wines, ["nv"])
    return measured_join(
        _get_buyer_names(tables),
        get_keys_where_all_match(purchases, ["nb"], col("is_vintage")),
        ["nb"],
        "left_semi",
    )


def get_buyers_of_whole_vintage(tables: Tables, vintage: int) -> DataFrame:
    """Return the buyers who bought every wine produced in the vintage."""
    required_wines = tables["wines_produced"].filter(col("mill") == vintage)
    buyers = relational_divide(
        _get_buyer_names(tables),
        tables["purchases"],
        required_wines,
        key="nb",
        item="nv",
    )
    return buyers.withColumnRenamed("n_required", "required_wines")


def _get_buyer_names(tables: Tables) -> DataFrame:
    return tables["buyers"].select("nb", "nom", "prenom").distinct()


def _get_vintage_buyer_ids(tables: Tables, vintage: int) -> DataFrame:
    wine_ids = (
        tables["wines_sold"].filter(col("mill") == vintage).select("nv").distinct()
    )
    return (
        measured_join(
            tables["purchases"].select("nv", "nb"), wine_ids, ["nv"], "left_semi"
        )
        .select("nb")
        .distinct()
    )
