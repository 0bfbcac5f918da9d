"""Input table schemas and helpers for loading tables from a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PLOT_MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
PLOT_INDICATORS = (
    *(f"wilderness_area{number}" for number in range(1, 5)),
    *(f"soil_type{number}" for number in range(1, 41)),
)
UNLABELLED_PLOT_SCHEMA = "plot_id bigint, " + ", ".join(
    f"{name} int" for name in PLOT_MEASURES + PLOT_INDICATORS
)

SCHEMAS = {
    "actors": "actor_id bigint, actor_name string",
    "campaigns": (
        "project_id bigint, text string, goal string, keywords string, disable_communication string, "
        "country string, currency string, deadline string, state_changed_at string, created_at string, "
        "launched_at string, backers_count string, final_status int"
    ),
    "castings": "movie_id bigint, actor_id bigint, ord int",
    "countries": "country_name string, continent string, area bigint, population bigint, gdp bigint, capital string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "forest_plots": f"{UNLABELLED_PLOT_SCHEMA}, cover_type int",
    "games": "game_id bigint, mdate date, stadium string, team1 string, team2 string",
    "goals": "game_id bigint, team string, player string, gtime int",
    "movies": "movie_id bigint, title string, yr int",
    "pages": "page_id bigint, url string, html string",
    "route_stops": "company string, num string, pos int, stop_id bigint",
    "web_responses": "fetch_id bigint, url string, fetched_at timestamp, http_status int, body string",
    "wine_harvests": (
        "nv bigint, cru string, degre double, mill int, qte int, np bigint, nom string, prenom string, "
        "prod_region string"
    ),
    "wine_purchases": (
        "nv bigint, cru string, degre double, mill int, dates date, lieu string, qte int, nb bigint, "
        "nom string, prenom string, buyer_type string, admin_region string"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def values_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL schema.

    The rows are passed as an Arrow table, so Spark has size statistics and can read them without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
