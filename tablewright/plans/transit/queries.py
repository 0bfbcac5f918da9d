"""Queries on ``route_stops``. A service is identified by company and number, and its route is bidirectional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tablewright.operators.memberships import compute_hop_counts, expand_one_hop
from tablewright.sources.tables import load_table, values_table

SERVICE_KEY = ("company", "num")
DEFAULT_STOP_ID = 53


def connecting_services(
    spark: SparkSession,
    data_dir: str,
    origin: int = DEFAULT_STOP_ID,
    destination: int = 149,
) -> DataFrame:
    """Return the services that serve both stops, with each stop's first position on the route."""
    stop_id, position = col("stop_id"), col("pos")
    return (
        load_table(spark, data_dir, "route_stops")
        .filter(stop_id.isin(origin, destination))
        .groupBy(*SERVICE_KEY)
        .agg(
            F.min(when(stop_id == origin, position)).alias("pos_from"),
            F.min(when(stop_id == destination, position)).alias("pos_to"),
        )
        .dropna(subset=["pos_from", "pos_to"])
    )


def stops_one_bus_away(
    spark: SparkSession,
    data_dir: str,
    origin: int = DEFAULT_STOP_ID,
    company: str = "QVT",
) -> DataFrame:
    """Return the stops directly reachable from ``origin`` on each of a company's services, including ``origin``."""
    route_stops_df = load_table(spark, data_dir, "route_stops").filter(
        col("company") == company
    )
    origin_df = values_table(spark, [(origin,)], "stop_id bigint")
    return expand_one_hop(route_stops_df, SERVICE_KEY, "stop_id", origin_df).select(
        "stop_id", *SERVICE_KEY
    )


def fewest_buses(
    spark: SparkSession, data_dir: str, origin: int = DEFAULT_STOP_ID
) -> DataFrame:
    """Return the minimum number of buses needed to reach each stop from ``origin``, or null if it is unreachable."""
    hops_df = compute_hop_counts(
        load_table(spark, data_dir, "route_stops"), SERVICE_KEY, "stop_id", origin
    )
    return hops_df.withColumnRenamed("hops", "buses")


def stops_of_service(
    spark: SparkSession, data_dir: str, company: str = "QVT", num: str = "1"
) -> DataFrame:
    """Return the non-null stops of a service, with each stop's first position on the route."""
    is_service_stop = (
        (col("company") == company) & (col("num") == num) & col("stop_id").isNotNull()
    )
    route_stops_df = load_table(spark, data_dir, "route_stops").filter(is_service_stop)
    return route_stops_df.groupBy("stop_id").agg(F.min("pos").alias("first_pos"))


def stops_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stop visits and distinct stops of each service, ignoring null stop IDs."""
    by_service = load_table(spark, data_dir, "route_stops").groupBy(*SERVICE_KEY)
    return by_service.agg(
        count("stop_id").alias("n_calls"), count_distinct("stop_id").alias("n_stops")
    )
