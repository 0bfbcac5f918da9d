"""Queries that process each key's rows in chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.operators import ordering
from tablewright.sources.tables import load_table


def drop_consecutive_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's first fetch and every fetch whose HTTP status differs from the previous one."""
    fetches = load_table(spark, data_dir, "web_responses").drop("body")
    return ordering.drop_consecutive_duplicates(
        fetches, ["url"], ["fetched_at", "fetch_id"], "http_status"
    )


def occurs_in_first_rows(
    spark: SparkSession, data_dir: str, first_n: int = 4
) -> DataFrame:
    """Return each user's event count and whether their earliest ``first_n`` events include a purchase."""
    order_by = ordering.nulls_last("ts", "event_id", "event_type")
    events = load_table(spark, data_dir, "events")
    is_purchase = col("event_type") == "purchase"
    users = ordering.occurs_in_first_rows(
        events, ["user_id"], order_by, is_purchase, first_n
    )
    return users.withColumnsRenamed({"occurs": "early_purchase", "n_rows": "n_events"})
