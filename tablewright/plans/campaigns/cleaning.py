"""Clean the raw campaign export into a typed table for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.codes import nullify_invalid_code, replace_sentinel
from tablewright.functions.numbers import hours_between, lenient_int, utc_days_between
from tablewright.functions.text import empty_to_null
from tablewright.sources.files import read_csv, write_parquet
from tablewright.sources.tables import SCHEMAS

ID_COLUMN = "project_id"

# In rows whose fields are shifted one column to the right, country holds this value and currency holds the country.
MISALIGNED_COUNTRY_VALUE = "False"
CURRENCY_CODE_LENGTH = 3


def deduplicate_campaigns(df: DataFrame) -> DataFrame:
    """Return one row per campaign. Rows with the same ID are exact duplicates, so any one can be kept."""
    return df.distinct()


def build_cleaned_code_columns() -> dict[str, Column]:
    """Derive ``country2`` and ``currency2`` from the raw codes, without trimming or changing case."""
    country = col("country")
    currency = col("currency")
    return {
        "country2": empty_to_null(
            replace_sentinel(country, MISALIGNED_COUNTRY_VALUE, fallback=currency)
        ),
        "currency2": nullify_invalid_code(currency, CURRENCY_CODE_LENGTH),
    }


def clean_campaigns(raw_df: DataFrame) -> DataFrame:
    """Cast numeric columns, clean the codes and derive durations. Stateless, so it also supports streaming input.

    Malformed values become null and no rows are dropped. ``backers_count`` and ``state_changed_at`` are excluded to
    prevent target leakage, since they are only known after a campaign ends.
    """
    numeric_columns = ("goal", "deadline", "created_at", "launched_at")
    return raw_df.withColumns(
        {name: lenient_int(name) for name in numeric_columns}
        | build_cleaned_code_columns()
    ).select(
        ID_COLUMN,
        empty_to_null("text").alias("text"),
        empty_to_null("keywords").alias("keywords"),
        *numeric_columns,
        "country2",
        "currency2",
        utc_days_between(col("launched_at"), col("deadline")).alias("days_campaign"),
        hours_between(col("created_at"), col("launched_at")).alias("hours_prepa"),
        "final_status",
    )


def run_preparation(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Clean and deduplicate the CSV export, overwrite ``output_path`` as Parquet and return the written table."""
    raw_df = read_csv(spark, input_path, SCHEMAS["campaigns"])
    return write_parquet(deduplicate_campaigns(clean_campaigns(raw_df)), output_path)
