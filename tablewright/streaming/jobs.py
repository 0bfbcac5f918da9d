"""Streaming jobs. Each returns its stored result, which matches the equivalent batch job run on all input so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tablewright.plans.campaigns.cleaning import ID_COLUMN, clean_campaigns
from tablewright.plans.web.archive import QUOTE_URL_PATTERN, get_latest_pages
from tablewright.plans.web.quotes import parse_quotes
from tablewright.plans.wine.design import SALES_DESIGN, denormalize_sales
from tablewright.plans.words.counting import count_lower_case_words
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.feed import Feed, deduplicate_stream
from tablewright.streaming.keyed_table import KeyedTable

QUOTE_SCHEMA = (
    "ticker string, fetched_at timestamp, fetch_id bigint, stock_value double, stock_change double, "
    "sales_q4 double, shares_owned double, yield_company double, yield_industry double, yield_sector double"
)


def create_word_count_table(feed: Feed) -> KeyedTable:
    """Create the table of running word counts for a document stream."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(F.sum("n").alias("n"))

    return KeyedTable(
        feed.table_path("word_counts"),
        "word string, n bigint",
        "word",
        sum_counts,
        feed.table_buckets,
    )


def create_quote_table(feed: Feed) -> KeyedTable:
    """Create the quote table. It keeps the entire latest row per ticker by fetch time, regardless of arrival order."""

    def get_latest_quotes(quotes: DataFrame) -> DataFrame:
        latest = max_by(struct("*"), struct("fetched_at", "fetch_id"))
        return quotes.groupBy("ticker").agg(latest.alias("latest")).select("latest.*")

    return KeyedTable(
        feed.table_path("quotes"),
        QUOTE_SCHEMA,
        "ticker",
        get_latest_quotes,
        feed.table_buckets,
    )


def maintain_word_counts(spark: SparkSession, feed: Feed) -> DataFrame:
    """Count the lowercase words in incoming documents and add them to the stored counts."""
    table = create_word_count_table(feed)

    def upsert_batch(documents: DataFrame, batch_id: int) -> None:
        table.upsert(count_lower_case_words(documents), batch_id)

    texts = feed.read(spark, SCHEMAS["documents"]).select("text")
    feed.run(spark, {"word_counts": texts.writeStream.foreachBatch(upsert_batch)})
    return table.read(spark)


def maintain_quotes(spark: SparkSession, feed: Feed) -> DataFrame:
    """Upsert the latest quote for each company. Only the latest page per company in each micro-batch is parsed."""
    table = create_quote_table(feed)

    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        table.upsert(
            parse_quotes(get_latest_pages(responses, QUOTE_URL_PATTERN.matches())),
            batch_id,
        )

    quote_pages = feed.read(spark, SCHEMAS["web_responses"]).filter(
        QUOTE_URL_PATTERN.matches()
    )
    feed.run(spark, {"quotes": quote_pages.writeStream.foreachBatch(upsert_batch)})
    return table.read(spark).drop("fetch_id")


def maintain_campaigns(spark: SparkSession, feed: Feed) -> DataFrame:
    """Clean, deduplicate and append incoming campaign exports. The state store holds one ID per campaign."""
    new_campaigns = deduplicate_stream(
        clean_campaigns(feed.read(spark, SCHEMAS["campaigns"])), [ID_COLUMN]
    )
    return feed.append(spark, {"campaigns": new_campaigns})["campaigns"]


def maintain_sales(spark: SparkSession, feed: Feed) -> DataFrame:
    """Append purchase facts and new wine, buyer and region dimension rows. Return the tables as one DataFrame."""
    purchases = feed.read(spark, SCHEMAS["wine_purchases"])
    streams = {
        table.name: deduplicate_stream(table.project(purchases), table.columns)
        for table in SALES_DESIGN.dimensions
    }
    return denormalize_sales(
        feed.append(
            spark,
            {**streams, SALES_DESIGN.fact.name: SALES_DESIGN.fact.project(purchases)},
        )
    )
