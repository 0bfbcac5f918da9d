"""Queries on ``web_responses`` and ``pages``. Malformed, truncated or missing pages yield nulls, not job failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, lower, posexplode, substring

from tablewright.functions.markup import Element, parse_html
from tablewright.functions.text import clean_text, trim_whitespace
from tablewright.operators.sizing import spread
from tablewright.operators.urls import resolve_urls
from tablewright.plans.web import cars, developers, quotes
from tablewright.plans.web.archive import REPOSITORY_URL_PATTERN, get_latest_pages
from tablewright.sources.tables import load_table

SNIPPET_LENGTH = 14


def quote_snapshot(
    spark: SparkSession, data_dir: str, companies: str | Sequence[str] | None = None
) -> DataFrame:
    """Return price, change, quarterly sales, ownership and dividend yields for one, several or all companies."""
    return quotes.latest_quotes(load_table(spark, data_dir, "web_responses"), companies)


def rank_developers_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the developers on the ranking pages by mean stars per repository."""
    return developers.rank_by_mean_stars(load_table(spark, data_dir, "web_responses"))


def extract_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per used-car advert on the archived listing pages."""
    return cars.adverts(load_table(spark, data_dir, "web_responses"))


def valuation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of market values per brand, model, year and version."""
    return cars.aggregate_valuations(load_table(spark, data_dir, "web_responses"))


def listings_with_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used-car adverts enriched with the seller's phone number and the car's market value."""
    return cars.get_adverts_with_valuations(
        load_table(spark, data_dir, "web_responses")
    )


def expand_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl plan: list every result page of each car search and flag those already archived."""
    return cars.list_search_pages(load_table(spark, data_dir, "web_responses"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the latest version of each archived HTML page, with its position and absolute URL."""
    hrefs = array_compact(
        Element(col("page")).each("a", lambda link: link.attribute("href"))
    )
    links_df = (
        get_latest_pages(
            load_table(spark, data_dir, "web_responses"),
            ~REPOSITORY_URL_PATTERN.matches(),
        )
        .withColumn("page", parse_html("body", ("a",)))
        .select(col("url").alias("page_url"), posexplode(hrefs).alias("index", "href"))
        .select(
            "page_url",
            (col("index") + 1).alias("position"),
            trim_whitespace("href").alias("href"),
        )
    )
    return resolve_urls(links_df, base="page_url", link="href", name="target_url")


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned text of each page's title, first advert and second navigation link."""
    page = Element(col("page"))
    fields = {
        "title": page.find("title"),
        "ad_text": page.find("div.ad"),
        "second_link": page.find("nav").find("a", 2),
    }
    snippet = substring(lower("ad_text"), 1, SNIPPET_LENGTH).alias("ad_snippet")
    return (
        spread(load_table(spark, data_dir, "pages").select("page_id", "html"))
        .withColumn("page", parse_html("html", ("title", "div", "nav", "a")))
        .withColumns(
            {name: clean_text(element.text) for name, element in fields.items()}
        )
        .select("page_id", "title", "ad_text", snippet, "second_link")
    )
