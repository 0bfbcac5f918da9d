"""URL patterns for the page types in the crawl archive, and deduplication of responses by URL."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct

from tablewright.operators.sizing import spread

HTTP_OK = 200


@dataclass(frozen=True)
class UrlPattern:
    """URL pattern for one page type: a literal ``prefix`` followed by the regular expression ``rest``."""

    prefix: str
    rest: str

    def matches(self) -> Column:
        """Return whether ``url`` matches the pattern. The prefix is checked separately to enable file skipping."""
        return col("url").startswith(self.prefix) & col("url").rlike(self._pattern())

    def part(self, group: int) -> Column:
        """Extract a capture group from ``url`` without decoding it."""
        return regexp_extract("url", self._pattern(), group)

    def _pattern(self) -> str:
        return rf"^{re.escape(self.prefix)}{self.rest}\z"


CARS_BASE_URL = "https://cars.example"

QUOTE_URL_PATTERN = UrlPattern("https://quotes.example/stocks/", "([^/?#]+)")
RANKING_URL_PATTERN = UrlPattern("https://code.example/top/", "([0-9]+)")
REPOSITORY_URL_PATTERN = UrlPattern(
    "https://api.code.example/users/",
    r"([^/?#]+)/repos\?page=(0|[1-9][0-9]*)&per_page=100",
)
LISTING_URL_PATTERN = UrlPattern(
    f"{CARS_BASE_URL}/listing?",
    "brand=([^&#]*)&model=([^&#]*)&versions=([^&#]*)&regions=([^&#]*)(&page=[0-9]+)?",
)
VALUATION_INDEX_URL_PATTERN = UrlPattern(
    f"{CARS_BASE_URL}/valuations?", "brand=([^&#]*)&model=([^&#]*)&year=([^&#]*)"
)


def get_latest_pages(responses: DataFrame, url_filter: Column) -> DataFrame:
    """Return the latest successful response for each URL matching ``url_filter``.

    The output columns are ``url``, ``fetched_at``, ``fetch_id`` and ``body``. Using an aggregate instead of a window
    means each task shuffles only one body per URL, even for frequently polled URLs.
    """
    successful_df = responses.filter((col("http_status") == HTTP_OK) & url_filter)
    latest = F.max(struct("fetched_at", "fetch_id", "body")).alias("latest")
    return spread(successful_df.groupBy("url").agg(latest).select("url", "latest.*"))
