"""Extract company metrics from stock quote pages."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from tablewright.functions.markup import Element, parse_html
from tablewright.functions.numbers import parse_figure
from tablewright.functions.text import trim_whitespace
from tablewright.plans.web.archive import QUOTE_URL_PATTERN, get_latest_pages

CELL_TAGS = ("td", "th")


def latest_quotes(
    responses: DataFrame, companies: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the latest quote for each company. ``companies`` is a ticker, a sequence of tickers, or None for all."""
    url_filter = QUOTE_URL_PATTERN.matches()
    if companies is not None:
        tickers = [companies] if isinstance(companies, str) else companies
        url_filter &= col("url").isin(
            [QUOTE_URL_PATTERN.prefix + ticker for ticker in tickers]
        )
    return parse_quotes(get_latest_pages(responses, url_filter)).drop("fetch_id")


def parse_quotes(pages_df: DataFrame) -> DataFrame:
    """Parse the metrics on each quote page. A missing or malformed metric is null and does not affect the others."""
    parsed_df = pages_df.withColumn(
        "page", parse_html("body", ("div", "span", "table", "tr", *CELL_TAGS))
    )
    with_yields_df = parsed_df.withColumn(
        "yields", _extract_cells_after_label("Dividend Yield")
    )
    return with_yields_df.select(
        QUOTE_URL_PATTERN.part(1).alias("ticker"),
        "fetched_at",
        "fetch_id",
        *_build_quote_columns()
    )


@cache
def _build_quote_columns() -> tuple[Column, ...]:
    """Build the column expression for each metric. Cached because streaming jobs need them in every micro-batch."""
    page = Element(col("page"))
    raw_metrics = {
        "stock_value": page.find("div.sectionQuoteDetail").find("span", 2).text,
        "stock_change": page.find("div.sectionQuoteDetail", 2)
        .find("span.valueContentPercent")
        .text,
        "sales_q4": page.find("table").find("tr.stripe").find("td.data", 2).text,
        "shares_owned": get(_extract_cells_after_label("% Shares Owned:"), 0),
        "yield_company": get("yields", 0),
        "yield_industry": get("yields", 1),
        "yield_sector": get("yields", 2),
    }
    return tuple(parse_figure(text).alias(name) for name, text in raw_metrics.items())


def _extract_cells_after_label(label: str) -> Column:
    """Find the first cell whose trimmed text equals ``label`` and return the text of each later cell in its row."""

    def matches_label(cell: Element) -> Column:
        return cell.text.contains(label) & (trim_whitespace(cell.text) == label)

    return (
        Element(col("page"))
        .find("td", where=matches_label)
        .each_later_sibling(CELL_TAGS, lambda cell: cell.text)
    )
