"""Extract used-car adverts, seller phone numbers and market values from a car site's pages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from tablewright.functions.codes import find_first_keyword
from tablewright.functions.expressions import let
from tablewright.functions.markup import Element, parse_html
from tablewright.functions.numbers import parse_count, strict_int
from tablewright.functions.text import (
    NO_BREAK_SPACE,
    clean_text,
    empty_to_null,
    first_word,
    remove_whitespace,
)
from tablewright.operators.joins import measured_join, skew_join
from tablewright.plans.web.archive import (
    CARS_BASE_URL,
    HTTP_OK,
    LISTING_URL_PATTERN,
    VALUATION_INDEX_URL_PATTERN,
    get_latest_pages,
)
from tablewright.sources.scratch import checkpoint

ADVERTS_PER_PAGE = 16
PHONE_LENGTH = 14

# The car versions that valuation links are tagged with, in order of precedence.
VERSIONS = ("intens", "life", "zen")

# Advert fields extracted from the listing URL, in capture group order.
SEARCH_FIELDS = ("brand", "model", "version", "region_code")

# CSS selector for each field, relative to the advert's link element.
ADVERT_FIELD_SELECTORS = {
    "yr": "div.fieldYear",
    "km": "div.fieldMileage",
    "price": "div.fieldPrice",
    "vendor_type": "div.typeSellerGaranty",
}

# Join key between adverts and valuations.
CAR_KEY = ("brand", "model", "yr", "version")

# Page numbers are generated in chunks of this size to distribute a very large search across tasks.
PAGES_PER_RUN = 10_000


def adverts(responses: DataFrame) -> DataFrame:
    """Return one typed row per advert in each listing page's result list, which excludes sponsored adverts."""
    listings_df = get_latest_pages(responses, LISTING_URL_PATTERN.matches()).withColumn(
        "page", parse_html("body", ("div", "a"))
    )
    return _parse_adverts(listings_df, _extract_adverts(Element(col("page"))))


def aggregate_valuations(responses: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean per car of the values linked from index pages, including duplicate links."""
    return _aggregate_market_values(_parse_site_pages(responses, "links", "value"))


def get_adverts_with_valuations(responses: DataFrame) -> DataFrame:
    """Return the adverts that have a valuation, with market value statistics and the seller's phone number if known."""
    pages_df = _parse_site_pages(responses, "adverts", "tel", "links", "value")
    enriched_df = measured_join(
        _parse_adverts(pages_df, col("adverts")),
        _aggregate_market_values(pages_df),
        CAR_KEY,
    )
    hrefs_df = pages_df.select(explode("adverts.href").alias("href")).select(
        empty_to_null("href").alias("href")
    )
    return skew_join(
        enriched_df,
        _key_by_href(pages_df, CARS_BASE_URL, "tel"),
        ["href"],
        "left",
        keys_from=hrefs_df,
    ).select(
        *(
            "page_url",
            "position",
            "href",
            "brand",
            "model",
            "version",
            "yr",
            "km",
            "price",
            "vendor_type",
        ),
        *("tel", "argus_min", "argus_max", "argus_mean"),
    )


def list_search_pages(responses: DataFrame) -> DataFrame:
    """List each search's result pages, based on the advert total on its first page, and flag those already archived."""
    heading = replace(
        Element(col("page")).find("h2.titleNbAds").text, lit(NO_BREAK_SPACE)
    )
    n_pages = ceil(col("total_adverts") / ADVERTS_PER_PAGE).cast("int")
    page_no = col("page_no")
    chunk_starts = when(n_pages > 0, sequence(lit(1), n_pages, lit(PAGES_PER_RUN)))
    chunk_pages = sequence(
        "run_start", least(col("run_start") + PAGES_PER_RUN - 1, n_pages)
    )
    expected_pages_df = (
        get_latest_pages(
            responses, LISTING_URL_PATTERN.matches() & ~col("url").contains("&page=")
        )
        .withColumn("page", parse_html("body", ("h2",)))
        .select(
            col("url").alias("search_url"),
            parse_count(first_word(heading)).alias("total_adverts"),
        )
        .withColumn("run_start", explode(chunk_starts))
        .repartition("search_url", "run_start")
        .withColumn("page_no", explode(chunk_pages))
        .withColumn(
            "page_url", concat_ws("&page=", "search_url", when(page_no > 1, page_no))
        )
    )
    stored_urls_df = (
        responses.filter(
            (col("http_status") == HTTP_OK) & LISTING_URL_PATTERN.matches()
        )
        .select("url")
        .distinct()
    )
    return expected_pages_df.join(
        stored_urls_df, col("page_url") == col("url"), "left"
    ).select(
        "search_url",
        "total_adverts",
        "page_no",
        "page_url",
        col("url").isNotNull().alias("is_stored"),
    )


def _parse_site_pages(responses: DataFrame, *fields: str) -> DataFrame:
    """Extract ``url`` and the requested ``fields`` from the site's latest pages, with one scan and one parse per page.

    Bodies with none of the fields are set to null before the shuffle instead of being filtered out, because they must
    still supersede older responses.
    """
    page = Element(col("page"))
    predicates = {
        "adverts": LISTING_URL_PATTERN.matches(),
        "links": VALUATION_INDEX_URL_PATTERN.matches(),
        "tel": col("body").contains("phoneNumberContent"),
        "value": col("body").contains("boxQuotTitle"),
    }
    extractors = {
        "adverts": _extract_adverts,
        "links": _extract_valuation_links,
        "tel": _extract_phone_number,
        "value": _extract_market_value,
    }
    pruned_df = responses.withColumn(
        "body", when(reduce(or_, (predicates[field] for field in fields)), col("body"))
    )
    pages_df = get_latest_pages(pruned_df, col("url").startswith(CARS_BASE_URL)).dropna(
        subset=["body"]
    )
    field_cols = (
        when(predicates[field], extractors[field](page)).alias(field)
        for field in fields
    )
    return checkpoint(
        pages_df.withColumn("page", parse_html("body", ("div", "a", "span"))).select(
            "url", *field_cols
        )
    )


def _extract_adverts(page: Element) -> Column:
    def extract_fields(advert: Element) -> Column:
        link = advert.find("a")
        text_cols = (
            link.find(selector).text.alias(name)
            for name, selector in ADVERT_FIELD_SELECTORS.items()
        )
        return struct(link.attribute("href").alias("href"), *text_cols)

    return page.find("div.resultListContainer").each("div.adContainer", extract_fields)


def _extract_valuation_links(page: Element) -> Column:
    return page.find("div.listingResult").each("a", lambda link: link.attribute("href"))


def _extract_phone_number(page: Element) -> Column:
    return substring(
        clean_text(page.find("div.phoneNumberContent").find("span.bold").text),
        1,
        PHONE_LENGTH,
    )


def _extract_market_value(page: Element) -> Column:
    return let(
        remove_whitespace(page.find("div.boxQuotTitle").find("span").text), parse_count
    )


def _key_by_href(pages_df: DataFrame, base_url: str, field: str) -> DataFrame:
    """Return the non-null values of ``field`` keyed by ``href``, the page URL without its ``base_url`` prefix."""
    matching_df = pages_df.filter(
        col("url").startswith(base_url) & col(field).isNotNull()
    )
    return matching_df.select(
        substr("url", lit(len(base_url) + 1)).alias("href"), field
    )


def _parse_adverts(listings_df: DataFrame, raw_adverts: Column) -> DataFrame:
    def parse_numeric_field(name: str) -> Column:
        return parse_count(
            regexp_replace(remove_whitespace(f"advert.{name}"), "km|€", "")
        ).alias(name)

    search_cols = (
        empty_to_null(LISTING_URL_PATTERN.part(group)).alias(name)
        for group, name in enumerate(SEARCH_FIELDS, 1)
    )
    return listings_df.select(
        "url", *search_cols, posexplode(raw_adverts).alias("index", "advert")
    ).select(
        col("url").alias("page_url"),
        (col("index") + 1).alias("position"),
        *SEARCH_FIELDS,
        empty_to_null("advert.href").alias("href"),
        *map(parse_numeric_field, ("yr", "km", "price")),
        first_word("advert.vendor_type").alias("vendor_type"),
    )


def _aggregate_market_values(pages_df: DataFrame) -> DataFrame:
    links_df = pages_df.select(
        VALUATION_INDEX_URL_PATTERN.part(1).alias("brand"),
        VALUATION_INDEX_URL_PATTERN.part(2).alias("model"),
        strict_int(VALUATION_INDEX_URL_PATTERN.part(3)).alias("yr"),
        explode("links").alias("href"),
    )
    tagged_df = links_df.withColumn(
        "version", find_first_keyword(col("href"), VERSIONS)
    ).dropna(subset=["version"])
    return (
        skew_join(
            tagged_df, _key_by_href(pages_df, f"{CARS_BASE_URL}/", "value"), ["href"]
        )
        .groupBy(*CAR_KEY)
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("argus_min"),
            F.max("value").alias("argus_max"),
            avg("value").alias("argus_mean"),
        )
    )
