"""Extract developers from ranking pages and their star counts from paginated JSON repository lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    try_divide,
    when,
)

from tablewright.functions.markup import Element, parse_html
from tablewright.functions.text import first_word
from tablewright.operators.joins import skew_join
from tablewright.operators.ordering import add_row_number
from tablewright.plans.web.archive import (
    RANKING_URL_PATTERN,
    REPOSITORY_URL_PATTERN,
    get_latest_pages,
)
from tablewright.sources.scratch import checkpoint

REPOSITORIES_PER_PAGE = 100

# Spark's JSON parser accepts a single object or trailing content when it expects an array. To reject these, each
# payload is wrapped as [payload, [digest]]: the digest is in second position only if the payload is exactly one array.
ENVELOPE_SCHEMA = "array<array<string>>"
REPOSITORY_SCHEMA = "stargazers_count bigint"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Escaped quotes are replaced so that a JSON string is not mistaken for an object when items are parsed individually.
ESCAPED_QUOTE_PATTERN = r'\\(?:["\\]|u0022)'

SUM_DECIMAL_TYPE = "decimal(28,0)"


def extract_ranked_logins(responses: DataFrame) -> DataFrame:
    """Extract distinct logins from ranking pages, using the first word of each numbered row's first data cell."""
    logins = Element(col("page")).each(
        "tr",
        read=lambda row: first_word(row.find("td").text),
        where=lambda row: row.find(
            "th", where=lambda header: header.attribute("scope") == "row"
        ).exists,
    )
    pages_df = get_latest_pages(responses, RANKING_URL_PATTERN.matches()).select(
        parse_html("body", ("tr", "th", "td")).alias("page")
    )
    return pages_df.select(explode(logins).alias("login")).dropna().distinct()


def parse_repository_pages(responses: DataFrame) -> DataFrame:
    """Return ``repos`` and ``stars`` totals for each login's valid pages. Non-integer star counts are treated as 0."""
    body = regexp_replace("body", ESCAPED_QUOTE_PATTERN, "_")
    digest = md5("body")
    envelope = concat(lit("["), body, lit(',["'), digest, lit('"]]'))
    items = get("payload", 0)

    def add_stars(acc: Column, item: Column) -> Column:
        star_count = from_json(item, REPOSITORY_SCHEMA, STRICT_JSON)["stargazers_count"]
        return (acc + coalesce(star_count, lit(0))).cast(SUM_DECIMAL_TYPE)

    # Exploding a single-element array prevents the optimizer from duplicating the JSON parse in the filter.
    payload = explode(array(from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON))).alias(
        "payload"
    )
    return (
        get_latest_pages(responses, REPOSITORY_URL_PATTERN.matches())
        .select("url", digest.alias("digest"), payload)
        .filter(items.isNotNull() & (get("payload", 1) == array("digest")))
        .select(
            REPOSITORY_URL_PATTERN.part(1).alias("login"),
            REPOSITORY_URL_PATTERN.part(2)
            .try_cast("int")
            .cast("bigint")
            .alias("page_no"),
            array_size(items).alias("repos"),
            aggregate(items, lit(0).cast(SUM_DECIMAL_TYPE), add_stars).alias("stars"),
        )
    )


def rank_by_mean_stars(responses: DataFrame) -> DataFrame:
    """Rank the logins on the ranking pages by mean stars per repository.

    Pagination runs from page 1 through the first page that is not full, which marks the login as ``complete``.
    It stops early at a missing or malformed page. The last page is found with a min aggregate, so no task has to
    iterate over a login's pages. A star total that overflows 64 bits is null, but its mean is still computed.
    """
    pages_df = checkpoint(parse_repository_pages(responses))
    is_full = col("repos") >= REPOSITORIES_PER_PAGE
    first_pages_df = extract_ranked_logins(responses).select(
        "login", lit(1).alias("page_no"), lit(True).alias("is_listed")
    )
    next_pages_df = pages_df.filter(is_full).select(
        "login", col("page_no") + 1, lit(False)
    )
    last_pages_df = (
        first_pages_df.union(next_pages_df)
        .join(pages_df, ["login", "page_no"], "left")
        .groupBy("login")
        .agg(
            F.min(when(is_full, None).otherwise(col("page_no"))).alias("last_page"),
            bool_or("is_listed").alias("is_listed"),
        )
        .filter("is_listed")
    )
    is_in_range = col("page_no").between(1, col("last_page"))
    totals_df = (
        skew_join(pages_df, last_pages_df, ["login"], "right")
        .groupBy("login")
        .agg(
            *(
                F.sum(when(is_in_range, col(name)).otherwise(0)).alias(name)
                for name in ("repos", "stars")
            ),
            bool_or(col("page_no").eqNullSafe(col("last_page"))).alias("complete"),
        )
        .withColumn("mean_stars", try_divide(col("stars").cast("double"), "repos"))
        .select(
            "login", "repos", col("stars").try_cast("bigint"), "mean_stars", "complete"
        )
    )
    return add_row_number(totals_df, [desc_nulls_last("mean_stars"), "login"])
