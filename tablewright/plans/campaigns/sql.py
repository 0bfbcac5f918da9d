"""DuckDB reference SQL for the campaign queries. Queries that fit a model have no SQL equivalent."""

# MLlib's English stop words, excluding those with an apostrophe because tokens never contain one.
_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself it
its itself they them their theirs themselves what which who whom this that these those am is are was were be been
being have has had having do does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on off over under again further
then once here there when where why how all any both each few more most other some such no nor not only own same so
than too very s t can will just don should now cannot could ought would
""".split()


def _parse_integer_sql(field: str) -> str:
    trimmed = f"regexp_replace({field}, '^ +| +$', '', 'g')"
    is_number = f"regexp_full_match({trimmed}, '[+-]?[0-9]+([.][0-9]+)?')"
    return f"if({is_number}, TRY_CAST(split_part({trimmed}, '.', 1) AS INT), NULL)"


_CLEANED_CODE_COLUMNS = """
nullif(if(country = 'False', currency, country), '') AS country2, if(length(currency) = 3, currency, NULL) AS currency2
"""

PREPARED_CAMPAIGNS = f"""
SELECT project_id, nullif(text, '') AS text, nullif(keywords, '') AS keywords,
       goal, deadline, created_at, launched_at, {_CLEANED_CODE_COLUMNS},
       date_diff('day', epoch_ms(launched_at::BIGINT * 1000)::DATE, epoch_ms(deadline::BIGINT * 1000)::DATE)::INT
           AS days_campaign,
       (launched_at::BIGINT - created_at) / 3600 AS hours_prepa,
       final_status
FROM (
    SELECT DISTINCT * REPLACE (
        {", ".join(f"{_parse_integer_sql(name)} AS {name}" for name in ("goal", "deadline", "created_at", "launched_at"))}
    )
    FROM campaigns
)
"""

PROFILE_CAMPAIGNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean_value,
               stddev_samp(v) AS stddev_value, min(v) AS min_value, max(v) AS max_value
        FROM (SELECT {_parse_integer_sql(name)} AS v FROM campaigns)"""
    for name in (
        "goal",
        "backers_count",
        "deadline",
        "state_changed_at",
        "created_at",
        "launched_at",
    )
)

CAMPAIGN_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS field_value, count(*) AS n,
               row_number() OVER (ORDER BY n DESC, {name} NULLS LAST) AS position
        FROM campaigns GROUP BY {name}"""
    for name in ("disable_communication", "keywords", "country", "currency")
)

CAMPAIGN_CODE_COUNTS = f"""
SELECT country2, currency2, count(*) AS n, count(*) FILTER (country = 'False') AS country_repaired,
       count(*) FILTER (length(currency) NOT IN (0, 3)) AS currency_nulled
FROM (SELECT DISTINCT project_id, country, currency, {_CLEANED_CODE_COLUMNS} FROM campaigns)
GROUP BY ALL
"""

_TOKENS = "regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')"
_FILTERED_TOKENS = (
    f"list_filter({_TOKENS}, lambda token: NOT list_contains({_STOP_WORDS}, token))"
)

CAMPAIGN_TOKENS = f"""
SELECT DISTINCT project_id, len({_TOKENS})::INT AS n_tokens, len(kept)::INT AS n_kept,
       coalesce(array_to_string(kept, ' '), '') AS kept_tokens
FROM (SELECT *, {_FILTERED_TOKENS} AS kept FROM campaigns)
"""

_TF_IDF_WEIGHTS = f"""
SELECT project_id, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df,
       tf * ln(((SELECT count(*) FROM chosen) + 1) / (df + 1)) AS weight
FROM (SELECT project_id, unnest({_FILTERED_TOKENS}) AS term FROM chosen)
GROUP BY project_id, term
QUALIFY df >= 55
"""

CAMPAIGN_TF_IDF = f"WITH chosen AS (SELECT DISTINCT project_id, text FROM campaigns) {_TF_IDF_WEIGHTS}"

_ENCODED_CATEGORIES = """
SELECT project_id, column_name, category,
       if(category IS NULL, NULL, dense_rank() OVER by_frequency - 1)::INT AS category_index,
       greatest(count(DISTINCT category) OVER (PARTITION BY column_name) - 1, 0)::INT AS vector_size,
       if(category_index < vector_size, category_index, NULL) AS hot_position
FROM (
    SELECT *, count(category) OVER (PARTITION BY column_name, category) AS n
    FROM chosen UNPIVOT INCLUDE NULLS (category FOR column_name IN (country2, currency2))
)
WINDOW by_frequency AS (PARTITION BY column_name ORDER BY n DESC, category)
"""

CAMPAIGN_CATEGORY_ENCODING = (
    f"WITH chosen AS ({PREPARED_CAMPAIGNS}) {_ENCODED_CATEGORIES}"
)

CAMPAIGN_FEATURE_VECTORS = f"""
WITH chosen AS (
    FROM ({PREPARED_CAMPAIGNS})
    WHERE final_status IN (0, 1) AND COLUMNS(['goal', 'days_campaign', 'hours_prepa']) IS NOT NULL
),
cells(project_id, feature, block, rank, feature_value) AS (
    SELECT project_id, 'term:' || term, 0, -df, weight FROM ({_TF_IDF_WEIGHTS})
    UNION ALL SELECT project_id, 'days_campaign', 1, 0, days_campaign FROM chosen
    UNION ALL SELECT project_id, 'hours_prepa', 2, 0, hours_prepa FROM chosen
    UNION ALL SELECT project_id, 'goal', 3, 0, goal FROM chosen
    UNION ALL SELECT project_id, column_name || ':' || category, if(column_name = 'country2', 4, 5), hot_position, 1
              FROM ({_ENCODED_CATEGORIES}) WHERE hot_position IS NOT NULL
)
SELECT project_id, feature, (dense_rank() OVER (ORDER BY block, rank, feature) - 1)::INT AS position, feature_value
FROM cells
QUALIFY feature_value <> 0
"""
