"""DuckDB reference queries that define the expected results of the wine reports."""

_TABLE_COLUMNS = {
    "wine_harvests": "nv cru degre mill qte np nom prenom prod_region".split(),
    "wine_purchases": "nv cru degre mill dates lieu qte nb nom prenom buyer_type admin_region".split(),
    "countries": "country_name continent area population gdp capital".split(),
    "games": "game_id mdate stadium team1 team2".split(),
    "route_stops": "company num pos stop_id".split(),
}

_PRODUCTION_CTES = """
wines_produced AS (SELECT nv, cru, degre, mill FROM wine_harvests WHERE nv IS NOT NULL GROUP BY ALL),
producers AS (SELECT np, nom, prenom, prod_region FROM wine_harvests WHERE np IS NOT NULL GROUP BY ALL),
bottles AS (SELECT nv, np, qte FROM wine_harvests WHERE COLUMNS(['nv', 'np']) IS NOT NULL)
"""

_SALES_CTES = """
wines_sold AS (SELECT nv, cru, degre, mill FROM wine_purchases WHERE nv IS NOT NULL GROUP BY ALL),
buyers AS (SELECT nb, nom, prenom, buyer_type FROM wine_purchases WHERE nb IS NOT NULL GROUP BY ALL),
regions AS (SELECT lieu, admin_region FROM wine_purchases WHERE lieu IS NOT NULL GROUP BY ALL),
purchases AS (SELECT nv, nb, dates, lieu, qte FROM wine_purchases WHERE COLUMNS(['nv', 'nb']) IS NOT NULL)
"""


def _union_tables_sql(*tables: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{table}' AS table_name, * FROM {table}" for table in tables
    )


NORMALIZE_WINE_HARVESTS = f"WITH {_PRODUCTION_CTES} {_union_tables_sql('wines_produced', 'producers', 'bottles')}"

NORMALIZE_WINE_PURCHASES = f"WITH {_SALES_CTES} {_union_tables_sql('wines_sold', 'buyers', 'purchases', 'regions')}"

REPEATED_WINE_KEYS = f"WITH {_PRODUCTION_CTES}, {_SALES_CTES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, json_object('{key}', {key})::TEXT AS key, count(*) AS variants
        FROM {table} GROUP BY {key} HAVING variants > 1"""
    for table, key in {
        "wines_produced": "nv",
        "producers": "np",
        "wines_sold": "nv",
        "buyers": "nb",
        "regions": "lieu",
    }.items()
)

NORMALIZATION_AUDIT = f"""
WITH {_SALES_CTES},
kept AS (FROM wine_purchases WHERE COLUMNS(['nv', 'nb']) IS NOT NULL),
rejoined AS (
    SELECT {", ".join(_TABLE_COLUMNS["wine_purchases"])}
    FROM purchases JOIN wines_sold USING (nv) JOIN buyers USING (nb) LEFT JOIN regions USING (lieu)
)
SELECT (SELECT count(*) FROM wine_purchases) AS source_rows,
       (SELECT count(*) FROM wine_purchases WHERE nv IS NULL OR nb IS NULL) AS dropped_rows,
       (SELECT count(*) FROM rejoined) AS rejoined_rows,
       (SELECT count(*) FROM (FROM kept EXCEPT ALL FROM rejoined)) AS lost_rows,
       (SELECT count(*) FROM (FROM rejoined EXCEPT ALL FROM kept)) AS spurious_rows
"""

CHECK_DEPENDENCIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{lhs}' AS lhs, '{rhs}' AS rhs, count(*) AS n_groups,
               count(*) FILTER (variants > 1) AS violating_groups,
               coalesce(sum(n) FILTER (variants > 1), 0)::BIGINT AS violating_rows,
               violating_groups = 0 AS holds
        FROM (SELECT count(*) AS n, count(DISTINCT [{rhs}]) AS variants FROM {table} GROUP BY {lhs})"""
    for table, lhs, dependents in (
        ("wine_harvests", "nv", "cru degre mill"),
        ("wine_harvests", "np", "nom prenom prod_region"),
        ("wine_harvests", "nv,np", "qte"),
        ("wine_purchases", "nv", "cru degre mill"),
        ("wine_purchases", "nb", "nom prenom buyer_type"),
        ("wine_purchases", "lieu", "admin_region"),
    )
    for rhs in dependents.split()
)


def _attribute_closure_sql(attrs: str) -> str:
    group_query = f"SELECT 1 FROM wine_purchases GROUP BY {attrs}"
    closure_exprs = ", ".join(
        f"if(EXISTS ({group_query} HAVING count(DISTINCT [{column}]) > 1), NULL, '{column}')"
        for column in _TABLE_COLUMNS["wine_purchases"]
    )
    return f"""
    SELECT '{attrs}' AS attrs, array_to_string(found, ',') AS closure, list_count(found)::INT AS closure_size,
           closure_size = len(found) AS is_superkey
    FROM (SELECT [{closure_exprs}] AS found)
    """


ATTRIBUTE_CLOSURE = " UNION ALL ".join(
    map(_attribute_closure_sql, ("nv", "nb", "lieu", "nv,nb", "nv,dates,lieu,nb"))
)


def _column_subsets_sql(table: str) -> str:
    """Build CTEs that find superkeys and dependencies from the distinct count of every non-empty column subset."""
    columns = _TABLE_COLUMNS[table]
    columns_sql = ", ".join(_TABLE_COLUMNS[table])
    return f"""
    WITH subsets AS MATERIALIZED (
        SELECT list_filter({columns}, lambda name, place: (left_out >> ({len(columns)} - place)) & 1 = 0) AS names,
               coalesce(n, 0) AS n
        FROM range({2 ** len(columns) - 1}) AS sets(left_out)
        LEFT JOIN (
            SELECT left_out, count(*) AS n
            FROM (SELECT grouping({columns_sql}) AS left_out FROM {table} GROUP BY CUBE ({columns_sql}))
            GROUP BY left_out
        ) USING (left_out)
    ),
    superkeys AS (SELECT names FROM subsets QUALIFY n = max(n) OVER ()),
    holding AS (
        SELECT x.names, list_filter(xy.names, lambda name: NOT list_contains(x.names, name))[1] AS rhs
        FROM subsets x
        JOIN subsets xy ON x.n = xy.n AND len(xy.names) = len(x.names) + 1 AND list_has_all(xy.names, x.names)
    )
    """


DISCOVER_DEPENDENCIES = f"""
{_column_subsets_sql("wine_harvests")}
SELECT array_to_string(names, ',') AS lhs, rhs, len(names)::INT AS lhs_size
FROM holding h
WHERE NOT EXISTS (FROM holding WHERE rhs = h.rhs AND names <> h.names AND list_has_all(h.names, names))
"""

IMPLIED_DEPENDENCIES = f"""
{_column_subsets_sql("wine_harvests")}
SELECT array_to_string(names, ',') AS lhs,
       string_agg(rhs, ',' ORDER BY list_position({_TABLE_COLUMNS["wine_harvests"]}, rhs)) AS rhs
FROM holding
GROUP BY names
"""

FIND_SUPERKEYS = f"""
{_column_subsets_sql("wine_harvests")}
SELECT array_to_string(names, ',') AS attrs, len(names)::INT AS n_attrs FROM superkeys
"""

FIND_KEYS = " UNION ALL ".join(
    f"""({_column_subsets_sql(table)}
    SELECT '{table}' AS table_name, array_to_string(names, ',') AS attrs, len(names)::INT AS n_attrs
    FROM superkeys k
    WHERE NOT EXISTS (FROM superkeys WHERE names <> k.names AND list_has_all(k.names, names)))"""
    for table in ("wine_harvests", "countries", "games", "route_stops")
)

DESCRIBE_TABLES = """
SELECT table_name, (ordinal_position - 1)::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS is_nullable
FROM information_schema.columns
WHERE table_name IN ('wine_harvests', 'wine_purchases')
"""

STORE_ALCOHOL_LEVELS = (
    "SELECT degre FROM wine_harvests GROUP BY degre HAVING degre IS NOT NULL"
)

CSV_ROUND_TRIP = """
SELECT nv, nullif(cru, '') AS cru, degre, mill, dates, nullif(lieu, '') AS lieu, qte, nb, nullif(nom, '') AS nom,
       nullif(prenom, '') AS prenom, nullif(buyer_type, '') AS buyer_type, nullif(admin_region, '') AS admin_region
FROM wine_purchases
"""

PREVIEW_PURCHASES = """
SELECT (row_number() OVER (ORDER BY dates, nv, nb, lieu, qte))::INT AS position, dates, nv, nb, lieu, qte
FROM wine_purchases
QUALIFY position <= 100
"""

MERGE_SORTED_MOVEMENTS = """
SELECT row_number() OVER (ORDER BY nv, qte, origin) AS position, *
FROM (SELECT nv, qte, 'harvest' AS origin FROM wine_harvests UNION ALL SELECT nv, qte, 'purchase' FROM wine_purchases)
"""

BUYER_TYPES = f"WITH {_SALES_CTES} SELECT buyer_type FROM buyers GROUP BY ALL"

WINES_OF_VINTAGE = f"WITH {_PRODUCTION_CTES} FROM wines_produced WHERE mill = 1980"

REGIONS_PRODUCING_CRUS = f"""
WITH {_PRODUCTION_CTES}
SELECT prod_region, bool_or(cru = 'Valdorne') AS grows_valdorne, bool_or(cru = 'Brumelac') AS grows_brumelac,
       count(DISTINCT cru) = 2 AS grows_both
FROM bottles JOIN wines_produced USING (nv) JOIN producers USING (np)
WHERE cru IN ('Valdorne', 'Brumelac')
GROUP BY prod_region
"""

BOTTLES_BY_CRU_VINTAGE = f"""
WITH {_SALES_CTES}
SELECT cru, mill, count(*) AS purchases, sum(qte)::BIGINT AS bottles
FROM purchases JOIN (SELECT DISTINCT nv, cru, mill FROM wines_sold) USING (nv)
GROUP BY ALL
"""

WINES_WITH_MANY_PRODUCERS = f"""
WITH {_PRODUCTION_CTES}
SELECT nv, count(DISTINCT np) AS producers, count(*) AS harvests FROM bottles GROUP BY ALL HAVING producers > 3
"""

IDLE_PRODUCERS = f"""
WITH {_PRODUCTION_CTES}
SELECT DISTINCT np, nom, prenom FROM producers p WHERE NOT EXISTS (FROM bottles WHERE np = p.np AND qte > 0)
"""

_SELECT_BUYERS = f"WITH {_SALES_CTES} SELECT DISTINCT nb, nom, prenom FROM buyers b"
_BUYER_PURCHASES_SUBQUERY = "FROM purchases JOIN wines_sold USING (nv) WHERE nb = b.nb"

BUYERS_OF_VINTAGE = (
    f"{_SELECT_BUYERS} WHERE EXISTS ({_BUYER_PURCHASES_SUBQUERY} AND mill = 1980)"
)

BUYERS_WITHOUT_VINTAGE = (
    f"{_SELECT_BUYERS} WHERE NOT EXISTS ({_BUYER_PURCHASES_SUBQUERY} AND mill = 1980)"
)

BUYERS_ONLY_VINTAGE = (
    f"{BUYERS_OF_VINTAGE} AND NOT EXISTS ({_BUYER_PURCHASES_SUBQUERY} AND mill <> 1980)"
)

BUYERS_OF_WHOLE_VINTAGE = f"""
WITH {_PRODUCTION_CTES}, {_SALES_CTES}, required AS (SELECT DISTINCT nv FROM wines_produced WHERE mill = 1980)
SELECT DISTINCT nb, nom, prenom, (SELECT count(*) FROM required) AS required_wines
FROM buyers b
WHERE NOT EXISTS (FROM required r WHERE NOT EXISTS (FROM purchases WHERE nb = b.nb AND nv = r.nv))
"""

VINTAGE_WINES_BY_SQL = """
SELECT nv, cru, mill, degre
FROM wine_purchases SEMI JOIN (FROM wine_purchases WHERE nb = 2) USING (nv)
WHERE mill = 1980
GROUP BY ALL
"""

MERGE_WINE_CATALOGUES = f"""
WITH {_PRODUCTION_CTES}, {_SALES_CTES},
variants AS (
    SELECT *, true AS in_production, true AS in_sales FROM (FROM wines_produced INTERSECT FROM wines_sold)
    UNION ALL SELECT *, true, false FROM (FROM wines_produced EXCEPT FROM wines_sold)
    UNION ALL SELECT *, false, true FROM (FROM wines_sold EXCEPT FROM wines_produced)
)
SELECT *, CASE WHEN nv NOT IN (SELECT nv FROM wines_sold) THEN 'production_only'
               WHEN nv NOT IN (SELECT nv FROM wines_produced) THEN 'sales_only'
               WHEN nv IN (SELECT nv FROM variants WHERE in_production <> in_sales) THEN 'different'
               ELSE 'same' END AS status
FROM variants
"""

_ANSWER_QUERIES = [
    (1, "NULL", "*", BUYER_TYPES),
    (
        2,
        "NULL",
        "prod_region, 'Valdorne' AS cru",
        f"FROM ({REGIONS_PRODUCING_CRUS}) WHERE grows_valdorne",
    ),
    (
        2,
        "NULL",
        "prod_region, 'Brumelac' AS cru",
        f"FROM ({REGIONS_PRODUCING_CRUS}) WHERE grows_brumelac",
    ),
    (3, "NULL", "prod_region", f"FROM ({REGIONS_PRODUCING_CRUS}) WHERE grows_both"),
    (4, "NULL", "cru, mill, bottles", BOTTLES_BY_CRU_VINTAGE),
    (5, "NULL", "nv, producers", WINES_WITH_MANY_PRODUCERS),
    (6, "NULL", "*", IDLE_PRODUCERS),
] + [
    (question, vintage, columns, query.replace("1980", vintage))
    for vintage in ("1980", "1991")
    for question, columns, query in (
        (7, "*", BUYERS_OF_VINTAGE),
        (8, "*", BUYERS_WITHOUT_VINTAGE),
        (9, "*", BUYERS_ONLY_VINTAGE),
        (10, "*", WINES_OF_VINTAGE),
        (11, "*", VINTAGE_WINES_BY_SQL),
        (12, "nb, nom, prenom", BUYERS_OF_WHOLE_VINTAGE),
    )
]

WINE_DATABASE_QUESTIONS = """
SELECT question, vintage, nv, cru, mill, degre, np, nb, nom, prenom, buyer_type, prod_region, bottles, producers
FROM ({})
""".format(
    " UNION ALL BY NAME ".join(
        f"SELECT {question} AS question, {vintage}::INT AS vintage, {columns} FROM ({query})"
        for question, vintage, columns, query in _ANSWER_QUERIES
    )
)
