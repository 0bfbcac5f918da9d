"""DuckDB reference SQL for the country queries."""

COUNTRY_SCREENS = " UNION ALL ".join(
    f"SELECT '{screen}' AS screen, country_name, population, area FROM countries WHERE {condition}"
    for screen, condition in {
        "south_american": "continent = 'South America'",
        "not_african": "continent <> 'Africa'",
        "populous": "population >= 200_000_000",
        "mid_area": "area >= 200_000 AND area <= 250_000",
        "tiny_rich": "area < 2_000 AND gdp > 5_000_000_000",
        "big": "area > 3_000_000 OR population > 250_000_000",
        "big_one_way": "(area > 3_000_000)::INT + (population > 250_000_000)::INT = 1",
        "listed": "continent IN ('Europe', 'Asia')",
        "unlisted": "continent NOT IN ('Europe', 'Asia')",
        "no_gdp": "gdp IS NULL",
    }.items()
)

COUNTRY_NAME_PATTERNS = """
SELECT pattern, country_name
FROM unnest(['Y%', '%y', '%x%', '%land', 'C%ia', '%oo%', '%a%a%a%', '_t%', '%o__o%', '____']) AS patterns(pattern)
JOIN countries ON country_name LIKE pattern
UNION ALL
SELECT '%united%', country_name FROM countries WHERE country_name ILIKE '%united%'
"""

CAPITAL_NAME_MATCHES = """
SELECT country_name, capital,
       capital = country_name AS is_same,
       capital = country_name || ' City' AS is_city,
       capital > country_name AS sorts_after,
       CASE WHEN capital > country_name THEN replace(capital, country_name, '') END AS extension
FROM countries
WHERE contains(capital, country_name)
"""


def _rounded_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds ``numerator / denominator`` half away from zero, using 128-bit integer arithmetic."""
    abs_quotient = f"(2 * abs({numerator}::HUGEINT) + abs({denominator})) // nullif(2 * abs({denominator}::HUGEINT), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({abs_quotient}))"


COUNTRY_INDICATORS = f"""
SELECT country_name,
       gdp / nullif(population, 0) AS gdp_per_capita,
       area / 1000 AS area_thousands,
       ({_rounded_division_sql("population", "10_000")}::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS population_millions,
       ({_rounded_division_sql("gdp", "10_000_000")}::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS gdp_billions,
       TRY_CAST({_rounded_division_sql("gdp", "(1000 * population::HUGEINT)")} * 1000 AS BIGINT) AS gdp_per_capita_rounded
FROM countries
"""

RECODE_CONTINENTS = """
SELECT country_name, continent,
       CASE WHEN continent = 'Oceania' THEN 'Australasia'
            WHEN continent = 'Eurasia' OR country_name = 'Drunmoor' THEN 'Europe/Asia'
            WHEN continent = 'Caribbean' THEN if(country_name[1] = 'B', 'North America', 'South America')
            ELSE continent END AS new_continent,
       landmass
FROM countries
LEFT JOIN (VALUES ('Europe', 'Eurasia'), ('Asia', 'Eurasia'), ('North America', 'America'),
                  ('South America', 'America'), ('Caribbean', 'America')) AS landmasses(continent, landmass)
USING (continent)
"""

COUNTRIES_BETWEEN_REFERENCES = """
SELECT c.country_name, c.population
FROM countries c
JOIN countries low ON low.country_name = 'Kelmarth' AND low.population < c.population
JOIN countries high ON high.country_name = 'Drunmoor' AND c.population < high.population
"""

PERCENT_OF_REFERENCE = f"""
WITH compared AS (
    SELECT *, (SELECT population FROM countries WHERE country_name = 'Ostrevia') AS whole FROM countries
)
SELECT country_name,
       100 * population::DOUBLE / nullif(whole, 0) AS pct,
       {_rounded_division_sql("(100 * population::HUGEINT)", "whole")} || '%' AS pct_label
FROM compared
WHERE continent = 'Europe'
"""

RICHER_PER_CAPITA = """
WITH wealth AS (SELECT *, gdp / nullif(population, 0) AS gdp_per_capita FROM countries)
SELECT c.country_name, c.gdp_per_capita
FROM wealth c
JOIN wealth baseline ON baseline.country_name = 'Ostrevia' AND c.gdp_per_capita > baseline.gdp_per_capita
WHERE c.continent = 'Europe'
"""

COUNTRIES_SHARING_CONTINENT = """
SELECT country_name, continent
FROM countries c
WHERE EXISTS (FROM countries WHERE continent = c.continent AND country_name IN ('Kelmarth', 'Ostrevia'))
"""


def _all_comparison_sql(comparison: str, subquery_filter: str) -> str:
    """Emulate an ``ALL`` comparison with ``EXISTS``, between the outer country ``c`` and each subquery row ``m``."""
    exists_prefix = (
        f"EXISTS (FROM countries m WHERE {subquery_filter} AND ({comparison}) IS"
    )
    return f"CASE WHEN {exists_prefix} FALSE) THEN false WHEN {exists_prefix} NULL) THEN NULL ELSE true END"


COUNTRIES_ABOVE_ALL = f"""
SELECT country_name,
       {_all_comparison_sql("c.gdp > m.gdp", "m.continent = 'Europe' AND m.gdp > 0")} AS above_europe,
       {_all_comparison_sql("c.area >= m.area", "m.continent = c.continent AND m.area > 0")} AS largest_area,
       {_all_comparison_sql("c.population <= m.population", "m.continent = c.continent")} AS least_populous
FROM countries c
"""

CONTINENT_EXTREMES = """
SELECT 'largest' AS criterion, continent, country_name, area
FROM countries
WHERE continent IS NOT NULL
QUALIFY area = max(area) OVER (PARTITION BY continent)
UNION ALL
SELECT 'first_name', continent, country_name, area
FROM countries
WHERE continent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY continent ORDER BY country_name) = 1
"""

SMALL_CONTINENT_COUNTRIES = """
SELECT country_name, continent, population, max(population) OVER (PARTITION BY continent) AS max_population
FROM countries
WHERE continent IS NOT NULL
QUALIFY max_population <= 25_000_000
"""

CONTINENT_TOTALS = """
SELECT grouping(continent) = 1 AS is_total, continent,
       count(*) AS n_countries,
       count(gdp) AS n_with_gdp,
       count(*) FILTER (population >= 10_000_000) AS n_populous,
       sum(population)::DECIMAL(38, 0) AS total_population,
       sum(gdp)::DECIMAL(38, 0) AS total_gdp,
       coalesce(sum(population) >= 100_000_000, false) AS over_100m
FROM countries
GROUP BY ROLLUP (continent)
"""
