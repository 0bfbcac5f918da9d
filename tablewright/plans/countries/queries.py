"""Queries on the ``countries`` table. Comparisons with null evaluate to null, which filters treat as false."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    replace,
    try_divide,
    when,
)

from tablewright.functions.codes import map_lookup, matching_condition_names, recode
from tablewright.functions.numbers import rounded_quotient
from tablewright.operators.joins import measured_join
from tablewright.operators.subqueries import (
    AllComparison,
    compare_all,
    get_extreme_rows_per_group,
    filter_groups_having,
)
from tablewright.sources.tables import load_table

# LIKE patterns for country names: % matches any sequence of characters and _ matches exactly one.
NAME_PATTERNS = (
    "Y%",
    "%y",
    "%x%",
    "%land",
    "C%ia",
    "%oo%",
    "%a%a%a%",
    "_t%",
    "%o__o%",
    "____",
)
CASELESS_NAME_PATTERNS = ("%united%",)

# Covers only continents that share a landmass with another continent.
CONTINENT_TO_LANDMASS = {
    "Europe": "Eurasia",
    "Asia": "Eurasia",
    "North America": "America",
    "South America": "America",
    "Caribbean": "America",
}


def country_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per named filter and matching country, evaluating all filters in a single scan."""
    continent, population, area, gdp = map(
        col, ("continent", "population", "area", "gdp")
    )
    has_large_area = area > 3_000_000
    has_large_population = population > 250_000_000
    conditions = {
        "south_american": continent == "South America",
        "not_african": continent != "Africa",
        "populous": population >= 200_000_000,
        "mid_area": area.between(200_000, 250_000),
        "tiny_rich": (area < 2_000) & (gdp > 5_000_000_000),
        "big": has_large_area | has_large_population,
        "big_one_way": has_large_area != has_large_population,
        "listed": continent.isin("Europe", "Asia"),
        "unlisted": ~continent.isin("Europe", "Asia"),
        "no_gdp": gdp.isNull(),
    }
    screen = explode(matching_condition_names(conditions)).alias("screen")
    return load_table(spark, data_dir, "countries").select(
        screen, "country_name", population, area
    )


def country_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per LIKE pattern and country whose full name matches it."""
    name = col("country_name")
    conditions = {pattern: name.like(pattern) for pattern in NAME_PATTERNS}
    conditions |= {pattern: name.ilike(pattern) for pattern in CASELESS_NAME_PATTERNS}
    return load_table(spark, data_dir, "countries").select(
        explode(matching_condition_names(conditions)).alias("pattern"), name
    )


def capital_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capitals that contain their country's name as a literal substring, along with the remaining text."""
    name = col("country_name")
    capital = col("capital")
    matches = load_table(spark, data_dir, "countries").filter(capital.contains(name))
    return matches.select(
        name,
        capital,
        (capital == name).alias("is_same"),
        (capital == concat(name, lit(" City"))).alias("is_city"),
        (capital > name).alias("sorts_after"),
        when(capital > name, replace(capital, name)).alias("extension"),
    )


def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita, rescaled and rounded metrics for each country."""
    population = col("population")
    gdp = col("gdp")
    return load_table(spark, data_dir, "countries").select(
        "country_name",
        try_divide(gdp, population).alias("gdp_per_capita"),
        (col("area") / 1_000).alias("area_thousands"),
        rounded_quotient(population, 1_000_000, 2)
        .cast("decimal(20,2)")
        .alias("population_millions"),
        rounded_quotient(gdp, 1_000_000_000, 2)
        .cast("decimal(20,2)")
        .alias("gdp_billions"),
        rounded_quotient(gdp, population, -3)
        .try_cast("bigint")
        .alias("gdp_per_capita_rounded"),
    )


def recode_continents(
    spark: SparkSession, data_dir: str, transcontinental: str = "Drunmoor"
) -> DataFrame:
    """Recode continents in two ways: with ordered rules and with a landmass lookup."""
    name = col("country_name")
    continent = col("continent")
    rules = [
        (continent == "Oceania", "Australasia"),
        ((continent == "Eurasia") | (name == transcontinental), "Europe/Asia"),
        ((continent == "Caribbean") & name.startswith("B"), "North America"),
        (continent == "Caribbean", "South America"),
    ]
    return load_table(spark, data_dir, "countries").select(
        name,
        continent,
        recode(rules, default=continent).alias("new_continent"),
        map_lookup(continent, CONTINENT_TO_LANDMASS).alias("landmass"),
    )


def countries_between_references(
    spark: SparkSession, data_dir: str, lower: str = "Kelmarth", upper: str = "Drunmoor"
) -> DataFrame:
    """Return countries more populous than ``lower`` and less populous than ``upper``; empty if a bound is null."""
    countries = load_table(spark, data_dir, "countries")
    population = col("population")
    lower_bound = _lookup_country_value(countries, lower, population)
    upper_bound = _lookup_country_value(countries, upper, population)
    return countries.filter(
        (population > lower_bound) & (population < upper_bound)
    ).select("country_name", population)


def percent_of_reference(
    spark: SparkSession,
    data_dir: str,
    continent: str = "Europe",
    baseline: str = "Ostrevia",
) -> DataFrame:
    """Return the population of each country in ``continent`` as a percentage of the ``baseline`` country's."""
    countries = load_table(spark, data_dir, "countries")
    population = col("population")
    baseline_population = col("whole")
    percent = rounded_quotient(
        population.cast("decimal(20,0)") * 100, baseline_population
    )
    return (
        countries.filter(col("continent") == continent)
        .withColumn("whole", _lookup_country_value(countries, baseline, population))
        .select(
            "country_name",
            try_divide(100.0 * population, baseline_population).alias("pct"),
            concat(percent.cast("string"), lit("%")).alias("pct_label"),
        )
    )


def richer_per_capita(
    spark: SparkSession,
    data_dir: str,
    continent: str = "Europe",
    baseline: str = "Ostrevia",
) -> DataFrame:
    """Return countries in ``continent`` whose GDP per capita exceeds the ``baseline`` country's."""
    countries = load_table(spark, data_dir, "countries")
    per_capita = try_divide("gdp", "population")
    exceeds_baseline = (col("continent") == continent) & (
        per_capita > _lookup_country_value(countries, baseline, per_capita)
    )
    return countries.filter(exceeds_baseline).select(
        "country_name", per_capita.alias("gdp_per_capita")
    )


def countries_sharing_continent(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = ("Kelmarth", "Ostrevia"),
) -> DataFrame:
    """Return all countries on the same continent as any country in ``names``."""
    countries = load_table(spark, data_dir, "countries").select(
        "country_name", "continent"
    )
    continents = countries.filter(col("country_name").isin(*names)).select("continent")
    return measured_join(countries, continents, ["continent"], "left_semi").select(
        *countries.columns
    )


def countries_above_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with all of Europe by GDP, and with all of its own continent by area and population."""
    countries = load_table(spark, data_dir, "countries")
    is_european_with_gdp = (col("continent") == "Europe") & (col("gdp") > 0)
    continent_comparisons = {
        "largest_area": AllComparison("area", ">=", among=col("area") > 0),
        "least_populous": AllComparison("population", "<="),
    }
    return (
        compare_all(countries, countries, continent_comparisons, by=["continent"])
        .transform(
            compare_all,
            countries,
            {"above_europe": AllComparison("gdp", ">", among=is_european_with_gdp)},
        )
        .select("country_name", "above_europe", *continent_comparisons)
    )


def continent_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's largest country by area, including ties, and its first country by name."""
    countries = load_table(spark, data_dir, "countries").select(
        "continent", "country_name", "area"
    )
    largest = get_extreme_rows_per_group(countries, ["continent"], "area")
    first = get_extreme_rows_per_group(
        countries, ["continent"], "country_name", largest=False
    )
    return largest.select(lit("largest").alias("criterion"), "*").union(
        first.select(lit("first_name"), "*")
    )


def small_continent_countries(
    spark: SparkSession, data_dir: str, population_limit: int = 25_000_000
) -> DataFrame:
    """Return all countries on continents where no country's population exceeds ``population_limit``."""
    countries = load_table(spark, data_dir, "countries").select(
        "country_name", "continent", "population"
    )
    max_population = F.max("population").alias("max_population")
    filtered = filter_groups_having(
        countries,
        ["continent"],
        max_population,
        having=col("max_population") <= population_limit,
    )
    return filtered.select(*countries.columns, "max_population")


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and sums per continent, plus a grand total row. Sums use decimals to stay exact beyond 64 bits."""
    counts = {
        "n_countries": count("*"),
        "n_with_gdp": count("gdp"),
        "n_populous": count_if(col("population") >= 10_000_000),
    }
    sums = {
        f"total_{name}": F.sum(col(name).cast("decimal(28,0)"))
        for name in ("population", "gdp")
    }
    countries = load_table(spark, data_dir, "countries")
    continents = countries.groupBy("continent").agg(
        *(expr.alias(name) for name, expr in (counts | sums).items())
    )
    # Unlike a rollup, this does not double the input rows, and it still produces a total row for an empty table.
    grand_total = continents.agg(
        lit(None).cast("string"),
        *(coalesce(F.sum(name), lit(0)) for name in counts),
        *(F.sum(name) for name in sums),
    )
    totals = continents.select(lit(False).alias("is_total"), "*").union(
        grand_total.select(lit(True), "*")
    )
    return totals.withColumn(
        "over_100m", coalesce(col("total_population") >= 100_000_000, lit(False))
    )


def _lookup_country_value(countries: DataFrame, name: str, value: Column) -> Column:
    """Return a scalar subquery for one country's ``value``, which is null if the country does not exist."""
    return countries.filter(col("country_name") == name).select(value).scalar()
