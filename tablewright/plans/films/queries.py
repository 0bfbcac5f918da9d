"""Queries over the ``movies``, ``actors`` and ``castings`` tables.

Films and actors are identified by ID, not by title or name. Duplicate casting rows and multiple roles in the same
film count once. ``castings`` may be skewed on either actor or film.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    lower,
    substring,
    try_element_at,
)

from tablewright.functions.text import split_at_spaces
from tablewright.operators.joins import measured_join, skew_join
from tablewright.operators.memberships import expand_one_hop, count_distinct_partners
from tablewright.operators.ordering import (
    matching_first,
    matching_last,
    nulls_last,
    add_row_number,
)
from tablewright.operators.subqueries import filter_not_in
from tablewright.sources.tables import load_table

LEAD_BILLING_ORDER = 1
PROLIFIC_LEAD_THRESHOLD = 30
DEFAULT_ACTOR = "Quillon Varrowmere"


def film_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every film with its lead actors. ``lead_name`` is ``'None'`` if the lead or their name is missing."""
    return _join_lead_actors(spark, data_dir, load_table(spark, data_dir, "movies"))


def leads_of_actor_films(
    spark: SparkSession, data_dir: str, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Return the films that ``actor`` appeared in, with their lead actors."""
    movie_ids = _load_actor_roles(spark, data_dir, actor).select("movie_id").distinct()
    movies = measured_join(
        load_table(spark, data_dir, "movies"), movie_ids, ["movie_id"], "left_semi"
    )
    return _join_lead_actors(spark, data_dir, movies)


def supporting_roles(
    spark: SparkSession, data_dir: str, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Return the films in which ``actor`` has a non-lead role, ignoring roles with a null billing order."""
    movie_ids = (
        _load_actor_roles(spark, data_dir, actor)
        .filter(col("ord") != LEAD_BILLING_ORDER)
        .select("movie_id")
        .distinct()
    )
    return measured_join(
        load_table(spark, data_dir, "movies"), movie_ids, ["movie_id"], "left_semi"
    )


def film_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's cast members with their highest billing, excluding those missing from ``actors``."""
    castings = load_table(spark, data_dir, "castings")
    roles = castings.groupBy("movie_id", "actor_id").agg(F.min("ord").alias("ord"))
    with_actors = skew_join(
        roles, load_table(spark, data_dir, "actors"), ["actor_id"], keys_from=castings
    )
    with_movies = skew_join(
        with_actors,
        load_table(spark, data_dir, "movies"),
        ["movie_id"],
        keys_from=castings,
    )
    return with_movies.select("movie_id", "title", "actor_id", "actor_name", "ord")


def cast_of_title(spark: SparkSession, data_dir: str, title: str = "The") -> DataFrame:
    """Return the cast of every film with exactly this title, excluding those missing from ``actors``."""
    movies = (
        load_table(spark, data_dir, "movies")
        .filter(col("title") == title)
        .drop("title")
    )
    roles = measured_join(
        load_table(spark, data_dir, "castings").drop("ord"), movies, ["movie_id"]
    ).distinct()
    with_actors = measured_join(
        load_table(spark, data_dir, "actors"), roles, ["actor_id"]
    )
    return with_actors.select("movie_id", "yr", "actor_id", "actor_name")


def search_film_titles(
    spark: SparkSession, data_dir: str, text: str = "mar", year: int = 1970
) -> DataFrame:
    """Return the films whose title contains ``text``, ignoring case.

    ``position`` numbers them by year; ``position_old_last`` does the same but sorts films before ``year`` last.
    """
    matches = load_table(spark, data_dir, "movies").filter(
        lower("title").contains(lower(lit(text)))
    )
    by_year = add_row_number(matches, nulls_last("yr", "movie_id"))
    return add_row_number(
        by_year, [matching_last(col("yr") < year), "position"], name="position_old_last"
    )


def films_without_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films whose ``movie_id`` is ``NOT IN`` the ``castings`` table."""
    return filter_not_in(
        load_table(spark, data_dir, "movies"),
        load_table(spark, data_dir, "castings"),
        "movie_id",
    )


def actor_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and lead roles per actor, flagging actors with at least 30 leads.

    Only films present in ``movies`` are counted. Actors with no films get zero counts.
    """
    movie_ids = load_table(spark, data_dir, "movies").select("movie_id")
    counts = (
        skew_join(
            load_table(spark, data_dir, "castings"),
            movie_ids,
            ["movie_id"],
            "left_semi",
        )
        .groupBy("actor_id", "movie_id")
        .agg(bool_or(col("ord") == LEAD_BILLING_ORDER).alias("leads"))
        .groupBy("actor_id")
        .agg(count("*").alias("n_films"), count_if("leads").alias("n_leads"))
    )
    return (
        counts.join(load_table(spark, data_dir, "actors"), "actor_id", "right")
        .fillna(0, ["n_films", "n_leads"])
        .select("actor_id", "actor_name", "n_films", "n_leads")
        .withColumn("is_prolific", col("n_leads") >= PROLIFIC_LEAD_THRESHOLD)
    )


def busy_actor_years(
    spark: SparkSession, data_dir: str, more_than: int = 2
) -> DataFrame:
    """Return the years in which each actor made more than ``more_than`` films."""
    movie_years = (
        load_table(spark, data_dir, "movies").select("movie_id", "yr").dropna()
    )
    yearly_counts = (
        skew_join(
            load_table(spark, data_dir, "castings").drop("ord"),
            movie_years,
            ["movie_id"],
        )
        .groupBy("actor_id", "yr")
        .agg(count_distinct("movie_id").alias("n_films"))
        .filter(col("n_films") > more_than)
    )
    return load_table(spark, data_dir, "actors").join(yearly_counts, "actor_id")


def films_by_cast_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by cast size within each year, counting only cast members present in ``actors``.

    Films with a null year are ranked as one group.
    """
    actor_ids = load_table(spark, data_dir, "actors").select("actor_id")
    cast_sizes = (
        skew_join(
            load_table(spark, data_dir, "castings").drop("ord"),
            actor_ids,
            ["actor_id"],
            "left_semi",
        )
        .groupBy("movie_id")
        .agg(count_distinct("actor_id").alias("cast_size"))
    )
    movies = (
        load_table(spark, data_dir, "movies")
        .join(cast_sizes, "movie_id", "left")
        .fillna(0, ["cast_size"])
    )
    return add_row_number(movies, [desc("cast_size"), "movie_id"], by=["yr"])


def co_stars(
    spark: SparkSession, data_dir: str, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Return the co-stars of any actor with the given name, with the number of shared films."""
    actors = load_table(spark, data_dir, "actors")
    is_target_actor = col("actor_name").eqNullSafe(actor)
    co_star_roles = expand_one_hop(
        load_table(spark, data_dir, "castings"),
        ["movie_id"],
        "actor_id",
        actors.filter(is_target_actor),
    )
    shared_counts = co_star_roles.groupBy("actor_id").agg(
        count("*").alias("shared_films")
    )
    return actors.filter(~is_target_actor).join(shared_counts, "actor_id")


def co_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct co-stars for each actor with at least one role."""
    counts = count_distinct_partners(
        load_table(spark, data_dir, "castings"), "movie_id", "actor_id"
    )
    return counts.withColumnRenamed("partners", "n_co_stars")


def film_catalogue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all films by title, then by descending year. Titles starting with ``x`` or ``X`` sort first."""
    starts_with_x = substring("title", 1, 1).isin("x", "X")
    sort_keys = [
        matching_first(starts_with_x),
        asc_nulls_last("title"),
        desc_nulls_last("yr"),
        "movie_id",
    ]
    return add_row_number(load_table(spark, data_dir, "movies"), sort_keys)


def sort_by_last_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all films by the last word of their title. Null or blank titles sort last."""
    last_word = try_element_at(split_at_spaces("title"), lit(-1)).alias("last_word")
    movies = load_table(spark, data_dir, "movies").select("movie_id", last_word)
    return add_row_number(movies, nulls_last("last_word", "movie_id"))


def _load_actor_roles(spark: SparkSession, data_dir: str, actor: str) -> DataFrame:
    actor_ids = (
        load_table(spark, data_dir, "actors")
        .filter(col("actor_name") == actor)
        .select("actor_id")
    )
    return measured_join(
        load_table(spark, data_dir, "castings"), actor_ids, ["actor_id"], "left_semi"
    )


def _join_lead_actors(
    spark: SparkSession, data_dir: str, movies: DataFrame
) -> DataFrame:
    leads = (
        load_table(spark, data_dir, "castings")
        .filter(col("ord") == LEAD_BILLING_ORDER)
        .drop("ord")
        .dropna()
        .distinct()
    )
    lead_actors = skew_join(
        leads, load_table(spark, data_dir, "actors"), ["actor_id"], "left"
    )
    lead_name = coalesce("actor_name", lit("None")).alias("lead_name")
    return skew_join(lead_actors, movies, ["movie_id"], "right").select(
        "movie_id", "title", "yr", "actor_id", lead_name
    )
