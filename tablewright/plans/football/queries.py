"""Queries over ``games`` and ``goals``. Goals are not deduplicated; those with no matching game are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    nullif,
    when,
)

from tablewright.operators.joins import measured_join, skew_join
from tablewright.operators.normalization import union_tables
from tablewright.sources.tables import load_table

DEFAULT_TEAM = "ZOR"
DEFAULT_SEARCH_PATTERNS = ("Mar%", "Old Ground, %")
EARLY_MINUTES = 10


def match_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final score of every match, including goalless ones.

    ``n_goals`` also counts goals credited to neither team.
    """
    return _compute_match_scores(
        load_table(spark, data_dir, "games"), load_table(spark, data_dir, "goals")
    )


def team_matches(
    spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Return each match played by ``team`` with its date, opponent, goals scored and total goals."""
    is_home_team = col("team1") == team
    games = load_table(spark, data_dir, "games").filter(
        is_home_team | (col("team2") == team)
    )
    return _compute_match_scores(games, load_table(spark, data_dir, "goals")).select(
        "game_id",
        "mdate",
        when(is_home_team, col("team2")).otherwise(col("team1")).alias("opponent"),
        when(is_home_team, col("score1")).otherwise(col("score2")).alias("n_scored"),
        "n_goals",
    )


def team_goal_details(
    spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Return each goal credited to ``team`` with the match date, stadium and teams."""
    goals = (
        load_table(spark, data_dir, "goals").filter(col("team") == team).drop("team")
    )
    return skew_join(goals, load_table(spark, data_dir, "games"), ["game_id"])


def search_goals(
    spark: SparkSession,
    data_dir: str,
    player: str | None = None,
    stadium: str | None = None,
) -> DataFrame:
    """Search goals by scorer or stadium pattern, and return them with their match details.

    ``%`` is the only wildcard and matches any sequence of characters. A goal that matches both patterns is returned
    once per search. If neither pattern is given, both default patterns are used.
    """
    if player is None and stadium is None:
        player, stadium = DEFAULT_SEARCH_PATTERNS
    games = load_table(spark, data_dir, "games")
    goals = load_table(spark, data_dir, "goals")
    results = {}
    if player is not None:
        results["player"] = skew_join(
            goals.filter(_matches("player", player)), games, ["game_id"]
        )
    if stadium is not None:
        results["stadium"] = measured_join(
            goals, games.filter(_matches("stadium", stadium)), ["game_id"]
        )
    return union_tables(results).select(
        col("table_name").alias("search"), *games.columns, "team", "player", "gtime"
    )


def goals_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals and distinct scorers for each team that has scored."""
    goals = (
        load_table(spark, data_dir, "goals")
        .filter(col("team").isNotNull())
        .drop("gtime")
    )
    valid_goals = skew_join(
        goals,
        load_table(spark, data_dir, "games").select("game_id"),
        ["game_id"],
        "left_semi",
    )
    return valid_goals.groupBy("team").agg(
        count("*").alias("n_goals"), count_distinct("player").alias("n_scorers")
    )


def scorers_against_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's goals against each team. A goal credited to neither team counts against both."""
    goals = (
        load_table(spark, data_dir, "goals")
        .filter(col("team").isNotNull())
        .drop("gtime")
    )
    return (
        skew_join(goals, load_table(spark, data_dir, "games"), ["game_id"])
        .withColumn("against_team", explode(array("team1", nullif("team2", "team1"))))
        .filter(col("against_team") != col("team"))
        .groupBy("against_team", "player")
        .agg(count("*").alias("n_goals"))
    )


def goals_per_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games, goals and goals in the first ten minutes per stadium, including stadiums with no goals."""
    agg_exprs = [
        count("*").alias("n_goals"),
        count_if(col("gtime") <= EARLY_MINUTES).alias("n_early"),
    ]
    goals_per_game = (
        load_table(spark, data_dir, "goals").groupBy("game_id").agg(*agg_exprs)
    )
    return (
        load_table(spark, data_dir, "games")
        .join(goals_per_game, "game_id", "left")
        .groupBy("stadium")
        .agg(
            count("*").alias("n_games"),
            F.sum("n_goals").alias("n_goals"),
            F.sum("n_early").alias("n_early"),
        )
        .fillna(0, ["n_goals", "n_early"])
    )


def _matches(column: str, pattern: str) -> Column:
    return col(column).like(pattern.replace("\\", "\\\\").replace("_", "\\_"))


def _compute_match_scores(games: DataFrame, goals: DataFrame) -> DataFrame:
    """Compute each game's score. Goals are pre-aggregated so join keys are unique on both sides, avoiding skew."""
    team_scores = goals.groupBy("game_id", "team").count()
    return (
        games.join(
            team_scores.toDF("game_id", "team1", "score1"), ["game_id", "team1"], "left"
        )
        .join(
            team_scores.toDF("game_id", "team2", "score2"), ["game_id", "team2"], "left"
        )
        .join(
            goals.groupBy("game_id").agg(count("*").alias("n_goals")), "game_id", "left"
        )
        .fillna(0, ["score1", "score2", "n_goals"])
        .select("game_id", "mdate", "team1", "score1", "team2", "score2", "n_goals")
    )
