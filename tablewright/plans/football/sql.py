"""DuckDB reference SQL for the football queries."""

MATCH_SCOREBOARD = """
SELECT game_id, mdate,
       team1, (SELECT count(*) FROM goals WHERE game_id = g.game_id AND team = g.team1) AS score1,
       team2, (SELECT count(*) FROM goals WHERE game_id = g.game_id AND team = g.team2) AS score2,
       (SELECT count(*) FROM goals WHERE game_id = g.game_id) AS n_goals
FROM games g
"""

TEAM_MATCHES = """
SELECT game_id, mdate, if(team1 = 'ZOR', team2, team1) AS opponent,
       (SELECT count(*) FROM goals WHERE game_id = g.game_id AND team = 'ZOR') AS n_scored,
       (SELECT count(*) FROM goals WHERE game_id = g.game_id) AS n_goals
FROM games g
WHERE 'ZOR' IN (team1, team2)
"""

TEAM_GOAL_DETAILS = """
SELECT game_id, player, gtime, mdate, stadium, team1, team2 FROM goals JOIN games USING (game_id) WHERE team = 'ZOR'
"""

GOALS_PER_TEAM = """
SELECT team, count(*) AS n_goals, count(DISTINCT player) AS n_scorers
FROM goals JOIN games USING (game_id)
WHERE team IS NOT NULL
GROUP BY team
"""

SCORERS_AGAINST_TEAMS = """
WITH sides AS (SELECT game_id, team1 AS against_team FROM games UNION SELECT game_id, team2 FROM games)
SELECT against_team, player, count(*) AS n_goals
FROM goals JOIN sides USING (game_id)
WHERE team <> against_team
GROUP BY ALL
"""

GOALS_PER_STADIUM = """
SELECT stadium, count(DISTINCT games.game_id) AS n_games, count(goals.game_id) AS n_goals,
       count(*) FILTER (gtime <= 10) AS n_early
FROM games LEFT JOIN goals ON goals.game_id = games.game_id
GROUP BY stadium
"""

SEARCH_GOALS = """
SELECT search, game_id, mdate, stadium, team1, team2, team, player, gtime
FROM goals JOIN games USING (game_id)
JOIN (VALUES ('player'), ('stadium')) AS searches(search)
    ON CASE search WHEN 'player' THEN player LIKE 'Mar%' ELSE stadium LIKE 'Old Ground, %' END
"""
