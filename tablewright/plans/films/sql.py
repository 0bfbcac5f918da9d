"""DuckDB reference SQL for the film queries."""

_ACTOR_ROLES = (
    "castings JOIN actors USING (actor_id) WHERE actor_name = 'Quillon Varrowmere'"
)

FILM_LEADS = """
SELECT DISTINCT m.movie_id, title, yr, c.actor_id, coalesce(actor_name, 'None') AS lead_name
FROM movies m
LEFT JOIN castings c ON c.movie_id = m.movie_id AND c.ord = 1 AND c.actor_id IS NOT NULL
LEFT JOIN actors a ON a.actor_id = c.actor_id
"""

LEADS_OF_ACTOR_FILMS = (
    f"{FILM_LEADS} WHERE m.movie_id IN (SELECT movie_id FROM {_ACTOR_ROLES})"
)

SUPPORTING_ROLES = f"SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM {_ACTOR_ROLES} AND ord <> 1)"

FILM_CASTS = """
SELECT movie_id, title, actor_id, actor_name, min(ord) AS ord
FROM castings JOIN movies USING (movie_id) JOIN actors USING (actor_id)
GROUP BY ALL
"""

FILMS_WITHOUT_CAST = (
    "SELECT * FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM castings)"
)

ACTOR_ROLE_COUNTS = """
SELECT actor_id, actor_name,
       count(DISTINCT movie_id) AS n_films,
       count(DISTINCT movie_id) FILTER (ord = 1) AS n_leads,
       n_leads >= 30 AS is_prolific
FROM actors LEFT JOIN (FROM castings JOIN movies USING (movie_id)) USING (actor_id)
GROUP BY actor_id, actor_name
"""

BUSY_ACTOR_YEARS = """
SELECT actor_id, actor_name, yr, count(DISTINCT movie_id) AS n_films
FROM castings JOIN movies USING (movie_id) JOIN actors USING (actor_id)
WHERE yr IS NOT NULL
GROUP BY ALL
HAVING n_films > 2
"""

FILMS_BY_CAST_SIZE = """
SELECT movie_id, title, yr, count(DISTINCT actor_id) AS cast_size,
       row_number() OVER (PARTITION BY yr ORDER BY cast_size DESC, movie_id) AS position
FROM movies LEFT JOIN (FROM castings JOIN actors USING (actor_id)) USING (movie_id)
GROUP BY movie_id, title, yr
"""

CO_STARS = f"""
SELECT actor_id, actor_name, count(DISTINCT movie_id) AS shared_films
FROM castings JOIN actors USING (actor_id)
WHERE actor_name IS DISTINCT FROM 'Quillon Varrowmere' AND movie_id IN (SELECT movie_id FROM {_ACTOR_ROLES})
GROUP BY ALL
"""

CO_STAR_COUNTS = """
SELECT own.actor_id, count(DISTINCT other.actor_id) - 1 AS n_co_stars
FROM castings own JOIN castings other USING (movie_id)
WHERE own.actor_id IS NOT NULL
GROUP BY own.actor_id
"""

FILM_CATALOGUE_ORDER = """
SELECT *, row_number() OVER (
           ORDER BY title[1] IN ('x', 'X') IS NOT TRUE, title NULLS LAST, yr DESC NULLS LAST, movie_id
       ) AS position
FROM movies
"""

SORT_BY_LAST_WORD = """
SELECT movie_id, regexp_extract_all(title, '[^ ]+')[-1] AS last_word,
       row_number() OVER (ORDER BY last_word NULLS LAST, movie_id) AS position
FROM movies
"""

CAST_OF_TITLE = """
SELECT DISTINCT movie_id, yr, actor_id, actor_name
FROM movies JOIN castings USING (movie_id) JOIN actors USING (actor_id)
WHERE title = 'The'
"""

SEARCH_FILM_TITLES = """
SELECT *, row_number() OVER (ORDER BY yr, movie_id) AS position,
       row_number() OVER (ORDER BY coalesce(yr < 1970, false), yr, movie_id) AS position_old_last
FROM movies
WHERE title ILIKE '%mar%'
"""
