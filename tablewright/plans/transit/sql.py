"""DuckDB reference SQL defining the expected results of the bus network queries."""

CONNECTING_SERVICES = """
SELECT company, num, min(boarding.pos) AS pos_from, min(alighting.pos) AS pos_to
FROM (FROM route_stops WHERE stop_id = 53) boarding
JOIN (FROM route_stops WHERE stop_id = 149) alighting USING (company, num)
GROUP BY ALL
"""

STOPS_ONE_BUS_AWAY = """
SELECT DISTINCT stop_id, company, num
FROM route_stops SEMI JOIN (FROM route_stops WHERE stop_id = 53 AND company = 'QVT') USING (company, num)
WHERE stop_id IS NOT NULL
"""

FEWEST_BUSES = """
WITH RECURSIVE reached(stop_id, buses) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, 0 FROM route_stops WHERE stop_id = 53
    UNION ALL
    SELECT DISTINCT alighting.stop_id, buses + 1
    FROM reached
    JOIN route_stops boarding USING (stop_id)
    JOIN route_stops alighting USING (company, num)
    WHERE alighting.stop_id NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT DISTINCT stop_id, buses FROM route_stops LEFT JOIN reached USING (stop_id) WHERE stop_id IS NOT NULL
"""

STOPS_PER_SERVICE = """
SELECT company, num, count(stop_id) AS n_calls, count(DISTINCT stop_id) AS n_stops FROM route_stops GROUP BY ALL
"""

STOPS_OF_SERVICE = """
SELECT DISTINCT ON (stop_id) stop_id, pos AS first_pos
FROM route_stops
WHERE company = 'QVT' AND num = '1' AND stop_id IS NOT NULL
ORDER BY pos
"""
