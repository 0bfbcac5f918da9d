"""Test the relational reports on small synthetic datasets against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tablewright.cli import discover_reports
from tests.support import assert_rows, write_tables

M = 1_000_000
STAR = "Quillon Varrowmere"
DAY = date(2020, 6, 1)

# Boundary cases for the "big" screens: Kelmarth equals the area threshold and Ostrevia the population threshold.
COUNTRIES = [
    ("Kelmarth", "Asia", 3 * M, 10 * M, 2_000 * M, "Kelmarth City"),
    ("Drunmoor", "Asia", 4 * M, 300 * M, None, "Drunmoor"),
    ("Ostrevia", "Europe", 4 * M, 250 * M, 1_000 * M, "Port"),
    ("Yxby", "Europe", 1_999, 251_250_000, 5_025 * M, "Old Yxby"),
    ("Bland", "Caribbean", 250_000, 25 * M, 0, ""),
    ("UNITED", None, None, None, 9_000 * M, None),
]
COUNTRY_RESULTS = {
    "country_screens": [
        (screen, name, population, area)
        for screen, names in {
            "not_african": "Kelmarth Drunmoor Ostrevia Yxby Bland",
            "populous": "Drunmoor Ostrevia Yxby",
            "mid_area": "Bland",
            "tiny_rich": "Yxby",
            "big": "Drunmoor Ostrevia Yxby",
            "big_one_way": "Ostrevia Yxby",
            "listed": "Kelmarth Drunmoor Ostrevia Yxby",
            "unlisted": "Bland",
            "no_gdp": "Drunmoor",
        }.items()
        for name, _, area, population, *_ in COUNTRIES
        if name in names
    ],
    "country_name_patterns": [
        *((pattern, "Yxby") for pattern in ("Y%", "%y", "%x%", "____")),
        ("%land", "Bland"),
        ("%oo%", "Drunmoor"),
        ("%united%", "UNITED"),
    ],
    "capital_name_matches": [
        ("Kelmarth", "Kelmarth City", False, True, True, " City"),
        ("Drunmoor", "Drunmoor", True, False, False, None),
        ("Yxby", "Old Yxby", False, False, False, None),
    ],
    "country_indicators": [
        ("Kelmarth", 200.0, 3000.0, Decimal("10.00"), Decimal("2.00"), 0),
        ("Drunmoor", None, 4000.0, Decimal("300.00"), None, None),
        ("Ostrevia", 4.0, 4000.0, Decimal("250.00"), Decimal("1.00"), 0),
        ("Yxby", 20.0, 1.999, Decimal("251.25"), Decimal("5.03"), 0),
        ("Bland", 0.0, 250.0, Decimal("25.00"), Decimal("0.00"), 0),
        ("UNITED", None, None, None, Decimal("9.00"), None),
    ],
    "recode_continents": [
        ("Kelmarth", "Asia", "Asia", "Eurasia"),
        ("Drunmoor", "Asia", "Europe/Asia", "Eurasia"),
        ("Ostrevia", "Europe", "Europe", "Eurasia"),
        ("Yxby", "Europe", "Europe", "Eurasia"),
        ("Bland", "Caribbean", "North America", "America"),
        ("UNITED", None, None, None),
    ],
    "countries_between_references": [
        ("Ostrevia", 250 * M),
        ("Yxby", 251_250_000),
        ("Bland", 25 * M),
    ],
    "percent_of_reference": [("Ostrevia", 100.0, "100%"), ("Yxby", 100.5, "101%")],
    "richer_per_capita": [("Yxby", 20.0)],
    "countries_sharing_continent": [country[:2] for country in COUNTRIES[:4]],
    "countries_above_all": [
        ("Kelmarth", False, False, True),
        ("Drunmoor", None, True, False),
        ("Ostrevia", False, True, True),
        ("Yxby", False, False, False),
        ("Bland", False, True, True),
        ("UNITED", True, True, True),
    ],
    "continent_extremes": [
        (criterion, *country)
        for criterion in ("largest", "first_name")
        for country in (
            ("Asia", "Drunmoor", 4 * M),
            ("Europe", "Ostrevia", 4 * M),
            ("Caribbean", "Bland", 250_000),
        )
    ],
    "small_continent_countries": [("Bland", "Caribbean", 25 * M, 25 * M)],
    "continent_totals": [
        (False, "Asia", 2, 1, 2, 310 * M, 2_000 * M, True),
        (False, "Europe", 2, 2, 2, 501_250_000, 6_025 * M, True),
        (False, "Caribbean", 1, 1, 1, 25 * M, 0, False),
        (False, None, 1, 1, 0, None, 9_000 * M, False),
        (True, None, 6, 5, 5, 836_250_000, 17_025 * M, True),
    ],
}

# Actors 2 and 3 share a name, actor 4 has no role, actor 9 and film 9 are orphan keys, and film 4 has no cast.
MOVIES = [
    (1, "The", 1960),
    (2, "Xmas on Mars", 1960),
    (3, "Marsh End ", 1960),
    (4, "Summary", None),
]
ACTORS = [(1, STAR), (2, "Jo Lee"), (3, "Jo Lee"), (4, None)]
CASTINGS = [
    (1, 1, 1),
    (1, 1, 1),
    (1, 2, 2),
    (2, 1, 3),
    (2, 2, 1),
    (2, 3, 1),
    (2, 3, 4),
    (3, 1, None),
]
CASTINGS += [(3, 9, 1), (9, 3, 1)]
LEADS = [
    (1, "The", 1960, 1, STAR),
    (2, "Xmas on Mars", 1960, 2, "Jo Lee"),
    (2, "Xmas on Mars", 1960, 3, "Jo Lee"),
    (3, "Marsh End ", 1960, 9, "None"),
]
FILM_RESULTS = {
    "film_leads": [*LEADS, (4, "Summary", None, None, "None")],
    "leads_of_actor_films": LEADS,
    "supporting_roles": [MOVIES[1]],
    "film_casts": [
        (1, "The", 1, STAR, 1),
        (1, "The", 2, "Jo Lee", 2),
        (2, "Xmas on Mars", 1, STAR, 3),
        (2, "Xmas on Mars", 2, "Jo Lee", 1),
        (2, "Xmas on Mars", 3, "Jo Lee", 1),
        (3, "Marsh End ", 1, STAR, None),
    ],
    "cast_of_title": [(1, 1960, 1, STAR), (1, 1960, 2, "Jo Lee")],
    "search_film_titles": [(*MOVIES[1], 1, 2), (*MOVIES[2], 2, 3), (*MOVIES[3], 3, 1)],
    "films_without_cast": [MOVIES[3]],
    "actor_role_counts": [
        (1, STAR, 3, 1, False),
        (2, "Jo Lee", 2, 1, False),
        (3, "Jo Lee", 1, 1, False),
        (4, None, 0, 0, False),
    ],
    "busy_actor_years": [(1, STAR, 1960, 3)],
    "films_by_cast_size": [
        (*MOVIES[1], 3, 1),
        (*MOVIES[0], 2, 2),
        (*MOVIES[2], 1, 3),
        (*MOVIES[3], 0, 1),
    ],
    "co_stars": [(2, "Jo Lee", 2), (3, "Jo Lee", 1)],
    "co_star_counts": [(1, 3), (2, 2), (3, 2), (9, 1)],
    "film_catalogue_order": [
        (*MOVIES[1], 1),
        (*MOVIES[2], 2),
        (*MOVIES[3], 3),
        (*MOVIES[0], 4),
    ],
    "sort_by_last_word": [
        (3, "End", 1),
        (2, "Mars", 2),
        (4, "Summary", 3),
        (1, "The", 4),
    ],
}

# Game 2 has no goals, game 9 is an orphan key, one goal row is duplicated and one goal is credited to neither team.
GAMES = [(1, DAY, "Old Ground, Ely", "ZOR", "ABC"), (2, DAY, "Park", "ABC", "ZOR")]
GOALS = [(1, "ZOR", "Mara", 10)] * 2 + [
    (1, "ABC", "mark", 11),
    (1, "XYZ", None, None),
    (9, "ZOR", "Mary", 1),
]
FOOTBALL_RESULTS = {
    "match_scoreboard": [
        (1, DAY, "ZOR", 2, "ABC", 1, 4),
        (2, DAY, "ABC", 0, "ZOR", 0, 0),
    ],
    "team_matches": [(1, DAY, "ABC", 2, 4), (2, DAY, "ABC", 0, 0)],
    "team_goal_details": [(1, "Mara", 10, DAY, "Old Ground, Ely", "ZOR", "ABC")] * 2,
    "goals_per_team": [("ZOR", 2, 1), ("ABC", 1, 1), ("XYZ", 1, 0)],
    "scorers_against_teams": [
        ("ABC", "Mara", 2),
        ("ZOR", "mark", 1),
        ("ZOR", None, 1),
        ("ABC", None, 1),
    ],
    "goals_per_stadium": [("Old Ground, Ely", 1, 4, 2), ("Park", 1, 0, 0)],
    "search_goals": [
        *[("player", *GAMES[0], "ZOR", "Mara", 10)] * 2,
        *(("stadium", *GAMES[0], *goal[1:]) for goal in GOALS[:4]),
    ],
}

# QVT 1 is a loop that visits stop 53 twice; stop 99 is unreachable from the other stops.
ROUTES = {
    ("QVT", "1"): [53, 7, 149, 53],
    ("QVT", "1A"): [7, 8, None],
    ("LRT", "1"): [8, 9],
    ("LRT", "2"): [None, 99],
}
TRANSIT_RESULTS = {
    "connecting_services": [("QVT", "1", 1, 3)],
    "stops_one_bus_away": [(53, "QVT", "1"), (7, "QVT", "1"), (149, "QVT", "1")],
    "fewest_buses": [(53, 0), (7, 1), (149, 1), (8, 2), (9, 3), (99, None)],
    "stops_of_service": [(53, 1), (7, 2), (149, 3)],
    "stops_per_service": [
        ("QVT", "1", 4, 3),
        ("QVT", "1A", 2, 2),
        ("LRT", "1", 2, 2),
        ("LRT", "2", 1, 1),
    ],
}

# Wine 2 has a conflicting alcohol content in sales, wine 4 appears only in sales, and wine 5 is never sold.
WINES = {
    1: (1, "Valdorne", 12.0, 1980),
    2: (2, "Brumelac", 13.0, 1980),
    3: (3, "Valdorne", None, 1991),
    4: (4, "Other", 11.0, None),
    5: (5, "Other", 12.0, 1970),
    None: (None,) * 4,
}
BUYERS = {
    1: (1, "Ames", "Al", "small"),
    2: (2, "Bell", "Bo", "large"),
    3: (3, "Cole", "Cy", None),
}
HARVESTS = [
    *(
        (
            *WINES[1],
            10,
            producer_id,
            "Roe",
            "Ro",
            "North" if producer_id == 1 else "South",
        )
        for producer_id in (1, 2, 3, 4)
    ),
    (*WINES[2], 5, 1, "Roe", "Ro", "North"),
    (*WINES[3], 0, 5, "Idle", "Io", "West"),
    WINES[5],
]
PURCHASES = [
    (*wine, DAY, "Port", bottles, *BUYERS[buyer_id], "Coast")
    for wine, bottles, buyer_id in [
        (WINES[1], 1, 1),
        (WINES[4], 2, 1),
        (WINES[1], 4, 2),
        ((2, "Brumelac", 13.5, 1980), None, 2),
        (WINES[3], 8, 2),
        (WINES[None], None, 3),
    ]
]
WINE_RESULTS = {
    "buyer_types": [("small",), ("large",), (None,)],
    "wines_of_vintage": [WINES[1], WINES[2]],
    "store_alcohol_levels": [(12.0,), (13.0,)],
    "repeated_wine_keys": [],
    "regions_producing_crus": [
        ("North", True, True, True),
        ("South", True, False, False),
        ("West", True, False, False),
    ],
    "bottles_by_cru_vintage": [
        ("Valdorne", 1980, 2, 5),
        ("Brumelac", 1980, 1, None),
        ("Valdorne", 1991, 1, 8),
        ("Other", None, 1, 2),
    ],
    "wines_with_many_producers": [(1, 4, 4)],
    "idle_producers": [(5, "Idle", "Io")],
    "buyers_of_vintage": [(1, "Ames", "Al"), (2, "Bell", "Bo")],
    "buyers_without_vintage": [(3, "Cole", "Cy")],
    "buyers_only_vintage": [(1, "Ames", "Al")],
    "buyers_of_whole_vintage": [(2, "Bell", "Bo", 2)],
    "vintage_wines_by_sql": [(1, "Valdorne", 1980, 12.0), (2, "Brumelac", 1980, 13.5)],
    "merge_wine_catalogues": [
        (*WINES[1], True, True, "same"),
        (*WINES[2], True, False, "different"),
        (2, "Brumelac", 13.5, 1980, False, True, "different"),
        (*WINES[3], True, True, "same"),
        (*WINES[4], False, True, "sales_only"),
        (*WINES[5], True, False, "production_only"),
    ],
}

EXPECTED = (
    COUNTRY_RESULTS | FILM_RESULTS | FOOTBALL_RESULTS | TRANSIT_RESULTS | WINE_RESULTS
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the reports concurrently to save time and return their futures, keyed by report name."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        countries=COUNTRIES,
        movies=MOVIES,
        actors=ACTORS,
        castings=CASTINGS,
        games=GAMES,
        goals=GOALS,
        route_stops=[
            (*service, *route_stop)
            for service, stops in ROUTES.items()
            for route_stop in enumerate(stops, 1)
        ],
        wine_harvests=HARVESTS,
        wine_purchases=PURCHASES,
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda report: report(spark, data_dir).toArrow(),
                discover_reports()[name],
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])
