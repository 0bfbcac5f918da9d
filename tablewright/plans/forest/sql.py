"""DuckDB reference SQL for the forest queries, except those that fit a model or return approximate results."""

from tablewright.sources.tables import PLOT_MEASURES

_TRAINING_FILTER = "cover_type IS NOT NULL AND (hillshade_9am < 0) IS NOT TRUE"
_CHECKED_MEASURES = [
    name for name in PLOT_MEASURES if name not in ("elevation", "hillshade_noon")
]
_IMPUTED_MEASURES = (
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
)


def _values(columns: list[str], predicate: str) -> str:
    return f"(SELECT *, unnest({columns}) AS feature, unnest([{', '.join(columns)}]) AS v FROM forest_plots WHERE {predicate})"


def _bin_index_sql(value: str, bins: int, window_spec: str) -> str:
    low = f"min({value}) OVER ({window_spec})"
    high = f"max({value}) OVER ({window_spec})"
    return f"least({bins} * ({value}::BIGINT - {low}) // greatest({high}::BIGINT - {low}, 1), {bins - 1})::INT"


FOREST_HISTOGRAMS = f"""
WITH binned AS (
    SELECT feature, v, {_bin_index_sql("v", 50, "PARTITION BY feature")} AS bin
    FROM {_values([*PLOT_MEASURES, "cover_type"], "cover_type IS NOT NULL")}
    WHERE v IS NOT NULL
),
bins AS (SELECT feature, min(v)::BIGINT AS lo, max(v) AS hi, unnest(range(50))::INT AS bin FROM binned GROUP BY feature)
SELECT feature AS column_name, bin, (50 * lo + bin * (hi - lo)) / 50 AS lower_edge, count(v) AS n
FROM bins LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
"""

FOREST_PAIR_PROFILE = f"""
WITH binned AS (
    SELECT plot_id, cover_type, feature, list_position({list(PLOT_MEASURES)}, feature) AS place,
           {_bin_index_sql("v", 10, "PARTITION BY feature")} AS bin
    FROM {_values(list(PLOT_MEASURES), _TRAINING_FILTER)}
    WHERE v IS NOT NULL
)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.cover_type, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM binned x JOIN binned y ON x.plot_id = y.plot_id AND x.place < y.place
GROUP BY ALL
"""

FOREST_NEGATIVES_BY_CLASS = f"""
SELECT feature, cover_type, count(*) AS n_plots, count(*) FILTER (v < 0) AS n_negative, count(*) - count(v) AS n_null
FROM {_values(_CHECKED_MEASURES, "cover_type IS NOT NULL")}
GROUP BY ALL
"""

FOREST_NEGATIVES_BY_ELEVATION = f"""
WITH banded AS (
    SELECT *, if(elevation IS NULL, -1, {_bin_index_sql("elevation", 10, "")}) AS band FROM {_values(_CHECKED_MEASURES, "true")}
)
""" + " UNION ALL ".join(
    f"""SELECT feature, '{dataset}' AS dataset, band, count(*) FILTER ({predicate}) AS n_plots,
               count(*) FILTER ({predicate} AND v < 0) AS n_negative, n_negative / nullif(n_plots, 0) AS negative_share
        FROM banded GROUP BY feature, band"""
    for dataset, predicate in (
        ("train", "cover_type IS NOT NULL"),
        ("score", "cover_type IS NULL"),
    )
)

_DISTANCE_TO_WATER_EXPR = "horizontal_distance_to_hydrology ** 2 + vertical_distance_to_hydrology ** 2 AS distance_to_hydro"
_CLASS_MEAN_IMPUTATION = ", ".join(
    f"if({v} < 0, avg({v}) OVER (PARTITION BY cover_type), {v}) AS {v}"
    for v in _IMPUTED_MEASURES
)
_TRAINING_MEAN_IMPUTATION = ", ".join(
    f"if({v} < 0, (SELECT avg({v}) FROM training), {v}) AS {v}"
    for v in _IMPUTED_MEASURES
)

FOREST_IMPUTE_CLASS_MEAN = f"""
SELECT *, {_DISTANCE_TO_WATER_EXPR} FROM (SELECT plot_id, cover_type, {_CLASS_MEAN_IMPUTATION} FROM forest_plots WHERE {_TRAINING_FILTER})
"""

FOREST_IMPUTE_GLOBAL_MEAN = f"""
WITH training AS (FROM forest_plots WHERE {_TRAINING_FILTER})
SELECT *, {_DISTANCE_TO_WATER_EXPR} FROM (SELECT plot_id, {_TRAINING_MEAN_IMPUTATION} FROM forest_plots WHERE cover_type IS NULL)
"""
