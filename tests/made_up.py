"""Synthetic campaign and plot data with a learnable signal and the data quality issues of real exports."""

import random

from tablewright.sources.tables import PLOT_INDICATORS, PLOT_MEASURES

SECONDS_PER_DAY = 86_400


def campaigns(n_rows: int = 1_500) -> list[dict]:
    """Generate campaigns where a low goal and the word "prototype" make funding more likely.

    Some rows are malformed, unlabelled or duplicated.
    """
    rng, records = random.Random(7), []
    words = [f"word{rank}" for rank in range(200)]
    weights = [1 / (rank + 5) for rank in range(200)]
    edge_cases = [
        {"text": None},
        {"text": ""},
        {"text": 'The "Été" ★,\nand\\'},
        {"goal": "n/a"},
        {"goal": "5,000", "final_status": None},
        {"deadline": "1600000000000"},
        {"country": "False", "currency": "GB"},
        {"country": None, "currency": ""},
        {"final_status": 37},
        {"final_status": None, "country": "ZZ"},
        {"final_status": None, "text": None},
    ]
    for project_id in range(n_rows):
        goal = rng.choice([500, 2_000, 9_000, 80_000])
        has_prototype = rng.random() < 0.4
        launched_at = 18_000 * SECONDS_PER_DAY
        success_probability = [0.03, 0.3, 0.95][has_prototype + (goal < 5_000)]
        country, currency = rng.choice(
            [("US", "USD"), ("US", "USD"), ("GB", "GBP"), ("FR", "EUR")]
        )
        record = {
            "project_id": project_id,
            "text": " ".join(
                [
                    "The",
                    *rng.choices(words, weights, k=12),
                    "Prototype" if has_prototype else "idea",
                ]
            ),
            "goal": f"{goal}.0",
            "country": country,
            "currency": currency,
            "created_at": str(launched_at - rng.randrange(40 * SECONDS_PER_DAY)),
            "launched_at": str(launched_at),
            "deadline": str(launched_at + rng.randrange(60 * SECONDS_PER_DAY)),
            "final_status": int(rng.random() < success_probability),
        }
        records.append(record | (rng.choice(edge_cases) if rng.random() < 0.12 else {}))
    return records + records[:30]


def plots(n_rows: int = 1_500) -> list[dict]:
    """Generate plots whose cover type depends on elevation and one soil type.

    Some values are null or negative, and some labels are incorrect or missing.
    """
    rng, records = random.Random(8), []
    for _ in range(n_rows):
        record = {
            name: rng.randrange(-10, 250) for name in PLOT_MEASURES
        } | dict.fromkeys(PLOT_INDICATORS, 0)
        record |= {
            "elevation": rng.randrange(2_000, 3_500),
            f"soil_type{rng.randint(1, 10)}": 1,
        }
        true_label = (
            4
            if record["soil_type1"]
            else (3, 2, 7)[(record["elevation"] - 2_000) // 500]
        )
        record["cover_type"] = rng.choices([true_label, 1, None], weights=[80, 3, 17])[
            0
        ]
        records.append(
            {
                name: None if rng.random() < 0.01 else value
                for name, value in record.items()
            }
        )
    return [
        record | {"plot_id": plot_id}
        for plot_id, record in enumerate(records + records[:20] + [{}])
    ]
