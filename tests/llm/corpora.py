"""Synthetic texts for the tests."""

import random

DOC_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: object, n_words: int, line_words: int = 12) -> str:
    """Generate random words of one to three syllables, with one sentence per line."""
    rng = random.Random(str(seed))
    syllables = [onset + vowel for onset in "bdgklmnprstv" for vowel in "aeiouü"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


LONG_TEXT = generate_text("long", 70_000)

# Null and blank texts, a duplicate row, the same text under another ID, a null ID and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text("repeated", 60)),
    (4, generate_text("repeated", 60)),
    (5, generate_text("repeated", 60)),
    (None, generate_text("no id", 60)),
    (6, LONG_TEXT),
]
