"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "12 34 $$$ ||| <>",
    "Ünïcödé İı ß 漢字 😀 no\u00a0break\u2028here \x00 nul\x1cend",
    "a" * 3000,
    "again and " * 400,
    "same line\nsame line\n\n \nsame line\r\nother\n",
]


def generate_prose(
    rng: Random, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate `num_words` random words from `alphabet`, punctuated as sentences."""
    words = (
        "".join(rng.choices(alphabet, k=rng.choice([2, 3, 3, 5, 6, 7, 8])))
        + ("." if rng.random() < 0.1 else "")
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark, texts, **extra_columns):
    """Create a `doc_id, text` DataFrame with constant `extra_columns` in up to three partitions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    rows = [(i, text, *extra_columns.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_sorted_by_id(df, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))
