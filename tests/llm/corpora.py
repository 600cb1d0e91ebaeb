"""Small corpora for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """owner text_hash row slot size words n_words digest node cohort x0 kept draw copies weight target
    positions start ids tree edits host path key best verdict turns""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï\xa0cödé \U0001f600 İ",
    "a\x00b \x1c\x85 c",
    "x" * 70_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


class TextGenerator(random.Random):
    """Random generator for synthetic text."""

    def words(self, n_words: int) -> list[str]:
        return [
            "".join(self.choices("abcdeghilmnorstué", k=self.randint(2, 9)))
            for _ in range(n_words)
        ]

    def prose(self, n_words: int) -> str:
        return "".join(
            word + self.choice([*" " * 12, ", ", ". ", ".\n"])
            for word in self.words(n_words)
        )

    def edited(self, words: Sequence[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randint(0, 2)] = self.words(self.randint(0, 2))
        return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(df.coalesce(3).checkpoint())


def generate_edge_case_rows(rng: TextGenerator, first_id: int) -> list[tuple]:
    """Generate null, blank, very short and very long texts, a duplicate row, null IDs, and one ID with two texts."""
    duplicate_text = rng.prose(80)
    return [
        *enumerate([*EDGE_CASE_TEXTS, rng.prose(400_000)], first_id),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-2, rng.prose(80)),
        (-2, duplicate_text),
        (None, rng.prose(80)),
        (None, duplicate_text),
        (None, None),
    ]
