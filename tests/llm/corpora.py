"""Synthetic corpora covering the edge cases that the corpus operators must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "  One\ttwo\n\nthree ",
    "Éa b c d e f",
    "éa b c d e f",
    "no break and em space \x00 nul \x1f unit \x85 next",
    "漢字 かな 😀 " * 9,
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 400,
    "again " * 30,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "count row key bucket size shard home start spans words digest parts rate weight copies "
    "SCORE n_words N_REMOVED component_id sequence_id offset kept licenses a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2), 8)
    return words


def generate_texts_with_duplicates(seed: int, count: int = 260) -> list[str | None]:
    """Generate a shuffled mix of random texts, exact duplicates, near-duplicate chains and shared spans."""
    rng = random.Random(seed)
    passages = [random_words(rng, length) for length in (9, 12, 13, 14, 60, 300)]
    docs = [random_words(rng, 120)]
    while len(docs) < count:
        docs += [
            random_words(rng, rng.randrange(1, 200)),
            random_words(rng, rng.randrange(1, 90), vocabulary=2),
            rng.choice(docs),
            apply_random_edits(rng, rng.choice(docs), rng.randrange(1, 6)),
            apply_random_edits(rng, docs[0], rng.randrange(1, 5)),
            random_words(rng, rng.randrange(12))
            + rng.choice(passages)
            + random_words(rng, rng.randrange(12)),
        ]
    texts = ["".join(word + rng.choice("      \n\t") for word in doc) for doc in docs]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign non-contiguous document IDs, including negative values and values beyond 32 bits."""
    return {(index - 5) * 2**33: text for index, text in enumerate(texts)}


def create_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", texts.items()).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
