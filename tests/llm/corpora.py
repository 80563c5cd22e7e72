"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.frames import create_small_df

VOCABULARY = [
    "".join(parts)
    for parts in product("bdgklmnprst", "aeiouä", ("n", "r", "la", "st", "mo", "tion"))
]

# Null, empty, blank and very short texts, plus non-BMP characters and whitespace lookalikes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 𝄞 😀\u00a0x\u2028y\x00z",
    "\n\nend.\n",
]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def random_sentence(rng: random.Random, n_words: int = 8) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def random_prose(rng: random.Random, n_sentences: int = 10) -> str:
    return "".join(
        random_sentence(rng, rng.randint(5, 15)) + rng.choice("  \n")
        for _ in range(n_sentences)
    ).rstrip()


def low_quality_text(rng: random.Random) -> str:
    """Generate prose corrupted with symbols, all caps or navigation menu separators."""
    tokens = random_prose(rng).split()
    return rng.choice(
        ["### ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)]
    )


def labelled_texts(count: int, seed: int = 0) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    return [
        (low_quality_text(rng), 0) if rng.random() < 0.3 else (random_prose(rng), 1)
        for _ in range(count)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to test collisions with internal column names."""
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in extra_cols]
    ).coalesce(2)


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
