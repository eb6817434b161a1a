"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su tra vé ñor ß Qu Ål on er th 語".split()

# Column names that collide with the operators' internal columns or need special handling in Spark.
CONFLICTING_NAMES = "row block key score ids spans n_bytes n_words contaminated fingerprint c0 a.b Score".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(long_text_words: int = 30_000) -> list[Row]:
    """Return rows covering null, empty and long texts, special characters, null and extreme ids, and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (None, generate_text(1, 40)),
        (None, None),
        (903, generate_text(2, 40)),
        (903, generate_text(2, 40)),
        (903, generate_text(3, 40)),
        (-(2**63), generate_text(4, 40)),
        (2**63 - 1, generate_text(4, 40)),
        (904, "\0 nul\0 😀😀 İẞ é    x ▁mark <|endoftext|>  <s> ﻿"),
        (905, "a" * 3000 + " " * 300 + "ab" * 500),
        (906, generate_text(5, long_text_words)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 2
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_NAMES`` columns. The first is null and each of the others holds its own name."""
    first, *others = CONFLICTING_NAMES
    return df.select(
        "*",
        F.lit(None).cast("string").alias(first),
        *(F.lit(name).alias(name) for name in others),
    )


def collect_retained_rows(df: DataFrame) -> list[Row]:
    """Collect a filter's output as (id, text) pairs, asserting the ``with_conflicting_columns`` columns are intact."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_NAMES]
    rows = df.collect()
    assert all(tuple(row[2:]) == (None, *CONFLICTING_NAMES[1:]) for row in rows)
    return [tuple(row[:2]) for row in rows]
