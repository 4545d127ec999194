"""Small made-up documents that every operator must cope with."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, key long, score double"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdklmnst") for _ in range(rng.randint(1, 9)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and white-space texts, ties, repeats, a very long text; columns with
    names that the operators use themselves. All invented for the tests."""
    long = words(1, 60_000)
    return [
        (1, None, None, None, 1, 0.5), (2, "", "en", "a", 1, None), (3, " \n\t ", "en", "a", 2, 0.1),
        (4, "One two  three", "en", "a", 3, 0.2), (5, "one two three", "en", "b", 3, 0.2),
        (6, "One two three", None, "b", 3, 0.2), (6, "One two three", None, "b", 3, 0.2),
        (7, long, "de", "c", 4, 0.3), (8, long.replace(" ", "\n", 50), "de", None, 4, 0.3),
        (9, "zwölf Boxkämpfer  jagen", "de", "c", 5, 0.4), (10, words(2, 300), "en", "a", 6, 0.0),
        (11, words(2, 300) + " tail", "en", "a", 6, 0.0), (12, "a\x00b \x1cc", "en", "b", 7, 1.0),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
