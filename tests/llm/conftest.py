"""Made-up documents that the operators' tests share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, line int"


def prose(words: int, seed: int) -> str:
    """Invented words, different for each seed."""
    make = random.Random(seed)
    return " ".join("".join(make.choice("abcdefghilmnoprstu") for _ in range(make.randint(2, 9)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents, with two columns whose names operators use themselves."""

    def make(texts, first=0):
        rows = [(i, text, "en", "site", len(text or ""), "own", 7)
                for i, text in enumerate(texts, first)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, and rows that repeat."""
    long = prose(30_000, 1)
    rows = [(1, None, None, None, None, None, None), (2, "", "en", "a", 0, None, 1),
            (3, " \t\n ", "en", "a", 4, "x", 1), (None, prose(40, 2), "en", None, 1, "x", 1),
            (None, None, None, None, None, None, None), (4, long, "en", "a", 1, "x", 1),
            (5, prose(40, 3), "en", "a", 1, "x", 1), (5, prose(40, 3), "en", "a", 1, "x", 1),
            (5, prose(40, 4), "en", "a", 1, "x", 1), (6, "x" * 50_000, "en", "a", 1, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)
