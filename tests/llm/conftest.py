"""Made-up documents for the language-model operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, spans int"


def sentence(rng: random.Random, words: int) -> str:
    """Invented words, none of them meant to be real."""
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, and odd rows: null, empty, blank,
    one word, a repeated word, several white spaces and characters."""
    rng = random.Random(7)
    base, shared = sentence(rng, 300), sentence(rng, 120)
    edited = base.split()
    edited[150] = "changed"
    own = [sentence(rng, n) for n in (5, 60, 200, 900)]
    return [base, base, " ".join(edited), f"{own[1]} {shared} {own[2]}", f"{own[3]} {shared}", *own, None, None, "", "  ",
            "word", "again " * 500, "it's  two\n\n lines\t 12½ ñandú 日本 \x1c\x00end ", "x" * 5000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(n, text, ("en", None)[n % 2], "kept as it is", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
