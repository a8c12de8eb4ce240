import random

import pytest

SCHEMA = "doc_id long, text string, id long, tokens string, failed string, score string, slot string, host string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Made-up words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice('abc')}" for _ in range(n))


ODD_TEXTS = [None, "", " \t\n\x0b\f\r ", "one", "a b c d", "One  TWO\nthree\tFour five SIX", "naïve ÉTÉ 漢字 🙂 it's 12,5% x", "x" * 3000, "a a a a a a a a a a", "\n\nend\n"]


def as_docs(spark, texts, first=0):
    """Documents whose other columns have names that operators use inside."""
    rows = [(first + k, text, 7, "t", "f", "s", None, "h") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    base = prose(1, 300)
    return [*ODD_TEXTS, base, base, base.upper(), prose(2, 6000), *(prose(k, 80) for k in range(3, 30))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return as_docs(spark, odd_texts).repartition(3)
