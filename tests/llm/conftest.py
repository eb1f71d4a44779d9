"""Small documents with odd rows, made up for the tests."""

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, row long, key string"


@pytest.fixture(scope="session")
def words():
    return lambda text: WORD.findall(text or "")


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and long texts, copies, near copies, ties and repeated rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(300).split(" "), text(60)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "a b c d e"), (7, "x " * 90), (8, text(20_000)), (None, text(40))]
    for i in range(10, 30):
        near = list(base)
        near[rng.randrange(300)] = "changed"
        rows += [(i, " ".join(near)), (i + 100, text(50) + "\n" + passage + "  " + text(50)), (i + 200, text(80))]
    rows += [(40, text(70)), (41, text(70).upper())]
    rows += [(42, rows[-2][1]), rows[-1], rows[-1]]
    return [(i, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", k, k, "x") for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
