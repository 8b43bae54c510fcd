import random

import pytest

DOCS = "doc_id long, text string, lang string, kept string, ids string"


def make_texts(n: int = 60) -> list[str | None]:
    """Made-up texts with copies, near copies, white space variants, and odd ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(n)]
    texts += texts[:5] + [t.replace(" ", "\n", 3) for t in texts[5:10]]
    texts += [t + " one more word" for t in texts[10:15]]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    return [*texts, None, "", " \t\n", "!", "A b", long, long, long[:-1] + "#"]


@pytest.fixture(scope="session")
def rows():
    """Rows with a repeated row, a repeated id, a null id, and extra columns named like results."""
    texts = make_texts()
    found = [(i * 3, t, None, "x", "y") for i, t in enumerate(texts)]
    return [*found, found[0], (3, "another text of one id", "en", None, None), (None, texts[1], None, None, None)]


@pytest.fixture()
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
