import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, fp long, n_words string, measures int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: nulls, empty and very long texts, repeated rows, and columns whose names the operators use."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = "\n".join(prose(12) for _ in range(4))
    texts = [None, "", " \t\n", "One", prose(19), prose(20), prose(20_000), "same " * 500, "&& ## $$ " * 50,
             prose(60) + "\n" + passage, passage + "\n" + prose(60), passage, "Ünï çødé x " * 10, passage.upper()]
    rows = [(i, t, "a" if i % 3 else None, "x", i, "y", 1) for i, t in enumerate(texts + [prose(80) for _ in range(40)])]
    rows += [rows[9], rows[1], (None, prose(30), "b", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
