import random

import pytest

SCHEMA = "doc_id long, text string, score string, blob int"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd texts and clashing column names."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(400)]
    passage = [f"shared{i}" for i in range(30)]
    rows = []
    for i in range(60):
        own = pick.choices(words, k=pick.choice([3, 12, 80, 150]))
        if i % 10 == 7:
            own[2:2] = passage
        rows.append(" ".join(own))
    rows += [rows[3], rows[3], rows[3].upper()]
    base = " ".join(pick.choices(words, k=120))
    for cut in range(12):  # near copies on both sides of the threshold
        changed = base.split()
        for k in range(cut):
            changed[9 * k + 4] = f"new{cut}x{k}"
        rows.append(" ".join(changed))
    rows += [None, "", " \n\t ", "one", "ONE", "É é ü 漢字 🎉", " ".join(pick.choices(words, k=60_000))]
    return [(i, text, "kept", 1) for i, text in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
