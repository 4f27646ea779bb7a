import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, spans string, tag long"
WORDS = ["the", "of", "and", "ernd", "thtion", "onble", "station", "ingly", "Hea", "été", "10.1.2.3", "naïve", "x"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ".", ",\n", "a", "be"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: prose, exact and near copies, shared passages, and texts that are null, empty, blank or long."""
    found = {i: prose(i, 20 + 7 * i) for i in range(40)}
    found[40], found[41] = found[7], found[7]
    found[42] = found[30] + " more"
    found[43] = prose(99, 60) + found[12][:400]
    found |= {44: None, 45: "", 46: " \n\t ", 47: "a" * 3000, 48: prose(5, 30_000), 49: "one", 50: "🙂 " * 300}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The documents, one row of which comes twice, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 1, "s", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
