import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with nulls, blanks, copies, near copies, shared passages and a long one."""
    import random

    pick = random.Random(5)

    def words(n):
        return " ".join("".join(pick.choices("abcdeghilnorstuéß", k=pick.randint(1, 8))) for _ in range(n))

    passage, base = words(60), words(150)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 6)]
    return [None, "", "  \n\t ", "one two", "One TWO", words(400), base, base, *near, base.upper(),
            *(f"{words(30)} {passage} {words(40)}" for _ in range(8)), "a b c d e " * 40, words(30_000), passage + " " + passage,
            "".join(pick.choices("ab \n'!1é", k=600)), "日本語 and İstanbul don't   stop"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept long")
