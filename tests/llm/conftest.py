import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def texts(spark):
    """Made-up texts for the tests: plain, odd, repeated, missing and very long ones."""
    base = " ".join(f"word{i % 37} and other{i}" for i in range(60))
    rows = [
        (1, base), (2, base), (3, base.replace("other3 ", "else3 ")), (4, None), (5, ""), (6, "   \n\t "),
        (7, "two words"), (8, "TWO words"), (9, "don't  stop\n\n now please 　 x "), (10, "a" * 5000),
        (11, " ".join(["same"] * 400)), (12, "Привет, мир! " * 30), (13, base.upper()), (14, "语言模型" * 200),
        (15, " ".join(f"long{i}" for i in range(30_000))), (16, "#a# $b$ " * 40), (16, "#a# $b$ " * 40),
        (17, " ".join(f"word{i % 37} and other{i}" for i in range(30)) + " " + " ".join(f"new{i}" for i in range(90))),
    ]
    # Columns with the operators' own names must not get in the way.
    frame = spark.createDataFrame([(i, t, "x", -1, -2) for i, t in rows],
                                  "doc_id long, text string, ids string, length int, n_tokens int")
    return rows, frame
