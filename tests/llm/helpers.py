"""Small tables for the text operators. All texts are made up for the tests."""

import random

WORDS = random.Random(1)
LEXICON = ["".join(WORDS.choice("abcdeilmnorstu") for _ in range(WORDS.randint(2, 9))) for _ in range(900)]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(LEXICON) + rng.choice(("", "", "", "", ".")) for _ in range(n))


# Null id, null text, no words, a repeated row, a very long text.
ODD = [(None, prose(1, 60)), (1, None), (2, ""), (3, " \n\t "), (4, prose(4, 80)), (4, prose(4, 80)), (5, "é" * 200_000), (6, prose(6, 40_000))]


def documents(spark, rows):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, kept string, score long")


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")
