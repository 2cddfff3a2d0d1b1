"""Small text tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, row int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(n)]


def table(spark, texts):
    """Documents numbered from 1, with columns named like those that the operators make for themselves."""
    rows = [(i, t, "en", "web", len(t or ""), "x", 7) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", "One", "äöü é", "\x00 ퟿", "a b c d e", "a b c d e", "<|endoftext|> it's  two  spaces "]
