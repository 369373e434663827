"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node long, hash long, size long, kept boolean, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n))


def texts() -> list[str | None]:
    rng = random.Random(1)
    base, passage = sentence(rng, 80), sentence(rng, 45)
    made: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "a b c d e", base, base, base.upper(), base.replace(" ", "\n", 5)]
    for i in range(12):  # near copies: one or several words changed
        found = base.split()
        for j in range(1 + i % 4):
            found[(7 * i + 20 * j) % 80] = f"new{i}{j}"
        made.append(" ".join(found))
    made += [f"{sentence(rng, 30)} {passage} {sentence(rng, 30 + i)}" for i in range(6)]
    made += [sentence(rng, 25 + i) for i in range(20)]
    made += ["again " * 120, f"{passage} {passage}", sentence(rng, 3000), "ü ß   #*$ |x| " * 9]
    return made


def documents(spark):
    """Rows with nulls in every column but the id, and columns whose names operators might use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "a", "a"][i % 5], None, 1, 2, 3, None, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, COLUMNS)


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text: str | None, n: int = 5) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()
