"""Small made-up documents: copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id int, text string, lang string, source string, n_chars long, size string, row string, key int, bucket string"


def made_up(seed: int = 7) -> list[tuple]:
    """Rows with nulls, empty and long texts, repeated rows and ids, and columns named like inner ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(40)
    texts = [text(rng.randint(1, 120)) for _ in range(30)]
    texts += [f"{text(20)}\n{shared} {text(9)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[4].upper(), f"{texts[30]} more", None, "", " \t\n ", "a", "a " * 60, text(9000)]
    texts += ["mail bo.x@mail.example.org or +1 (555) 010-0199, 10.0.0.256 10.0.0.25 4111 1111 1111 1111", "x y #|$ 😀 !!"]
    rows = [(3 * i, t, "en", f"s{i % 4}", len(t or ""), "s", "r", i, "b") for i, t in enumerate(texts)]
    rows += [rows[5], (rows[6][0], text(30), None, None, None, None, None, None, None)]
    return rows + [(None, texts[3], "en", "s1", 1, None, None, None, None), (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return made_up()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
