"""Small tables for the corpus tests, odd rows included."""

from __future__ import annotations

import random

#: Empty, blank and very long texts, control characters, repeated rows, a long unsplit run.
ODD_TEXTS = [None, "", " ", "\n\t \r", "a", "A b", "x\x00y z", "éÉ ß 漢字かな", "word " * 3000, "ab" * 9000, "a" * 3000,
             "tail\n", "\ufffd\u2028 x", "\U0001f600 \U0001f600 smile", "1 2 3 4 5 6 7 8 9 10 11 12", "same text", "same text"]


def prose(rng: random.Random, n: int, vocabulary: int = 60) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", ".", ",", "\n"]) for _ in range(n))


def documents(spark, texts, **more):
    """(doc_id, text) rows with clashing extra columns."""
    rows = [(i, t, "old", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, items string, n_words int")
