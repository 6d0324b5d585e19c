"""Small corpora built by the tests.  All texts are made up from syllables."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ré", "tü", "zo", "ben", "dar", "fil", "gos", "9a", "ß"]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words, with some capitals, marks and line ends between them."""
    rng = random.Random(seed)
    out = []
    for _ in range(words):
        n = rng.randrange(vocabulary)
        word = SYLLABLES[n % 12] + SYLLABLES[n // 12 % 12] + SYLLABLES[n // 144 % 12]
        out.append(rng.choice([word, word, word.capitalize(), word + ",", word + "."]))
        out.append(rng.choice([" ", " ", " ", " ", "\n"]))
    return "".join(out)


def documents(spark, texts, first_id: int = 0):
    """A documents table with these texts; its other columns clash with names that operators use."""
    rows = [(first_id + i, text, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, found int")
