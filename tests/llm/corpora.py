"""Small invented corpora for the corpus operators' tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def random_texts(n: int, seed: int = 3, vocabulary: int = 60, longest: int = 80) -> list[str]:
    """Texts of random words; every third repeats a stretch of an earlier text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(vocabulary)]
    texts: list[str] = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(0, longest))
        if i % 3 == 2:
            other = texts[rng.randrange(len(texts))].split()
            start = rng.randint(0, len(other))
            at = rng.randint(0, len(text))
            text[at:at] = other[start : start + rng.randint(5, 40)]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in text))
    return texts


# Made-up texts that operators must survive: none, blank, one word, repeated rows, one very long word.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "x" * 70_000, "Ünïcode ÉÈ 漢字 \U0001f600 end", "a\x00b \x85 c d"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A table of documents; languages and sources repeat and are sometimes null."""
    rows = [(first_id + i, t, [None, "en", "fr"][i % 3], ["a", "b", None, "c"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
