"""Small tables for the text operators, with the odd rows that every one of them must take."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table of texts; ids count from 0."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a very long text, repeated rows and repeated ids."""
    long = " ".join(random.Random(0).choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=20_000))
    rows = [(1, "one two three", "en", "a", 13), (1, "one two three", "en", "a", 13), (1, "another text", None, None, None),
            (None, None, None, None, None), (None, "no id here", "en", "a", 10), (2, "", "en", "b", 0), (3, " \n\t ", "en", "b", 4),
            (4, long, "en", "c", len(long)), (5, "ünï çødé 𝔘 text", "de", "c", 15)]
    return spark.createDataFrame(rows, DOCUMENT)


def invented_texts(count, seed=0, most=60):
    """Texts of invented words, some of them copies with one word changed."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(count):
        if texts and pick.random() < 0.4:
            words = pick.choice(texts).split(" ")
            at = pick.randrange(len(words))
            words[at:at + pick.randrange(2)] = [pick.choice(vocabulary)] * pick.randrange(2)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(pick.choices(vocabulary, k=pick.randrange(1, most))))
    return texts
