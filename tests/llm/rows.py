"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, copies int"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Random words with a line break here and there."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}{r.choice(['', '', ',', '.'])}" + ("\n" if r.random() < 0.06 else "") for _ in range(n))


def odd_documents(spark):
    """Copies, edits, shared passages, repeated rows, nulls, blanks and columns with clashing names."""
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split(" ")
    edited = " ".join(words[:150] + ["other"] + words[151:])
    texts = [base, base, edited, prose(3, 100) + " " + passage + " " + prose(4, 90), passage + prose(5, 120), None, "", " \n\t ",
             "one", "one two three", "a b " * 200, "é ü 漢字 " * 60, prose(6, 4000), passage, "x" * 5000]
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None][i % 3], len(t or ""), -1, "r", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in docs.collect())
