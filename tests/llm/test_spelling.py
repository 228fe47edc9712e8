"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from beaconspark.llm import spelling
from tests.llm.rows import odd_documents


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: list[str]) -> set:
    n = {w: c for w, c in Counter(words).items() if c > 1 and len(w) >= 7}
    beside = {w: [v for v in n if near(v, w)] for w in n}
    form = {}
    for w, found in beside.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n[w], len(beside[w]), form[w], n.get(form[w]), root))
    return rows


def misspelt_words() -> list[str]:
    """Made-up words with made-up misspellings, some of them of misspellings."""
    r = random.Random(5)
    words = []
    for base, times in (("aabbccdd", 2000), ("straßenø", 300), ("zzzzzzzz", 250), ("kongress", 120), ("x" * 90, 40)):
        words += [base] * times
        for n in (60, 20, 6, 2, 2, 2):
            i, letter = r.randrange(len(base)), r.choice("abzßø")
            word = r.choice([base[:i] + base[i + 1:], base[:i] + letter + base[i:], base[:i] + letter + base[i + 1:]])
            words += [word] * n
            words += [word[:i] + letter + word[i:]] * 2
    return words


def test_equals_comparison_of_all_words(spark):
    words = misspelt_words()
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 2)], "word string, n int")
    want = expected(words)
    assert sum(r[3] is not None for r in want) > 10
    # Six words a round deal one length's words to several filters.
    for together in (spelling.TOGETHER, 6):
        assert sorted(map(tuple, spelling.spelling_variants(table, together=together).collect())) == sorted(want)


def test_plan_stays_within_the_bound():
    counts = {7: 25, 8: 3, 9: 4, 10: 11}
    rounds = spelling.plan_filters(counts, 10)
    for length, n in counts.items():
        slices = [r[length] for r in rounds if length in r]
        assert [s for s, _, _ in slices] == list(range(slices[0][1])) and slices[0][1] >= n / 10
    assert all(sum(blocks for _, _, blocks in r.values()) <= 10 for r in rounds)


def test_runs_of_letters(spark):
    docs = odd_documents(spark).unionByName(spark.createDataFrame(
        [(50, "Ähnlich x7MAGAZINE. MAGAZINES\ncafé-société Ärgerlich×")], "doc_id long, text string"), allowMissingColumns=True)
    want = Counter((r.doc_id, w.translate({i: i + 32 for i in range(65, 91)})) for r in docs.collect()
                   for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "") if len(w) >= 7)
    assert Counter(map(tuple, spelling.occurrences(docs).collect())) == want


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.occurrences(odd_documents(spark).limit(0))).collect() == []
