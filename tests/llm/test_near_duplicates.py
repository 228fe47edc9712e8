"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from beaconspark.llm import bbit_minhash, jaccard_join, set_links
from tests.llm.rows import SCHEMA, odd_documents, prose


def expected(rows, words: int, percent: int) -> dict:
    sets, first = {}, {}
    for r in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets[r.doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    for doc in sorted(sets):
        near = [d for d in first if sets[doc] and 100 * len(sets[doc] & sets[d]) >= percent * len(sets[doc] | sets[d])]
        lowest = min([first[d] for d in near], default=doc)
        joined = {first[d] for d in near}
        first = {d: lowest if f in joined else f for d, f in first.items()} | {doc: lowest}
    return {doc: (len(sets[doc]), first[doc]) for doc in sets}


def template_pages(spark):
    """Made-up pages of one template, each with words of its own, so that only some are similar enough."""
    r = random.Random(8)
    base = prose(1, 120).split(" ")
    texts = []
    for _ in range(80):
        page = list(base)
        for i in r.sample(range(120), r.choice([1, 2, 3, 4])):
            page[i] = f"own{r.randrange(9999)}"
        texts.append(" ".join(page))
    return spark.createDataFrame([(i, t, "en", "s", len(t), 0, "r", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.mark.parametrize("groups", [
    lambda docs, words, percent: bbit_minhash.near_duplicate_groups(docs, words, percent / 100), jaccard_join.similar_documents])
def test_equals_comparison_of_all_pairs(spark, groups, monkeypatch):
    monkeypatch.setattr(set_links, "SKETCHES", 7)
    monkeypatch.setattr(set_links, "BLOCK_BYTES", 5000)
    for docs, words, percent in ((odd_documents(spark), 5, 80), (template_pages(spark), 5, 85)):
        want = expected(docs.collect(), words, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups(docs, words, percent).collect()} == want
    assert 3 < len({c for _, c in want.values()}) < 70


def test_empty_table_and_null_ids(spark):
    docs = odd_documents(spark)
    assert bbit_minhash.near_duplicate_groups(docs.limit(0)).collect() == []
    nameless = docs.where("doc_id < 3").selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text")
    assert {r.doc_id: r.component_id for r in bbit_minhash.near_duplicate_groups(nameless).collect()}[2] == 0


def test_estimate_is_corrected_for_chance():
    r = np.random.default_rng(1)
    a, b = r.integers(0, 2**32, (2, 400, 96), dtype=np.uint32)
    for similar in (0.0, 0.5, 0.9, 1.0):
        same = np.where(r.random((400, 96)) < similar, a, b)
        found = [bbit_minhash.estimate(x, y[None, :], 96)[0] for x, y in zip(bbit_minhash.pack(a), bbit_minhash.pack(same), strict=True)]
        assert abs(np.mean(found) - similar) < 0.02
        assert min(found) + bbit_minhash.leeway(max(similar, 0.1), 96) >= similar
