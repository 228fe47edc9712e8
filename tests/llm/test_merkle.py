"""The dataset manifest against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from beaconspark.llm import merkle
from tests.llm.rows import odd_documents


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in merkle.FIELDS))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf all its siblings in one text."""
    nodes, below, proofs = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    proofs[i] += "".join(nodes[j] for j in run if j != k)
        nodes, below = [h(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def expected(rows) -> dict:
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        sources.setdefault(row.source, []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in sources[s]]) for s in order]
    root, above = tree([t[0] for t in trees])
    return {(r.doc_id, leaf(r)): (t[0], root, h(proof + more)) for s, t, more in zip(order, trees, above, strict=True)
            for r, proof in zip(sources[s], t[1], strict=True)}


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 3)


def checked(docs, presented="text"):
    return merkle.verify(merkle.manifest(docs, merkle.leaf(presented).alias("presented"))).collect()


def test_equals_tree_built_node_by_node(spark, small_blocks):
    more = spark.range(100, 150).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 4 > 0, "big").otherwise(F.concat(F.lit("ß"), F.col("id") % 3)).alias("source"), F.lit(8).alias("n_chars"))
    docs = odd_documents(spark).unionByName(more, allowMissingColumns=True)
    got = {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in checked(docs)}
    assert got == expected(docs.collect())


def test_only_changed_documents_fail(spark):
    docs = odd_documents(spark)
    rows = checked(docs, F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    assert {r.doc_id for r in rows if not r.verified} == {r.doc_id for r in docs.collect() if r.doc_id % 2 == 0 and r.text is not None}


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    assert checked(docs.limit(0)) == []
    twice = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")).select(docs.columns))
    rows = checked(twice)
    assert len(rows) == twice.count() and all(r.verified for r in rows)
    # Equal rows may take each other's place, so only the root is compared.
    want = expected(twice.collect())
    assert {r.root for r in rows} == {v[1] for v in want.values()}
