"""Each stage of the corpus pipeline on odd rows, and all of them together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import odd_documents, prose

OWN = {"size": -7, "sources": -8, "copies": -9, "copy": -10, "n_lines": -11, "n_removed": -12, "own": -13, "component_id": -14}


def documents(spark):
    """Odd rows, one of them twice, and prose; with own columns whose names the stages use themselves."""
    more = spark.createDataFrame([(100 + i, prose(50 + i, 90), "en", "s1") for i in range(30)], "doc_id long, text string, lang string, source string")
    docs = odd_documents(spark).unionByName(more, allowMissingColumns=True)
    docs = docs.union(docs.where("doc_id = 3")).drop("size", "copies", "row")
    return docs.withColumns({name: F.lit(value) for name, value in OWN.items()})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[s[0] for s in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_clean_documents(spark, name, stage):
    docs = documents(spark)
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    rows = left.collect()
    assert {tuple(r[c] for c in OWN) for r in rows} == {tuple(OWN.values())}
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    clean = {r.doc_id for r in rows if r.doc_id >= 100 and r.text == texts[r.doc_id]}
    assert len(clean) == 30 or name == "mixing"
    assert stage(spark, docs.limit(0), "").collect() == []


def test_whole_pipeline(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({p.doc_id for p in pieces if p.doc_id >= 100}) > 10
    assert all(p.length > 0 and 0 <= p.offset and p.offset + p.length <= 2048 for p in pieces)
