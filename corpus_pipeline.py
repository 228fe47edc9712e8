"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents it leaves,
with all their columns; the last returns packed pieces. A null text counts as
an empty one, repeated rows are documents of their own unless a stage removes
copies, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm import jaccard_join, line_runs, mixing, packing, quality
from beaconspark.llm.tables import count_words, documents, settled
from beaconspark.operators.joins import fits


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break a fixed rule or are outliers for their language and source go."""
    return quality.sound_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Runs of lines that an earlier document holds are cut; a document with nothing left goes."""
    cut = line_runs.drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("own")))
    emptied = (F.col("n_removed") > 0) & (count_words(F.col("text")) == 0)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where(~emptied).select(*(changed.get(c, F.col("own")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of documents that share 80 percent of their five-word shingles the first stays."""
    later = jaccard_join.similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    later = settled(later, "pipeline")
    return docs.join(F.broadcast(later) if fits(later, jaccard_join.MOST_IDS) else later, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources come near their target weights; a document taken more than once is repeated."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.array("source").alias("sources"), F.struct("*").alias("own"))
    targets = mixing.share_targets(mixing.source_sizes(sized))
    mixed = mixing.mix(sized, {s: round(t) for s, t in targets.items()})
    return mixed.select("own", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before has written."""
    docs = documents(spark, root)
    for _, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, root), "pipeline")
    return STAGES[-1][1](spark, docs, root)
