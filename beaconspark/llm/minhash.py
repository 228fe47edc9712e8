"""Document fingerprints: MinHash over shingles of five words, and the pairs they lead to.

Each of the universal hash functions maps every shingle to a number; a
signature keeps the smallest per function. Two signatures agree in about the
share of shingles that their texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.hub_pairs import linked_pairs
from beaconspark.llm.rolling import RunHash, slices, word_hashes
from beaconspark.llm.tables import WORD, documents, settled

SHINGLE = 5
FUNCTIONS = 64
BANDS = 16
SIMILAR = 0.8
MOST_FUNCTIONS = 2048
# Two draws, so that the first 256 functions and with them all signatures stay the same.
_random = np.random.default_rng(11)
_drawn = [_random.integers(0, 2**63, (2, n), dtype=np.uint64) for n in (256, MOST_FUNCTIONS - 256)]
_FACTORS, _TERMS = np.concatenate(_drawn, axis=1)
_FACTORS = _FACTORS * np.uint64(2) + np.uint64(1)


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words of each text, and where each text's begin (one more at the end).

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, heads = word_hashes(texts)
    runs, counts = RunHash(hashes), np.diff(heads)
    each = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(each)])
    start = np.repeat(heads[:-1] - bounds[:-1], each) + np.arange(bounds[-1])
    return runs.of(start, np.minimum(start + words, np.repeat(heads[1:], each))), bounds


def minima(hashes: np.ndarray, bounds: np.ndarray, functions: int = FUNCTIONS) -> np.ndarray:
    """The smallest value of each hash function over each text's shingles; all ones for a text without any."""
    filled = np.flatnonzero(np.diff(bounds))
    found = np.full((len(bounds) - 1, functions), 0xFFFFFFFF, dtype=np.uint32)
    if len(filled):
        value = np.empty_like(hashes)
        for k in range(functions):
            np.multiply(hashes, _FACTORS[k], out=value)
            np.add(value, _TERMS[k], out=value)
            found[filled, k] = np.minimum.reduceat(value, bounds[:-1][filled]) >> np.uint64(32)
    return found


def signatures(texts: Iterable[str | None]) -> np.ndarray:
    texts = list(texts)
    return np.concatenate([minima(*shingles(part, SHINGLE)) for _, part in slices(range(len(texts)), texts, 1 << 20)]
                          or [np.zeros((0, FUNCTIONS), dtype=np.uint32)])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's signature as an array of numbers. Null and empty texts share one signature."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "signature": list(signatures(frame["text"]).astype(np.int64))})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, signature array<long>")


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Documents beside an earlier one that shares at least ``similar`` of their shingles.

    Signatures are cut into bands, and documents with an equal band form a group
    around its smallest ``doc_id``. Members similar to that one are paired with
    it alone, the others with every member they are similar to. Equal texts are
    compared once; later ones are paired with the first. Texts without words are
    near nothing.
    """
    rows = FUNCTIONS // BANDS
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    named = settled(texts.where(F.col("text").rlike(WORD)).select("doc_id", F.sha2("text", 256).alias("content")), "minhash")
    firsts = named.groupBy("content").agg(F.min("doc_id").alias("near_id"))
    copies = named.join(firsts, "content").where("doc_id > near_id").select("doc_id", "near_id", F.lit(1.0).alias("jaccard"))
    single = texts.join(firsts.select(F.col("near_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    prints = settled(fingerprints(single), "minhash").where(F.array_max("signature") < 0xFFFFFFFF)
    bands = prints.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice("signature", b * rows + 1, F.lit(rows))))).alias("band", "key"))
    first = bands.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = settled(bands.join(first, ["band", "key"]).select("hub", "doc_id").distinct(), "minhash")

    def tokens(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id"]].assign(tokens=[np.unique(shingles([t.encode()], SHINGLE)[0]).tobytes() for t in frame["text"]])

    sets = settled(single.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInPandas(
        tokens, "doc_id long, tokens binary").dropDuplicates(["doc_id"]), "minhash")
    near = linked_pairs(members, sets, similar).select(
        F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("near_id"), "jaccard")
    return near.union(copies).distinct()


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows sorted by ``doc_id`` within parts, each part followed by the row after its last.

    ``part`` numbers consecutive ranges of ``doc_id``; ``after`` marks the extra
    row, which for the last part is the first of all. The driver sees one
    ``doc_id`` per part.
    """
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    ids = F.coalesce("doc_id", F.lit(-2**63))
    place = lambda bounds: F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= ids))
    first = sorted(r[1] for r in docs.groupBy(place(sorted({int(c) for c in cuts}))).agg(F.min(ids)).collect())
    spread = docs.withColumn("part", place(first[1:]))
    leads = ids == F.get(F.array(*map(F.lit, first)).cast("array<long>"), F.col("part"))
    own = F.struct("part", F.lit(False).alias("after"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(max(1, len(first)))).alias("part"), F.lit(True).alias("after"))
    return spread.withColumn("_to", F.explode(F.when(leads, F.array(own, before)).otherwise(F.array(own)))).select(
        *docs.columns, "_to.*").repartitionByRange(max(1, len(first)), "part").sortWithinPartitions("part", "after", "doc_id", "text")


def _edited(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None     # the row whose next is still to come
    for frame in frames:
        rows = []
        for row in zip(frame["part"], frame["after"], frame["doc_id"], frame["text"].fillna(""), strict=True):
            if held is not None and held[0] == row[0]:
                rows.append((held[2], held[3], row[3]))
            held = None if row[1] else row
        if not rows:
            continue
        ids, texts, following = zip(*rows, strict=True)
        cut = [len(t) // 4 for t in texts]
        edited = [t[:len(t) - n] + after[:n] for t, after, n in zip(texts, following, cut, strict=True)]
        own, changed = signatures(texts), signatures(edited)
        later = np.concatenate([own[1:], signatures(following[-1:])])
        # Where two parts meet in one frame the row below is not the next document.
        for i in range(len(rows) - 1):
            if following[i] is not texts[i + 1]:
                later[i] = signatures([following[i]])[0]
        yield pd.DataFrame({
            "doc_id": pd.array(ids, dtype="Int64"), "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [s.tobytes().hex() for s in own], "edited_fingerprint": [s.tobytes().hex() for s in changed],
            "near_edited": (own == changed).mean(axis=1), "near_next": (own == later).mean(axis=1)})


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last quarter comes from the next document.

    ``near_edited`` and ``near_next`` estimate how much of the text the
    fingerprint shares with that of the edited copy and of the next document.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_next(documents(spark, root).select("doc_id", "text"), parts).mapInPandas(
        _edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
