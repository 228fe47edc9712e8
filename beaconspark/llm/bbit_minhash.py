"""Near duplicates by b-bit MinHash.

Of each minimum over a document's shingles only the two lowest bits are kept.
Packed into a few words they tell how similar two sets are: equal minima have
equal bits, different ones still do in one case of four, which the estimate
corrects for. Candidates come from bands of whole minima; those that the
estimate leaves are compared shingle by shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.minhash import minima, shingles
from beaconspark.llm.rolling import mix, slices
from beaconspark.llm.set_links import link_groups
from beaconspark.llm.tables import documents, settled
from beaconspark.operators.joins import fits

BITS = 2                    # kept of each minimum
ROWS = 4                    # minima in a band
MISSED = 1e-7               # chance that a pair at the threshold shares no band
DEVIATIONS = 5.3            # by which an estimate may be too low; as rare as a missed band
MOST_IDS = 4_000_000        # that are broadcast to pick documents from a scan
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOW = np.uint64(0x5555555555555555)


def bands(similar: float) -> int:
    """How many bands a pair of this similarity needs."""
    agree = similar ** ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def pack(found: np.ndarray) -> np.ndarray:
    """The low bits of each row of minima, 32 to a word."""
    low = found.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    low = np.pad(low, ((0, 0), (0, -low.shape[1] % 32))).reshape(len(low), -1, 32)
    return np.bitwise_or.reduce(low << (np.arange(32, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimate(a: np.ndarray, b: np.ndarray, functions: int) -> np.ndarray:
    """Similarity of the set with packed bits ``a`` to each row of ``b``, from the bits in which they differ."""
    differ = a.astype(np.int64).view(np.uint64) ^ b.astype(np.int64).view(np.uint64)
    different = np.bitwise_count((differ | differ >> np.uint64(1)) & _LOW).sum(axis=1)
    by_chance = 0.5 ** BITS
    return (1 - different / functions - by_chance) / (1 - by_chance)


def leeway(similar: float, functions: int) -> float:
    """How far below the true similarity an estimate may fall."""
    by_chance = 0.5 ** BITS
    equal = by_chance + (1 - by_chance) * similar
    return DEVIATIONS * math.sqrt(equal * (1 - equal) / functions) / (1 - by_chance)


def _sets(frame: pd.DataFrame, words: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    for ids, texts in slices(frame["doc_id"], frame["text"]):
        yield ids, *shingles([t.translate(_LOWER) for t in texts], words)


def _signatures(frames: Iterable[pd.DataFrame], words: int, n_bands: int) -> Iterator[pd.DataFrame]:
    """Size and digest of each document's set, its band keys and its packed low bits."""
    for frame in frames:
        rows = []
        for ids, hashes, bounds in _sets(frame, words):
            found = minima(hashes, bounds, n_bands * ROWS)
            band = found.astype(np.uint64).reshape(len(ids), n_bands, ROWS)
            key = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), band.shape[:2])
            for k in range(ROWS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + band[:, :, k])
            for i, (doc, packed) in enumerate(zip(ids, pack(found), strict=True)):
                tokens = np.unique(hashes[bounds[i]:bounds[i + 1]])
                rows.append((doc, len(tokens), hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), key[i].view(np.int64), packed.view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "content", "bands", "sketch"])


def _tokens(frames: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame([(doc, np.unique(hashes[bounds[i]:bounds[i + 1]]).tobytes())
                            for ids, hashes, bounds in _sets(frame, words) for i, doc in enumerate(ids)], columns=["doc_id", "tokens"])


def near_duplicate_groups(docs: DataFrame, words: int = 5, similar: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles (A-Z
    lower-cased; a shorter text is one shingle) share at least ``similar`` of
    their union; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Null texts and texts without words are linked with nothing. Rows with equal
    ids count as one document, and a null ``doc_id`` is linked with nothing.
    Other columns play no part.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    functions = bands(similar) * ROWS
    found = settled(rows.mapInPandas(lambda frames: _signatures(frames, words, functions // ROWS),
                                     "doc_id long, n long, content binary, bands array<long>, sketch array<long>"), "bbit_minhash")
    # Equal sets are compared once, whatever their number.
    sets = settled(found.where("n > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).select(
        "content", "doc_id", "copies", "s.*"), "bbit_minhash")
    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("band", "hub")
    members = banded.join(hubs, "band").select("hub", "doc_id").distinct()

    def fetch(ids: DataFrame) -> DataFrame:
        wanted = F.broadcast(ids) if fits(ids, MOST_IDS) else ids
        return rows.join(wanted, "doc_id", "left_semi").mapInPandas(
            lambda frames: _tokens(frames, words), "doc_id long, tokens binary").dropDuplicates(["doc_id"])

    margin = leeway(similar, functions)
    named = link_groups(members, sets.select("doc_id", "sketch"), fetch, lambda a, b: estimate(a, b, functions) + margin, similar)
    # From sets back to documents: only sets with copies or links have another name than the document's own.
    names = sets.join(named.withColumnRenamed("id", "doc_id"), "doc_id", "left").where("copies > 1 OR component IS NOT NULL").select(
        "content", F.coalesce("component", "doc_id").alias("component"))
    return found.select("doc_id", "n", "content").join(names, "content", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def kept_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all documents; the first document of each is kept."""
    return near_duplicate_groups(documents(spark, root), words=5, similar=0.85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
