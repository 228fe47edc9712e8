"""Similarity join on sets of word shingles, filtered by several token orders at once.

A token order here is a hash function, and a set's first token under it is the
one with the smallest hash. Two sets with similarity s have the same first
token under an order with probability s. A key holds the first tokens under
several orders, so sets only meet if they agree in all of them; each set has so
many keys that a pair at the threshold stays apart with a chance below one in
ten million.
How many of all orders give two sets the same first token also shows which of
those that met need comparing; these are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.bbit_minhash import estimate, leeway, pack
from beaconspark.llm.minhash import MOST_FUNCTIONS, minima, shingles
from beaconspark.llm.rolling import mix, slices
from beaconspark.llm.set_links import link_groups
from beaconspark.llm.tables import documents, settled
from beaconspark.operators.joins import fits

ORDERS = 4          # first tokens in a key; fewer where that would take too many keys
MISSED = 1e-7       # chance that a pair at the threshold shares no key
MOST_IDS = 4_000_000        # that are broadcast to pick documents from a scan
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def filter_size(percent: int) -> tuple[int, int]:
    """How many keys a set has, and how many orders a key, to find pairs of ``percent`` similarity."""
    for orders in range(ORDERS, 0, -1):
        agree = (percent / 100) ** orders
        keys = 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))
        if keys * orders <= MOST_FUNCTIONS:
            return keys, orders
    raise ValueError(f"a similarity of {percent} percent is too low to filter by")


def _sets(frame: pd.DataFrame, words: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    for ids, texts in slices(frame["doc_id"], frame["text"], 1 << 20):
        yield ids, *shingles([t.translate(_LOWER) for t in texts], words)


def _keys(frames: Iterable[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Size, digest, filter keys and packed first tokens of each document's set."""
    keys, orders = filter_size(percent)
    for frame in frames:
        rows = []
        for ids, hashes, bounds in _sets(frame, words):
            tokens = minima(hashes, bounds, orders * keys)
            first, packed = tokens.astype(np.uint64).reshape(len(ids), keys, orders), pack(tokens).view(np.int64)
            key = np.broadcast_to(np.arange(keys, dtype=np.uint64), (len(ids), keys))
            for k in range(orders):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + first[:, :, k])
            for i, doc in enumerate(ids):
                tokens = np.unique(hashes[bounds[i]:bounds[i + 1]])
                rows.append((doc, len(tokens), hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), key[i].view(np.int64), packed[i]))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "content", "keys", "sketch"])


def _tokens(frames: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(doc, np.unique(hashes[bounds[i]:bounds[i + 1]]).tobytes())
                for ids, hashes, bounds in _sets(frame, words) for i, doc in enumerate(ids)]
        yield pd.DataFrame(rows, columns=["doc_id", "tokens"])


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, set size and component of every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles (A-Z
    lower-cased; a shorter text is one shingle) have a Jaccard similarity of
    ``percent`` or more; a component is named by its smallest ``doc_id``.
    Documents without words are linked with nothing. Rows with equal ids count
    as one document. Equal sets are compared once, whatever their number.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = settled(rows.mapInPandas(lambda frames: _keys(frames, words, percent),
                                     "doc_id long, n long, content binary, keys array<long>, sketch array<long>"), "jaccard_join")
    sets = found.where("n > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min_by(F.struct("keys", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).select(
        "content", "doc_id", "copies", "s.*")
    sets = settled(sets, "jaccard_join")
    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = keyed.join(hubs.select("key", "hub"), "key").select("hub", "doc_id").distinct()

    def fetch(ids: DataFrame) -> DataFrame:
        wanted = F.broadcast(ids) if fits(ids, MOST_IDS) else ids
        return rows.join(wanted, "doc_id", "left_semi").mapInPandas(
            lambda frames: _tokens(frames, words), "doc_id long, tokens binary").dropDuplicates(["doc_id"])

    functions, similar = math.prod(filter_size(percent)), percent / 100
    margin = leeway(similar, functions)
    named = link_groups(members, sets.select("doc_id", "sketch"), fetch, lambda a, b: estimate(a, b, functions) + margin,
                        similar).withColumnRenamed("id", "first")
    # From sets back to documents: only sets with copies or links have another name than the document's own.
    names = sets.join(named, F.col("doc_id") == F.col("first"), "left").where("copies > 1 OR component IS NOT NULL").select(
        "content", F.coalesce("component", "doc_id").alias("component"))
    return found.join(names, "content", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).alias("component")).withColumn(
        "component_id", F.coalesce("component", "doc_id")).drop("component")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose four-word shingles agree to 85 percent."""
    return similar_documents(documents(spark, root), words=4, percent=85)
