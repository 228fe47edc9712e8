"""Exact comparison of token sets in groups that a filter brought together.

Each group has a hub. Members similar to it are linked through it; the others
are compared with the whole group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.llm.tables import settled

BLOCK = 256         # sets that are compared in one piece


class _Block:
    """Sets laid end to end, so that one set is compared with all of them in one pass."""

    def __init__(self, rows: Iterable, vocabulary: np.ndarray):
        self.ids = [r["doc_id"] for r in rows]
        sets = [np.searchsorted(vocabulary, np.frombuffer(r["tokens"], np.uint64)) for r in rows]
        self.size = np.array([len(s) for s in sets])
        self.start = np.concatenate([[0], np.cumsum(self.size)[:-1]])
        self.tokens, self.sets = np.concatenate(sets), sets
        self.held = np.zeros(len(vocabulary), dtype=np.int64)

    def shares(self, tokens: np.ndarray) -> np.ndarray:
        """Jaccard similarity of one set with each of the block."""
        self.held[tokens] = 1
        common = np.add.reduceat(self.held[self.tokens], self.start)
        self.held[tokens] = 0
        return common / (len(tokens) + self.size - common)


def _compare(frames: Iterable[pd.DataFrame], similar: float) -> Iterator[pd.DataFrame]:
    """Links between two blocks that share a hub; sets linked to the hub need no links among themselves."""
    for frame in frames:
        links = []
        for hub, hub_tokens, same, left, right in frame.itertuples(index=False, name=None):
            every = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in (hub_tokens, *(r["tokens"] for r in (*left, *right)))]))
            a, b = _Block(left, every), _Block(right, every)
            centre = np.searchsorted(every, np.frombuffer(hub_tokens, np.uint64))
            to_a = a.shares(centre)
            near_a, near_b = to_a >= similar, b.shares(centre) >= similar
            if same:
                links += [(hub, a.ids[i], to_a[i]) for i in np.flatnonzero(near_a) if a.ids[i] != hub]
            for i in np.flatnonzero(~near_a):
                share = b.shares(a.sets[i])
                links += [(a.ids[i], b.ids[j], share[j]) for j in np.flatnonzero(share >= similar) if a.ids[i] != b.ids[j]]
            for j in np.flatnonzero(~near_b) if not same else ():
                share = a.shares(b.sets[j])
                links += [(b.ids[j], a.ids[i], share[i]) for i in np.flatnonzero((share >= similar) & near_a)]
        yield pd.DataFrame(links, columns=["a", "b", "jaccard"]).astype({"a": "int64", "b": "int64", "jaccard": "float64"})


def linked_pairs(members: DataFrame, tokens: DataFrame, similar: float) -> DataFrame:
    """``(a, b, jaccard)``: sets of one group that share at least ``similar`` of their tokens.

    ``members`` has ``(hub, doc_id)``, each hub being a member of its group, and
    ``tokens`` the sorted hashes of each ``doc_id``. Sets linked to the hub are
    not compared with each other; a pair may come more than once.
    """
    # Groups around a hub are cut into blocks, and the blocks meet each other.
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = settled(members.join(sizes, "hub").join(tokens, "doc_id").groupBy(
        "hub", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("doc_id", "tokens")).alias("sets")), "hub_pairs")
    other = blocks.select("hub", F.col("block").alias("other"), F.col("sets").alias("others"))
    met = blocks.join(other, "hub").where("block <= other").join(
        tokens.select(F.col("doc_id").alias("hub"), F.col("tokens").alias("hub_tokens")), "hub")
    return met.select("hub", "hub_tokens", (F.col("block") == F.col("other")).alias("same"), "sets", "others").mapInPandas(
        lambda frames: _compare(frames, similar), "a long, b long, jaccard double")
