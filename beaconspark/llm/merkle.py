"""Merkle manifest: one digest for a whole dataset, and for each document a witness that leads to it.

Documents are the leaves of one tree per source, and the roots of the sources
the leaves of a tree above. Up to three neighbours become one node.

Trees grow by appending. A node whose run is not complete yet is an open
subtree; each time one gets its siblings, they extend the witnesses of all
leaves below it. Spark deals every tree out in aligned blocks, and a block's
root is appended to the next round as any leaf is, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconspark.llm.tables import settled

FAN = 3                 # neighbours that become one node
LEVELS = 7              # levels that one block covers
BLOCK = FAN ** LEVELS   # nodes in a block
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def node(digests: Iterable[bytes]) -> bytes:
    """The digest over the children's digests, written one after the other in hexadecimal."""
    return sha256(b"".join(digests).hex().encode()).digest()


class Growing:
    """A tree that grows at its right edge, with the witness of every leaf so far.

    A witness has a part for each level: a byte with the own place in the run
    and the run's length, then the digests of the others from left to right.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[bytes, int, int]]] = [[]]    # by level: digest, first leaf, end of leaves
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        n = len(self.witnesses)
        self.witnesses.append(bytearray())
        self._add(0, (digest, n, n + 1))

    def _add(self, level: int, subtree: tuple[bytes, int, int]) -> None:
        self.open[level].append(subtree)
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for own, (_, first, end) in enumerate(run):
            part = bytes([own * 4 + len(run)]) + b"".join(digests[:own] + digests[own + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf] += part
        if level + 1 == len(self.open):
            self.open.append([])
        self._add(level + 1, (node(digests), run[0][1], run[-1][2]))

    def close(self, levels: int) -> bytes:
        """End every open run below ``levels``; the one node that is left there."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def fold(digest: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    while at < len(witness):
        own, size = divmod(witness[at], 4)
        others = [witness[i:i + 32] for i in range(at + 1, at + 1 + 32 * (size - 1), 32)]
        digest = node([*others[:own], digest, *others[own:]])
        at += 1 + 32 * (size - 1)
    return digest


def siblings(witness: bytes) -> str:
    """All digests of a witness in hexadecimal, lowest level first."""
    found, at = [], 0
    while at < len(witness):
        end = at + 1 + 32 * (witness[at] % 4 - 1)
        found.append(witness[at + 1:end])
        at = end
    return b"".join(found).hex()


def _height(nodes: int) -> int:
    levels = 0
    while FAN ** levels < nodes:
        levels += 1
    return levels


def _append(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Append sorted nodes block by block; each gets its witness, a block's first also the block's root."""
    held: list[pd.DataFrame] = []
    tree: Growing | None = None
    block = None

    def closed() -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        top = tree.close(min(LEVELS, _height(int(rows["total"].iloc[0]))))
        rows["witness"] = [bytes(w) for w in tree.witnesses]
        rows["block_root"] = [top] + [None] * (len(rows) - 1)
        return rows

    for frame in frames:
        keys = list(zip(frame["tree"], frame["place"] // BLOCK, strict=True))
        begin, done = 0, []
        for i, (key, digest) in enumerate(zip(keys, frame["digest"], strict=True)):
            if key != block:
                if tree is not None:
                    held.append(frame.iloc[begin:i])
                    done.append(closed())
                held, tree, block, begin = [], Growing(), key, i
            tree.append(digest)
        held.append(frame.iloc[begin:])
        if done:
            yield pd.concat(done, ignore_index=True)
    if tree is not None:
        yield closed()


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its tree and the tree's ``total``.

    Sorted ranges are numbered on their own. A tree's nodes before a range come
    from a table that has one row for each range and tree.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = settled(ranged.withColumn("_n", F.monotonically_increasing_id()), "merkle").withColumn("_part", F.shiftright("_n", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_n").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy("tree")
    before = F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")
    shifts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("total"))
    return rows.join(shifts, ["tree", "_part"]).withColumn("place", F.col("_n") + F.col("_shift")).drop("_part", "_n", "_shift")


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the witness up to the root of their tree; and ``tree, digest`` of the roots.

    ``nodes`` has ``tree, place, total, digest`` and any other columns.
    """
    rounds = []
    while True:
        dealt = nodes.repartition("tree", F.expr(f"place div {BLOCK}")).sortWithinPartitions("tree", "place")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", witness binary, block_root binary"
        rounds.append(settled(dealt.mapInPandas(_append, schema), "merkle"))
        tops = rounds[-1].where("block_root IS NOT NULL").select(
            "tree", F.expr(f"place div {BLOCK}").alias("place"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"),
            F.col("block_root").alias("digest"))
        if not tops.where("total > 1").limit(1).count():
            break
        nodes = tops
    found = rounds.pop().drop("block_root")
    while rounds:
        above = found.select("tree", F.col("place").alias("_block"), F.col("witness").alias("_above"))
        below = rounds.pop().drop("block_root").withColumn("_block", F.expr(f"place div {BLOCK}"))
        found = below.join(above, ["tree", "_block"]).withColumn("witness", F.concat("witness", "_above")).drop("_block", "_above")
    return found, tops.select("tree", "digest")


def leaf(text: Column | str = "text") -> Column:
    """A document's digest over all its fields, each with its length in front so that none runs into the next."""
    values = [text if c == "text" else F.col(c).cast("string") for c in FIELDS]
    values = [F.col(v) if isinstance(v, str) else v for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)).cast("binary"), 256))


def manifest(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id, leaf, witness, subroot`` and ``root`` of every row, digests as bytes.

    ``docs`` has the columns of :data:`FIELDS`; others, and ``more``, play no
    part in the digests, and only ``more`` is passed on. Leaves are ordered by
    ``doc_id`` (null first), equal ids by digest, so that repeated rows have
    leaves of their own; sources bytewise, null first. Any field may be null.
    An empty table has an empty manifest.
    """
    # The mark in front keeps a null source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = settled(docs.select("doc_id", tree.alias("tree"), leaf().alias("digest"), *more), "merkle")
    found, subroots = _grow(_placed(leaves, "doc_id", "digest"))
    # The sources are the leaves of one more tree.
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    above, top = _grow(_placed(sources, "source"))
    last = top.first()
    above = above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("_above"))
    # One row per block takes the source's part, so that no task gathers a source's documents.
    blocks = found.select("tree", F.expr(f"place div {BLOCK}").alias("_block")).distinct().join(above, "tree")
    return found.withColumn("_block", F.expr(f"place div {BLOCK}")).join(blocks, ["tree", "_block"]).select(
        "doc_id", F.col("digest").alias("leaf"), F.concat("witness", "_above").alias("witness"), "subroot",
        F.lit(last and bytes(last["digest"])).cast("binary").alias("root"), *(c for c in leaves.columns if c not in ("doc_id", "tree", "digest")))


def _verified(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["proof_sha256"] = [sha256(siblings(w).encode()).hexdigest() for w in frame["witness"]]
        frame["folded_root"] = [fold(d, w).hex() for d, w in zip(frame.pop("presented"), frame.pop("witness"), strict=True)]
        yield frame


def verify(manifested: DataFrame) -> DataFrame:
    """Check the leaves in the column ``presented`` of a manifest against its root; digests in hexadecimal.

    ``proof_sha256`` is the digest over all digests of the witness, lowest level first.
    """
    told = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")]
    rows = manifested.select("doc_id", *told, "witness", "presented")
    folded = rows.mapInPandas(_verified, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
