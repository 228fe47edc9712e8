"""Connected components of similar sets, found from groups of sets that may be similar.

Comparing every pair of a group would cost the square of its size, and most
pairs of a large group say nothing new. So sketches of a few bytes decide first
which members can be similar at all. Those are compared exactly with the
group's hub, and only members that are then still in different components
meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconspark.llm.components import components
from beaconspark.llm.tables import settled

SKETCHES = 2048             # in a block
BLOCK_BYTES = 4 << 20       # of whole sets in a block

# How alike a sketch (an array of words) and each row of a matrix of sketches may be at most.
Bound = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _in_blocks(members: DataFrame, size: Column, block_size: int, *columns: str) -> DataFrame:
    """Each hub's members in blocks, and each block that holds an ``open`` member beside every other."""
    sizes = members.groupBy("hub").agg(F.ceil(F.sum(size) / block_size).alias("blocks"))
    blocks = settled(members.join(sizes, "hub").groupBy("hub", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("doc_id", "open", *columns)).alias("sets"), F.max("open").alias("open")), "set_links")
    others = blocks.select("hub", F.col("sets").alias("others"))
    return blocks.where("open").select("hub", F.filter("sets", lambda x: x["open"]).alias("sets")).join(others, "hub").drop("hub")


def _column(rows: Iterable, name: str) -> np.ndarray:
    return np.array([r[name] for r in rows])


def _possible(frames: Iterable[pd.DataFrame], bound: Bound, similar: float) -> Iterator[pd.DataFrame]:
    """Members whose sketch allows that they are similar to another one."""
    for frame in frames:
        found = [np.zeros(0, dtype=np.int64)]
        for sets, others in frame.itertuples(index=False, name=None):
            ids, sketches = _column(others, "doc_id"), np.stack([r["sketch"] for r in others])
            for row in sets:
                near = ids[(bound(row["sketch"], sketches) >= similar) & (ids != row["doc_id"])]
                if len(near):
                    found.append(np.append(near, row["doc_id"]))
        yield pd.DataFrame({"doc_id": np.unique(np.concatenate(found))})


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Of two sorted arrays without repetition."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _with_hub(frames: Iterable[pd.DataFrame], similar: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        near = [jaccard(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= similar
                for a, b in zip(frame["hub_tokens"], frame["tokens"], strict=True)]
        yield frame.loc[near, ["hub", "doc_id"]]


def _across(frames: Iterable[pd.DataFrame], similar: float) -> Iterator[pd.DataFrame]:
    """Links between members of different components."""
    for frame in frames:
        links = []
        for sets, others in frame.itertuples(index=False, name=None):
            ids, labels = _column(others, "doc_id"), _column(others, "label")
            tokens = [np.frombuffer(r["tokens"], np.uint64) for r in others]
            size = np.array([len(t) for t in tokens])
            every, place = np.unique(np.concatenate(tokens), return_inverse=True)
            start, held = np.concatenate([[0], np.cumsum(size)[:-1]]), np.zeros(len(every), dtype=np.int64)
            for row in sets:
                own = np.frombuffer(row["tokens"], np.uint64)
                if not ((labels != row["label"]) & (size >= similar * len(own)) & (size * similar <= len(own))).any():
                    continue
                at = np.searchsorted(every, own)
                at = at[every[np.minimum(at, len(every) - 1)] == own]
                held[at] = 1
                common = np.add.reduceat(held[place], start)
                held[at] = 0
                near = (common / (size + len(own) - common) >= similar) & (labels != row["label"])
                links += [(row["doc_id"], other) for other in ids[near]]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_groups(members: DataFrame, sketches: DataFrame, fetch: Callable[[DataFrame], DataFrame], bound: Bound, similar: float) -> DataFrame:
    """``(id, component)`` of all sets that are linked with another one.

    ``members`` has ``(hub, doc_id)``, each hub being a member of its group.
    ``sketches`` has a ``sketch`` (array of longs) for each ``doc_id``, and
    ``bound`` tells how alike two sets can be by them. ``fetch`` gets a table of
    ids and returns their ``tokens``, sorted hashes without repetition. Two sets
    are linked if they share a group and ``similar`` of their tokens.
    """
    hub_sketch = sketches.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))

    def near_hub(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = [len(frame) and bound(a, b[None, :])[0] >= similar for a, b in zip(frame["hub_sketch"], frame["sketch"], strict=True)]
            yield frame[["hub", "doc_id", "sketch"]].assign(open=~np.array(near, dtype=bool))

    marked = settled(members.join(sketches, "doc_id").join(hub_sketch, "hub").mapInPandas(
        near_hub, "hub long, doc_id long, sketch array<long>, open boolean"), "set_links")
    # Members unlike the hub may still be similar to others, if there are any besides the hub.
    rest = marked.groupBy("hub").agg(F.max("open").alias("any"), F.count("*").alias("n")).where("any AND n > 2").select("hub")
    possible = settled(_in_blocks(marked.join(rest, "hub", "left_semi"), F.lit(1), SKETCHES, "sketch").mapInPandas(
        lambda frames: _possible(frames, bound, similar), "doc_id long").distinct().withColumn("possible", F.lit(True)), "set_links")
    near = settled(marked.where("NOT open AND hub != doc_id").select("hub", "doc_id"), "set_links")
    wanted = near.select("doc_id").union(near.select("hub")).union(possible.select("doc_id")).distinct()
    tokens = settled(fetch(wanted), "set_links")
    hub_tokens = tokens.select(F.col("doc_id").alias("hub"), F.col("tokens").alias("hub_tokens"))
    links = settled(near.join(tokens, "doc_id").join(hub_tokens, "hub").mapInPandas(
        lambda frames: _with_hub(frames, similar), "hub long, doc_id long").toDF("a", "b"), "set_links")

    labels = settled(components(links), "set_links")
    label = F.coalesce("component", "doc_id")
    labelled = marked.select("hub", "doc_id").join(tokens.select("doc_id"), "doc_id", "left_semi").join(
        labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("hub", "doc_id", label.alias("label"))
    # The label of the hub is that of most members; every pair still to compare has a member with another one.
    main = labelled.where("hub = doc_id").select("hub", F.col("label").alias("main"))
    apart = settled(labelled.join(main, "hub", "left").withColumn("open", ~F.col("label").eqNullSafe(F.col("main"))), "set_links")
    split = apart.groupBy("hub").agg(F.count_if("open").alias("open"), F.count("*").alias("n")).where("open > 0 AND n > 2 OR open > 1").select("hub")
    more = _in_blocks(apart.join(split, "hub", "left_semi").join(tokens, "doc_id"), F.octet_length("tokens") + 64, BLOCK_BYTES, "label", "tokens")
    return components(links.union(settled(more.mapInPandas(lambda frames: _across(frames, similar), "a long, b long"), "set_links")))
