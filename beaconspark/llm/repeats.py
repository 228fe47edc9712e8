"""Finding every window of a text that also starts earlier in the corpus.

A window is a run of ``length`` symbols (words or bytes) of one document.
Comparing all windows would shuffle one row per symbol. Instead each window is
filed under the smallest hash among the shorter runs inside it, its anchor.
Neighbouring windows mostly share their anchor, and equal windows always have
equal anchors. So one row stands for a stretch of windows:

1. Stretches with equal anchor and equal text are copies; all but the first go.
2. Stretches with equal anchors and different text may still share some
   windows. Only their text is fetched, and a matcher compares the stretches of
   an anchor with each other.

Anchors with more than ``crowd`` different stretches are compared window by
window in a Spark aggregation, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconspark.llm.rolling import RunHash, byte_symbols, slices, window_minima, word_hashes
from beaconspark.llm.tables import settled

TOGETHER = 200_000      # stretches that a task holds before it passes them on

# Stretches of one anchor in order: their symbols, and how many windows start in each.
Matcher = Callable[[list[tuple[int, np.ndarray, int]], int], list[np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, filed under runs of ``gram`` symbols."""

    unit: str               # "word" or "byte"
    length: int
    gram: int
    crowd: int = 2000

    def symbols(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.unit == "word":
            return word_hashes(texts)
        return byte_symbols(b"".join(texts)), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _stretches(frames: Iterable[pd.DataFrame], w: Windows) -> Iterator[pd.DataFrame]:
    """Anchor, content and place of each stretch; equal ones of nearby documents share a row."""
    for frame in frames:
        found: list[np.ndarray] = []
        for ids, texts in slices(frame["doc_id"], frame["text"]):
            symbols, bounds = w.symbols(texts)
            runs = RunHash(symbols)
            grams = runs.windows(w.gram)
            for doc, low, high in zip(ids, bounds[:-1], bounds[1:], strict=True):
                if high - low < w.length:
                    continue
                anchor, start = window_minima(grams[low:high - w.gram + 1], w.length - w.gram + 1)
                end = np.append(start[1:], high - low - w.length + 1)
                found.append(np.stack([grams[low + anchor].view(np.int64), runs.of(low + start, low + end - 1 + w.length).view(np.int64),
                                       np.full(len(start), doc), start, end - start], axis=1))
            if sum(map(len, found)) >= TOGETHER:
                yield _shared(found)
                found = []
        if found:
            yield _shared(found)


def _shared(found: list[np.ndarray]) -> pd.DataFrame:
    """One row for equal stretches: the first, with the places of the others."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.flatnonzero((np.diff(rows[:, :2], axis=0, prepend=rows[:1, :2] - 1) != 0).any(axis=1))
    after = np.append(first[1:], len(rows))
    more = np.full((len(first), 2), None, dtype=object)
    for i in np.flatnonzero(after - first > 1):
        later = rows[first[i] + 1:after[i], 2:4]
        later = later[(later != rows[first[i], 2:4]).any(axis=1)]
        more[i] = later[:, 0], later[:, 1]
    return pd.DataFrame(rows[first], columns=["anchor", "content", "doc_id", "start", "n"]).assign(
        more_ids=more[:, 0], more_starts=more[:, 1])


def _fetch(frames: Iterable[pd.DataFrame], w: Windows) -> Iterator[pd.DataFrame]:
    """The text of the stretches that need comparing; crowded ones as single windows without text."""
    for frame in frames:
        rows = []
        wanted = iter(frame["wanted"])
        for ids, texts in slices(frame["doc_id"], frame["text"]):
            symbols, bounds = w.symbols(texts)
            windows = None
            data = b"".join(texts) if w.unit == "byte" else None
            for doc, low in zip(ids, bounds[:-1], strict=True):
                for x in next(wanted):
                    start, n = x["start"], x["n"]
                    a, b = low + start, low + start + n - 1 + w.length
                    if x["crowded"]:
                        windows = RunHash(symbols).windows(w.length) if windows is None else windows
                        rows += [(int(h), doc, start + i, 1, None) for i, h in enumerate(windows[a:a + n].view(np.int64))]
                    else:
                        rows.append((x["anchor"], doc, start, n, data[a:b] if data is not None else symbols[a:b].tobytes()))
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "n", "text"])


def _match(frames: Iterable[pd.DataFrame], w: Windows, matcher: Matcher) -> Iterator[pd.DataFrame]:
    """Run the matcher over whole anchors; rows arrive sorted by anchor, document and start."""
    kind = np.uint8 if w.unit == "byte" else np.uint64
    held: pd.DataFrame | None = None

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "doc_id", "start"])
        groups = rows["anchor"].ne(rows["anchor"].shift()).cumsum()
        repeated = matcher([(g, np.frombuffer(t, kind), n) for g, t, n in zip(groups, rows["text"], rows["n"], strict=True)], w.length)
        count = [len(r) for r in repeated]
        starts = np.repeat(rows["start"].to_numpy(), count) + (np.concatenate(repeated) if repeated else 0)
        return pd.DataFrame({"doc_id": np.repeat(rows["doc_id"].to_numpy(), count), "start": starts, "n": np.ones(len(starts), dtype=np.int64)})

    for frame in frames:
        rows = frame if held is None else pd.concat([held, frame])
        last = rows["anchor"] == rows["anchor"].iloc[-1] if len(rows) else []
        held = rows[last] if len(rows) else None
        if len(rows) and not all(last):
            yield solved(rows[~last])
    if held is not None and len(held):
        yield solved(held)


def repeated_windows(docs: DataFrame, w: Windows, matcher: Matcher) -> DataFrame:
    """``(doc_id, start, n)``: stretches of ``n`` windows from ``start`` on that all start earlier too.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one. ``docs`` has a non-null ``doc_id`` and ``text``; null and
    short texts have no windows.
    """
    place = F.struct("doc_id", "start")
    stretches = docs.mapInPandas(
        lambda frames: _stretches(frames, w), "anchor long, content long, doc_id long, start long, n long, more_ids array<long>, more_starts array<long>")
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    leads = stretches.repartition("anchor").withColumn("copy", F.rank().over(same) > 1)
    known = leads.withColumn("kinds", F.sum(F.when(~F.col("copy"), 1)).over(Window.partitionBy("anchor")))
    known = settled(known.where("copy OR kinds > 1 OR more_ids IS NOT NULL").drop("content"), "repeats")
    copies = known.where("copy").select("doc_id", "start", "n").union(
        known.where("more_ids IS NOT NULL").select("n", F.explode(F.arrays_zip("more_ids", "more_starts")).alias("x")).select(
            "x.more_ids", "x.more_starts", "n"))

    wanted = known.where("NOT copy AND kinds > 1").groupBy("doc_id").agg(F.collect_list(F.struct(
        "anchor", "start", "n", (F.col("kinds") > w.crowd).alias("crowded"))).alias("wanted"))
    texts = settled(docs.join(wanted, "doc_id").mapInPandas(
        lambda frames: _fetch(frames, w), "anchor long, doc_id long, start long, n long, text binary"), "repeats")
    matched = texts.where("text IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInPandas(
        lambda frames: _match(frames, w, matcher), "doc_id long, start long, n long")
    single = texts.where("text IS NULL").withColumn("place", place)
    first = single.groupBy("anchor").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    crowded = single.join(first, "anchor").where("place > first").select("doc_id", "start", "n")
    return copies.union(matched).union(crowded)


def spans(repeated: DataFrame) -> DataFrame:
    """All stretches of a document in one row: ``starts`` and ``counts``."""
    return settled(repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("x")).select(
        "doc_id", F.col("x.start").alias("starts"), F.col("x.n").alias("counts")), "repeats")


def covered(size: int, starts: np.ndarray | None, counts: np.ndarray | None, length: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a repeated window."""
    if starts is None or not len(starts):
        return np.zeros(size, dtype=bool)
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(starts) + counts - 1 + length, -1)
    return np.cumsum(edge[:-1]) > 0
