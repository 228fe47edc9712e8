"""Substring deduplication over bytes: suffixes are ranked by prefix doubling.

Spark brings together and sorts the stretches of text that may repeat. Their
suffixes are ranked by the first few bytes, then by pairs of ranks at growing
offsets, until the ranks tell apart whole strings of the threshold's length.
A suffix whose first bytes occur once cannot start a repeated string, so later
rounds leave it out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.repeats import Windows, covered, repeated_windows, spans
from beaconspark.llm.tables import documents

BYTES = 100
FIRST_BYTES = 7     # as many as one whole number holds
ALONE = -1


def _ranked(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the keys; ``ALONE`` for a key that occurs once."""
    rank = np.unique(keys, return_inverse=True)[1]
    return np.where(np.bincount(rank)[rank] > 1, rank, ALONE)


def match_by_ranks(stretches: list[tuple[int, np.ndarray, int]], length: int) -> list[np.ndarray]:
    """For each stretch the windows that an earlier stretch of its group holds."""
    if not stretches:
        return []
    data = np.concatenate([s for _, s, _ in stretches])
    sizes = np.array([len(s) for _, s, _ in stretches])
    begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    count = np.array([n for _, _, n in stretches])

    reach = [min(FIRST_BYTES, length)]
    while reach[-1] < length:
        reach.append(min(2 * reach[-1], length))
    steps = np.diff(reach)
    # Where strings of each reach start that a window is made of. None crosses the end of its stretch.
    needed = [np.arange(len(data)) < np.repeat(begin + count, sizes)]
    for step in steps[::-1]:
        parts = needed[0].copy()
        parts[step:] |= needed[0][:-step]
        needed.insert(0, parts)

    text = data.astype(np.int64)
    for i in range(1, reach[0]):
        text *= 256
        text[:-i] += data[i:]
    text = text[needed[0]]
    rank = np.full(len(data), ALONE)
    rank[needed[0]] = _ranked(text)
    del text
    for step, starts in zip(steps, needed[1:], strict=True):
        at = np.flatnonzero(starts)
        first, second = rank[at], rank[at + step]
        shared = (first != ALONE) & (second != ALONE)
        rank[at] = ALONE
        rank[at[shared]] = _ranked(first[shared] * (second.max() + 1) + second[shared])

    window = np.flatnonzero(needed[-1])
    owner = np.repeat(np.arange(len(stretches)), count)
    offset = window - begin[owner]
    held = np.flatnonzero(rank[window] != ALONE)
    group = np.array([g for g, _, _ in stretches])[owner[held]]
    key = (group - stretches[0][0]) * (rank.max() + 1) + rank[window[held]]
    later = np.ones(len(key), dtype=bool)
    later[np.unique(key, return_index=True)[1]] = False
    later = held[later]
    return np.split(offset[later], np.searchsorted(owner[later], np.arange(1, len(stretches))))


def drop_repeated_bytes(docs: DataFrame, length: int = BYTES, crowd: int = 2000) -> DataFrame:
    """Each document's remaining bytes, and how many there were, went and in how many runs.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier in the corpus. ``doc_id`` should be unique; repeated rows are not
    copies of each other. A null text is empty; a null ``doc_id`` comes before
    all others.
    """
    w = Windows("byte", length, max(1, 36 * length // 100), crowd)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), "text")
    found = rows.join(spans(repeated_windows(rows, w, match_by_ranks)), "doc_id", "left")

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, starts, counts in frame[["doc_id", "text", "starts", "counts"]].itertuples(index=False, name=None):
                data = (text or "").encode()
                gone = covered(len(data), starts, counts, length)
                runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
                out.append((doc, len(data), len(data) - len(kept), runs, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = found.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the 100-byte strings that start earlier; the rest as a digest."""
    return drop_repeated_bytes(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
