"""Substring deduplication over words: suffix automata of earlier passages give matching statistics.

Passages that share an anchor are routed to one task. There they stream, in
corpus order, through the suffix automaton of the passages before them; a word
where the longest match reaches the threshold ends a repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.repeats import Windows, covered, repeated_windows, spans
from beaconspark.llm.tables import documents

WORDS = 20


class SuffixAutomaton:
    """Every substring of the sequences added so far is a path from state 0."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, step: dict) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, symbol: int) -> int:
        """The state for exactly the suffixes that reach ``symbol`` from ``p`` on."""
        q = self.next[p][symbol]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(symbol) == q:
            self.next[p][symbol] = copy
            p = self.link[p]
        return copy

    def add(self, sequence: Iterable[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new, p = self._state(self.length[last] + 1, 0, {}), last
            while p >= 0 and symbol not in self.next[p]:
                self.next[p][symbol] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, symbol)
            last = new

    def matches(self, sequence: Iterable[int]) -> list[int]:
        """For every position the length of the longest known substring that ends there."""
        state, length, found = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            found.append(length)
        return found


def match_by_automaton(passages: list[tuple[int, np.ndarray, int]], length: int) -> list[np.ndarray]:
    """For each passage the windows that an earlier passage of its group holds."""
    found, group, automaton = [], None, SuffixAutomaton()
    for key, symbols, _ in passages:
        if key != group:
            group, automaton = key, SuffixAutomaton()
        sequence = symbols.tolist()
        ends = np.flatnonzero(np.array(automaton.matches(sequence)) >= length) if len(automaton.next) > 1 else np.zeros(0, dtype=int)
        found.append(ends - length + 1)
        automaton.add(sequence)
    return found


def drop_repeated_passages(docs: DataFrame, words: int = WORDS, crowd: int = 2000) -> DataFrame:
    """Each document's remaining words joined by single spaces, and how many there were and went.

    A word goes if it lies in a run of ``words`` words that also starts earlier
    in the corpus. ``doc_id`` should be unique; repeated rows are not copies of
    each other. A null text has no words; a null ``doc_id`` comes before all others.
    """
    w = Windows("word", words, max(1, 2 * words // 5), crowd)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), "text")
    found = rows.join(spans(repeated_windows(rows, w, match_by_automaton)), "doc_id", "left")

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, starts, counts in frame[["doc_id", "text", "starts", "counts"]].itertuples(index=False, name=None):
                every = (text or "").encode().split()
                gone = covered(len(every), starts, counts, words)
                kept = [x for x, g in zip(every, gone, strict=True) if not g] if gone.any() else every
                out.append((doc, len(every), len(every) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"])

    cleaned = found.mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the 20-word windows that an earlier one holds; the text as a digest."""
    return drop_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
