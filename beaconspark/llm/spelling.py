"""Spelling variants: rare words beside a far more frequent one that differs by a single letter.

Every word's possible edits are generated and probed against Bloom filters of
the vocabulary, one filter for each word length. Only edits that a filter knows
are shuffled, to a join with the vocabulary that removes the false positives.
One of two words holds the other as a deletion or as a replacement by a later
letter, so insertions need no probes of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconspark.llm.rolling import U64, mix, powers
from beaconspark.llm.tables import settled

LENGTH = 7                  # shorter words have too many real neighbours
TIMES = 10                  # a word's form is so many times as frequent
LETTERS = r"[A-Za-zÀ-ÿ]"
TOGETHER = 2_000_000        # words whose filters are broadcast at once; they take 8 MB
BITS = 32                   # of a filter for each word
_BASE = 0x9E3779B97F4A7C15
_INVERSE = U64(pow(_BASE, -1, 2**64))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def occurrences(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, word`` for each run of at least ``length`` Latin letters, A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{length},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _sums(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of words of one length, a row for each word, and the running sums of their hashes."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    sums = np.zeros((len(words), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(letters * powers(_BASE, letters.shape[1]), axis=1, out=sums[:, 1:])
    return letters, sums


def _place(value: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter that a word belongs to, and its five bits there."""
    h = mix(value)
    bits = np.zeros_like(h)
    for k in range(5):
        bits |= U64(1) << ((h >> U64(6 * k)) & U64(63))
    return ((h >> U64(32)) * U64(blocks)) >> U64(32), bits


def _slice(value: np.ndarray, slices: int) -> np.ndarray:
    """Words of one length are dealt to several filters if there are too many for one."""
    return mix(value ^ U64(_BASE)) % U64(slices)


def plan_filters(counts: dict[int, int], together: int = TOGETHER) -> list[dict[int, tuple[int, int, int]]]:
    """Which filters to broadcast together: by word length the slice, the number of slices and of blocks."""
    rounds: list[dict[int, tuple[int, int, int]]] = []
    room = 0
    for length, n in sorted(counts.items()):
        slices = math.ceil(n / together)
        each = math.ceil(n / slices)
        for s in range(slices):
            if each > room or s:
                rounds.append({})
                room = together
            rounds[-1][length] = (s, slices, max(1, each * BITS // 64))
            room -= each
    return rounds


def _set_bits(frames: Iterable[pd.DataFrame], plan: dict[int, tuple[int, int, int]]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for length, words in frame.groupby("length")["word"]:
            own, slices, blocks = plan[length]
            value = _sums(list(words))[1][:, -1]
            block, bits = _place(value[_slice(value, slices) == own], blocks)
            yield pd.DataFrame({"length": np.full(len(block), length), "block": block.astype(np.int64), "bits": bits.view(np.int64)})


def build_filters(vocabulary: DataFrame, plan: dict[int, tuple[int, int, int]]) -> dict[int, np.ndarray]:
    """The planned filters; the driver gets their blocks, of which ``plan`` bounds the number."""
    bits = vocabulary.where(F.col("length").isin(list(plan))).select("word", "length").mapInPandas(
        lambda frames: _set_bits(frames, plan), "length int, block long, bits long")
    blocks = bits.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {length: np.zeros(n, dtype=np.uint64) for length, (_, _, n) in plan.items()}
    for length, rows in blocks.groupby("length"):
        filters[length][rows["block"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def _probe(frames: Iterable[pd.DataFrame], plan: dict, filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[pd.DataFrame]:
    """Edits of each word that a filter knows."""

    def known(value: np.ndarray, length: int) -> np.ndarray:
        own, slices, blocks = plan[length]
        block, bits = _place(value, blocks)
        found = (filters[length][block] & bits) == bits
        return found if slices == 1 else found & (_slice(value, slices) == own)

    for frame in frames:
        rows = []
        for length, group in frame.groupby("length"):
            words = group["word"].tolist()
            letters, sums = _sums(words)
            whole, power = sums[:, -1], powers(_BASE, length)
            for i in range(length):
                if length - 1 in plan:
                    # Of equal letters in a row only the first is deleted: the others give the same word.
                    fresh = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(words))
                    shorter = sums[fresh, i] + (whole[fresh] - sums[fresh, i + 1]) * _INVERSE
                    rows += [(words[w], words[w][:i] + words[w][i + 1:]) for w in fresh[known(shorter, length - 1)]]
                if length in plan:
                    word, letter = np.nonzero(alphabet[None, :] > letters[:, i, None])
                    other = whole[word] + (alphabet[letter] - letters[word, i]) * power[i]
                    rows += [(words[word[x]], words[word[x]][:i] + chr(int(alphabet[letter[x]])) + words[word[x]][i + 1:])
                             for x in np.flatnonzero(known(other, length))]
        yield pd.DataFrame(rows, columns=["word", "edit"])


def neighbours(vocabulary: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``word, near`` in both directions for words of ``vocabulary`` that one inserted, deleted or replaced letter parts.

    ``vocabulary`` has each ``word`` once, with its ``length``.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    alphabet = np.sort(np.array([ord(r["letter"]) for r in letters.collect()], dtype=np.uint64))
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy("length").count().collect()}
    found = None
    for plan in plan_filters(counts, together):
        held = spark.sparkContext.broadcast(build_filters(vocabulary, plan))
        probing = vocabulary.where(F.col("length").isin(sorted({*plan, *(n + 1 for n in plan)}))).select("word", "length")
        edits = probing.repartition("word").mapInPandas(
            lambda frames, plan=plan, held=held: _probe(frames, plan, held.value, alphabet), "word string, edit string")
        found = edits if found is None else found.union(edits)
    if found is None:
        return vocabulary.select("word", F.col("word").alias("near")).limit(0)
    real = settled(found.join(vocabulary.select(F.col("word").alias("edit")), "edit", "left_semi"), "spelling")
    return real.select("word", F.col("edit").alias("near")).union(real.select("edit", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last of the forms that lead on from each word; a form is more frequent, so there is no ring."""
    roots = settled(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "spelling")
        roots = moved.select("word", "root")
        if not moved.where("on").limit(1).count():
            return roots


def spelling_variants(words: DataFrame, length: int = LENGTH, times: int = TIMES, together: int = TOGETHER) -> DataFrame:
    """Each word that occurs at least twice, with its neighbours and the form that it is a variant of.

    ``words`` has a row for each occurrence of a ``word``; null words, shorter
    ones and other columns are ignored. Two words are near if one inserted,
    deleted or replaced letter parts them. A word's ``form`` is its most
    frequent near word (of equals the first in code-point order) if that is at
    least ``times`` as frequent, and its ``root`` the last form that follows.
    Without words the result is empty.
    """
    vocabulary = settled(words.where(F.char_length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
                         .withColumn("length", F.char_length("word")), "spelling")
    frequency = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    order: Column = F.struct(-F.col("near_n"), F.col("near"))
    best = neighbours(vocabulary, together).join(frequency, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), order).alias("best"))
    known = vocabulary.join(best, "word", "left")
    formed = F.col("best.near_n") >= times * F.col("n")
    known = settled(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
                                 F.when(formed, F.col("best.near_n")).alias("form_n")), "spelling")
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
