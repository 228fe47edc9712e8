"""Line deduplication by winnowing: later copies of runs of lines are deleted.

A run is three lines, fewer lines that hold fifty words together, or all lines
of a document that has fewer than three. The line with the smallest hash of a
run is its fingerprint, so equal runs always share one, and about half of all lines are none.
Fingerprints that occur once are dropped. From the others a match is extended to
both sides until it is a run; overlapping runs join into repeats of any length.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.tables import WORD, count_words, documents, settled

RUN = 3             # lines that must repeat together
LONG = 50           # fewer lines count as a run if they hold this many words together
# How far a run can extend from its fingerprint to the left and to the right.
_REACHES = [(left, right) for left in range(RUN) for right in range(RUN - left)]


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Every line that is the fingerprint of a run, numbered among its document's lines with a word.

    ``reach`` says how far its runs extend to the left and right (as one number
    each), and ``content`` is the hash of each run's lines.
    """
    numbered = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("h"), count_words(line).alias("words")))
    # Bound to a variable, the lines are split and hashed once a document, not once a line.
    around = F.transform(F.array(F.filter(numbered, lambda x: x["words"] > 0)), lambda lines: F.transform(
        lines, lambda _, i: F.struct(i.alias("at"), F.size(lines).alias("n"), *(
            F.get(lines, i + k).alias(f"line{k}") for k in range(1 - RUN, RUN)))))
    near = docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(around[0]))
    h = lambda k: F.col(f"line{k}")["h"]
    reach, content = [], []
    for left, right in _REACHES:
        run = range(-left, right + 1)
        long = F.lit(len(run) == RUN) | (F.col("n") == len(run)) | (reduce(add, (F.col(f"line{k}")["words"] for k in run)) >= LONG)
        # Of equal hashes the leftmost is the fingerprint; a missing neighbour makes the comparison null.
        least = reduce(and_, (h(k) > h(0) if k < 0 else h(k) >= h(0) for k in run))
        reach.append(F.when(least & long, F.lit(len(reach))))
        content.append(F.when(least & long, F.xxhash64(*map(h, run))))
    return near.select("doc_id", "version", "at", h(0).alias("fingerprint"), F.array_compact(F.array(*reach)).alias("reach"),
                       F.array_compact(F.array(*content)).alias("content")).where(F.size("reach") > 0)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which of each document's lines lie in a run that starts earlier too, numbered among its lines with a word.

    Earlier means a smaller ``doc_id`` or, in the same document, an earlier
    line. Null and blank texts have no runs. Repeated rows of one document are
    not copies of each other.
    """
    prints = settled(_fingerprints(docs), "line_runs")
    where = F.struct("doc_id", "version", "at")
    shared = prints.groupBy("fingerprint").agg(F.min(where).alias("a"), F.max(where).alias("b")).where("a != b")
    matches = prints.join(shared.select("fingerprint"), "fingerprint", "left_semi").select(
        "doc_id", "version", "at", "fingerprint", F.inline(F.arrays_zip("reach", "content")))
    reaches = F.array(*(F.array(F.lit(left), F.lit(right)) for left, right in _REACHES))
    sides = F.get(reaches, F.col("reach"))
    runs = matches.select("fingerprint", "content", F.struct("doc_id", "version", (F.col("at") - sides[0]).alias("first")).alias("start"),
                          (F.col("at") + sides[1]).alias("last"))
    known = runs.groupBy("fingerprint", "content").agg(F.min("start").alias("a"), F.max("start").alias("b")).where("a != b")
    later = runs.join(known, ["fingerprint", "content"]).where("start > a")
    lines = F.collect_set(F.sequence("start.first", "last"))
    return later.groupBy("start.doc_id", "start.version").agg(F.array_distinct(F.flatten(lines)).alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of runs cut from ``text``, and the numbers of lines there were and went.

    Blank lines stay. Other columns pass through; a null text stays null.
    """
    repeated = repeated_lines(docs)
    held = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), F.struct("*").alias("row"))
    same = held["doc_id"].eqNullSafe(repeated["doc_id"]) & (held["version"] == repeated["version"])
    found = held.join(repeated, same, "left").select("row", "repeated", F.split("text", "\n").alias("lines"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    filled = F.filter(places, lambda i: F.get("lines", i).rlike(WORD))
    gone = F.transform(F.array(filled), lambda f: F.transform("repeated", lambda i: F.get(f, i)))[0]
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(F.array_except(places, gone), lambda i: F.get("lines", i)), "\n"))
    return found.select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier document holds."""
    return drop_repeated_lines(documents(spark, root).select("doc_id", "text"))
