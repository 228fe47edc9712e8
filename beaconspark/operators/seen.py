"""The per-day seen set of devices, as a table of ``(logDate, mid)`` pairs.

Stored sets use the key convention ``DAU:<yyyy-MM-dd>``. Set operations are
joins and distinct unions, so membership tests never go row by row to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.operators.joins import anti_join_small
from beaconspark.schemas import SEEN_PREFIX

PAIR = ["logDate", "mid"]


def seen_pairs(stored: DataFrame) -> DataFrame:
    """``(logDate, mid)`` from stored sets: the key text after its first colon."""
    return stored.select(F.expr("substring(set_key, instr(set_key, ':') + 1)").alias("logDate"),
                         F.col("member").alias("mid"))


def to_stored(pairs: DataFrame) -> DataFrame:
    """Pairs in the stored form, with ``set_key`` first."""
    return pairs.select(F.concat(F.lit(SEEN_PREFIX), F.col("logDate")).alias("set_key"),
                        "logDate", "mid")


def add_seen(seen: DataFrame, logs: DataFrame) -> DataFrame:
    """Distinct union of existing pairs and the pairs of ``logs``; idempotent."""
    return seen.select(*PAIR).unionByName(logs.select(*PAIR)).distinct()


def seen_on(stored: DataFrame, date: str) -> DataFrame:
    """Members of one day's set, unchanged."""
    return stored.where(F.col("set_key") == F.lit(SEEN_PREFIX + date)).select(F.col("member").alias("mid"))


def drop_seen(logs: DataFrame, seen: DataFrame, max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Rows whose device is not yet in the set of the row's own date.

    A seen set checked to be small is broadcast. Otherwise the anti-join is
    shuffled, and because the left side keeps repeated rows, a device-day
    holding a large share of them is split off and joined against a broadcast
    of its own few seen pairs.
    """
    return anti_join_small(logs, seen.select(*PAIR), PAIR, max_broadcast_rows)


def drop_seen_on(logs: DataFrame, stored: DataFrame, date: str | None = None,
                 max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Rows whose device is not in one given day's set, whatever the row's date.

    ``date`` defaults to the current date. The day's set is broadcast only when
    its size is checked to be under ``max_broadcast_rows``.
    """
    if date is None:
        members = stored.where(F.col("set_key") == F.concat(F.lit(SEEN_PREFIX), F.current_date().cast("string")))
        members = members.select(F.col("member").alias("mid"))
    else:
        members = seen_on(stored, date)
    return anti_join_small(logs, members.distinct(), ["mid"], max_broadcast_rows)


def rebuild_from_table(dau: DataFrame) -> DataFrame:
    """The seen set implied by the DAU table: one pair per stored row."""
    pairs = dau.select(F.col("LOGDATE").alias("logDate"), F.col("MID").alias("mid")).distinct()
    return to_stored(pairs)


def drift(seen: DataFrame, table_pairs: DataFrame) -> DataFrame:
    """Pairs in exactly one of the seen set and the table, labelled by side.

    A full outer join on the pair: both sides are distinct, so no key is hot.
    """
    s = seen.select(*PAIR).distinct().withColumn("_in_seen", F.lit(True))
    t = table_pairs.select(*PAIR).distinct().withColumn("_in_table", F.lit(True))
    both = s.join(t, PAIR, "full_outer")
    return (both.where(F.col("_in_seen").isNull() | F.col("_in_table").isNull())
            .select(*PAIR, F.when(F.col("_in_table").isNull(), F.lit("seen_only"))
                    .otherwise(F.lit("table_only")).alias("side")))
