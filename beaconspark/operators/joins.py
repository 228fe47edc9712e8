"""Join helpers: broadcast a side only after checking its size, and split hot keys.

A shuffled join sends every row of a key to one task. When one key holds a
large share of the left side (a device that sends a third of all events),
that task does a third of the work. :func:`anti_join_split` finds such keys
first, with a partial aggregate whose shuffle carries one count per key and
task, and handles their rows with a broadcast of only their few right-side
rows, so they never go through the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.session import checkpoint_root

# Rows per key above which a key is handled apart from the shuffle. The number
# of such keys is at most (left rows / HOT_KEY_ROWS), which bounds what is
# broadcast for them.
HOT_KEY_ROWS = 1_000_000
MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 256 << 20


def fits(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has few enough rows and bytes to broadcast.

    Every task sums up its own part, so only one row per task is shuffled.
    """
    width = reduce(add, (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns))
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return size.rows <= max_rows and size.bytes <= max_bytes


def hot_keys(df: DataFrame, keys: list[str], min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding more than ``min_rows`` rows of ``df``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows).select(*keys)


def anti_join_split(left: DataFrame, right: DataFrame, keys: list[str],
                    min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``left`` rows whose key is not in ``right``, with hot left keys kept out of the shuffle.

    Cold keys take an ordinary shuffled anti-join. Rows of hot keys are
    anti-joined against a broadcast of the right rows for those keys alone.
    The result is the same as ``left.join(right, keys, "left_anti")``.
    """
    checkpoint_root(left.sparkSession)
    # Written once to the checkpoint folder, so the branches below reuse it
    # instead of aggregating the left side again.
    hot = hot_keys(left, keys, min_rows).checkpoint()
    if hot.limit(1).count() == 0:
        return left.join(right, keys, "left_anti")
    hot = F.broadcast(hot)
    cold_rows = left.join(hot, keys, "left_anti").join(right, keys, "left_anti")
    hot_right = F.broadcast(right.select(*keys).join(hot, keys, "left_semi"))
    hot_rows = left.join(hot, keys, "left_semi").join(hot_right, keys, "left_anti")
    return cold_rows.unionByName(hot_rows)


def anti_join_small(left: DataFrame, right: DataFrame, on: list[str],
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``left`` rows without a match in ``right``.

    ``right`` is broadcast, so ``left`` is never shuffled, when it is checked to
    hold at most ``max_broadcast_rows`` rows; otherwise the hot-key-splitting
    shuffled anti-join runs.
    """
    if fits(right, max_broadcast_rows):
        return left.join(F.broadcast(right), on, "left_anti")
    return anti_join_split(left, right, on)
