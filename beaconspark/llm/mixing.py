"""Mixing sources to target weights by a minimum-cost flow over membership patterns.

Documents with the same set of sources form one pattern. A pattern offers its
words once for free, a second time at a cost, a third time at a higher cost;
the flow fills every source's quota as far as the patterns allow with the
fewest repetitions. Seeded hashes then pick the documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconspark.llm.tables import count_words, documents, settled

REPEATS = 3
WEIGHTS = (1, 2, 3)
BUCKET = 5000       # documents in the one group per pattern that is picked from in order


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS,
                  limit: float = REPEATS) -> dict[str | None, float]:
    """Share all words over the sources by weight, none above ``limit`` times its own size.

    Sources are taken by code point, null last, and weigh ``weights`` in turn.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > limit * sizes[s]]
        for s in over or open_:
            targets[s] = float(limit * sizes[s]) if over else unit * weight[s]
        left -= sum(targets[s] for s in over)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: Mapping[tuple, int], quotas: Mapping[str | None, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern of sources: a maximum flow at the least repetition cost.

    Every round of repetition costs more than the last for all patterns alike,
    so opening the rounds one by one and augmenting along shortest paths gives
    the cheapest flow.
    """
    flow = {(p, s): 0 for p in patterns for s in p if s in quotas}
    filled, taken = dict.fromkeys(quotas, 0), dict.fromkeys(patterns, 0)
    nowhere = object()      # None is a source of its own
    holders: dict = {s: [p for p in patterns if s in p] for s in quotas}
    for round_ in range(1, repeats + 1):
        for start in patterns:
            while taken[start] < round_ * patterns[start]:
                came, queue, end = {start: None}, deque([start]), nowhere
                while queue and end is nowhere:
                    p = queue.popleft()
                    for s in p:
                        if s not in quotas or ("source", s) in came:
                            continue
                        came["source", s] = p
                        if filled[s] < quotas[s]:
                            end = s
                            break
                        for q in holders[s]:
                            if q not in came and flow[q, s] > 0:
                                came[q] = s
                                queue.append(q)
                if end is nowhere:
                    break
                steps, s = [], end
                while True:
                    p = came["source", s]
                    steps.append((p, s, came[p]))
                    if p == start:
                        break
                    s = came[p]
                amount = min([round_ * patterns[start] - taken[start], quotas[end] - filled[end],
                              *(flow[p, back] for p, _, back in steps if p != start)])
                for p, s, back in steps:
                    flow[p, s] += amount
                    if p != start:
                        flow[p, back] -= amount
                taken[start] += amount
                filled[end] += amount
    return taken


def mix(docs: DataFrame, quotas: Mapping[str | None, int], seed: int = 7, repeats: int = REPEATS) -> DataFrame:
    """Add ``copies``: how many times the mix takes each document (0 to ``repeats``).

    ``docs`` has ``doc_id``, ``size`` and ``sources``, the array of sources a
    document belongs to; other columns pass through. The driver holds one
    number per distinct pattern of sources, never rows. Every document of a
    pattern is taken the same whole number of times; the rest of its words come
    from documents in the order of a seeded hash, and the last group of at most
    a few thousand documents is searched for ones that still fit, then for small ones to repeat. Documents of
    size zero are taken once.
    """
    spark = docs.sparkSession
    held = docs.select("doc_id", "size", "sources", F.struct(*(c for c in docs.columns if c != "copies")).alias("row"))
    keyed = held.withColumns({"_p": F.to_json(F.struct(F.sort_array(F.array_distinct("sources")).alias("s")), {"ignoreNullFields": "false"}),
                              "_u": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)})
    patterns = keyed.groupBy("_p").agg(F.first("sources").alias("s"), F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    by_pattern = {tuple(sorted(set(r["s"]), key=lambda s: (s is None, s or ""))): r for r in patterns}
    taken = route({p: r["size"] for p, r in by_pattern.items()}, quotas, repeats)
    plan = spark.createDataFrame(
        [(r["_p"], taken[p] // r["size"] if r["size"] else 0, taken[p] % r["size"] if r["size"] else 0, -(-r["n"] // BUCKET))
         for p, r in by_pattern.items()], "_p string, _whole long, _rest long, _buckets long")
    planned = keyed.join(F.broadcast(plan), "_p").withColumn("_b", F.floor(F.col("_u") * F.col("_buckets")))
    # Where in the hash order of buckets each pattern's rest runs out.
    sums = planned.groupBy("_p", "_b").agg(F.sum("size").alias("sum"), F.first("_rest").alias("_rest"))
    before = F.sum("sum").over(Window.partitionBy("_p").orderBy("_b")) - F.col("sum")
    last = sums.withColumn("before", before).where("before <= _rest AND before + sum > _rest").select(
        "_p", F.col("_b").alias("_last"), (F.col("_rest") - F.col("before")).alias("_gap"))
    placed = planned.join(F.broadcast(last), "_p", "left")
    whole = placed.where("_last IS NULL OR _b != _last").withColumn("_more", (F.col("_b") < F.col("_last")).cast("int"))
    edge = placed.where("_b = _last").withColumn("_more", F.lit(0))
    order = Window.partitionBy("_p").orderBy("_u", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    for turn in range(7):
        # New documents first; what is still missing then comes from second copies of small ones.
        may = F.col("_more") == 0 if turn < 4 else F.col("_whole") + F.col("_more") < repeats
        fits = may & (F.col("size") <= F.col("_gap")) & (F.col("size") > 0)
        edge = edge.withColumn("_sum", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order))
        edge = edge.withColumn("_new", (fits & (F.col("_sum") <= F.col("_gap"))).cast("int"))
        edge = edge.withColumn("_gap", F.col("_gap") - F.sum(F.col("_new") * F.col("size")).over(Window.partitionBy("_p")))
        edge = edge.withColumn("_more", F.col("_more") + F.col("_new"))
    both = whole.select("size", "row", "_whole", "_more").union(edge.select("size", "row", "_whole", "_more"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("_whole") + F.coalesce("_more", F.lit(0)))
    return both.select("row.*", copies.cast("int").alias("copies"))


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source; the driver holds one number per source."""
    return {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes.

    Null texts have size zero. The result is the same on every run.
    """
    sized = settled(documents(spark, root).select("doc_id", "source", count_words(F.col("text")).alias("size")), "mixing")
    sizes = source_sizes(sized)
    targets = share_targets(sizes)
    mixed = mix(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()})
    facts = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    return mixed.join(F.broadcast(facts), mixed["source"].eqNullSafe(facts["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
