"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of two to four bytes of the lower-cased text. The model is
small and trained here in numpy; scores are calibrated on rows that training
did not see, and predictions below the threshold found there are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconspark.llm.rolling import slices
from beaconspark.llm.tables import documents

BUCKETS = 1 << 14
WIDTH = 16
SAMPLE = 1600           # labelled rows used for training, shared evenly by the languages
PRECISION = 0.99        # of the accepted predictions on the calibration rows
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    labels: list[str]
    scores: np.ndarray      # one row per bucket: what the subword adds to each label's logit
    temperature: float
    threshold: float


def _subwords(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the runs of two, three and four bytes from every position; where each text's begin and end.

    Texts lie seven bytes apart, and runs that would reach the next text belong to none.
    """
    data = np.frombuffer(b"".join(t + b" \0\0\0\0\0\0" for t in texts), dtype=np.uint8).astype(np.uint32)
    ends = np.cumsum([len(t) + 7 for t in texts]) - 3
    n = len(data) - 3
    run, found = data[:n].copy(), []
    for k in (1, 2, 3):
        run |= data[k:n + k] << np.uint32(8 * k)
        found.append(((run + np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(18))
    return found, np.stack([ends - [len(t) + 4 for t in texts], ends], axis=1)


def _lowered(texts: Iterable[str | None]) -> list[str]:
    return [(t or "").lower() for t in texts]


def _counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text as its distinct buckets and how often each occurs."""
    for frame in frames:
        rows = []
        for text, label in zip(_lowered(frame["text"]), frame["lang"], strict=True):
            found, _ = _subwords([text.encode("utf-8", "replace")])
            total = np.bincount(np.concatenate(found), minlength=BUCKETS)
            used = np.flatnonzero(total)
            rows.append((label, used.astype("<u2").tobytes(), (total[used] / total.sum()).astype("<f4").tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "shares"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, y: np.ndarray, n_labels: int, epochs: int = 40, rate: float = 20.0, seed: int = 3) -> np.ndarray:
    """Stochastic gradient descent over rows of bucket shares; returns embeddings times output weights."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.3, (x.shape[1], WIDTH)).astype(np.float32)
    out = rng.normal(0, 0.3, (WIDTH, n_labels)).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 32)):
            mean = x[part] @ embed
            error = _softmax(mean @ out)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = error @ out.T
            out -= step * 0.1 * (mean.T @ error)
            embed -= step * (x[part].T @ back)
    return embed @ out


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    The sample takes equally many rows of each language in hash order, at least
    20. Rows without text or language are left out. With no row left the model
    knows no language and every prediction is unknown.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    labels = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not labels:
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32), 1.0, 1.0)
    each = max(20, sample // len(labels))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= each).select("doc_id")
    found = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").mapInPandas(
        _counts, "lang string, buckets binary, shares binary").toPandas()
    found = found.sort_values(["lang", "buckets", "shares"], ignore_index=True)
    x = np.zeros((len(found), BUCKETS), dtype=np.float32)
    for i, (buckets, shares) in enumerate(zip(found["buckets"], found["shares"], strict=True)):
        x[i, np.frombuffer(buckets, "<u2")] = np.frombuffer(shares, "<f4")
    y = np.searchsorted(labels, found["lang"].to_numpy(str))
    aside = np.arange(len(x)) % 5 == 4
    if aside.all() or not aside.any():
        aside = np.ones(len(x), dtype=bool)
        scores = fit(x, y, len(labels))
    else:
        scores = fit(x[~aside], y[~aside], len(labels))
    return Model(labels, scores.astype(np.float32), *calibrate(x[aside] @ scores, y[aside]))


def calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The temperature of least log loss, and the score from which on predictions are precise enough."""
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = float(min(loss, key=loss.get))
    chance = _softmax(logits / temperature)
    best, right = chance.max(axis=1), chance.argmax(axis=1) == y
    order = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(y) + 1) >= PRECISION)
    return temperature, float(best[order][precise[-1]]) if len(precise) else 1.0


def _identify(frames: Iterable[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    for frame in frames:
        chance = []
        for _, texts in slices(range(len(frame)), _lowered(frame["text"]), 1 << 20):
            found, bounds = _subwords(texts)
            lengths = (bounds[:, 1] - bounds[:, 0]) * len(found)
            # Every other part lies between two texts.
            parts = bounds.ravel()[:-1]
            logits = np.stack([sum(np.add.reduceat(column[f], parts, dtype=np.float64)[::2] for f in found)
                               for column in np.ascontiguousarray(model.scores.T)], axis=1)
            chance.append(_softmax(logits / lengths[:, None] / model.temperature))
        every = np.concatenate(chance) if chance else np.zeros((0, len(model.labels)))
        frame = frame.drop(columns="text")
        frame["lang_pred"] = np.array(model.labels, dtype=object)[every.argmax(axis=1)] if len(every) else None
        frame["score"] = every.max(axis=1) if len(every) else 0.0
        yield frame


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add the predicted language, its calibrated score and whether that is high enough to trust.

    ``docs`` has ``doc_id`` and ``text``; whole texts are read. A null text and
    one without a letter are ``und`` with score 0. The result for a row depends
    on its text alone; a null ``doc_id`` and repeated rows are kept as they are.
    """
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.labels))
    rows = docs.select("doc_id", known.alias("_known"), F.when(known, F.col("text")).alias("text"))
    if model.labels:
        rows = rows.mapInPandas(lambda frames: _identify(frames, model),
                                "doc_id long, _known boolean, lang_pred string, score double")
    else:
        rows = rows.select("doc_id", "_known", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    score = F.when(F.col("_known"), F.col("score")).otherwise(0.0)
    return rows.select("doc_id", F.when(F.col("_known"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       score.alias("score"), (F.col("_known") & (score >= model.threshold)).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model that never saw a third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
