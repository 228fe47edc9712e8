"""Title terms and index after several batches of index actions, against a count over the present titles."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter

from beaconspark.schemas import MOVIE_ACTION
from beaconspark.sources.batch_folders import write_batch_folder
from beaconspark.streaming.title_stream import ENTRIES, TitleStream, start_title_stream

# Made-up titles; a later batch takes away the newest year, a whole token and a document's title.
DOCS = {"1": "Night Train", "2": "night night", "3": None, "4": "雪 Night"}
BATCHES = [
    [("1", {"movie_name": "Day Train", "year": 2020}), ("5", {"movie_name": "Train", "year": 1999})],
    [("1", {"movie_name": "Train", "year": 1990}), ("1", {"movie_name": "Train day day", "year": 1991}), ("2", {"name": "no title"})],
    [("5", {"movie_name": 7}), ("4", {"movie_name": "!!"}), ("3", {"movie_name": "雪雪", "year": None}), ("1", {"movie_name": "Train", "year": 1985})],
]


def expected(titles: dict) -> tuple[dict, set]:
    words = {i: [w for part in (t or "").lower().split() for w in ([*part] if part[0] > "z" else [part]) if w != "!!"] for i, (t, _) in titles.items()}
    index = {(w, i, n, len(ws)) for i, ws in words.items() for w, n in Counter(ws).items()}
    terms = {}
    for token in {"", *(w for ws in words.values() for w in ws)}:
        held = [i for i, ws in words.items() if token in ws or (ws and not token)]
        years = [titles[i][1] for i in held if titles[i][1] is not None]
        terms[token] = (len(held), sum(words[i].count(token) if token else len(words[i]) for i in held), max(years, default=None))
    return terms, index


def test_figures_follow_replaced_titles(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), TitleStream(str(tmp_path / "titles"))
    base = spark.createDataFrame(list(DOCS.items()), "_id string, movie_name string")
    titles, seq = {i: (t, None) for i, t in DOCS.items()}, 0

    def run():
        actions = spark.readStream.schema(MOVIE_ACTION).parquet(landing)
        q = start_title_stream(actions, target, base, {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        terms = {r.token: (r.doc_count, r.occurrences, r.max_year) for r in target.terms(spark).collect()}
        return terms, set(map(tuple, target.index(spark).collect()))

    for batch in BATCHES:
        rows = []
        for doc, body in batch:
            seq += 1
            rows.append((seq, doc, json.dumps(body), None))
            if not isinstance(body.get("movie_name"), int):
                titles[doc] = (body.get("movie_name"), body.get("year"))
        # The batch's actions arrive in reverse.
        spark.createDataFrame(rows[::-1], MOVIE_ACTION).coalesce(1).write.mode("append").parquet(landing)
        assert run() == expected(titles)
        target.compact(spark)
    want = expected(titles)
    assert {tuple(r) for r in target.index(spark, ["train", "night"]).collect()} == {r for r in want[1] if r[0] in ("train", "night")}
    # The last batch runs again, as after a crash before its commit.
    copy = str(tmp_path / "again")
    shutil.copytree(target.checkpoint, copy, ignore=lambda folder, names: ["2", ".2.crc"] if folder.endswith("commits") else [])
    target.checkpoint = copy
    assert run() == want and os.path.isdir(copy)


def test_large_batches_need_no_state_per_document(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), TitleStream(str(tmp_path / "titles"))
    # Made-up requests; the second batch brings one that an applied request has outrun.
    for seq, title in ((5, "new title"), (3, "late")):
        spark.createDataFrame([(seq, "1", json.dumps({"movie_name": title}), None)], MOVIE_ACTION).write.mode("append").parquet(landing)
        q = start_title_stream(spark.readStream.schema(MOVIE_ACTION).parquet(landing), target, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None and not q.lastProgress["stateOperators"]
        assert {r.token for r in target.index(spark).collect()} == {"new", "title"}
        assert {r.token: r.doc_count for r in target.terms(spark).collect()} == {"": 1, "new": 1, "title": 1}


def test_the_index_is_read_without_sorting_entries(spark, tmp_path):
    target = TitleStream(str(tmp_path / "titles"))
    # Made-up entries; the later batch takes a token away from document 1.
    for batch, row in enumerate([("train", "1", 2, 3, 0), ("train", "1", 0, None, 0), ("train", "2", 1, 1, 0)]):
        write_batch_folder(spark.createDataFrame([row], ENTRIES), target.index_path, batch)
    index = target.index(spark)
    assert [tuple(r) for r in index.collect()] == [("train", "2", 1, 1)]
    assert "SortAggregate" not in index._jdf.queryExecution().toString()
