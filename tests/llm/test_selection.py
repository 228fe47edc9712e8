"""Filtering, language identification, mixing and packing."""

from __future__ import annotations

import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from beaconspark.llm import language_id, mixing, packing, quality, url_rules
from tests.llm.rows import SCHEMA, odd_documents, prose, texts_of


def test_outliers_of_a_source_are_rejected(spark):
    # Made-up prose and made-up shouting.
    good = [(i, prose(i, 120 + i), "en", "s1", 0, 0, "r", 1) for i in range(300)]
    bad = [(1000 + i, prose(i, 150).upper().replace(" ", "!! "), "en", "s1", 0, 0, "r", 1) for i in range(20)]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {r[0] for r in good}
    sound = quality.sound_documents(docs)
    assert sound.columns == docs.columns and sound.count() == len(good)


def test_small_sources_are_judged_by_their_whole_language(spark):
    # Made-up prose and made-up shouting; the last language has few documents and is judged by all.
    good = [(i, prose(i, 120 + i), "en", ["s1", None][i % 2], 0, 0, "r", 1) for i in range(500)]
    shout = lambda i: prose(i, 150).upper().replace(" ", "!! ")
    bad = [(1000 + i, shout(i), ["en", "de"][i % 2], "s2", 0, 0, "r", 1) for i in range(40)]
    few = [(2000 + i, prose(i, 130), ["en", "de"][i % 2], "s3", 0, 0, "r", 1) for i in range(6)]
    kept = quality.quality_verdicts(spark.createDataFrame(good + bad + few, SCHEMA)).where("kept").collect()
    assert sorted(r.doc_id for r in kept) == [r[0] for r in good + few]


def test_text_statistics_of_odd_texts(spark):
    docs = odd_documents(spark)
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for doc, text in texts_of(docs):
        words, places = text.split(), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in (i, i + 1, i + 2)}
        assert (got[doc].n_words, got[doc].n_repeat_words) == (len(words), len(repeated))
    assert quality.quality_verdicts(docs.where("false")).count() == 0


def test_longest_address_rule_wins(spark):
    urls = ["https://a.example.com/en/1", "http://www.example.com/en/2?x", "http://EXAMPLE.com/de/", "http://b.net/es/x", "http://net/fr/",
            "http://b.net/esx", "http://notexample.org/en/", "http://ads-track.b.org/", None, "no address", "http://com", "http://x.com/a://y.net/es/"]
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, best string")
    rules = [url_rules.address_rule(*r) for r in url_rules.ADDRESS_RULES] + [url_rules.pattern_rule(*r) for r in url_rules.PATTERN_RULES]
    got = {r.page_id: (r.rule if r.by_address else None, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    block = ("example.com/en/", "block")
    assert [got[i] for i in range(13)] == [
        block, ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block"), ("net/fr/", "block"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"), block]


def test_language_of_held_out_texts(spark):
    # Two made-up languages with different letters.
    text = lambda i, letters: " ".join("".join(letters[(i * 7 + j * k) % len(letters)] for k in range(2, 7)) for j in range(40))
    rows = [(i, text(i, "abcdefgh" if i % 2 else "opqrstuv"), "xx" if i % 2 else "yy") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(1001, None, None), (1002, "", None), (1003, "12 34 !", None)], docs.schema)
    got = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 120").union(odd), model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[120:])
    assert {got[i].lang_pred for i in (1001, 1002, 1003)} == {"und"}
    assert language_id.identify(docs, language_id.train(docs.where("false"))).where("lang_pred = 'und'").count() == 200


def test_prediction_depends_on_the_text_alone():
    texts = [prose(i, 1 + i % 40) for i in range(60)] + ["", "a", None, "漢字"]
    r = np.random.default_rng(2)
    model = language_id.Model(["x", "y"], r.normal(0, 1, (language_id.BUCKETS, 2)).astype(np.float32), 0.1, 0.5)

    def scores(chosen):
        return next(language_id._identify([pd.DataFrame({"text": chosen})], model))["score"].tolist()

    alone = [scores([t])[0] for t in texts]
    assert scores(texts) == alone and scores(texts[::-1]) == alone[::-1]


def test_targets_are_capped_and_shared():
    targets = mixing.share_targets({"a": 10, "b": 1000, None: 0, "c": 500})
    assert targets[None] == 0 and targets["a"] <= 30 and abs(sum(targets.values()) - 1510) < 1e-6


def test_flow_routes_shared_documents_to_the_source_that_lacks_words():
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route({("a",): 10}, {"a": 100}) == {("a",): 30}


def test_mix_comes_near_the_targets(spark):
    rows = [(i, 5 + i % 40, ["s1", "s2", None][i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string").withColumn("sources", F.array("source"))
    quotas = {"s1": 1000, "s2": 9000, None: 5000}
    mixed = mixing.mix(docs, quotas)
    got = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert all(abs(got[s] - q) <= 45 for s, q in quotas.items()) and mixed.agg(F.max("copies")).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(5), quotas).collect())


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, plain = odd_documents(spark), Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    ids = {d: b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == d), key=lambda p: p.start)) for d, _ in texts_of(docs)}
    for d, text in texts_of(docs):
        assert np.frombuffer(ids[d], "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, packing.END]
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SIZE
    assert packing.pack(docs.where("false"), path).count() == 0


def test_packing_encodes_each_word_of_letters_once():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, plain, seen = packing.WordTokenizer(path), Tokenizer.from_file(path), []
    model = words.model
    words.model = SimpleNamespace(tokenize=lambda stem: seen.append(stem) or model.tokenize(stem))
    # Made-up texts: the same word with different marks and cases, and letters that change when composed or lower-cased.
    for texts in [["Harbour harbour, HARBOUR&&& harbour", None, ""],
                  ["harbour!? harbour.\n\n(harbour) harbour's", "J\u030c \u0130, \u212a. 12.5% <|endoftext|> \t_ \u03a3\u03a3 \u00c5\u00df\u00ff;"]]:
        ids = [np.frombuffer(i, "<u4").tolist() for i in words.encode(pa.array(texts, pa.string())).to_pylist()]
        assert ids == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert seen.count("harbour") == 1


def test_packing_takes_a_batch_in_portions(monkeypatch):
    monkeypatch.setattr(packing, "TOGETHER", 100)
    texts = ["a" * n for n in (30, 40, 50, 0, 350, 20, 99)] + [None, "b"]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    parts = [part["text"].to_pylist() for part in packing._portions(batch)]
    assert [t for part in parts for t in part] == texts and len(parts) > 3
    assert all(sum(len(t or "") for t in part[1:]) <= 100 for part in parts)
