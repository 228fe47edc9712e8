"""Deduplication operators against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconspark.llm import automaton_dedup, jaccard_join, line_runs, minhash, repeats, suffix_dedup
from tests.llm.rows import SCHEMA, odd_documents, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(sequences, length):
    """For every document which symbols lie in a window that starts earlier too."""
    seen, found = set(), {}
    for doc, symbols in sequences:
        found[doc] = [False] * len(symbols)
        for i in range(len(symbols) - length + 1):
            window = tuple(symbols[i:i + length])
            if window in seen:
                found[doc][i:i + length] = [True] * length
            seen.add(window)
    return found


@pytest.mark.parametrize("crowd", [2000, 1])
def test_words_in_repeated_windows_go(spark, crowd):
    docs = odd_documents(spark)
    words = [(d, WORD.findall(t)) for d, t in texts_of(docs)]
    gone = covered(words, 20)
    want = {d: (len(w), " ".join(x for x, g in zip(w, gone[d]) if not g)) for d, w in words}
    got = automaton_dedup.drop_repeated_passages(docs, crowd=crowd).collect()
    assert {r.doc_id: (r.n_words, r.text) for r in got} == want and any(any(g) for g in gone.values())


@pytest.mark.parametrize("crowd", [2000, 1])
def test_bytes_in_repeated_strings_go(spark, crowd):
    docs = odd_documents(spark)
    data = [(d, t.encode()) for d, t in texts_of(docs)]
    gone = covered(data, 100)
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_bytes(docs, crowd=crowd).collect()}
    for d, b in data:
        assert bytes(got[d].kept) == bytes(x for x, g in zip(b, gone[d]) if not g)
        assert got[d].n_spans == sum(g and not before for g, before in zip(gone[d], [False, *gone[d]]))


def stretches_of(texts, length, group_size=3):
    return [(i // group_size, np.frombuffer(t, np.uint8), len(t) - length + 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("length", [1, 5, 7, 8, 20, 100])
def test_ranks_find_windows_of_earlier_stretches_of_a_group(length):
    rng = random.Random(length)
    parts = [bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 2 * length))) for _ in range(6)]
    texts = [b"".join(rng.choices(parts, k=6)) + bytes(length) for _ in range(30)]
    texts += [bytes([i]) * length for i in range(4)]
    seen, want = set(), []
    for group, symbols, n in (stretches := stretches_of(texts, length)):
        windows = [(group, symbols[i:i + length].tobytes()) for i in range(n)]
        want.append([i for i, x in enumerate(windows) if x in seen or x in windows[:i]])
        seen.update(windows)
    assert [list(r) for r in suffix_dedup.match_by_ranks(stretches, length)] == want and any(want) and not all(want)


def test_only_strings_that_may_repeat_are_ranked(monkeypatch):
    rng = random.Random(1)
    shared = bytes(rng.choices(range(256), k=110))
    texts = [bytes(rng.choices(range(256), k=20)) + shared + bytes(rng.choices(range(256), k=20)) for _ in range(30)]
    ranked, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda keys, **how: ranked.append(len(keys)) or unique(keys, **how))
    found = suffix_dedup.match_by_ranks(stretches_of(texts, 100), 100)
    assert [len(f) for f in found] == [0, 11, 11] * 10
    assert sum(ranked) < 4 * sum(map(len, texts))


def test_suffix_automaton_finds_longest_matches():
    automaton = automaton_dedup.SuffixAutomaton()
    known, text = ["abcbcab", "bbca", "aaaa"], "xabcbbcaaab"
    for k in known:
        automaton.add(k)
    want = [max(n for n in range(i + 2) if any(text[i + 1 - n:i + 1] in k for k in known)) for i in range(len(text))]
    assert automaton.matches(text) == want


def test_repeated_rows_are_not_copies_of_each_other(spark):
    docs = odd_documents(spark).where("doc_id IN (0, 3)")
    twice = docs.union(docs)
    assert {r.n_removed for r in automaton_dedup.drop_repeated_passages(twice).collect()} == {0}
    assert {r.n_removed for r in suffix_dedup.drop_repeated_bytes(twice).collect()} == {0}
    assert {r.n_removed for r in line_runs.drop_repeated_lines(twice).collect()} == {0}


def test_copies_are_told_by_their_rank(spark, monkeypatch):
    plans, write = [], repeats.settled
    monkeypatch.setattr(repeats, "settled", lambda df, job: plans.append(df._jdf.queryExecution().toString()) or write(df, job))
    suffix_dedup.drop_repeated_bytes(odd_documents(spark))
    assert "rank(" in plans[0] and "first(struct" not in plans[0]


def test_components_equal_brute_force(spark):
    docs = odd_documents(spark)
    sets = {}
    for d, t in texts_of(docs):
        w = WORD.findall(t.translate({c: c + 32 for c in range(65, 91)}))
        sets[d] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    name = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = {d: new if n == old else n for d, n in name.items()}
    got = jaccard_join.similar_documents(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), name[d]) for d, s in sets.items()}
    assert name[2] == 0


def test_filter_misses_few_pairs_at_every_threshold():
    for percent in range(1, 101):
        keys, orders = jaccard_join.filter_size(percent)
        assert (1 - (percent / 100) ** orders) ** keys <= 1.0001e-7


def test_runs_of_lines_go_from_later_documents(spark):
    # Made-up lines.
    shared, long_line = "l1\nl2\n\nl3\nl4", " ".join(f"v{i}" for i in range(60))
    texts = [f"a\n{shared}\nb", f"c\n{shared}\nd", "l1\nl2\ne", long_line + "\nf", "g\n" + long_line, None, ""]
    docs = spark.createDataFrame([(i, t, None, None, 0, 0, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("c\n\nd", 4), 2: (texts[2], 0), 3: (texts[3], 0), 4: ("g", 1), 5: (None, 0), 6: ("", 0)}


def test_lines_in_repeated_runs_equal_brute_force(spark):
    # Made-up lines from a small vocabulary, some of them long, so that runs overlap and tie in every way.
    r = random.Random(5)
    line = lambda: r.choice(["", " "]) if r.random() < 0.1 else " ".join([r.choice("abcde")] * r.choice([1, 1, 1, 24, 26, 50]))
    texts = {i: "\n".join(line() for _ in range(r.choice([1, 2, 3, 12]))) for i in range(60)}
    seen, want = set(), {}
    for doc, text in texts.items():
        lines = text.split("\n")
        filled, gone = [i for i, x in enumerate(lines) if x.strip()], set()
        for i in range(len(filled)):
            for n in (1, 2, 3):
                places = filled[i:i + n]
                run = tuple(lines[p] for p in places)
                if len(run) == n and (n == 3 or n == len(filled) or sum(len(x.split()) for x in run) >= 50):
                    gone |= set(places) if run in seen else set()
                    seen.add(run)
        want[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    docs = spark.createDataFrame([(i, t, None, None, 0, 0, "r", 1) for i, t in texts.items()], SCHEMA).repartition(5)
    got = {x.doc_id: (x.text, x.n_lines, x.n_removed) for x in line_runs.drop_repeated_lines(docs).collect()}
    assert got == want and 0 < sum(n > 0 for *_, n in want.values()) < 60


def test_short_passages_and_copies_of_short_documents_go(spark):
    # Made-up lines.
    pair = "\n".join(" ".join(f"{c}{i}" for i in range(30)) for c in "pq")
    texts = [f"a\n{pair}\nb", f"c\nd\n{pair}", "one line", "one line\n", "x\n\ny", "x\ny", "x\nz", f"one line\n{pair[:60]}", pair]
    docs = spark.createDataFrame([(i, t, None, None, 0, 0, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.n_removed for r in line_runs.drop_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 2, 2: 0, 3: 1, 4: 0, 5: 2, 6: 0, 7: 0, 8: 2}


def test_fingerprints_estimate_likeness_and_lead_to_pairs(spark):
    docs = odd_documents(spark)
    prints = {r.doc_id: r.signature for r in minhash.fingerprints(docs).collect()}
    assert prints[0] == prints[1] and prints[5] == prints[6] == prints[7]
    assert sum(a == b for a, b in zip(prints[0], prints[2])) > 50
    pairs = {(r.doc_id, r.near_id) for r in minhash.near_duplicates(docs).collect()}
    assert pairs == {(1, 0), (2, 0)}


def test_near_copies_among_pages_of_one_template_are_paired(spark):
    # Made-up pages: pages of a pair share 82 percent, others 74 percent, all through one template.
    part = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    texts = [f"{part('t', 855)} {part(f'p{i // 2}', 50)} {part(f'c{i}', 99)}" for i in range(80)]
    docs = spark.createDataFrame([(i, t, None, None, 0, 0, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    pairs = {(r.doc_id, r.near_id) for r in minhash.near_duplicates(docs).collect()}
    assert pairs == {(i + 1, i) for i in range(0, 80, 2)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (automaton_dedup.drop_repeated_passages(none), suffix_dedup.drop_repeated_bytes(none), minhash.fingerprints(none),
                   jaccard_join.similar_documents(none), line_runs.drop_repeated_lines(none), minhash.near_duplicates(none)):
        assert result.agg(F.count("*")).first()[0] == 0
