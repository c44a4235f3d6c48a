"""Benchmark search against plain sliding windows."""

import random
import re

import numpy as np
from cohortcast.llm import decontamination
from cohortcast.llm.decontamination import WordIndex, drop_contaminated, find_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items, size=10):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        for p in {tuple(b[i : i + size]) for i in range(max(1, len(b) - size + 1))} if b else ():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i : i + len(p)]) == p:
                    hit.update(range(i, i + len(p)))
                    found.add(str(item))
    return len(w), sorted(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    symbols = np.append(rng.integers(0, 4, 500), 0)
    index = WordIndex(symbols, 5)
    for size in (1, 2, 4):
        phrases = rng.integers(1, 6, (40, size))
        low, high = index.search(phrases)
        for p, a, b in zip(phrases, low, high, strict=True):
            there = [i for i in range(501 - size) if (symbols[i : i + size] == p).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == there


def made_up(seed):
    """Made-up items and documents that quote them in part, in whole or changed."""
    r = random.Random(seed)
    text = lambda n: " ".join(r.choice(["the", "Of", "é", "cat7", "dog", "run", "ÀB"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 9, 10, 11, 25, 40, 40, 14])]
    items += [(50, items[4][1]), (51, ""), (52, None), (53, "..."), (None, text(12))]
    docs = [(i, text(r.randrange(60)) + r.choice(["! ", "-", "\n"]) + (r.choice(items)[1] or "").upper()) for i in range(80)]
    docs += [(90, None), (91, ""), (92, "?!"), (93, docs[0][1]), (93, docs[0][1]), (None, items[5][1] * 2)]
    return docs, items


def test_matches_brute_force(spark, monkeypatch):
    for seed, block in ((1, 8 << 20), (2, 100)):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        monkeypatch.setattr(decontamination.benchmark_blocks, "__defaults__", (block,))
        docs, items = made_up(seed)
        frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n_words int").repartition(2)
        got = find_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert len(got) == len(docs)
        for row in got:
            n, hit, found = by_brute_force(row.text, items)
            assert row.n_words == n
            assert [i for s in row.hit_spans for i in range(s.begin, s.end)] == hit
            assert row.hit_items == [x for x in found if x != "None"]


def test_clean_documents_stay_as_they_are(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "x " + passage, "a"), (2, "clean text", None), (3, None, "b")], "doc_id long, text string, hit_spans string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_passages(docs, items).collect() == []
    assert find_passages(one, items).collect()[0].hit_items == []
