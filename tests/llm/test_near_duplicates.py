"""Near duplicates against all pairs compared directly."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from cohortcast.llm.components import connected_components
from cohortcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, signatures


def shingles(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def classes(rows, limit=0.8):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and sum((sets[i] & sets[j]).values()) >= limit * sum((sets[i] | sets[j]).values()):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    groups = defaultdict(list)
    for (i, _), x in zip(rows, label, strict=True):
        groups[x].append(i)
    return sorted(sorted(g) for g in groups.values())


def made_up(seed):
    """Made-up texts with copies that have some words changed."""
    r = random.Random(seed)
    text = lambda n: [r.choice("abcdefghijkl") + str(r.randrange(90)) for _ in range(n)]
    rows, passage = [], text(60)
    for k in range(40):
        base = text(r.choice([3, 5, 9, 80, 300]))
        for _ in range(r.choice([1, 1, 2, 30 if k == 7 else 4])):
            copy = list(base)
            for _ in range(r.randrange(1 + len(base) // 40)):
                copy[r.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [" ".join(passage + text(40)) for _ in range(25)]
    rows += [rows[0].upper() + "!", "la " * 50, "la " * 52, "la " * 90, "one", "One.", "", None, " ?", None]
    return list(enumerate(rows))


def test_same_classes_as_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, class_id int").repartition(3)
        got = defaultdict(list)
        for r in near_duplicate_classes(docs).collect():
            got[r.class_id].append(r.doc_id)
        assert sorted(sorted(g) for g in got.values()) == classes(rows)
        assert all(k == min(g) for k, g in got.items())


def test_alike_pairs_among_pages_of_one_template(spark):
    """Made-up pages that share most of their words, but only pairs share enough."""
    r = random.Random(5)
    text = lambda n: [r.choice("abcdefghijkl") + str(r.randrange(9000)) for _ in range(n)]
    template, rows = text(240), []
    for _ in range(150):
        pair = text(14)
        rows += [" ".join(template + pair + text(26)) for _ in range(2)]
    want = classes(list(enumerate(rows)))
    assert [len(g) for g in want] == [2] * 150
    got = defaultdict(list)
    for x in near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect():
        got[x.class_id].append(x.doc_id)
    assert sorted(sorted(g) for g in got.values()) == want


def test_signatures_agree_like_weighted_sets():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(1, 2**63, 600, dtype=np.uint64), rng.integers(1, 2**63, 400, dtype=np.uint64)
    area = np.concatenate([shared, own[:200], shared, own[200:]])
    drawn = signatures(np.repeat([0, 1], 800), area, 2, size=4000)
    assert abs((drawn[0] == drawn[1]).mean() - 0.6) < 0.03


def test_one_of_each_class_stays(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z"), (None, "q", "n"), (2, "a b c d e f", "y"), (None, "Q!", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}
    assert kept.count() == 3
    assert near_duplicate_classes(docs.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:], strict=False)) + [(300, 301), (301, 300), (400, 400), (300, 302), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(200)} | {300: 300, 301: 300, 302: 300}
