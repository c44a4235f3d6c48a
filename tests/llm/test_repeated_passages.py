"""Repeat removal against a plain dictionary of all windows."""

import random
from collections import defaultdict

from cohortcast.llm.repeated_passages import remove_repeats


def by_brute_force(rows, window):
    seen, cut = defaultdict(list), defaultdict(set)
    words = [(text or "").replace("\x0b", " ").split() for _, text in rows]
    for d, w in enumerate(words):
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])].append((d, i))
    for places in seen.values():
        if len(places) > 1:
            for d, i in places:
                cut[d].update(range(i, i + window))
    return sorted(
        (str(rows[d][0]), len(w), len(cut[d]), " ".join(x for i, x in enumerate(w) if i not in cut[d]))
        for d, w in enumerate(words)
    )


def made_up_rows(seed):
    """Made-up texts with shared passages, copies, loops and odd cases."""
    r = random.Random(seed)
    text = lambda n, v=40: " ".join(r.choice("abcdefgh") * r.randint(1, 3) + str(r.randrange(v)) for _ in range(n))
    shared = [text(n) for n in (9, 12, 13, 30, 60)]
    rows = [(i, "\n".join([text(r.randrange(30)), r.choice(shared), text(r.randrange(20)), r.choice(shared)])) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(5)] + [(3, rows[3][1]), (3, text(40)), (None, text(15)), (None, shared[4])]
    rows += [(200, None), (201, ""), (202, " \n "), (203, "la " * 50), (204, "la " * 12), (205, "la " * 11), (206, "é x " * 9)]
    return rows


def test_matches_brute_force(spark):
    for seed, window in ((1, 12), (2, 13), (3, 5)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*x, "old") for x in rows], "doc_id long, text string, kept string").repartition(3)
        got = remove_repeats(docs, window).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == by_brute_force(rows, window)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
