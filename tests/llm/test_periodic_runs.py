"""Runs against a plain search over all periods."""

import random
import re
from fractions import Fraction
from hashlib import sha256

from cohortcast.llm.periodic_runs import collapse_runs, run_report


def by_brute_force(text):
    """All runs of a text, and what is left of it."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    stretches = {}
    for p in range(1, len(w) // 3 + 1):
        at = 0
        while at + p < len(w):
            end = at
            while end + p < len(w) and w[end] == w[end + p]:
                end += 1
            if end + p - at >= max(24, 3 * p):
                stretches.setdefault((at, end + p), p)
            at = end + 1
    runs = sorted((a, b - a, p) for (a, b), p in stretches.items())
    drop = {i for a, n, p in runs for i in range(a + p, a + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in drop)


def made_up_texts(seed):
    """Made-up texts: loops of all periods, nested and cut loops, few distinct words."""
    r = random.Random(seed)
    word = lambda k: "abcdefghijklmnopqrstuvwxyz"[r.randrange(k)] * r.randint(1, 2)
    out = []
    for _ in range(150):
        words = []
        for _ in range(r.randint(1, 4)):
            words += [word(26) for _ in range(r.randrange(20))]
            piece = [word(r.choice((1, 2, 3, 26))) for _ in range(r.randint(1, 40))]
            if r.random() < 0.5:
                inner = piece[: r.randint(1, 5)]
                piece = piece[:3] + inner * r.randint(2, 20) + piece[3:]
            loop = piece * r.randint(1, 8)
            words += loop[: r.randint(1, len(loop))]
        if r.random() < 0.3:
            words[r.randrange(len(words))] = "é"
        out.append(" ".join(words))
    return out + [None, "", " \n ", "a", "la " * 23, "la " * 24, "\x0bla\x0cla " * 40, "x y " * 700, "é\u00a0x\n" * 30]


def test_matches_brute_force(spark):
    for seed in range(2):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
        got = {r.doc_id: r for r in collapse_runs(docs).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            runs, kept = by_brute_force(text)
            assert [tuple(x) for x in got[i].runs] == runs, text
            assert got[i].collapsed == kept


def test_long_texts(spark):
    """A text of over a megabyte that is one loop, one made of two words in an
    order without loops, and one with a loop of a very long period."""
    r = random.Random(5)
    order = ["a" if bin(i).count("1") % 2 else "b" for i in range(20_000)]
    piece = [str(r.randrange(10**6)) for _ in range(50_000)]
    texts = ["la " * 400_000, " ".join(order), " ".join(["start", *piece * 3, *piece[:7]])]
    got = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in g.runs] for g in got] == [[(0, 400_000, 1)], [], [(1, 150_007, 50_000)]]
    assert got[0].collapsed == "la" and got[2].collapsed == " ".join(["start", *piece])


def test_report(spark):
    texts = ["x " + "a b " * 20 + "c " * 40 + "d " * 40, "no loop", None]
    rows = run_report(spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")).collect()
    for text in texts:
        runs, kept = by_brute_force(text)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if runs else (None,) * 3
        milli = 1000 * best[1] // best[2] if runs else None
        listed = "".join("%d,%d,%d\n" % x for x in runs)
        assert (7, len(runs), *best, milli, sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest()) in [tuple(r) for r in rows]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
