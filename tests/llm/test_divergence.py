"""Source divergence against plain counting in whole numbers."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cohortcast.llm.divergence import source_divergence


def by_brute_force(rows, listed):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang in in_docs.keys() | {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        counts = {s: c for (g, s), c in groups.items() if g == lang}
        shares = {}
        for name, c in [(None, sum(counts.values(), Counter())), *counts.items()]:
            total = sum(c[t] for t in kept) + len(kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        for s in counts:
            pairs = [(o, sum(f(shares[s][t], shares[o][t]) for t in kept)) for o in counts if o != s]
            terms = [(t, f(shares[s][t], shares[None][t])) for t in kept if counts[s][t] and shares[s][t] > shares[None][t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, listed)):
                values.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(values[:most])]
    return sorted(out)


def made_up_rows(seed):
    """Made-up documents of several languages and sources, odd ones included."""
    r = random.Random(seed)
    words = ["Der", "ÉTÉ", "été", "naïve", "a", "A", "Zz", *("".join(r.choice("abcdeé") for _ in range(r.randint(1, 4))) for _ in range(60))]
    text = lambda: r.choice(["", "1 ", " "]) + r.choice([" ", ", ", "\n7", "_"]).join(r.choices(words, range(1, len(words) + 1), k=r.randrange(40)))
    rows = [(r.choice(["en", "en", "de", None]), r.choice(["s1", "s1", "s2", "s3", None]), text()) for _ in range(120)]
    return [*rows, ("en", "s1", None), ("en", "silent", ""), ("fr", "alone", "mot"), ("it", "x", "12"), ("it", "y", None), ("", "", "a"), *rows[:5] * 3]


def test_matches_brute_force(spark):
    for seed, listed, digest in ((1, 200, F.xxhash64), (2, 7, F.xxhash64), (3, 5, lambda term: F.crc32(term) % 16)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*x, 0) for x in rows], "lang string, source string, text string, digest int").repartition(3)
        got = [tuple(x) for x in source_divergence(docs, listed=listed, digest=digest).collect()]
        assert sorted(got) == by_brute_force(rows, listed)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
