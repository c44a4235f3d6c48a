"""Licence scan against a plain check of every block and template."""

import random
import re

from cohortcast.llm.license_scan import license_report, scan_licenses

TEMPLATES = [("short", "Free under the Sun Licence"), ("long", "you may copy and change and sell this text if this very notice stays in all copies of it"), ("tiny", "all free")]


def words_of(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def blocks_by_brute_force(text, containment):
    w, found = words_of(text), {}
    for label, template in TEMPLATES:
        t = words_of(template)
        for start in range(0, len(w), len(t)):
            share = len(set(w[start : start + 2 * len(t)]) & set(t)) / len(set(t))
            if share >= containment:
                found[start, start + 2 * len(t), label] = share
    return sorted((*k, v) for k, v in found.items())


def made_up_texts(seed):
    """Made-up texts with whole, changed and scattered notices."""
    r = random.Random(seed)
    filler = ["the", "and", "it", "stays", "sun", "x", "YEAR", "été", "of", "in"]
    out = []
    for _ in range(200):
        words = r.choices(filler, k=r.randrange(30))
        for _ in range(r.randrange(3)):
            notice = words_of(r.choice(TEMPLATES)[1])
            for _ in range(r.randrange(4)):
                notice[r.randrange(len(notice))] = r.choice(filler)
            if r.random() < 0.2:
                r.shuffle(notice)
            words += notice + r.choices(filler, k=r.randrange(20))
        out.append(r.choice([" ", ", ", "\n* "]).join(words))
    return [*out, None, "", "...", "All FREE", " free / all "]


def test_finds_every_block(spark):
    for seed, containment in ((1, 0.9), (2, 0.75), (3, 0.5)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, notices string").repartition(3)
        got = {r.doc_id: r for r in scan_licenses(docs, TEMPLATES, containment=containment).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            assert got[i].n_words == len(words_of(text))
            assert [tuple(x) for x in got[i].notices] == blocks_by_brute_force(text, containment), text


def test_report(spark):
    texts = {
        "Licence: MIT-License, mit\nlicense; the General Public  License": (9, 3, 1, 6, "gpl,mit", "gpl,mit", 1.0),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc", 1.0),
        "mit der License": (3, 0, None, None, "", "", 0.0),
        "x " * 20 + "permission is granted, free of charge, to any person obtaining a copy of this software and its associated documentation files"
        ", to deal in the Software without restriction": (47, 0, None, None, "", "mit", None),
        None: (0, 0, None, None, "", "", 0.0),
    }
    docs = spark.createDataFrame([(5, t) for t in texts], "doc_id long, text string")
    got = sorted((tuple(r) for r in license_report(docs).collect()), key=str)
    want = sorted(((5, *v) for v in texts.values()), key=str)
    for g, w in zip(got, want, strict=True):
        assert g[:7] == w[:7] and (w[7] is None and 0.9 <= g[7] < 1 or g[7] == w[7])


def test_long_text_and_no_documents(spark):
    """A text of over a megabyte that names a licence in every line."""
    text = "Released under the MIT License.\n" * 40_000
    row = license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row) == (1, 200_000, 40_000, 3, 199_998, "mit", "mit", 1.0)
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
