"""Measures against plain Python, cutoffs against exact binomial sums."""

import math
import random
import re

import pytest
from cohortcast.llm import quality_rules
from cohortcast.llm.quality_rules import _at_most, certified_cutoffs, judge, measured
from pyspark.sql import functions as F


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(covered), len(lines), len(lines) - len(set(lines)),
        len(re.findall(r"[#*$%&|<>]", text)), sum(c.isupper() for c in text),
    )


def made_up():
    """Made-up texts with repeated lines, loops and symbols."""
    r = random.Random(8)
    line = lambda: " ".join(r.choice(["a", "Bc", "é#", "x$%", "日本", "\x0by"]) for _ in range(r.randrange(14)))
    texts = ["\n".join(r.choice([line(), "same line here", " same line here", ""]) for _ in range(r.randrange(12))) for _ in range(120)]
    return texts + [None, "", " \n ", "one", "la " * 7, "la " * 8, "la " * 9, "la " * 400, "a b c d e f g h " * 2, "a b c d e f g h i " + "a b c d e f g h"]


def test_measures(spark):
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(made_up())], "doc_id int, text string, n_words int, words int")
    for row in measured(docs).collect():
        assert tuple(row[m] for m in quality_rules.MEASURES) == by_hand(row.text), row.text
        assert row.words == 8


def test_binomial_bound(spark):
    cases = [(k, n) for n in (1, 50, 3000) for k in (0, 1, 5, 20) if k <= n]
    frame = spark.createDataFrame(cases, "k long, n long").select("k", "n", _at_most(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in frame.collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(1.0 if k >= n * 0.01 else exact, rel=1e-6)


def test_cutoffs_stay_clear_of_good_documents(spark):
    """Made-up measures: English good texts have up to 15% symbols, of German
    ones there are too few."""
    rows = [("en", 100, 500, 0, 10, 0, i % 16, 1) for i in range(8000)] + [("de", 100, 500, 0, 10, 0, 0, 1)] * 50
    good = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_repeat_words long, n_lines long, n_dup_lines long, n_symbols long, n_capitals long")
    cutoffs = {r.stratum: r for r in certified_cutoffs(good).collect()}
    assert cutoffs["en"].symbols == 0.2 and cutoffs["en"].long_words == 8 and cutoffs["en"].repeated_lines == 0.1
    assert cutoffs["de"].symbols is None


def test_some_hundred_good_documents_certify_all_rules(spark):
    """Made-up measures of four languages with 600 good texts each."""
    rows = [(lang, 100, 500, 0, 10, 0, 0, 1) for lang in ("en", "de", "fr", None) for _ in range(600)]
    good = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_repeat_words long, n_lines long, n_dup_lines long, n_symbols long, n_capitals long")
    strictest = tuple(grid[-1] for _, grid in quality_rules.RULES.values())
    assert {tuple(r) for r in certified_cutoffs(good).collect()} == {(lang, *strictest) for lang in ("en", "de", "fr", None)}


def test_verdicts(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "FALSE_REJECTIONS", 0.5)
    clean = [(i, "some plain words of a text that goes on and on without any trouble at all for number " + f"{i} x y z", None) for i in range(300)]
    odd = [(900, "b$$ " * 3 + " ".join(f"w{i}$$$" for i in range(40)), None), (901, None, None), (902, "la " * 60, "xx"), (5, clean[5][1], None)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)] + [(900, 0), (7, None)], "doc_id long, quality int")
    rows = judge(docs, labels).collect()
    assert len(rows) == len(clean) + 4
    verdict = {r.doc_id: (r.base_failed, r.kept, r.failed_rules) for r in rows}
    assert verdict[5] == (False, True, []) and verdict[900] == (False, False, ["symbols"])
    assert verdict[901] == (True, False, []) and verdict[902][0]
    assert judge(docs.limit(0), labels).collect() == [] and judge(docs, labels.limit(0)).where("kept").count() == 302
