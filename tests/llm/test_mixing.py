"""Mixing: targets by hand, taken words against a plain queue."""

from collections import defaultdict

import pytest
from cohortcast.llm.mixing import mix_report, mix_sources, mixed_documents


def made_up():
    """Made-up documents of five sources, one of them null and one without words."""
    rows = [(i, "w " * (1 + i % 7), "abcd"[i % 3] if i % 2 else "a") for i in range(400)]
    rows += [(1000 + i, "x\ty\x0bz \n", None) for i in range(30)] + [(2000, None, "e"), (2001, " \n", "e"), (4, "w " * 5, "a"), (None, "w", "b")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int")


def targets_by_hand(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 2 * sizes[s]
            rest -= target[s]
        open_ -= over


def test_targets_and_taken_words(spark):
    rows = made_up()
    got = mix_report(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    wanted = targets_by_hand(sizes)
    source_of = {(i, len((t or "").split())): s for i, t, s in rows}
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id, r.size]
        assert r.target == pytest.approx(wanted[source]) and r.source_size == sizes[source]
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in wanted)
    assert sorted(map(str, got)) == sorted(map(str, mix_report(frame(spark, rows).repartition(5)).collect()))


def test_sources_advance_together(spark):
    sized, queue = mix_sources(frame(spark, made_up()))
    rows = queue.join(sized.select("row", "target", "source_size", "doc"), "row").orderBy("finish").collect()
    half = [r for r in rows if r.finish <= 0.5]
    sent = defaultdict(int)
    for r in half:
        sent[r.target] += r.taken
    assert all(abs(words - target / 2) <= 8 for target, words in sent.items())


def test_documents_of_the_mix(spark):
    docs = frame(spark, made_up())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg({"doc_id": "count"}).first()[0]
    assert words > 400 and max(r["count"] for r in mixed.where("doc_id <> 4").groupBy("doc_id").count().collect()) == 2


def test_uses_of_repeated_ids_are_not_averaged(spark):
    """Made-up documents that all have the same id."""
    rows = [(1, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(60)]
    words = mixed_documents(frame(spark, rows)).selectExpr("sum(size(split(trim(text), ' ')))").first()[0]
    assert abs(words - 1.5 * sum(1 + i % 7 for i in range(60))) <= 7


def test_no_documents(spark):
    assert mix_report(frame(spark, [])).collect() == []
    assert mixed_documents(frame(spark, [(1, None, None)])).collect() == []
