"""The classifier on held-out texts, and its odd cases."""

import random

import numpy as np
import pytest

from cohortcast.llm.compression_classifier import drop_low_quality, fit, fit_curve, quality_report, with_quality


def made_up(n):
    """Made-up prose labelled good; made-up shouting and loops labelled bad."""
    r = random.Random(4)
    word = lambda: "".join(r.choice(["th", "er", "on", "an", "re", "he", "in"]) for _ in range(r.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(r.randint(30, 200))]
        bad = i % 3 == 0
        text = " ".join(w.upper() + "!!$" for w in words) if bad else " ".join(words) + "."
        rows.append((i, text, 0 if bad else 1))
    return rows


def test_held_out_texts_are_told_apart(spark):
    frame = spark.createDataFrame(made_up(600), "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality")
    rows = quality_report(frame.select("doc_id", "text"), labels).join(labels, "doc_id").where("held_out").collect()
    assert 60 < len(rows) < 200
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_get_a_score(spark):
    rows = [(*r, 9.0) for r in made_up(120)] + [(None, None, 1, None), (500, "", 0, 1.0), (501, "x" * 300_000, None, 1.0), (3, "again", 1, 1.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    labels = frame.select("doc_id", "quality")
    scored = with_quality(frame, fit(frame, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    kept = drop_low_quality(frame, labels)
    assert kept.columns == frame.columns and 60 < kept.count() < 100


def test_long_texts_are_learned_to_their_end(spark):
    """Made-up texts that begin alike and differ only after 70,000 characters."""
    rows = made_up(240)
    start = " ".join(t for _, t, good in rows if good)[:70_000]
    long = [(i, f"{start} {text}", good) for i, text, good in rows]
    labels = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    dictionaries = fit(spark.createDataFrame(long, "doc_id long, text string, quality int"), labels).dictionaries
    assert b"!!$ " in dictionaries[0] and b"!!$ " not in dictionaries[1]


def test_labels_of_one_class_score_their_share(spark):
    frame = spark.createDataFrame([(1, "a b", 1), (2, "c", 1)], "doc_id long, text string, quality int")
    assert {r.score for r in with_quality(frame, fit(frame, frame)).collect()} == {1.0}
    assert {r.score for r in with_quality(frame, fit(frame, frame.limit(0))).collect()} == {0.5}
    assert with_quality(frame.limit(0), fit(frame, frame)).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_curve_is_optimal_where_classes_hardly_overlap(seed):
    draw = np.random.default_rng(seed)
    truth = (draw.random(2000) < 0.8).astype(float)
    gain = np.where(truth == 1, 1, -1) * draw.exponential(size=2000) * 9 + draw.normal(size=2000)
    # Made-up outliers on the wrong side, far from all others.
    gain[:3] = np.where(truth[:3] == 1, -40, 40)
    x = np.stack([np.ones(2000), gain, gain * draw.normal(3, 2, 2000), gain**2], 1)
    x[:, 1:] = (x[:, 1:] - x[:, 1:].mean(0)) / x[:, 1:].std(0)
    w = fit_curve(x, truth, np.ones(2000))
    slope = x.T @ (truth - 1 / (1 + np.exp(-x @ w))) - 0.01 * w
    assert np.abs(slope).max() < 1e-3
