"""The corpus pipeline as a whole, on made-up documents with one flaw each."""

import random
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline


def test_all_stages_take_effect(spark, tmp_path):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(r.choices(words, k=n))
    junk = lambda: "".join(r.choices("#$%&|<>{}0123456789 ", k=600))
    passage = text(15)
    good = {i: text(r.randint(80, 160)) for i in range(120)}
    bad = {i: junk() for i in range(200, 320)}
    copies = {400 + i: good[i] + " end" for i in range(10)}
    leaks = {500 + i: f"{text(60)} {passage.upper()} {text(60)}" for i in range(5)}
    docs = [(i, t, "en", f"s{i % 2}", 0.5) for part in (good, bad, copies, leaks) for i, t in part.items()]
    labels = [(i, int(i < 120)) for i in [*range(0, 120, 2), *range(200, 320, 2)]]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, score double"),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([("q1", passage)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    work = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(work.iterdir())
    index = corpus_pipeline.run(spark, str(tmp_path)).orderBy("slot").collect()
    assert {i for row in index for i in row.doc_ids} == set(good)
    # Two equal sources: the mix holds one and a half times the words.
    assert sum(row.n_tokens for row in index) > 1.3 * 120 * 120
    left = {p.name.rsplit("-", 1)[0] for p in set(work.iterdir()) - before}
    assert left == {"training-order", "shards"}
