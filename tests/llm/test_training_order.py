"""Shards must give back exactly the tokens of every document."""

import glob
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from cohortcast.llm.training_order import VOCABULARY, TokenEncoder, read_records, slot_of, write_training_order

ODD = ["", None, " ", "a", " a", "a ", "a  b", "a\n\nb  ", "x\n y", "é  ü", "  a", "don't  won't", "a" * 3000, "it's 12345 !!! ok", "\t\ta b\x0b c", "日本語 テスト", "'s 's"]


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return TokenEncoder(f.read())


def made_up(n):
    r = random.Random(2)
    return [" ".join("".join(r.choices("abcdé,.'\n3", k=r.randint(1, 9))) for _ in range(r.randrange(120))) for _ in range(n)]


def test_shared_words_encode_like_whole_texts(encoder):
    texts = ODD + made_up(200)
    for part in (texts, ["a  b"], ["a b"], []):
        tokens, counts = encoder(pa.array(part, pa.string()))
        pieces = np.split(tokens, np.cumsum(counts)[:-1]) if len(part) else []
        assert [p.tolist() for p in pieces] == [[*encoder.plain.encode_ordinary(t or ""), encoder.end] for t in part]


def test_slots_are_a_shuffled_permutation():
    for total in (1, 2, 3, 17, 1000, 70_001):
        slots = slot_of(np.arange(total), total, key=5)
        assert sorted(slots.tolist()) == list(range(total))
    assert abs(np.corrcoef(slots, np.arange(total))[0, 1]) < 0.02
    assert (slots != slot_of(np.arange(total), total, key=6)).mean() > 0.99


def test_round_trip(spark, encoder, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD + made_up(150))] + [(None, "no id", None), (3, "a", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(3)
    index = write_training_order(docs, str(tmp_path / "shards"), sequence_tokens=64, per_shard=20).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    by_shard, found = {}, []
    for r in index:
        file = glob.glob(f"{r.path}/part-*")
        assert len(file) == 1 and r.offset == r.slot % 20 * 130
        by_shard.setdefault(r.shard, read_records(file[0], 64))
        record = by_shard[r.shard][r.slot % 20]
        assert (read_records(file[0], 64, r.slot % 20)[0] == record).all()
        found.append((r.doc_ids, record[: r.n_tokens]))
    assert sum(len(x) for x in by_shard.values()) == len(index)
    wanted = {}
    for i, t, _ in rows:
        wanted.setdefault(i, []).append([*encoder.plain.encode_ordinary(t or ""), encoder.end])
    # Every token is there once, and a sequence names the documents that its tokens come from.
    assert sum(len(t) for _, t in found) == sum(len(t) for x in wanted.values() for t in x)
    for ids, tokens in found:
        whole = np.split(tokens, np.flatnonzero(tokens == encoder.end) + 1)[1:-1]
        assert [True] * len(whole) == [p.tolist() in wanted[i] for p, i in zip(whole, ids[1:], strict=False)]


def test_no_documents(spark):
    assert write_training_order(spark.createDataFrame([], "doc_id long, text string")).collect() == []
