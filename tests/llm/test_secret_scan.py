"""Secret search against Python's re. All credentials are made up."""

import random
import re

from cohortcast.llm.secret_scan import find_secrets, secret_report

PATTERNS = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def by_hand(text):
    spans = [(m.start(), k, m.end()) for k, (_, p, keep) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if keep(m)]
    return ",".join(f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))


def made_up():
    """Made-up keys, near misses and text around them."""
    r = random.Random(6)
    pieces = ["password=", "Token: '", 'API_KEY" = "', "secret :", "AKIA", "akia", "deadbeef", "0123456789abcdef", "é日😀", " ", "\n", "AKIAAKIA", "==", ":", "the word", "ABCDEFGHIJKLMN", "x1y2z3", "passwd"]
    texts = ["".join(r.choices(pieces, k=r.randrange(1, 30))) for _ in range(400)]
    return texts + [None, "", "password=token:abcdefghijkl", "0123456789abcdef", "a" * 16 + " " + "b" * 15, "AKIA" + "A" * 13, "AKIA" + "A" * 14]


def test_known_forms(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made_up())], "doc_id int, text string, known int")
    texts = dict(enumerate(made_up()))
    for row in secret_report(docs).collect():
        known = [s for s in row.spans.split(",") if not s.startswith("random")]
        assert ",".join(known) == by_hand(texts[row.doc_id]), texts[row.doc_id]
        assert row.n_assign + row.n_access + row.n_hex == len([s for s in known if s])


def test_random_strings_are_told_from_names(spark):
    """Made-up keys, and identifiers of the same length."""
    r = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(r.choices(letters, k=44)) for _ in range(60)]
    names = ["-".join(r.choices(["release", "notes", "2024", "section", "annual"], k=7))[:44] + "2" for _ in range(60)]
    rows = [(i, f"see {t} there") for i, t in enumerate(keys + names)]
    got = {x.doc_id: [s.found for s in x.random] for x in find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(got[i] == [k] for i, k in enumerate(keys)) >= 54
    assert sum(bool(got[60 + i]) for i in range(60)) <= 6


def test_keys_without_digits_or_letters(spark):
    """Made-up keys of letters or digits only, and hyphenated words."""
    r = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(r.choices(letters, k=44)) for _ in range(40)] + ["".join(r.choices("0123456789", k=44)) for _ in range(20)]
    words = ["-".join(r.choices(["release", "notes", "section", "annual"], k=7))[:44] for _ in range(60)]
    rows = [(i, f"see {t} there") for i, t in enumerate(keys + words)]
    got = {x.doc_id: [s.found for s in [*x.known, *x.random]] for x in find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(got[i] == [k] for i, k in enumerate(keys)) >= 54
    assert sum(bool(got[60 + i]) for i in range(60)) <= 6


def test_long_lists_of_hashes(spark):
    """Made-up hashes and keys: 30,000 lines in one text, also next to each other."""
    r = random.Random(3)
    lines = [f"{r.getrandbits(256):064x}  file{i}" if i % 3 else f"token={r.getrandbits(80):020x}{'Z' * 9}/{r.getrandbits(64):016x}" for i in range(30000)]
    text = "é\n".join(lines)
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert ",".join(f"{PATTERNS[s.rank][0]}:{s.start}:{s.end}" for s in row.known) == by_hand(text)
    taken = {i for s in row.known for i in range(s.start, s.end)}
    assert all(taken.isdisjoint(range(s.start, s.end)) and text[s.start : s.end] == s.found for s in row.random)


def test_no_documents(spark):
    assert secret_report(spark.createDataFrame([], "doc_id int, text string")).collect() == []
