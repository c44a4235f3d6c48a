"""Archives must give back every page."""

import base64
import gzip
import hashlib

from cohortcast.llm.warc import archive_report, coalesced, parse_record, read_records, write_archives


def made_up():
    texts = ["<p>é</p>", "", None, "same", "same", "x\r\n\r\ny" * 50_000, "WARC/1.1\r\n\r\n", "same", ""]
    return [(i * 7 % 10, f"http://a.io/{i}\n" if i % 3 else None, t, "extra") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)


def test_report(spark):
    rows, first = made_up(), {}
    for i, _, t, _ in rows:
        first[t or ""] = min(i, first.get(t or "", i))
    wanted = set()
    for i, _, t, _ in rows:
        raw, holder = (t or "").encode(), first[t or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        wanted.add((i, len(raw), digest, "response" if i == holder else "revisit", None if i == holder else holder))
    assert {tuple(r) for r in archive_report(frame(spark, rows)).collect()} == wanted
    assert archive_report(frame(spark, [])).collect() == []


def test_rows_that_repeat_an_id_are_told_apart(spark):
    rows = [(1, "u", "a", ""), (1, "u", "a", ""), (1, "u", "bb", ""), (2, "u", "a", ""), (3, "u", "bb", ""), (3, "u", "bb", "")]
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archive_report(frame(spark, rows)).collect())
    assert got == [(1, 1, "response", None), (1, 1, "response", None), (1, 2, "response", None), (2, 1, "revisit", 1), (3, 2, "revisit", 1), (3, 2, "revisit", 1)]


def test_chosen_records_come_back(spark, tmp_path):
    index = write_archives(frame(spark, made_up()), str(tmp_path / "w"), least=5)
    read = {r.page_id: r for r in read_records(index.where("page_id IN ('0', '8', '1')")).collect()}
    texts = {str(i): t or "" for i, _, t, _ in made_up()}
    assert {p: bytes(r.payload).decode() for p, r in read.items()} == {p: texts[p] for p in ("0", "8", "1")}
    assert {r.refers_to for r in read.values()} == {None}
    # An archive is a valid series of compressed records.
    for name in {r.archive for r in index.collect()}:
        whole = gzip.decompress(open(name, "rb").read())
        fields, _ = parse_record(whole)
        assert fields["WARC-Record-ID"].startswith("<urn:page:")


def test_near_ranges_are_read_together():
    near, far = [(0, 10), (10, 5), (100, 10)], [(10_000_000, 10)]
    assert list(coalesced(near + far)) == [(0, 110, 3), (10_000_000, 10_000_010, 1)]
    assert list(coalesced([])) == []
