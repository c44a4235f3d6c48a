"""Store pages as WARC archives and read chosen records back.

Writers append one compressed member per record and note its place in an index:
archive, offset, length, URL and digest. Readers start from the index. The
chosen records are sorted by place, near ones are fetched in one read, and
nothing else of the archives is touched.

The index is what commits the archives: a task that is run again writes a new
archive, and no row points to the one it gave up.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored
from cohortcast.session import ship_package, work_path

ARCHIVE_BYTES = 1 << 30
#: Unwanted bytes that one read may span, and the most that it fetches.
GAP_BYTES, READ_BYTES = 1 << 16, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = http + b"Content-Length: %d\r\n\r\n" % len(payload) + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one uncompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, root: str | None = None, least: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below
    ``root`` and return their stored index.

    ``root`` is a new folder that all executors reach (by default one below the
    shared checkpoint folder). Of pages with equal payloads of at least
    ``least`` bytes, the one with the smallest id is stored in full and the
    others refer to it. A null html is an empty payload, a null url is left
    out of the record. Ids are not null; rows that repeat an id get a record each.
    Other columns are ignored; without pages nothing is written and the index is empty.
    """
    root = root or work_path(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    equal = sized.where(F.octet_length("html") >= least).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Stored, so that the join can split a payload with very many pages.
    equal = stored(equal.where("n > 1").drop("n"), "equal-payloads")
    planned = sized.join(equal, "sha1", "left").select(
        F.col("page_id").cast("string").alias("page"), "url", "html",
        F.when((F.octet_length("html") >= least) & (F.col("first") != F.col("page_id")), F.col("first")).cast("string").alias("refers_to"),
    )
    names = ["archive", "offset", "length", "page_id", "url", "digest", "refers_to"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, store, path, at = None, None, "", 0
        for batch in batches:
            rows = []
            for page, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    archive = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    store, path = _open(archive)
                    store.create_dir(path.rpartition("/")[0])
                    out, at = store.open_output_stream(path, compression=None), 0
                payload = text.encode()
                digest = _digest(payload)
                member = gzip.compress(_record(page, url, payload, digest, refers_to, date), 6, mtime=0)
                out.write(member)
                rows.append((archive, at, len(member), page, url, digest, refers_to))
                at += len(member)
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if out is not None:
            out.close()

    ship_package(pages.sparkSession)
    schema = "archive STRING, offset BIGINT, length BIGINT, page_id STRING, url STRING, digest STRING, refers_to STRING"
    return stored(planned.mapInArrow(write, schema), "archive-index")


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join sorted (offset, length) ranges that are near each other; yields
    the start and end of a read and the number of ranges in it."""
    start = end = count = 0
    for offset, length in ranges:
        if count and (offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield start, end, count
            count = 0
        if not count:
            start = offset
        end, count = offset + length, count + 1
    if count:
        yield start, end, count


def read_records(chosen: DataFrame) -> DataFrame:
    """Fetch the records that rows of the index point to.

    Returns ``page_id`` (as text), ``url``, ``record_type``, ``refers_to``, the
    ``digest`` in the record's header and the ``payload``, which is empty for a revisit: it is that of the record
    referred to.
    """
    stretch = F.expr(f"offset DIV {4 * READ_BYTES}")
    sorted_ = chosen.select("archive", "offset", "length").repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    names = ["page_id", "url", "record_type", "refers_to", "digest", "payload"]
    page = lambda value: value and value.removeprefix("<urn:page:").removesuffix(">")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_archive.setdefault(archive, []).append((offset, length))
            for archive, ranges in by_archive.items():
                store, path = _open(archive)
                with store.open_input_file(path) as file:
                    done = 0
                    for start, end, count in coalesced(ranges):
                        data, rows = file.read_at(end - start, start), []
                        for offset, length in ranges[done : done + count]:
                            fields, payload = parse_record(gzip.decompress(data[offset - start : offset - start + length]))
                            ids = page(fields["WARC-Record-ID"]), page(fields.get("WARC-Refers-To"))
                            rows.append((ids[0], fields.get("WARC-Target-URI"), fields["WARC-Type"], ids[1], fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload))
                        done += count
                        kinds = [*[pa.string()] * 5, pa.binary()]
                        columns = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)

    ship_package(chosen.sparkSession)
    return sorted_.mapInArrow(read, "page_id STRING, url STRING, record_type STRING, refers_to STRING, digest STRING, payload BINARY")


def base32_of_hex(digest):
    """Base32 of a 40-digit hexadecimal column: 5 digits make 4 characters."""
    part = lambda i: F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(part, range(8))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read every record back, and describe each page by
    the payload that was read."""
    kind = dict(pages.dtypes)["page_id"]
    payload = F.col("payload")
    read = read_records(write_archives(pages)).select(
        F.col("page_id").cast(kind), F.octet_length(payload).cast("long").alias("payload_bytes"), base32_of_hex(F.sha1(payload)).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind), "digest",
    )
    read = stored(read, "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    full = read.where("record_type = 'response'").select(*columns)
    # A revisit has no payload: that of the record with its digest counts.
    held = full.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("digest"), "payload_bytes", "payload_digest")
    held = held.dropDuplicates(["refers_to", "digest"])
    revisits = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "digest")
    return full.unionByName(revisits.join(held, ["refers_to", "digest"]).select(*columns))
