"""Write tokenised text as shards in training order.

Documents are tokenised and packed into sequences of equal length. A keyed
Feistel network permutes the sequence numbers, so every sequence knows its
global slot without a sort or a stored shuffle, and the order can be told
again from the key alone. Slots are cut into ranges; each range is written as
files in which every record takes the same number of bytes. A trainer reads
them front to back, and resumes at slot ``s`` by seeking to
``s % per_shard * stride`` in shard ``s // per_shard``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored
from cohortcast.llm.texts import mix, slices
from cohortcast.session import ship_package, work_path

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
#: Sequences of one shard: 64 MB with the defaults.
PER_SHARD = 16384
KEY = 20260
ROUNDS = 6


class TokenEncoder:
    """Byte-level BPE over the words of many texts at once.

    Tokens never run across a single space between two words, so each distinct
    word is encoded once and remembered.
    """

    REMEMBERED = 300_000

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = max(table.values()) + 1
        self.plain = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.known: dict[str, np.ndarray] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.plain.encode_ordinary(text), dtype="<u2")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, each text closed by the end token, and their
        number per text."""
        texts = texts.fill_null("").cast(pa.large_string())
        # Several blanks in a row make tokens of their own: such texts are encoded whole.
        tangled = pc.match_substring_regex(texts, r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]{2}")
        words = pc.split_pattern(texts.filter(pc.invert(tangled)), " ")
        flat = words.flatten()
        counts = np.diff(np.asarray(words.offsets))
        spaced = np.ones(len(flat), dtype=bool)
        spaced[np.asarray(words.offsets)[:-1]] = False
        coded = pc.dictionary_encode(flat)
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        table = []
        for word in distinct:
            tokens = self.known.get(word)
            if tokens is None:
                tokens = self._encode(" " + word)
                if len(word) < 64:
                    self.known[word] = tokens
            table.append(tokens)
        first = [self._encode(w) for w in flat.filter(pa.array(~spaced)).to_pylist()]
        whole = [self._encode(t) for t in texts.filter(tangled).to_pylist()]
        table += [*first, *whole, np.array([self.end], dtype="<u2")]
        index = np.asarray(coded.indices).astype(np.int64)
        index[~spaced] = len(distinct) + np.arange(len(first))
        # One run of table entries per text, in text order, then the end token.
        is_whole = np.asarray(tangled)
        runs = np.zeros(len(texts), dtype=np.int64)
        runs[~is_whole], runs[is_whole] = counts, 1
        stop = np.cumsum(runs + 1)
        entry = np.full(int(stop[-1]) if len(stop) else 0, len(table) - 1)
        inner = np.ones(len(entry), dtype=bool)
        inner[stop - 1] = False
        source = np.repeat(is_whole, runs)
        filled = np.empty(len(source), dtype=np.int64)
        filled[~source], filled[source] = index, len(distinct) + len(first) + np.arange(len(whole))
        entry[inner] = filled
        sizes = np.array([len(t) for t in table], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        length = sizes[entry]
        ends = np.cumsum(length)
        tokens = np.concatenate(table)[np.repeat(starts[entry] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        return tokens, np.diff(np.concatenate([[0], ends[stop - 1]])) if len(stop) else stop


def slot_of(number: np.ndarray, total: int, key: int) -> np.ndarray:
    """Permute 0 ... total - 1: Feistel rounds over the next even number of
    bits, repeated for numbers that land outside."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slot = number.astype(np.uint64)
    away = np.arange(len(slot))
    while len(away):
        left, right = slot[away] >> half, slot[away] & mask
        for r in range(ROUNDS):
            secret = mix(np.array([key * 64 + r], dtype=np.uint64))
            left, right = right, left ^ (mix(right ^ secret) & mask)
        slot[away] = left << half | right
        away = away[slot[away] >= total]
    return slot.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    root: str | None = None,
    vocabulary: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    per_shard: int = PER_SHARD,
    key: int = KEY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write ``docs`` as token shards below ``root``, in shuffled order.

    ``root`` is a new folder that every executor can reach (by default one
    below the shared checkpoint folder), ``vocabulary`` a file of
    base64-coded tokens and ranks (by default the multilingual one in
    ``TOKENIZER_DIR``). Shard ``n`` is the file in folder ``shard=n``. Each
    record holds ``sequence_tokens`` little-endian 16-bit tokens and a closing
    mark of two line feeds.

    Returns the index, one row per sequence: ``slot``, ``shard``, ``offset``
    (the record's first byte in the shard), ``n_tokens`` (less than
    ``sequence_tokens`` only in the last sequence of an input split, which end
    tokens fill up), ``doc_ids`` (the documents in it, in order) and ``path``.
    Every document ends with the end token, a null or empty one is just that.
    Repeated rows are written as often as they occur; other columns are left
    out. Without documents nothing is written and the index is empty.
    """
    spark = docs.sparkSession
    root = root or work_path(spark, "shards")
    file = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ranks = spark.sparkContext.broadcast(file.read_bytes())
    ship_package(spark)
    stride = 2 * sequence_tokens + 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split, number = TokenEncoder(ranks.value), TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=3, write_content_size=True)
        tokens, ids, ends = np.zeros(0, dtype="<u2"), [], np.zeros(0, dtype=np.int64)

        def records(upto: int) -> pa.RecordBatch:
            """The next sequences, from the first ``upto`` tokens."""
            nonlocal number
            starts = np.arange(0, upto, sequence_tokens)
            stops = np.minimum(starts + sequence_tokens, upto)
            low, high = np.searchsorted(ends, starts, side="right"), np.searchsorted(ends, stops, side="left") + 1
            padded = np.full(len(starts) * sequence_tokens, encoder.end, dtype="<u2")
            padded[:upto] = tokens[:upto]
            rows = {
                "split": pa.array(np.full(len(starts), split), pa.int32()),
                "number": pa.array(number + np.arange(len(starts)), pa.int64()),
                "n_tokens": pa.array(stops - starts, pa.int32()),
                "doc_ids": pa.array([ids[a:b] for a, b in zip(low, high, strict=True)], pa.list_(id_type)),
                "record": pa.array([press.compress(r.tobytes()) for r in padded.reshape(-1, sequence_tokens)], pa.binary()),
            }
            number += len(starts)
            return pa.RecordBatch.from_pydict(rows)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc").type
            for part in slices(batch, "text"):
                new, counts = encoder(part.column("text"))
                ends = np.concatenate([ends, len(tokens) + np.cumsum(counts)])
                ids += part.column("doc").to_pylist()
                tokens = np.concatenate([tokens, new])
                if full := len(tokens) // sequence_tokens * sequence_tokens:
                    yield records(full)
                    done = int(np.searchsorted(ends, full, side="right"))
                    tokens, ids, ends = tokens[full:], ids[done:], ends[done:] - full
        if len(tokens):
            yield records(len(tokens))

    chosen = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = f"split INT, number BIGINT, n_tokens INT, doc_ids ARRAY<{dict(chosen.dtypes)['doc']}>, record BINARY"
    packed = stored(chosen.mapInArrow(pack, schema), "sequences")

    # One row per input split says where its sequences start in the whole.
    per_split = packed.groupBy("split").agg(F.count("*").alias("n"))
    running = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(per_split.select("split", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("start"), "n"), "starts")
    total = starts.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(number):
        return type(number)(slot_of(number.to_numpy(), total, key))

    placed = packed.join(F.broadcast(starts.drop("n")), "split").withColumn("slot", slot(F.col("number") + F.col("start")))
    placed = placed.withColumn("shard", F.expr(f"CAST(slot DIV {per_shard} AS INT)"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            raw = pa.array([press.decompress(r) for r in batch.column("record").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("slot"), raw], names=["shard", "slot", "record"])

    if total:
        ranges = placed.select("shard", "slot", "record").repartitionById(-(-total // per_shard), F.col("shard"))
        ordered = ranges.mapInArrow(unpack, "shard INT, slot BIGINT, record BINARY").sortWithinPartitions("shard", "slot")
        # Spark's line writer puts raw bytes on any store and commits whole files only.
        lines = ordered.select("shard", F.col("record").cast("string").alias("value"))
        lines.write.partitionBy("shard").option("lineSep", "\n\n").option("maxRecordsPerFile", 0).text(root)
    offset = F.col("slot") % per_shard * stride
    path = F.concat(F.lit(f"{root}/shard="), F.col("shard").cast("string"))
    return placed.select("slot", "shard", offset.alias("offset"), "n_tokens", "doc_ids", path.alias("path"))


def read_records(file: str, sequence_tokens: int = SEQUENCE_TOKENS, start: int = 0) -> np.ndarray:
    """Memory-map a local shard from record ``start`` on, one row per sequence."""
    stride = sequence_tokens + 1
    return np.memmap(file, dtype="<u2", mode="r", offset=2 * stride * start).reshape(-1, stride)[:, :-1]
