"""Vectorised work on whole texts inside Spark tasks.

:func:`map_texts` hands the text column of every partition to a NumPy function
in slices of bounded size; :func:`words_of` finds and hashes the words of such
a slice without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortcast.session import ship_package

#: Text bytes worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet:
    """Which bytes make up words, and whether A-Z count as a-z.

    Bytes of 0x80 and above (all parts of non-ASCII characters) always belong
    to words.
    """

    def __init__(self, delimiters: bytes, fold_case: bool = False):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(delimiters)] = False
        symbol = np.arange(256)
        if fold_case:
            symbol[65:91] += 32
            self.is_word[65:91] = self.is_word[97:123]
        self.value = mix(symbol.astype(np.uint64) + np.uint64(1))


#: Words are runs of anything but blanks and line breaks.
SPACED = Alphabet(b" \t\n\x0b\x0c\r")
#: Words are runs of digits, letters of any case and non-ASCII characters.
FOLDED = Alphabet(bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123)), fold_case=True)

_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, remembered up to the slice size."""
    known = _POWERS.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * SLICE_BYTES:
            _POWERS[name] = known
    return known[:n]


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for every pair of bounds; equal contents
    hash alike wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers("base", _BASE, len(values)), out=total[1:])
    return mix((total[end] - total[begin]) * _powers("inverse", _BASE_INVERSE, len(values) + 1)[begin])


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``begin`` and
    ``end`` are byte positions in ``data``.
    """

    first: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``size`` words within one text."""
        if len(self.hashes) < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        stop = np.repeat(self.first[1:], np.diff(self.first))
        start = np.flatnonzero(np.arange(len(stop)) + size <= stop)
        return start, range_hashes(self.hashes, start, start + size)


def words_of(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash the words of every text; null has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = alphabet.is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(bounds) > 0
    first_byte, last_byte = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[first_byte] = inside[first_byte]
    ends[last_byte] = inside[last_byte]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = range_hashes(alphabet.value[data], begin, end)
    return Words(np.searchsorted(begin, bounds), hashes, begin, end, data)


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Lists of ``counts`` values each, taken from ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words marked in ``keep``, joined by one space."""
    size = (words.end - words.begin)[keep]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.begin[keep]] += 1
    edge[words.end[keep]] -= 1
    letters = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    leads = np.zeros(len(size) + 1, dtype=bool)
    leads[before[:-1][np.diff(before) > 0]] = True
    gaps = (np.cumsum(size) - size)[~leads[:-1]]
    joined = np.insert(letters, gaps, 32)
    spaces = np.concatenate([[0], np.cumsum(~leads[:-1])])[before]
    offsets = np.concatenate([[0], np.cumsum(size)])[before] + spaces
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(joined.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take ``most`` bytes or less,
    or that hold a single row."""
    sizes = batch.column(text).cast(pa.large_binary())
    sizes = np.asarray(pc.fill_null(pc.binary_length(sizes), 0))
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    fields: str,
    text: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Add the columns that ``work`` derives from slices of ``docs``.

    ``fields`` declares them as a DDL string. ``carry`` names the input
    columns to keep (all by default); a new column takes the place of an input
    column of the same name.
    """
    added = StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (carry is None or f.name in carry)]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = work(part)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), *(new[f.name] for f in added)], names=[*columns, *added.names]
                )

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, StructType([*kept, *added.fields]))
