"""Find evaluation passages in training documents with an FM-index.

Every slice of the corpus gets a full-text index over its words: a wavelet
matrix of the Burrows-Wheeler transform, a count table and sampled suffix
positions. All windows of the benchmark are searched backwards in it at once;
the occurrences are located through the samples and merged into word spans.

Documents never move: each task indexes what it reads. The benchmark travels
to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.texts import FOLDED, map_texts, ragged, words_of

#: Consecutive words that make a match; a shorter item matches as a whole.
WINDOW = 10
#: Bytes of benchmark text sent to the tasks in one piece.
BLOCK_BYTES = 8 << 20
#: Every so many words one suffix position is kept.
SAMPLE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by doubling the compared
    length until no two suffixes tie."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:-width or None] = rank[width:] if width < n else 0
        key = rank * (n + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[1], (ordered[1:] != ordered[:-1]).astype(np.int64)])
        rank[order] = np.cumsum(fresh)
        if fresh.all():
            return order
        width *= 2


class WordIndex:
    """FM-index over a sequence of word numbers in which 0 ends a stretch."""

    def __init__(self, symbols: np.ndarray, largest: int):
        n = len(symbols)
        ends = symbols == 0
        # Each end sorts as a symbol of its own, so no comparison runs past it.
        distinct = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + int(ends.sum()))
        order = suffix_array(distinct)
        transform = symbols[order - 1]
        self.size = n
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.bits = max(1, largest.bit_length())
        self.ones, self.zeros = [], []
        level = transform
        for bit in reversed(range(self.bits)):
            one = (level >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(n - int(self.ones[-1][-1]))
            level = np.concatenate([level[~one], level[one]])
        self.origin = self._down(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, dtype=np.int64))
        self.transform = transform
        # First words of stretches are always kept: no walk crosses an end.
        kept = (order % SAMPLE == 0) | ends[order - 1]
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - kept, order[kept]

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for ones, zeros, bit in zip(self.ones, self.zeros, reversed(range(self.bits)), strict=True):
            before = ones[row]
            row = np.where((symbol >> bit) & 1 == 1, zeros + before, row - before)
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the suffix that ``symbol`` in front of ``row`` begins."""
        return self.before[symbol] + self._down(symbol, row) - self.origin[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each phrase (a row of
        word numbers)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        live = np.arange(len(phrases))
        for word in reversed(range(phrases.shape[1])):
            symbol = phrases[live, word]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of the suffix in each row: walk back to a kept one."""
        found, steps = np.zeros(len(rows), dtype=np.int64), 0
        waiting = np.arange(len(rows))
        rows = rows.copy()
        while len(waiting):
            at = rows[waiting]
            there = self.kept[at]
            found[waiting[there]] = self.positions[self.kept_before[at[there]]] + steps
            waiting, at = waiting[~there], at[~there]
            rows[waiting] = self.step(self.transform[at], at)
            steps += 1
        return found


@dataclass
class Phrases:
    """The distinct windows of a benchmark block, grouped by length, and the
    items that contain each."""

    vocabulary: np.ndarray
    by_length: list[tuple[np.ndarray, list[np.ndarray]]]


def phrases_of(items: pa.Table) -> Phrases:
    """Cut the items of a block into windows of :data:`WINDOW` words."""
    words = words_of(items.column("text").combine_chunks(), FOLDED)
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    number = number.astype(np.int64) + 1
    counts, groups = np.diff(words.first), []
    for length in np.unique(np.minimum(counts[counts > 0], WINDOW)):
        chosen = counts >= WINDOW if length == WINDOW else counts == length
        starts = [np.arange(a, b - length + 1) for a, b in zip(words.first[:-1][chosen], words.first[1:][chosen], strict=True)]
        owner = np.repeat(np.flatnonzero(chosen), [len(s) for s in starts])
        windows, which = np.unique(number[np.concatenate(starts)[:, None] + np.arange(length)], axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        cuts = np.cumsum(np.bincount(which.ravel()))[:-1]
        groups.append((windows, [np.unique(x) for x in np.split(owner[order], cuts)]))
    return Phrases(vocabulary, groups)


def occurrences(words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word positions at which phrases begin, their lengths, and the distinct
    (text, item) pairs they connect."""
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.vocabulary) or not len(words.hashes):
        return none, none, none, none
    slot = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[slot] == words.hashes, slot + 1, 0)
    # Only stretches of benchmark words that are long enough can hold a phrase.
    text = words.text_of()
    known = np.flatnonzero(number)
    if not len(known):
        return none, none, none, none
    breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
    begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(known)]])
    long_enough = end - begin >= min(w.shape[1] for w, _ in phrases.by_length)
    begin, end = begin[long_enough], end[long_enough]
    if not len(begin):
        return none, none, none, none
    source = np.concatenate([np.append(known[a:b], -1) for a, b in zip(begin, end, strict=True)])
    index = WordIndex(np.where(source < 0, 0, number[source]), len(phrases.vocabulary))
    starts, lengths, texts, items = [], [], [], []
    for windows, owners in phrases.by_length:
        low, high = index.search(windows)
        hit = np.flatnonzero(high > low)
        counts = (high - low)[hit]
        rows = np.repeat(low[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = source[index.locate(rows)]
        starts.append(at)
        lengths.append(np.full(len(at), windows.shape[1]))
        pairs = np.unique(np.stack([text[at], np.repeat(hit, counts)]), axis=1)
        sizes = np.array([len(owners[w]) for w in pairs[1]], dtype=np.int64)
        texts.append(np.repeat(pairs[0], sizes))
        items.append(np.concatenate([none, *(owners[w] for w in pairs[1])]))
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
    return np.concatenate(starts), np.concatenate(lengths), pairs[0], pairs[1]


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, most: int = BLOCK_BYTES) -> list[Broadcast]:
    """Send the benchmark to the executors in blocks of at most ``most`` bytes
    of text (or one item); the driver holds one block at a time."""
    context, blocks, rows, size = benchmark.sparkSession.sparkContext, [], [], 0
    chosen = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")

    def send() -> None:
        blocks.append(context.broadcast((pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()))))

    for row in chosen.toLocalIterator():
        if rows and size + len(row.text) > most:
            send()
            rows, size = [], 0
        rows.append((row.item, row.text))
        size += len(row.text)
    if rows:
        send()
    return blocks


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Mark the benchmark passages in every document.

    Adds ``n_words``, ``hit_spans`` (merged ``[begin, end)`` word positions
    covered by benchmark windows) and ``hit_items`` (ids of the items with an
    occurring window, as distinct sorted strings). Words are case-folded runs
    of letters and digits; punctuation between them is ignored. A null or
    empty text has no words and no hits, an item without words never matches,
    an item without an id marks words but is not listed, and repeated rows are
    judged alike. ``carry`` names the document columns to keep (all by
    default); added columns replace input columns of the same name.
    """
    blocks = benchmark_blocks(benchmark, item, item_text)
    prepared: dict[int, Phrases] = {}

    def search(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = words_of(part.column(text), FOLDED)
        n = len(part)
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        listed: dict[int, set[str]] = {}
        for k, block in enumerate(blocks):
            names, texts = block.value
            if k not in prepared:
                prepared.clear()
                prepared[k] = phrases_of(pa.table({"text": texts}))
            starts, lengths, owners, items = occurrences(words, prepared[k])
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + lengths, -1)
            for owner, name in zip(owners.tolist(), items.tolist(), strict=True):
                if names[name].is_valid:
                    listed.setdefault(owner, set()).add(names[name].as_py())
        # Windows never leave their text, so a span ends where cover ends or the text does.
        hit = np.cumsum(edge)[:-1] > 0
        owner = words.text_of()
        inner = (hit[1:] & hit[:-1]) & (owner[1:] == owner[:-1])
        begin = np.flatnonzero(hit & ~np.concatenate([[False], inner])) if len(hit) else np.zeros(0, dtype=np.int64)
        end = np.flatnonzero(hit & ~np.concatenate([inner, [False]])) + 1 if len(hit) else begin
        base = words.first[owner[begin]]
        spans = pa.StructArray.from_arrays(
            [pa.array(begin - base, pa.int64()), pa.array(end - base, pa.int64())], names=["begin", "end"]
        )
        counts = np.bincount(owner[begin], minlength=n)
        return {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "hit_spans": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), spans),
            "hit_items": pa.array([sorted(listed.get(i, ())) for i in range(n)], pa.list_(pa.string())),
        }

    fields = "n_words BIGINT, hit_spans ARRAY<STRUCT<begin: BIGINT, end: BIGINT>>, hit_items ARRAY<STRING>"
    return map_texts(docs, search, fields, text, carry)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words within benchmark passages, the number of
    items found and a digest of their ids."""
    found = find_passages(docs, benchmark, carry=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    columns = docs.columns
    packed = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    clean = find_passages(packed, benchmark, carry=["document"]).where(F.size("hit_spans") == 0)
    return clean.select(*(F.col("document").getField(c).alias(c) for c in columns))
