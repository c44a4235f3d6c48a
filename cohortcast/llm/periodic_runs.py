"""Find stretches of text that repeat one piece over and over, and collapse them.

A run is a stretch of words that equals itself shifted by its period. Runs of
any period are found through dyadic blocks: a long enough run holds a block
whose position and length are powers of two apart, and the block occurs again
one period later. So every block is looked up in the words that follow it. A
suffix array gives the rows of all its occurrences, and a wavelet matrix over
the array's positions gives the next occurrence from any place on. Several
occurrences that overlap form a progression; its step and the ends of the two
stretches that share the step leave two candidate periods. Each candidate is
extended both ways to the whole run.

Only suffixes whose first words recur in the same text enter the array, so
ordinary text costs little more than one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.texts import SPACED, Words, join_words, map_texts, mix, words_of

#: A run has at least this many words, and repeats its period this often.
SHORTEST, REPEATS = 24, 3
#: Words of the smallest block; runs of the shortest length hold an aligned one twice.
BLOCK = SHORTEST // REPEATS


class Successors:
    """Wavelet matrix over a list of positions that answers, for any range of
    its rows, which is the smallest position from a bound on."""

    def __init__(self, positions: np.ndarray, limit: int):
        self.none, self.bits = limit, max(1, int(limit).bit_length())
        self.ones, self.zeros, level = [], [], positions
        for bit in reversed(range(self.bits)):
            one = (level >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(len(level) - int(self.ones[-1][-1]))
            level = np.concatenate([level[~one], level[one]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many positions in rows ``low:high`` are smaller than ``bound``."""
        count = np.zeros(len(low), dtype=np.int64)
        for ones, zeros, bit in zip(self.ones, self.zeros, reversed(range(self.bits)), strict=True):
            a, b = ones[low], ones[high]
            up = (bound >> bit) & 1 == 1
            count += np.where(up, (high - low) - (b - a), 0)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The position in rows ``low:high`` that has ``n`` smaller ones there."""
        found = np.zeros(len(low), dtype=np.int64)
        for ones, zeros, bit in zip(self.ones, self.zeros, reversed(range(self.bits)), strict=True):
            a, b = ones[low], ones[high]
            down = (high - low) - (b - a)
            up = n >= down
            found += np.where(up, 1 << bit, 0)
            n = np.where(up, n - down, n)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return found

    def __call__(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        n = self.below(low, high, np.minimum(bound, self.none))
        there = n < high - low
        found = np.full(len(low), self.none, dtype=np.int64)
        found[there] = self.nth(low[there], high[there], n[there])
        return found


@dataclass
class Blocks:
    """Aligned blocks of one length with the suffix array rows that begin alike."""

    length: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


class TextOrder:
    """Suffix array of several texts, without suffixes that begin unlike all
    others of their text.

    ``factors`` tells, for lengths ``BLOCK``, twice that and so on, which
    stretches of a text are equal: they have equal numbers. Stretches beyond
    a text's end, and those left out of the array, are numbered -1.
    """

    def __init__(self, words: Words):
        self.hashes, n = words.hashes, len(words.hashes)
        self.stop = np.repeat(words.first[1:], np.diff(words.first))
        start, gram = words.grams(BLOCK)
        text = words.text_of()[start].astype(np.uint64)
        key = mix(gram + (text + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key, kind="stable")
        key = key[order]
        same = key[1:] == key[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(key) else np.zeros(0, dtype=bool)
        self.rows, key = start[order][tied], key[tied]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        self.factors: dict[int, np.ndarray] = {}
        self.blocks: list[Blocks] = []
        length = BLOCK
        while len(self.rows):
            number = np.cumsum(fresh) - 1
            begin = np.flatnonzero(fresh)
            size = np.diff(np.append(begin, len(fresh)))
            shared = size[number] > 1
            if length > BLOCK and not shared.any():
                break
            factor = np.full(n, -1, dtype=np.int32)
            factor[self.rows] = number
            fits = self.rows + length <= self.stop[self.rows]
            factor[self.rows[~fits]] = -1
            self.factors[length] = factor
            chosen = np.flatnonzero(shared & (self.rows % length == 0))
            low = begin[number[chosen]]
            self.blocks.append(Blocks(length, self.rows[chosen], low, low + size[number[chosen]]))
            # The next words, in texts where they exist, put equal stretches in order.
            beyond = self.rows + length
            alone = -2 - np.arange(len(self.rows))
            following = factor[np.minimum(beyond, n - 1)]
            whole = beyond + length <= self.stop[self.rows]
            following = np.where(whole & (following >= 0), following, alone)
            order = np.lexsort((following, number))
            self.rows, number, following = self.rows[order], number[order], following[order]
            fresh = np.concatenate([[True], (number[1:] != number[:-1]) | (following[1:] != following[:-1])])
            length *= 2

    def _equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        inside = (a >= 0) & (b < len(self.hashes))
        if length == 1:
            left, right = np.where(inside, a, 0), np.where(inside, b, 0)
            return inside & (self.hashes[left] == self.hashes[right]) & (self.stop[left] == self.stop[right])
        factor = self.factors[length]
        left = factor[np.where(inside, a, 0)]
        return inside & (left >= 0) & (left == factor[np.where(inside, b, 0)])

    def shared(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` (``a < b``) on; with
        ``step`` -1, before them."""
        total = np.zeros(len(a), dtype=np.int64)
        for length in [*sorted(self.factors, reverse=True), 1]:
            live = np.arange(len(a))
            while len(live):
                shift = total[live] if step > 0 else -total[live] - length
                live = live[self._equal(a[live] + shift, b[live] + shift, length)]
                total[live] += length
        return total

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch of each period around ``at``."""
        return at - self.shared(at, at + period, -1), at + period + self.shared(at, at + period, 1)


def _candidates(order: TextOrder) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that include each run at least once."""
    after = Successors(order.rows, 2 * len(order.hashes))
    places, periods = [], []
    for b in order.blocks:
        if b.length == BLOCK:
            # Of periods up to the block's length, the next occurrence tells the smallest.
            near = after(b.low, b.high, b.at + 1) - b.at
            close = near <= BLOCK
            places.append(b.at[close])
            periods.append(near[close])
        first = after(b.low, b.high, b.at + b.length)
        live = np.flatnonzero(first < b.at + 2 * b.length)
        at, first = b.at[live], first[live]
        second = after(b.low[live], b.high[live], first + 1)
        single = second >= at + 2 * b.length
        places.append(at[single])
        periods.append((first - at)[single])
        at, first, step = at[~single], first[~single], (second - first)[~single]
        here, there = order.stretch(at, step), order.stretch(first, step)
        for mine, other in zip(here, there, strict=True):
            fits = other > mine
            places.append(at[fits])
            periods.append((other - mine)[fits])
    return np.concatenate(places), np.concatenate(periods)


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    Starts count words over all texts.
    """
    order = TextOrder(words)
    if not len(order.rows):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    place, period = _candidates(order)
    place, period = np.unique(np.stack([place, period]), axis=1)
    start, end = order.stretch(place, period)
    long_enough = end - start >= np.maximum(SHORTEST, REPEATS * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # One stretch has many periods; the smallest comes first.
    start, end, period = (x[np.lexsort((period, end, start))] for x in (start, end, period))
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[fresh], (end - start)[fresh], period[fresh]
    by_period = np.lexsort((period, start))
    return start[by_period], length[by_period], period[by_period]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all runs and keep one period of each.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` in words from 0,
    ``length`` and ``period``, by start, then period) and ``collapsed``: the
    text's words joined by one space, without those that some run contains
    beyond its first period. Words are runs of anything but white space and are
    compared as they are. Null counts as an empty text, which has no runs.
    One row per input row, repeated ids included; other columns are left out.
    """

    def collapse(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = words_of(part.column("text"), SPACED)
        start, length, period = runs_of(words)
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edge, start + period, 1)
        np.subtract.at(edge, start + length, 1)
        owner = np.searchsorted(words.first, start, side="right") - 1
        offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
        fields = [pa.array(x, pa.int64()) for x in (start - words.first[owner], length, period)]
        return {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            "collapsed": join_words(words, np.cumsum(edge)[:-1] == 0),
        }

    fields = "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
    chosen = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return map_texts(chosen, collapse, fields, carry=["doc"]).withColumnRenamed("doc", doc_id)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most often, and
    digests of all runs and of the collapsed text."""
    most = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), most)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
