"""Remove passages that occur more than once in a corpus.

Seed: every text is winnowed to anchors, the smallest word group of each
window. Equal windows always have equal anchors, so texts are joined on
anchors first, which takes a fraction of the rows that windows would take.
Extend: around every anchor that occurs twice, all windows that it stands for,
from the one reaching furthest left to the one reaching furthest right, are
compared with those around its other occurrences. Overlapping repeated windows
merge into maximal repeats.

Occurrences are compared through grouped hashes, never pair by pair, so a
passage held by a third of all documents costs one row per occurrence.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored
from cohortcast.llm.texts import SPACED, Words, map_texts, ragged, range_hashes, words_of

#: Words of a repeated passage at least.
WINDOW = 35
#: Words of an anchor. A window of 35 words has 28 such groups to choose from.
ANCHOR = 8

_LISTS = "at ARRAY<INT>, mark ARRAY<BIGINT>"


def anchors_of_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and for each the position of its smallest anchor
    (the last of equals)."""
    n = len(words.hashes)
    start, gram = words.grams(min(ANCHOR, window))
    value = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    value[start] = gram
    windows, _ = words.grams(window)
    best, width, span = np.arange(n), 1, window - min(ANCHOR, window) + 1
    while width < min(span, n):
        shift = min(width, span - width)
        left, right = best[: n - shift], best[shift:]
        best = np.concatenate([np.where(value[right] <= value[left], right, left), best[n - shift :]])
        width += shift
    return windows, best[windows]


def _lists(words: Words, at: np.ndarray, marks: np.ndarray) -> dict[str, pa.Array]:
    """Word positions within their texts, with a 64-bit mark each."""
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = np.bincount(owner, minlength=len(words.first) - 1)
    return {
        "at": ragged((at - words.first[owner]).astype(np.int32), counts, pa.int32()),
        "mark": ragged(marks.view(np.int64), counts, pa.int64()),
    }


def _flags(words: Words, lists: pa.Array) -> np.ndarray:
    """Which words stand at the positions listed for their text."""
    flag = np.zeros(len(words.hashes), dtype=bool)
    counts = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    flag[np.repeat(words.first[:-1], counts) + np.asarray(pc.list_flatten(lists))] = True
    return flag


def repeated_marks(lists: DataFrame) -> DataFrame:
    """Per distinct text, the listed positions whose mark occurs again at
    another position or in another text.

    Identical texts count as one here: all their copies give the same
    positions, whose smallest and largest identity then agree.
    """
    rows = lists.select("content", "size", F.inline(F.arrays_zip("at", "mark")))
    place = F.xxhash64("content", "size", "at")
    reach = rows.groupBy("mark").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    # Stored, so that the join below can split a mark with very many places.
    again = stored(reach.where("low <> high").select("mark"), "repeated-marks")
    return (
        rows.join(again, "mark", "left_semi")
        .select("content", "size", "at")
        .distinct()
        .groupBy("content", "size")
        .agg(F.collect_list("at").alias("places"))
    )


def _kept(words: Words, cover: np.ndarray, digest: bool) -> list[str]:
    """Each text's uncovered words joined by one space, or their SHA-256."""
    raw, out = words.data.tobytes(), []
    begin, end, keep = words.begin.tolist(), words.end.tolist(), (~cover).tolist()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        text = b" ".join([raw[i:j] for i, j in compress(zip(begin[a:b], end[a:b], strict=True), keep[a:b])])
        out.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
    return out


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """Cut every passage of ``window`` or more words that occurs again anywhere.

    Returns ``doc_id`` with ``n_words``, ``n_removed`` and ``kept``: the words
    that no repeated window covers, joined by one space, or with ``digest``
    their SHA-256. Windows are judged on the input, so all occurrences go, the
    first included. Words are runs of anything but white space, compared as
    they are. A null or blank text has no words; a text shorter than
    ``window`` is never cut; each input row gives one output row, repeated ids
    included. Other input columns are left out.
    """
    keyed = docs.select(
        F.col(doc_id).alias("doc"),
        F.col(text).alias("text"),
        F.xxhash64(F.lit(window), F.col(text)).alias("content"),
        F.length(text).alias("size"),
    )

    def anchors(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = words_of(part.column("text"), SPACED)
        _, at = anchors_of_windows(words, window)
        at = np.unique(at)
        return _lists(words, at, range_hashes(words.hashes, at, at + min(ANCHOR, window)))

    seeds = stored(map_texts(keyed, anchors, _LISTS, carry=["content", "size"]), "anchors")
    copies = keyed.groupBy("content", "size").agg(F.count("*").alias("copies"), F.min("doc").alias("chosen")).where("copies > 1")
    found = stored(repeated_marks(seeds).join(copies, ["content", "size"], "full_outer"), "repeated-anchors")

    def extend(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = words_of(part.column("text"), SPACED)
        count = np.diff(words.first)
        copied = np.asarray(part.column("copies").is_valid()) & (count >= window)
        chosen = np.asarray(pc.fill_null(part.column("speaks"), False))
        starts, at = anchors_of_windows(words, window)
        starts = starts[_flags(words, part.column("places"))[at] & chosen[words.text_of()[starts]]]
        lists = _lists(words, starts, range_hashes(words.hashes, starts, starts + window))
        # Copies go whole, and texts without a repeated anchor stay whole.
        open_ = ~copied & (np.diff(np.asarray(lists["at"].offsets)) > 0)
        kept = _kept(words, np.repeat(copied | open_, count), digest)
        return lists | {
            "n_words": pa.array(count, pa.int64()),
            "n_removed": pa.array(np.where(copied, count, 0), pa.int64(), mask=open_),
            "kept": pa.array(kept, pa.string(), mask=open_),
            "open_text": pa.array(np.where(open_, part.column("text").to_numpy(zero_copy_only=False), None), pa.string()),
        }

    # One copy of a text speaks for all: only its windows are compared.
    joined = keyed.join(found, ["content", "size"], "left").withColumn(
        "speaks", F.col("copies").isNull() | F.col("doc").eqNullSafe(F.col("chosen"))
    )
    results = "n_words BIGINT, n_removed BIGINT, kept STRING"
    extended = stored(
        map_texts(joined, extend, f"{_LISTS}, {results}, open_text STRING", carry=["doc", "content", "size"]), "windows"
    )

    def cut(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = words_of(part.column("open_text"), SPACED)
        starts = np.flatnonzero(_flags(words, part.column("places")))
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        edge[starts] += 1
        np.subtract.at(edge, starts + window, 1)
        cover = np.cumsum(edge)[:-1] > 0
        removed = np.bincount(words.text_of()[cover], minlength=len(part))
        return {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept": pa.array(_kept(words, cover, digest), pa.string()),
        }

    undecided = extended.where("open_text IS NOT NULL").select("doc", "content", "size", "open_text")
    places = stored(repeated_marks(extended.select("content", "size", "at", "mark")), "repeated-windows")
    decided = map_texts(undecided.join(places, ["content", "size"], "left"), cut, results, "open_text", carry=["doc"])
    whole = extended.where("open_text IS NULL").select("doc", "n_words", "n_removed", "kept")
    return whole.unionByName(decided).withColumnRenamed("doc", doc_id)


def repeat_removal_report(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words and a digest of what is kept."""
    return remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
