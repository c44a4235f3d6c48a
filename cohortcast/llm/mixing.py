"""Mix sources to target shares by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent up to its end,
divided by the source's target. Sorting all documents by that time interleaves
the sources in proportion to their targets at every point of the mix, and the
budget is spent when virtual time reaches 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored

WORD = r"[ \t\n\x0B\f\r]+"


def n_words(text: Column) -> Column:
    """Runs of anything but white space; null has none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, WORD))).otherwise(0).cast("long")


def fair_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Share ``budget`` among ``sources`` (``size``, ``weight``) by weight.

    No target exceeds ``most`` times its source's size; what that leaves over
    goes to the others by weight, until nobody is above. Each step needs two
    sums over the table of sources.
    """
    limit, level, capped = F.col("size") * most, 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        row = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(full, 1)).alias("n"),
        ).first()
        if row["n"] == capped or not row["open"]:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level).cast("double"))
        capped, level = row["n"], max(level, (budget - row["used"]) / row["open"])


def fair_queue(docs: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Queue documents (``row``, ``source``, ``size``, ``order``) by virtual finish time.

    ``row`` is unique and ``order`` a hash that shuffles each source.
    ``sources`` holds one row per ``source`` with its total ``size`` and
    ``target``. A source whose target exceeds its size starts over, up to
    ``most`` times. Returns one row per use of a document, range-sorted by
    ``finish``, with the ``taken`` words: all of them, except for the one
    document of each source that is being sent when the budget runs out.
    """
    # As many buckets as a bucket has rows: neither the sums per bucket nor the
    # rows within one outgrow a task.
    buckets = max(1, math.isqrt(docs.count()))
    shuffled = docs.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("sum").over(before), F.lit(0))
    starts = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), start.alias("start"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        shuffled.withColumn("end", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("row", "source", "size", (F.col("end") + F.col("start")).alias("end"))
    )
    totals = sources.select(F.col("source").alias("s"), F.col("size").alias("source_size"), "target")
    queued = (
        placed.join(totals, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("end", F.col("end") + F.col("turn") * F.col("source_size"))
        .withColumn("taken", F.least("size", F.round("target").cast("long") - F.col("end") + F.col("size")))
        .where("taken > 0")
        .withColumn("finish", F.col("end") / F.col("target"))
    )
    return queued.select("row", "turn", "finish", "size", "taken").orderBy("finish", "row", "turn")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17, row: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents (``doc_id``, ``source``, ``text``) to weighted shares.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times all words; none sends more than ``most`` times its own
    words. Returns the measured documents (``row``, ``doc``, ``size``) with
    their source's ``source_size`` and ``target``, and the queue of
    :func:`fair_queue`. Documents without words are never queued; repeated
    rows are documents of their own. ``row`` names a column of unique numbers;
    without it, rows are numbered here.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    number = F.col(row) if row else F.monotonically_increasing_id()
    measured = docs.select(number.alias("row"), "doc_id", "source", n_words(F.col("text")).alias("size"))
    sized = stored(
        measured.select(
            "row", F.col("doc_id").alias("doc"), "source", "size", order.alias("order")
        ),
        "sizes",
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    weighted = stored(sources.withColumn("weight", F.get(turns, place % len(weights))), "sources")
    budget = share * (weighted.agg(F.sum("size")).first()[0] or 0)
    targets = stored(fair_targets(weighted, budget, most), "targets")
    shown = targets.select(F.col("source").alias("s"), F.col("size").alias("source_size"), "target")
    return sized.join(shown, F.col("source").eqNullSafe(F.col("s"))).drop("s", "order"), fair_queue(sized, targets, most)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words
    that the mix takes from it."""
    sized, queue = mix_sources(docs)
    taken = queue.groupBy("row").agg(F.sum("taken").alias("taken"))
    return sized.join(taken, "row", "left").select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, one row per use.

    The document that is being sent when the budget runs out counts as used if
    at least half of it was.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents")
    _, queue = mix_sources(numbered.select("row", "document.doc_id", "document.source", "document.text"), row="row")
    used = queue.where("2 * taken >= size").groupBy("row").agg(F.count("*").cast("int").alias("times"))
    repeated = numbered.join(used, "row").select("document", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(*(F.col("document").getField(c).alias(c) for c in docs.columns))
