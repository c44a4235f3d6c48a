"""Drift of model inputs between two parts of a panel.

Every feature is binned by the baseline part: a number by the baseline's
deciles, a category by its value, nulls apart. The population stability index
sums how far the shares of these bins have moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.quantiles import values_at_ranks
from cohortcast.operators.util import materialize, small_table

#: Bins that the baseline values of a number are cut into.
PARTS = 10


def _value_counts(rows: DataFrame, features: Sequence[str], kind: str) -> DataFrame:
    """Baseline and new rows per feature and distinct value."""
    listed = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast(kind).alias("value")) for c in features))
    return rows.select("_new", F.inline(listed)).groupBy("feature", "value").agg(
        F.count(F.when(~F.col("_new"), 1)).alias("old"), F.count(F.when(F.col("_new"), 1)).alias("new"))


def feature_drift(rows: DataFrame, is_new: Column, numerics: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Compare the rows where ``is_new`` with the others, the baseline.

    Returns a row per ``feature``: ``bins`` with rows in either part, the plain
    shares of nulls (``null_baseline``, ``null_new``; NaN counts as null) and
    the index ``psi``, with half a row added to every bin so that empty ones
    count. A decile edge is the smallest baseline value that has at least that
    share of the baseline's values at or below it. Where a part has no rows,
    its null share and ``psi`` are null.
    """
    rows = rows.select(is_new.alias("_new"), *(F.col(f"`{c}`") for c in (*numerics, *categories)))
    sizes = rows.agg(F.count(F.when(~F.col("_new"), 1)).alias("n_old"), F.count(F.when(F.col("_new"), 1)).alias("n_new"))
    plain = _value_counts(rows, numerics, "double").withColumn("value", F.nanvl("value", F.lit(None)))
    numbers = materialize(plain.groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")), "numbers")
    ranks = lambda total: F.array(*(F.ceil(total * k / PARTS).cast("long") for k in range(1, PARTS)))
    edges = values_at_ranks(numbers, ["feature"], ranks, weight="old")
    edges = small_table(edges.groupBy("feature").agg(F.collect_set("value").alias("edges")))
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("value")))
    binned = numbers.join(edges, "feature", "left").select("feature", F.when(F.col("value").isNotNull(), below).cast("string").alias("bin"), "old", "new")
    binned = binned.groupBy("feature", "bin").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    bins = binned.unionByName(_value_counts(rows, categories, "string").withColumnRenamed("value", "bin"))

    # Half a row per bin depends on their number, which is counted first.
    bins = materialize(bins, "bins")
    counted = bins.groupBy("feature").agg(
        F.count("*").alias("bins"), *(F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(c))), F.lit(0)).alias(f"null_{c}") for c in ("old", "new")))
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, (*numerics, *categories)))).alias("feature"))
    # One row per feature, and a single row of sizes.
    features = F.broadcast(names.join(counted, "feature", "left").join(F.broadcast(materialize(sizes, "sizes"))))
    share = lambda c: (F.col(c) + 0.5) / (F.col(f"n_{c}") + 0.5 * F.col("bins"))
    moved = (share("new") - share("old")) * F.log(share("new") / share("old"))
    index = bins.join(features, "feature").groupBy("feature").agg(F.sum(moved).alias("psi"))
    whole = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    return features.join(index, "feature", "left").select(
        "feature", F.coalesce("bins", F.lit(0)).alias("bins"), (F.col("null_old") / F.nullif("n_old", F.lit(0))).alias("null_baseline"),
        (F.col("null_new") / F.nullif("n_new", F.lit(0))).alias("null_new"), F.when(whole, F.col("psi")).alias("psi"))
