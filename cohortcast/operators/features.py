"""Fitted feature state: category vocabularies and min-max statistics.

Both are fitted on training rows only, per cohort, and are small tables
(vocabulary entries; one statistics row per cohort). They are applied with
size-checked broadcast joins on ``cohort``, so the rows are never shuffled to
meet them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions import q
from cohortcast.operators.sampling import ordered_rank
from cohortcast.operators.util import BROADCAST_ROWS, materialize, small_table
from cohortcast.spec import UNKNOWN, PanelSpec

# Vocabularies up to this many labels are ranked with a window.
WINDOW_ROWS = 1_000_000


def fit_index(train: DataFrame, categories: Sequence[str], by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Vocabulary per category column: ``(feature, label, n, code)``.

    The most frequent label gets code 0; ties go to the smaller label in
    binary order; nulls get no entry. A column's null and unseen values take
    the code equal to its number of labels. Codes are exact ranks computed
    without gathering a whole vocabulary into one task, so dirty columns
    with very many distinct values still fit.
    """
    by = list(by)
    stacked = train.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label")) for c in categories
    ])).alias("_f")).select(*by, "_f.feature", "_f.label").where(F.col("label").isNotNull())
    counts = materialize(stacked.groupBy(*by, "feature", "label").agg(F.count(F.lit(1)).alias("n")), "labels")
    order = [F.col("n").desc(), F.col("label").asc()]
    if counts.limit(WINDOW_ROWS + 1).count() <= WINDOW_ROWS:
        # Checked small: a window per (cohort, feature) holds few labels.
        w = Window.partitionBy(*by, "feature").orderBy(*order)
        return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    ranked = ordered_rank(counts, [*by, "feature"], order)
    return ranked.withColumn("code", (F.col("rank") - 1).cast("int")).drop("rank")


def vocabulary_sizes(vocab: DataFrame, by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Labels per (cohort, feature): the code of null and unseen values."""
    return vocab.groupBy(*by, "feature").agg(F.count(F.lit(1)).cast("int").alias("k"))


def apply_index(df: DataFrame, vocab: DataFrame, spec: PanelSpec, by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Adds a code column per category, keeping the raw columns; null and
    unseen values map to the vocabulary size.

    Each category is an equi-join on (cohort, value) with its part of the
    vocabulary, broadcast when the vocabulary is small; a null value never
    matches and takes the vocabulary size."""
    by = list(by)
    stored = materialize(vocab.select(*by, "feature", "label", "code"), "vocab")
    sizes = small_table(vocabulary_sizes(vocab, by).groupBy(*by).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("k"))).alias(f"_k_{c}") for c in spec.categories]))
    out = df.join(sizes, by, "left")
    per_feature = {r["feature"]: r["count"] for r in stored.groupBy("feature").count().collect()}
    for c in spec.categories:
        part = stored.where(F.col("feature") == c).select(*[F.col(b).alias(f"_b_{b}") for b in by],
                                                          F.col("label").alias(f"_l_{c}"),
                                                          F.col("code").alias(f"_code_{c}"))
        part = F.broadcast(part) if per_feature.get(c, 0) <= BROADCAST_ROWS else part
        cond = [F.col(b) == F.col(f"_b_{b}") for b in by] + [F.col(c).cast("string") == F.col(f"_l_{c}")]
        out = out.join(part, cond, "left").drop(*[f"_b_{b}" for b in by], f"_l_{c}")
    codes = {spec.code_of(c): F.coalesce(F.col(f"_code_{c}"), F.col(f"_k_{c}"), F.lit(0)).cast("int")
             for c in spec.categories}
    out = out.withColumns(codes)
    return out.drop(*[f"_code_{c}" for c in spec.categories], *[f"_k_{c}" for c in spec.categories])


def fit_minmax(train: DataFrame, arrays: Sequence[str], by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Per-channel minimum and maximum over non-null, non-NaN training values
    of the numeric array columns ``arrays`` (channels of all of them, in
    order). One row per cohort with arrays ``lo`` and ``hi``.

    Channels are exploded inside the scan stage and combined map-side, so
    the shuffle carries one partial row per task and channel; NaN is turned
    into null first (Spark orders NaN above every number).
    """
    by = list(by)
    joined = F.concat(*[F.col(a) for a in arrays]) if len(arrays) > 1 else F.col(arrays[0])
    long = train.select(*by, F.posexplode(joined).alias("pos", "v"))
    v = F.expr("nanvl(v, NULL)")
    per = long.groupBy(*by, "pos").agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    stats = per.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_s"))
    return stats.select(*by, F.transform("_s", lambda x: x["lo"]).alias("lo"),
                        F.transform("_s", lambda x: x["hi"]).alias("hi"))


def minmax_rows(stats: DataFrame, names: Sequence[str], by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Long form of :func:`fit_minmax`: ``(feature, min, max)`` per channel."""
    named = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("lo").alias("min"),
                         F.col("hi").alias("max"))
    return stats.select(*by, F.explode(named).alias("_e")).select(*by, "_e.feature", "_e.min", "_e.max")


def scale_expr(x: Column, lo: Column, hi: Column, out_lo: float = 0.0, out_hi: float = 1.0) -> Column:
    """``(x - lo) / (hi - lo) * (out_hi - out_lo) + out_lo``, never clipped;
    null for a constant column."""
    return F.when(hi != lo, (x - lo) / (hi - lo) * (out_hi - out_lo) + out_lo)


def scale_array_sql(col: str, offset: int = 0, out_lo: float = 0.0, out_hi: float = 1.0) -> str:
    """SQL scaling every channel of an array column to ``out_lo`` ... ``out_hi``
    with the ``lo``/``_span`` statistics, starting at their channel ``offset``."""
    place = f"i + {offset}" if offset else "i"
    moved = f" * {float(out_hi - out_lo)!r}D + {float(out_lo)!r}D" if (out_lo, out_hi) != (0, 1) else ""
    return f"transform({q(col)}, (v, i) -> (v - lo[{place}]) / _span[{place}]{moved})"


def apply_minmax(df: DataFrame, stats: DataFrame, in_place: Sequence[tuple[str, int]] = (),
                 scaled: Sequence[tuple[str, str, int]] = (), by: Sequence[str] = ("cohort",),
                 out_lo: float = 0.0, out_hi: float = 1.0) -> DataFrame:
    """Scale array columns to ``out_lo`` ... ``out_hi`` with :func:`fit_minmax`
    statistics: ``in_place`` holds ``(column, offset)`` pairs scaled in
    place, ``scaled`` ``(source, target, offset)`` triples written to new
    columns."""
    # The span of a channel, null if it is constant, is worked out once and not for every value.
    span = F.zip_with("hi", "lo", lambda hi, lo: F.when(hi != lo, hi - lo))
    out = df.join(small_table(stats.withColumn("_span", span)), list(by), "left")
    repl = {c: off for c, off in in_place}
    exprs = [f"{scale_array_sql(c, repl[c], out_lo, out_hi)} AS {q(c)}" if c in repl else q(c) for c in df.columns]
    exprs += [f"{scale_array_sql(src, off, out_lo, out_hi)} AS {q(dst)}" for src, dst, off in scaled]
    return out.selectExpr(*exprs)


def impute(df: DataFrame, arrays: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Null or NaN channels of the numeric arrays become 0.0; null
    categories become ``UNKNOWN``."""
    arr, cat = set(arrays), set(categories)

    def fill(c: str) -> str:
        if c in arr:
            return f"transform({q(c)}, v -> coalesce(nanvl(v, NULL), 0.0)) AS {q(c)}"
        if c in cat:
            return f"coalesce({q(c)}, '{UNKNOWN}') AS {q(c)}"
        return q(c)
    return df.selectExpr(*[fill(c) for c in df.columns])


def inverse_scale(scaled: Column, lo: Column, hi: Column, out_lo: float = 0.0, out_hi: float = 1.0) -> Column:
    """Undo :func:`scale_expr`: ``(y - out_lo) / (out_hi - out_lo) * (hi - lo) + lo``."""
    return (scaled - out_lo) / (out_hi - out_lo) * (hi - lo) + lo
