"""Category embeddings of coded rows, as joins against embedding tables.

An embedding table is a DataFrame ``(feature, code, vector array<double>)``.
Tables hold one row per code, so they are small and joined with a
size-checked broadcast: the coded rows are never shuffled.

* :func:`embed_categories` looks up each category's vector, rescales a
  vector longer than ``sqrt(dim)`` to that norm (unless the code is a
  padding code, which maps to zeros), applies Mish and concatenates the
  vectors in declaration order.
* :func:`embed_group` adds the vectors of several codes that share one
  table, element by element, with no norm cap and no activation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.util import small_table


def mish(x: Column) -> Column:
    return x * F.tanh(F.log1p(F.exp(x)))


def capped(vec: Column) -> Column:
    """Rescale to norm ``sqrt(len)`` when longer."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    cap = F.sqrt(F.size(vec).cast("double"))
    return F.when(norm > cap, F.transform(vec, lambda x: x * cap / norm)).otherwise(vec)


def embed_categories(rows: DataFrame, tables: DataFrame, code_cols: Sequence[str],
                     features: Sequence[str] | None = None, padded: Sequence[str] = (),
                     out: str = "embedding") -> DataFrame:
    """Concatenated, capped, Mish-activated vectors of the coded columns.

    ``features[i]`` names the table rows used for ``code_cols[i]`` (default:
    the code column names). Columns listed in ``padded`` map code 0 to a
    zero vector."""
    features = list(features or code_cols)
    t = small_table(tables.select("feature", "code", "vector"))
    df = rows
    parts = []
    for i, (col, feat) in enumerate(zip(code_cols, features)):
        alias = f"_v{i}"
        look = t.where(F.col("feature") == feat).select(F.col("code").alias(f"_c{i}"), F.col("vector").alias(alias))
        df = df.join(look, F.col(col) == F.col(f"_c{i}"), "left").drop(f"_c{i}")
        vec = F.transform(capped(F.col(alias)), lambda x: mish(x))
        if feat in padded or col in padded:
            vec = F.when(F.col(col) == 0, F.transform(F.col(alias), lambda x: F.lit(0.0))).otherwise(vec)
        parts.append(vec)
    return df.withColumn(out, F.concat(*parts)).drop(*[f"_v{i}" for i in range(len(code_cols))])


def embed_group(rows: DataFrame, table: DataFrame, code_cols: Sequence[str], out: str = "group_vector") -> DataFrame:
    """Element-wise sum of the vectors of ``code_cols`` from one shared
    ``(code, vector)`` table."""
    t = small_table(table.select("code", "vector"))
    df = rows
    for i, col in enumerate(code_cols):
        look = t.select(F.col("code").alias(f"_c{i}"), F.col("vector").alias(f"_v{i}"))
        df = df.join(look, F.col(col) == F.col(f"_c{i}"), "left").drop(f"_c{i}")
    total = F.col("_v0")
    for i in range(1, len(code_cols)):
        total = F.zip_with(total, F.col(f"_v{i}"), lambda a, b: a + b)
    return df.withColumn(out, total).drop(*[f"_v{i}" for i in range(len(code_cols))])
