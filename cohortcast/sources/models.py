"""Forecaster weights as a table: one row per model and named input.

``values`` holds the input's weight for every horizon. The number of weights
depends on the number of channels, not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHT_SCHEMA = "model string, name string, values array<double>"


def weights_frame(spark: SparkSession, model: str, names: Sequence[str], weights: np.ndarray) -> DataFrame:
    rows = [(model, name, values) for name, values in zip(names, weights.tolist(), strict=True)]
    return spark.createDataFrame(rows, WEIGHT_SCHEMA)


def save_model(weights: DataFrame, root: str) -> None:
    """Overwrite the models present in ``weights`` under ``root``."""
    (weights.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model").parquet(root))


def load_model(spark: SparkSession, root: str, model: str, names: Sequence[str]) -> np.ndarray:
    """Weights of a stored model in the order of ``names``. Fails where the
    model is unknown or was fitted on other inputs."""
    rows = spark.read.schema(WEIGHT_SCHEMA).parquet(root).where(F.col("model") == model).collect()
    stored = {r["name"]: r["values"] for r in rows}
    if set(stored) != set(names):
        raise KeyError(f"no weights for these inputs stored under {model!r}")
    return np.array([stored[name] for name in names])
