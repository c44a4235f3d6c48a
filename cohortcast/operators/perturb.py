"""Noise substitution of one input channel, for feature importance.

A channel is replaced at every step by one draw per entity: Normal(0.5, 0.1)
for a numeric channel, a uniform code in ``0..K`` for a category channel
(``K`` being the code of null and unseen values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import random as rnd


def set_channel(steps: Column, index: int, value: Column) -> Column:
    """Every step with element ``index`` (0-based) set to ``value``."""
    return F.transform(steps, lambda s: F.transform(s, lambda x, i: F.when(i == index, value).otherwise(x)))


def perturb_numeric(seq: DataFrame, index: int, feature: str, seed: int = 0, entity: str = "entity_id",
                    col: str = "numerics", mean: float = 0.5, sd: float = 0.1) -> DataFrame:
    draw = rnd.normal(seed, f"num:{feature}", F.col(entity), mean, sd)
    return seq.withColumn(col, set_channel(F.col(col), index, draw))


def perturb_categorical(seq: DataFrame, index: int, feature: str, k: Column, seed: int = 0,
                        entity: str = "entity_id", col: str = "codes") -> DataFrame:
    draw = rnd.randint(seed, f"cat:{feature}", F.col(entity), k)
    return seq.withColumn(col, set_channel(F.col(col), index, draw))
