"""Reproducible per-entity random draws from hashes.

A draw depends only on (seed, salt, entity), never on partitioning, task
retries or row order, and is computed inside Spark's generated code.
Uniforms come from 52 bits of an MD5 digest; normals from the Box-Muller
transform of two independent uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bits(seed, salt: str, key: Column, part: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:{part}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")


def uniform(seed, salt: str, key: Column, part: int = 0) -> Column:
    """Uniform draw in (0, 1)."""
    return (_bits(seed, salt, key, part) + 0.5) / float(1 << 52)


def normal(seed, salt: str, key: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal(mean, sd) draw."""
    u1, u2 = uniform(seed, salt, key, 1), uniform(seed, salt, key, 2)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return z * sd + mean


def randint(seed, salt: str, key: Column, high: Column) -> Column:
    """Uniform integer in 0..high (inclusive)."""
    return F.floor(uniform(seed, salt, key, 3) * (high + 1)).cast("int")
