"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, they do not depend on partitioning or row order, so reruns and task retries
produce the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit integer; different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(key, seed, salt), 12) + 0.5) / 2.0**52


def random_normal(key: Column | str, seed: int, salt: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(F.log(random_uniform(key, seed, f"{salt} radius")) * -2)
    return radius * F.cos(random_uniform(key, seed, f"{salt} angle") * math.tau)


def random_label(key: Column | str, num_labels: int, seed: int) -> Column:
    """Return a uniform integer from 0 to ``num_labels - 1``."""
    return F.pmod(random_bits(key, seed, "label"), num_labels).cast("int")
