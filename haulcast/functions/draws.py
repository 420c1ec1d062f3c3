"""Deterministic pseudorandom values.

Values are derived from a hash of the row key. Unlike ``rand``, they are stable across
repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(key: Column, salt: str, seed: int) -> Column:
    """Draw a uniform double in [0, 1). Draws with different salts are independent."""
    key_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), key)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def integer_draw(key: Column, salt: str, seed: int, bounds: tuple[int, int]) -> Column:
    """Draw a uniform integer within ``bounds``, inclusive."""
    low, high = bounds
    return F.floor(uniform_draw(key, salt, seed) * (high - low + 1)) + low
