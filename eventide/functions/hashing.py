"""Repeatable pseudo-random draws from an MD5 digest.

``rand()`` depends on partitioning and the clock; these expressions depend
only on their inputs, so a job gives the same rows on every run and engine.
The draw for a key ``k`` is the first 8 hex digits of ``md5("<seed>:<name>:<k>")``
read as an unsigned 32-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_draw(seed: int, name: str, key: Column) -> Column:
    """Unsigned 32-bit number from the digest of ``seed:name:key``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_bucket(seed: int, name: str, key: Column, modulus: int) -> Column:
    """``md5_draw(...) % modulus``: a repeatable integer in ``[0, modulus)``."""
    return md5_draw(seed, name, key) % F.lit(modulus)
