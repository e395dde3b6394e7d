"""Repeatable row selection by key hash.

A row's hash for a given purpose and seed is the first 8 hexadecimal digits
of ``md5("<purpose>:<seed>:<key>")`` read as an unsigned 32-bit integer.
It depends only on the key, never on partitioning or row order, so samples,
class balancing and train/test splits are the same on every run and every
cluster size.  Each step uses its own purpose so that the rows one step
keeps for their small hashes are not the rows the next step favours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def key_hash(purpose: str, seed: int, key: Column) -> Column:
    """Unsigned 32-bit hash of ``purpose:seed:key`` as a bigint column."""
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_below(purpose: str, seed: int, key: Column, fraction: float) -> Column:
    """True for the rows whose hash falls in the first ``fraction`` of the space."""
    return key_hash(purpose, seed, key) < F.lit(int(fraction * HASH_SPACE))
