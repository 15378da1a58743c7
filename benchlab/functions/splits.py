"""Keyed, repeatable train/test assignment.

A row's side depends only on the seed and its key, never on partitioning or
on other rows, so the same split is drawn on any cluster and by any engine
that has MD5: the first 8 hex digits of md5('<seed>:<key>') read as an
unsigned 32-bit integer, divided by 2^32, compared with the train share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_hash(seed: Column | str | int, key: Column | str) -> Column:
    """The seed's hash of a key, from 0 to 2^32 - 1."""
    seed_c = F.lit(seed) if isinstance(seed, int) else (F.col(seed) if isinstance(seed, str) else seed)
    key_c = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", seed_c.cast("string"), key_c.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint")


def split_fraction(seed: Column | str | int, key: Column | str) -> Column:
    return key_hash(seed, key) / F.lit(TWO_POW_32)


def split_side(seed: Column | str | int, key: Column | str, train_share: float = 0.7) -> Column:
    return F.when(split_fraction(seed, key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
