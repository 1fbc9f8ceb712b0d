"""Seeded, partition-independent draws.

A row's draw is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
unsigned integer.  It depends only on the row's key, so splits and samples do
not change with partitioning, retries or row order, and any SQL engine with
``md5`` can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key_string(*keys) -> Column:
    parts = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"))
    return F.concat(*parts)


def seeded_md5(seed: int | str, *keys) -> Column:
    """md5 hex digest of ``'<seed>:' || key1 || ':' || key2 ...``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _key_string(*keys)))


def seeded_hash(seed: int | str, *keys) -> Column:
    """First 8 hex digits of the seeded md5 as a non-negative long."""
    return F.conv(F.substring(seeded_md5(seed, *keys), 1, 8), 16, 10).cast("long")


def holdout_flag(seed: int | str, modulus: int, below: int, *keys) -> Column:
    """True when ``hash mod modulus < below`` (the held-out side)."""
    return (seeded_hash(seed, *keys) % F.lit(modulus)) < F.lit(below)


def split_label(seed: int | str, modulus: int, below: int, *keys) -> Column:
    return F.when(holdout_flag(seed, modulus, below, *keys), F.lit("test")).otherwise(F.lit("train"))
