"""Seeded row hashes shared by splits, shards and folds.

``seeded_hash`` reads the first 8 hex digits of md5('<seed>:<id>') as an
unsigned 32-bit integer.  It depends on nothing but the seed and the id, so
assignments built on it do not change with partitioning or input order, and
any SQL engine with md5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(id_col, seed: int) -> Column:
    """Unsigned 32-bit hash of the id under a seed, as a bigint."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_interval(id_col, seed: int) -> Column:
    """The seeded hash scaled to [0, 1)."""
    return seeded_hash(id_col, seed) / F.lit(float(2 ** 32))


def row_fingerprint(*cols) -> Column:
    """A fixed 64-bit hash of a row's columns, for layout-free content sums."""
    return F.xxhash64(*cols)
