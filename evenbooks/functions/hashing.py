"""Hash expressions for rows and multisets of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, distinguishes (null, 'a') from ('a', null)."""
    return F.xxhash64(
        F.lit(seed),
        *[part for column in columns for part in (F.isnull(column), column)]
    )


def multiset_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Aggregate a group's rows into an order-independent fingerprint that is sensitive to duplicates.

    Summing allows partial aggregation before the shuffle, so no group is ever collected in one task.
    """
    return F.sum(row_hash(*columns, seed=seed).cast("decimal(28,0)"))
