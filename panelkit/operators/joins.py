"""Join helpers: splittable hot keys, de-duplicated lookups, previous-period pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def resplit(df: DataFrame, key: str, *others: str) -> DataFrame:
    """``df``, an aggregate on ``key``, dealt out anew so that a join on ``key`` shuffles both its sides.

    Adaptive execution only splits the hot keys of a join whose sides it has both shuffled for it;
    an aggregate is in place already and would keep each hot key in one task.
    """
    return df.repartition(key, *others)


def unique_lookup(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with the greatest non-NULL value, so a join never multiplies facts.

    Keys whose values are all NULL are left out.
    """
    return dim.where(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(value))


def with_previous_period(df: DataFrame, keys: Sequence[str], period: str,
                         measures: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Pair each row with the row of the period just before it (``period - 1``).

    Rows whose previous period is absent get NULL ``prev_`` columns and
    ``has_previous`` false; gaps are never bridged.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    out = df.withColumn("__prev_period", F.lag(period).over(w))
    for m in measures:
        out = out.withColumn(prefix + m, F.lag(m).over(w))
    return out.withColumn("has_previous", F.coalesce(F.col("__prev_period") == F.col(period) - 1, F.lit(False))).drop(
        "__prev_period"
    )
