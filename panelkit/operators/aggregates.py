"""Grouped aggregates: conditional pivots, z-scores, sorted sets, top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import band_labels


def pivot_sum(df: DataFrame, keys: Sequence[str], column: str, values: Mapping[str, str], value: str,
              fill=0) -> DataFrame:
    """Long to wide with sums: one column per listed value, ``fill`` where a group has none.

    ``values`` maps each pivot value to its output column. Rows of other values
    are filtered out first, so a group appears only if it holds a listed value.
    Written as one grouped aggregate of conditional sums, which plans a single
    shuffle with map-side partial sums.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col(value))), F.lit(fill)).cast(
            df.schema[value].dataType
        ).alias(name)
        for v, name in values.items()
    ]
    return df.where(F.col(column).isin(list(values))).groupBy(*keys).agg(*aggs)


def pivot_max(df: DataFrame, keys: Sequence[str], column: str, values: Mapping[str, str], value: str) -> DataFrame:
    """Long to wide keeping the greatest non-NULL value per listed value; gaps stay NULL."""
    aggs = [F.max(F.when(F.col(column) == F.lit(v), F.col(value))).alias(name) for v, name in values.items()]
    return df.where(F.col(column).isin(list(values))).groupBy(*keys).agg(*aggs)


def group_stats(df: DataFrame, keys: Sequence[str], value: str, ddof: int = 1,
                avg_name: str = "stream_avg", dev_name: str = "stream_dev") -> DataFrame:
    """Mean and standard deviation of ``value`` per group (``ddof`` 1 sample, 0 population)."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 or 1")
    return df.groupBy(*keys).agg(F.avg(value).alias(avg_name), dev(value).alias(dev_name))


def zscore(value: Column | str, keys: Sequence[Column | str], ddof: int = 1) -> Column:
    """z-score of a value within its group, as a window expression.

    NULL when the value or the deviation is NULL, or the deviation is 0.
    """
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 or 1")
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*keys)
    dev = (F.stddev_samp if ddof == 1 else F.stddev_pop)(v).over(w)
    return F.try_divide(v.cast("double") - F.avg(v).over(w), dev)


def zscore_band(value: Column | str, keys: Sequence[Column | str], ddof: int = 1) -> Column:
    """Band label of a value's z-score within its group."""
    return band_labels(zscore(value, keys, ddof))


def sorted_set(c: Column | str) -> Column:
    """Distinct non-NULL values of a group as an ascending array (an aggregate)."""
    return F.array_sort(F.collect_set(c))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    ``order`` must end with a unique tie-breaker so that the result is
    deterministic. Spark plans this as a window group limit, which keeps only
    ``k`` rows per group on the map side before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
