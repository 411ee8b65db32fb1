"""Reshaping: unpivot of year columns, date spines, yearly-to-daily blending."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import with_previous_period


def unpivot_years(df: DataFrame, ids: Sequence[str], years: Mapping[str, int],
                  year: str = "year", value: str = "value") -> DataFrame:
    """One row per input row and year column, NULL values kept.

    ``years`` maps each year column to its year. ``DataFrame.unpivot`` expands
    the columns inside one scan (SQL ``UNPIVOT`` would drop NULLs by default).
    """
    long = df.unpivot(list(ids), list(years), "__year_column", value)
    year_of = F.create_map(*[x for c, y in years.items() for x in (F.lit(c), F.lit(y))])
    return long.select(*ids, year_of[F.col("__year_column")].cast("int").alias(year), value)


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "date") -> DataFrame:
    """Every calendar day from ``start`` to ``end``, both inclusive.

    Built with ``spark.range`` so the days are generated on the executors.
    ``start`` after ``end`` is an error rather than a descending or empty result.
    """
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"date_spine: start {s} is after end {e}")
    n = (e - s).days + 1
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def days_of_year_in_range(year: Column, start: dt.date | str, end: dt.date | str) -> Column:
    """Array of the days of ``year`` that fall within ``[start, end]``; empty when none."""
    first = F.greatest(F.make_date(year, F.lit(1), F.lit(1)), F.lit(_as_date(start)))
    last = F.least(F.make_date(year, F.lit(12), F.lit(31)), F.lit(_as_date(end)))
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def interpolate_daily(df: DataFrame, keys: Sequence[str], year: str, measures: Sequence[str],
                      start: dt.date | str, end: dt.date | str, day_basis: str | int = 365,
                      date: str = "date") -> DataFrame:
    """Linear upsampling of yearly measures to days.

    A year Y with a row for Y-1 yields one row per day d of Y within
    ``[start, end]``, each measure being ``prev * (1 - w) + cur * w`` with
    ``w = dayofyear(d) / basis``. ``day_basis`` 365 divides by 365 in every year,
    so day 366 of a leap year overshoots; ``"actual"`` divides by the length of Y.
    A year whose previous year has no row yields no days.
    """
    paired = with_previous_period(df, keys, year, measures).where("has_previous")
    days = paired.select(
        *keys, *measures, *[F.col("prev_" + m) for m in measures],
        F.explode(days_of_year_in_range(F.col(year), start, end)).alias(date),
    )
    if day_basis == "actual":
        basis = F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))).cast("double")
    elif isinstance(day_basis, int | float) and not isinstance(day_basis, bool):
        basis = F.lit(float(day_basis))
    else:
        raise ValueError("day_basis must be a number of days or 'actual'")
    w = F.dayofyear(date).cast("double") / basis
    return days.select(
        *keys, date,
        *[(F.col("prev_" + m) * (F.lit(1.0) - w) + F.col(m) * w).alias(m) for m in measures],
    )
