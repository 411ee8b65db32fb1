"""Indicator stages: long form, normalised yearly rows and the daily blend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import scaled_ratio
from panelkit.operators.aggregates import pivot_max
from panelkit.operators.reshape import interpolate_daily, unpivot_years


def wdi_long(indicators: DataFrame, years: Mapping[str, int] | None = None) -> DataFrame:
    """One row per indicator row and year column, NULL values and repeats kept."""
    years = years or config.INDICATOR_YEAR_COLUMNS
    return unpivot_years(indicators, ["country_name", "country_code", "indicator_code"], years)


def wdi_normalized(indicators: DataFrame, codes: Mapping[str, str] | None = None,
                   first_year: int = config.INDICATOR_FIRST_YEAR,
                   last_year: int = config.INDICATOR_LAST_YEAR) -> DataFrame:
    """One row per country name and year holding all six indicators.

    The codes are kept by exact match before unpivoting, so the other thirty
    indicators never reach the shuffle. Each value is the greatest non-NULL
    value of its country, code and year. Refugees become a rate per thousand
    residents (NULL when the population is 0).
    """
    codes = dict(codes or config.INDICATORS)
    years = {c: y for c, y in config.INDICATOR_YEAR_COLUMNS.items() if first_year <= y <= last_year}
    long = unpivot_years(
        indicators.where(F.col("indicator_code").isin(list(codes))).select(
            "country_name", "indicator_code", *years
        ),
        ["country_name", "indicator_code"], years,
    )
    wide = pivot_max(long, ["country_name", "year"], "indicator_code", codes, "value")
    complete = wide
    for name in codes.values():
        complete = complete.where(F.col(name).isNotNull())
    return complete.select(
        F.col("country_name").alias("country"), "year",
        "rural_population_percent", "fertility_rate", "gdp_per_capita_usd", "mobile_subscriptions_per_100",
        scaled_ratio("refugee_population", "total_population", 1000.0).alias("refugee_population_promille"),
    )


def wdi_interpolated(normalized: DataFrame, start=config.PANEL_START, end=config.PANEL_END,
                     day_basis: str | int = 365) -> DataFrame:
    """Daily indicator values blended linearly between the previous and current year."""
    return interpolate_daily(normalized, ["country"], "year", list(config.INDICATOR_MEASURES), start, end,
                             day_basis=day_basis)
