"""Weather stages: station countries and daily country means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import band_labels, calendar_month
from panelkit.operators.joins import unique_lookup


def _day(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def readings_in_range(readings: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Readings whose calendar date lies in ``[start, end]``, time of day ignored.

    Written as a half-open range on the raw timestamp so that Parquet row-group
    statistics can skip data; it equals ``to_date(date) BETWEEN start AND end``.
    """
    kind, ts = readings.schema["date"].dataType, F.col("date")
    after = _day(end) + dt.timedelta(days=1)
    # Bounds are text until Spark casts them: a Python datetime would shift with the driver's zone.
    return readings.where((ts >= F.lit(f"{_day(start)} 00:00:00").cast(kind)) & (ts < F.lit(f"{after} 00:00:00").cast(kind)))


def stations_dimension(stations: DataFrame) -> DataFrame:
    """One row per station id: the greatest non-NULL country and the number of listings."""
    return stations.groupBy("station_id").agg(
        F.max("country").alias("country"), F.count(F.lit(1)).alias("listings")
    )


def station_country_weather(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each reading tagged with one country of its station; unknown stations drop.

    Stations are first reduced to one row each (the greatest country), so a
    station listed twice never doubles its readings.
    """
    dim = unique_lookup(stations.select("station_id", "country"), "station_id", "country")
    return readings.join(dim, "station_id").select(
        "country", F.to_date("date").alias("date"),
        F.col("avg_temp_c").alias("temperature_c"), "precipitation_mm",
    )


def daily_country_weather(readings: DataFrame, stations: DataFrame, start=config.PANEL_START,
                          end=config.PANEL_END) -> DataFrame:
    """Unweighted mean of station readings per country and day within ``[start, end]``.

    Every station row with a country pairs with the readings of its id, so a
    station listed under two countries counts in both. Days with no temperature
    reading are dropped; a day without a rain reading gets 0.0, filled after
    averaging.
    """
    dim = stations.where(F.col("country").isNotNull()).select("station_id", "country")
    paired = readings_in_range(readings, start, end).join(dim, "station_id")
    return (
        paired.groupBy("country", F.to_date("date").alias("date"))
        .agg(
            F.avg("avg_temp_c").alias("temperature_c"),
            F.avg("precipitation_mm").alias("precipitation_mm"),
            F.count("avg_temp_c").alias("__n_temp"),
        )
        .where(F.col("__n_temp") > 0)
        .select("country", "date", "temperature_c",
                F.coalesce("precipitation_mm", F.lit(0.0)).alias("precipitation_mm"))
    )


def country_weather_monthly(daily: DataFrame) -> DataFrame:
    """Monthly means of the daily country means, each day weighing equally."""
    return daily.groupBy("country", calendar_month("date").alias("month")).agg(
        F.avg("temperature_c").alias("temperature_c"),
        F.avg("precipitation_mm").alias("precipitation_mm"),
        F.count(F.lit(1)).alias("days"),
    )


def weather_temperature_bands(daily: DataFrame) -> DataFrame:
    """Band each country-day's temperature by its z-score within the country's year.

    The yearly statistics are one row per country and year, joined back to the
    days on (country, year).
    """
    keyed = daily.withColumn("year", F.year("date"))
    stats = keyed.groupBy("country", "year").agg(
        F.avg("temperature_c").alias("__mean"), F.stddev_samp("temperature_c").alias("__dev")
    )
    z = F.try_divide(F.col("temperature_c") - F.col("__mean"), F.col("__dev"))
    return keyed.join(stats, ["country", "year"], "left").select(
        "country", "date", "temperature_c", band_labels(z).alias("temperature_band")
    )
