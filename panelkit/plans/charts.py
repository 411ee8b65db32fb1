"""Chart stages: trimmed chart rows, daily totals, yearly statistics and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import band_labels, url_strip_prefix
from panelkit.operators.aggregates import group_stats, zscore


def charts_fmt(charts: DataFrame, chart: str = config.DEFAULT_CHART,
               prefix: str = config.TRACK_URL_PREFIX) -> DataFrame:
    """Rows of one chart, with the track id cut out of the URL by the prefix length.

    Nothing is de-duplicated or validated: repeated rows stay repeated and a
    malformed URL keeps whatever follows the first ``len(prefix)`` characters.
    A map-only step: a filter pushed into the scan plus a projection.
    """
    return charts.where(F.col("chart") == F.lit(chart)).select(
        "region", "date", url_strip_prefix("url", prefix).alias("track_id"), "streams"
    )


def charts_daily_sum(fmt: DataFrame) -> DataFrame:
    """Exact 64-bit total of streams per region and day; NULL streams are skipped."""
    return fmt.groupBy("region", "date").agg(F.sum("streams").cast("bigint").alias("streams"))


def charts_monthly_sum(fmt: DataFrame) -> DataFrame:
    """Total streams and number of charted days per region and calendar month."""
    return fmt.groupBy("region", F.trunc("date", "month").alias("month")).agg(
        F.sum("streams").cast("bigint").alias("streams"),
        F.count_distinct("date").alias("days"),
    )


def charts_yearly_stats(daily: DataFrame, ddof: int = 1) -> DataFrame:
    """Mean and standard deviation of the daily totals per region and calendar year.

    Only days that have a row count; absent days are not zeros. ``ddof=1`` gives
    the sample deviation (NULL for a single day), ``ddof=0`` the population one.
    """
    keyed = daily.select("region", F.year("date").alias("year"), "streams")
    return group_stats(keyed, ["region", "year"], "streams", ddof=ddof)


def daily_with_popularity(daily: DataFrame, ddof: int = 1) -> DataFrame:
    """Daily rows with the band of their total's z-score within the region's calendar year.

    The yearly mean and deviation are window aggregates over (region, year),
    so the daily rows are read once and not joined back to their own
    statistics; a window partition never holds more than 366 rows. Every
    other column of ``daily`` is kept.
    """
    year = F.year("date")
    z = zscore("streams", ["region", year], ddof)
    return daily.withColumn("popularity", band_labels(z))


def popularity_from_stats(daily: DataFrame, stats: DataFrame) -> DataFrame:
    """Bands of the daily totals from stored yearly statistics, joined on (region, year)."""
    z = F.try_divide(F.col("streams").cast("double") - F.col("stream_avg"), F.col("stream_dev"))
    return daily.withColumn("year", F.year("date")).join(stats, ["region", "year"], "left").select(
        "region", "date", band_labels(z).alias("popularity"))


def charts_daily_popularity(daily: DataFrame, ddof: int = 1) -> DataFrame:
    """Band of each region's daily total: VERY LOW, LOW, AVERAGE, HIGH or VERY HIGH."""
    return daily_with_popularity(daily.select("region", "date", "streams"), ddof).select(
        "region", "date", "popularity")


def track_region_summary(fmt_with_rank: DataFrame) -> DataFrame:
    """Chart career of each track in each region.

    Input rows carry region, date, track_id, rank and streams. Days on chart,
    best rank, first and last day and total streams per (region, track).
    """
    return fmt_with_rank.groupBy("region", "track_id").agg(
        F.count_distinct("date").alias("days"),
        F.min("rank").alias("best_rank"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("streams").cast("bigint").alias("total_streams"),
    )
