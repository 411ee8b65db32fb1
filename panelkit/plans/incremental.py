"""Incremental refresh of the daily totals and of the panel as new chart rows arrive.

Stored tables are in parts by calendar month (daily totals) or by country and year (panel). A merge
recomputes and replaces only the parts the new rows touch, and is recorded under its batch's name,
so that a batch that comes again doesn't count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.functions.columns import scaled_ratio
from panelkit.operators.joins import resplit
from panelkit.plans import catalog as cat
from panelkit.plans import charts as ch
from panelkit.plans import panel as pn
from panelkit.sources.state import PartTable

GENRE_COLUMNS = list(config.GENRE_COLUMNS)


def daily_table(spark: SparkSession, store: str, with_genres: bool) -> PartTable:
    """The stored daily totals, with the genres' sums where the panel is kept as well."""
    genres = ", has_genre boolean, " + ", ".join(f"{g} bigint" for g in GENRE_COLUMNS) if with_genres else ""
    schema = T.StructType.fromDDL(f"region string, date date, streams bigint, n_streams bigint{genres}")
    return PartTable(spark, store, schema, F.date_format("date", "yyyy-MM"))


def panel_table(spark: SparkSession, store: str) -> PartTable:
    """The stored panel. Names of countries may hold any character, so parts go by their digest."""
    measures = ", ".join(f"`{c}` double" for c in pn.PANEL_COLUMNS[4:])
    schema = T.StructType.fromDDL(f"country string, date date, daily_streams bigint, daily_popularity string, {measures}")
    return PartTable(spark, store, schema, F.concat(F.year("date").cast("string"), F.lit("-"), F.md5("country")))


def _batch_daily(fmt: DataFrame, weights: DataFrame | None) -> DataFrame:
    if weights is None:
        return fmt.groupBy("region", "date").agg(
            F.sum("streams").cast("bigint").alias("streams"), F.count("streams").alias("n_streams"))
    joined = fmt.join(resplit(weights, "track_id", "__listed"), "track_id", "left")
    return joined.groupBy("region", "date").agg(
        F.sum("streams").cast("bigint").alias("streams"), F.count("streams").alias("n_streams"),
        F.coalesce(F.max("__listed"), F.lit(False)).alias("has_genre"),
        *[F.coalesce(F.sum(F.col("streams") * F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in GENRE_COLUMNS],
    )


def _combine(parts: DataFrame, with_genres: bool) -> DataFrame:
    aggs = [F.sum("streams").cast("bigint").alias("streams"), F.sum("n_streams").cast("bigint").alias("n_streams")]
    if with_genres:
        aggs += [F.max("has_genre").alias("has_genre")] + [F.sum(c).cast("bigint").alias(c) for c in GENRE_COLUMNS]
    return parts.groupBy("region", "date").agg(*aggs)


def merge_daily(spark: SparkSession, store: str, batch_charts: DataFrame, weights: DataFrame | None = None,
                chart: str = config.DEFAULT_CHART, batch: str | None = None) -> DataFrame:
    """Merge a batch of raw chart rows into stored daily totals; return the touched (region, date) keys.

    Totals are additive: stored totals and the batch's own are summed, so late rows for old dates
    land on their day, and each key stays unique. A day whose streams are all NULL keeps a NULL
    total. With ``weights`` the per-genre sums are kept as well. A named ``batch`` counts once.
    """
    fresh = _batch_daily(ch.charts_fmt(batch_charts, chart), weights)
    daily_table(spark, store, weights is not None).merge(fresh, lambda stored, new: _combine(stored.unionByName(new), weights is not None), batch)
    return fresh.select("region", "date")


def read_daily(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily totals as (region, date, streams)."""
    return daily_table(spark, store, False).read().select("region", "date", "streams")


def refresh_panel(spark: SparkSession, daily_store: str, panel_store: str, touched: DataFrame,
                  weather_daily: DataFrame, wdi_daily: DataFrame) -> None:
    """Recompute the panel rows of every region-year that ``touched`` (region, date) keys fall in.

    Bands need the whole year, so all stored days of a touched region-year
    are read back; the other countries and years keep their stored rows.
    """
    years = touched.select("region", F.year("date").alias("year")).distinct()
    totals = daily_table(spark, daily_store, True).read().withColumn("year", F.year("date")).join(
        years, ["region", "year"], "left_semi").drop("n_streams")
    banded = ch.daily_with_popularity(totals)
    chart_days = banded.where("has_genre").select(
        "region", "date", "streams", "popularity", *[scaled_ratio(g, "streams").alias(g) for g in GENRE_COLUMNS])
    rows = pn.country_daily_panel(chart_days, weather_daily, wdi_daily, sort=False)
    panel_table(spark, panel_store).merge(rows, lambda stored, new: new)


def read_panel(spark: SparkSession, panel_store: str) -> DataFrame:
    """The stored panel, 31 columns sorted by country and date."""
    return panel_table(spark, panel_store).read().orderBy("country", "date")


def genre_weights_of(catalog: DataFrame) -> DataFrame:
    """Per-track genre weights from the whole catalog, for the panel's chart side."""
    return cat.genre_weights(cat.api_track_to_genre(catalog, None))
