"""The flagship panel: one analysis-ready row per country and day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.functions.columns import scaled_ratio
from panelkit.plans import catalog, charts, indicators, weather

PANEL_COLUMNS = (
    ["country", "date", "daily_streams", "daily_popularity", "temperature_c", "precipitation_mm"]
    + [f"wdi_{m}" for m in config.INDICATOR_MEASURES]
    + [f"genre_{g}" for g in config.GENRE_COLUMNS]
)

# Names used when the panel is published as a file: measures and shares carry
# a ``wdi:`` or ``genre:`` prefix.
PUBLISHED_COLUMNS = (
    PANEL_COLUMNS[:6]
    + [f"wdi:{m}" for m in config.INDICATOR_MEASURES]
    + [f"genre:{g}" for g in config.GENRE_COLUMNS]
)


def country_daily_panel(chart_days: DataFrame, weather_daily: DataFrame, wdi_daily: DataFrame,
                        sort: bool = True) -> DataFrame:
    """Inner join of the chart day features, weather and daily indicators on (country, date).

    ``chart_days`` carries region, date, streams, popularity and the twenty
    genre shares. Names must match exactly: chart regions, station countries
    and indicator country names that are spelled differently (and ``Global``
    or group rows) drop silently. The grouped inputs are already
    hash-partitioned on their keys, so the joins add few shuffles.
    """
    c = chart_days.select(
        F.col("region").alias("country"), "date",
        F.col("streams").alias("daily_streams"), F.col("popularity").alias("daily_popularity"),
        *[F.col(g).alias(f"genre_{g}") for g in config.GENRE_COLUMNS],
    )
    w = weather_daily.select("country", "date", "temperature_c", "precipitation_mm")
    i = wdi_daily.select("country", "date", *[F.col(m).alias(f"wdi_{m}") for m in config.INDICATOR_MEASURES])
    out = c.join(w, ["country", "date"]).join(i, ["country", "date"]).select(*PANEL_COLUMNS)
    return out.orderBy("country", "date") if sort else out


def join_chart_days(shares: DataFrame, daily_popularity: DataFrame) -> DataFrame:
    """Chart day features from separately computed shares and banded daily totals."""
    return shares.join(daily_popularity.select("region", "date", "streams", "popularity"), ["region", "date"])


@dataclass(frozen=True)
class PanelSources:
    """The five raw inputs of the panel."""

    charts: DataFrame
    catalog: DataFrame
    readings: DataFrame
    stations: DataFrame
    indicators: DataFrame


def build_panel(src: PanelSources, chart: str = config.DEFAULT_CHART, start=config.PANEL_START,
                end=config.PANEL_END, sort: bool = True) -> DataFrame:
    """Compose every stage from the raw inputs into the panel, as one lazy plan.

    The chart rows are read once: each joins the per-track genre weights and
    one grouped aggregate yields the daily total and the twenty genre sums,
    so the genre fan-out is never materialised. The bands are window
    aggregates over those totals, before days without a listed genre drop.
    """
    fmt = charts.charts_fmt(src.charts, chart)
    weights = catalog.genre_weights(catalog.api_track_to_genre(src.catalog, None))
    totals = charts.daily_with_popularity(catalog.daily_genre_totals(fmt, weights))
    chart_days = totals.where("has_genre").select(
        "region", "date", "streams", "popularity",
        *[scaled_ratio(g, "streams").alias(g) for g in config.GENRE_COLUMNS],
    )
    weather_daily = weather.daily_country_weather(src.readings, src.stations, start, end)
    wdi_daily = indicators.wdi_interpolated(indicators.wdi_normalized(src.indicators), start, end)
    return country_daily_panel(chart_days, weather_daily, wdi_daily, sort=sort)


def panel_schema() -> T.StructType:
    """Declared types of the panel's 31 columns."""
    fields = [
        T.StructField("country", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("daily_streams", T.LongType()), T.StructField("daily_popularity", T.StringType()),
    ] + [T.StructField(c, T.DoubleType()) for c in PANEL_COLUMNS[4:]]
    return T.StructType(fields)


def publish_panel_csv(panel: DataFrame, path: str) -> None:
    """Write the panel as one header CSV folder under its published column names, replacing an earlier export."""
    from panelkit.sources.files import write_csv

    write_csv(panel.toDF(*PUBLISHED_COLUMNS), path, header=True)


def read_published_panel(spark, path: str) -> DataFrame:
    """Read a published panel back by its declared schema; ``:`` in names becomes ``_``."""
    from panelkit.sources.files import read_csv

    return read_csv(spark, path, schema=panel_schema(), header=True)
