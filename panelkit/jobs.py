"""Runnable jobs: each reads the source tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the source
tables as ``<name>.parquet``. The jobs are lazy; the caller decides whether to
collect, count or write the result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import format_fixed, url_strip_prefix
from panelkit.operators.reshape import date_spine as _date_spine
from panelkit.plans import analytics as an
from panelkit.plans import catalog as cat
from panelkit.plans import components as co
from panelkit.plans import countries as ct
from panelkit.plans import forecast as fc
from panelkit.plans import ingest as ig
from panelkit.plans import lookups as lk
from panelkit.plans import quality as qu
from panelkit.plans import charts as ch
from panelkit.plans import indicators as ind
from panelkit.plans import panel as pn
from panelkit.plans import weather as we
from panelkit.schemas import CHARTS_FMT
from panelkit.session import checkpoint_root, new_work_dir
from panelkit.sources import files as fl
from panelkit.sources.tables import read_table


def _fmt(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.charts_fmt(read_table(spark, data_dir, "chart_entries"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.charts_daily_sum(_fmt(spark, data_dir))


def _weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return we.daily_country_weather(read_table(spark, data_dir, "weather_readings"),
                                    read_table(spark, data_dir, "weather_stations"))


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.wdi_normalized(read_table(spark, data_dir, "indicator_values"))


def panel_sources(spark: SparkSession, data_dir: str) -> pn.PanelSources:
    """The five raw inputs of the panel, read with their declared schemas."""
    return pn.PanelSources(
        charts=read_table(spark, data_dir, "chart_entries"),
        catalog=read_table(spark, data_dir, "track_catalog"),
        readings=read_table(spark, data_dir, "weather_readings"),
        stations=read_table(spark, data_dir, "weather_stations"),
        indicators=read_table(spark, data_dir, "indicator_values"),
    )


# Chart stages.

def charts_fmt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top200 chart rows with the track id cut from the URL."""
    return _fmt(spark, data_dir)


def charts_daily_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total top200 streams per region and day."""
    return _daily(spark, data_dir)


def charts_monthly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total top200 streams and charted days per region and month."""
    return ch.charts_monthly_sum(_fmt(spark, data_dir))


def charts_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the daily totals per region and year."""
    return ch.charts_yearly_stats(_daily(spark, data_dir), ddof=1)


def charts_yearly_stats_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the daily totals per region and year."""
    return ch.charts_yearly_stats(_daily(spark, data_dir), ddof=0)


def charts_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each region's daily total within its year."""
    return ch.charts_daily_popularity(_daily(spark, data_dir))


def track_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on chart, best rank, first and last day and total streams per region and track."""
    charts = read_table(spark, data_dir, "chart_entries")
    top = charts.where(F.col("chart") == config.DEFAULT_CHART)
    return ch.track_region_summary(
        top.select("region", "date", url_strip_prefix("url").alias("track_id"), "rank", "streams")
    )


# Weather stages.

def station_country_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading tagged with one country of its station."""
    return we.station_country_weather(read_table(spark, data_dir, "weather_readings"),
                                      read_table(spark, data_dir, "weather_stations"))


def daily_country_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean station weather per country and day over the panel span."""
    return _weather_daily(spark, data_dir)


def stations_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its greatest country and number of listings."""
    return we.stations_dimension(read_table(spark, data_dir, "weather_stations"))


def country_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the daily country weather."""
    return we.country_weather_monthly(_weather_daily(spark, data_dir))


def weather_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each country-day's temperature within the country's year."""
    return we.weather_temperature_bands(_weather_daily(spark, data_dir))


def stage_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the daily country weather in key order."""
    return _weather_daily(spark, data_dir).orderBy("country", "date").limit(n)


# Indicator stages.

def wdi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per indicator row and year, missing values kept."""
    return ind.wdi_long(read_table(spark, data_dir, "indicator_values"))


def wdi_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six indicators per country and year, complete rows only."""
    return _normalized(spark, data_dir)


def wdi_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily indicator values blended between consecutive years, 365-day weight."""
    return ind.wdi_interpolated(_normalized(spark, data_dir))


def wdi_interpolated_actual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily indicator values with the weight based on the actual year length."""
    return ind.wdi_interpolated(_normalized(spark, data_dir), day_basis="actual")


def date_spine(spark: SparkSession, data_dir: str, start=config.PANEL_START, end=config.PANEL_END) -> DataFrame:
    """Every day of the chart span, the calendar the daily indicator blend is laid on.

    The span is fixed by its parameters, not by the chart rows: days without
    charts stay and chart dates outside the span add none.
    """
    return _date_spine(spark, start, end)


# Catalog stages.

def api_track_to_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names of every charted track."""
    return cat.api_track_to_artist(read_table(spark, data_dir, "track_catalog"), _fmt(spark, data_dir))


def api_track_to_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names of every charted track."""
    return cat.api_track_to_genre(read_table(spark, data_dir, "track_catalog"), _fmt(spark, data_dir))


def _bridge_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    # The inner join with the chart rows keeps only charted tracks, so the
    # bridge needs no semi-join against a second scan of the chart rows.
    return cat.api_track_to_artist(read_table(spark, data_dir, "track_catalog"), None)


def _bridge_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.api_track_to_genre(read_table(spark, data_dir, "track_catalog"), None)


def _charts_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.charts_artists(_fmt(spark, data_dir), _bridge_artists(spark, data_dir))


def _charts_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.charts_genres(_fmt(spark, data_dir), _bridge_genres(spark, data_dir))


def _genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.daily_genre_totals(_fmt(spark, data_dir), cat.genre_weights(_bridge_genres(spark, data_dir)))


def charts_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows fanned out to their artists with MD5 artist ids."""
    return _charts_artists(spark, data_dir)


def charts_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows fanned out to their track's genres."""
    return _charts_genres(spark, data_dir)


def charts_daily_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams per region and day in twenty genre columns."""
    cols = [config.genre_column(g) for g in config.GENRES]
    return _genre_totals(spark, data_dir).where("has_genre").select("region", "date", *cols)


def charts_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the region's daily streams."""
    return cat.shares_of_totals(_genre_totals(spark, data_dir))


def track_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted MD5 artist ids of every catalog track."""
    return cat.track_artist_ids(read_table(spark, data_dir, "track_catalog"))


def artist_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, the genres of every catalog row naming them."""
    return cat.artist_genre_sets(read_table(spark, data_dir, "track_catalog"))


def charts_genres_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart genres reached through artists instead of tracks."""
    return cat.charts_genres_by_artist(_charts_artists(spark, data_dir),
                                       cat.artist_genre_sets(read_table(spark, data_dir, "track_catalog")))


def track_artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog track's artist ids as a JSON document."""
    return cat.track_artist_documents(cat.track_artist_ids(read_table(spark, data_dir, "track_catalog")))


def artist_genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's genre set as a JSON document."""
    return cat.artist_genre_documents(cat.artist_genre_sets(read_table(spark, data_dir, "track_catalog")))


# The flagship panel.

def country_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and day joining shares, volume and band, weather and indicators."""
    return pn.build_panel(panel_sources(spark, data_dir))


# Reports.

def top_tracks_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-streamed tracks of each region and year."""
    return an.top_tracks_by_region_year(_fmt(spark, data_dir))


def top_artists_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-streamed artists of each region and year."""
    return an.top_artists_by_region_year(_charts_artists(spark, data_dir))


def genre_yearly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed genre's share of the region's yearly streams."""
    return an.genre_yearly_shares(_genre_totals(spark, data_dir))


def popularity_weather_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel days per country by stream band and temperature band."""
    panel = pn.build_panel(panel_sources(spark, data_dir), sort=False)
    return an.popularity_weather_crosstab(panel, we.weather_temperature_bands(_weather_daily(spark, data_dir)))


def genre_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily temperature with each genre share, per country."""
    return an.genre_weather_correlation(pn.build_panel(panel_sources(spark, data_dir), sort=False))


def panel_table(spark: SparkSession, data_dir: str, store: str | None = None, name: str = "country_daily_panel") -> DataFrame:
    """Store the panel, sorted by country and date, as the catalog table ``name``, and read it back.

    ``store`` is the folder that holds its files, a new one each time.
    """
    path = os.path.join(store or os.path.join(checkpoint_root(spark), "panelkit"), f"{name}-{uuid.uuid4().hex[:12]}")
    stored = fl.replace_table(country_daily_panel(spark, data_dir), name, path, pn.panel_schema())
    return stored.orderBy("country", "date")


def panel_lost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted country-days missing from the panel, and which source lacks them."""
    return ct.panel_lost_days(_genre_totals(spark, data_dir), _weather_daily(spark, data_dir), wdi_interpolated(spark, data_dir))


def panel_genre_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each charted track counts towards each of the twenty genres."""
    return cat.panel_genre_weights(api_track_to_genre(spark, data_dir))


def country_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a country with its code and the charted region it stands for, stored as a catalog table."""
    names = ct.country_name_crosswalk(*[read_table(spark, data_dir, t) for t in ("chart_entries", "weather_stations", "indicator_values")])
    return fl.replace_table(names, "country_name_crosswalk", new_work_dir(spark, "country-names"))


def country_traits_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather, indicators and mean traits of charted tracks per country and day, stored as a catalog table."""
    traits = ct.country_traits_panel(_fmt(spark, data_dir), read_table(spark, data_dir, "track_lookups"), _weather_daily(spark, data_dir), wdi_interpolated(spark, data_dir))
    return fl.replace_table(traits, "country_traits_panel", new_work_dir(spark, "country-traits"))


def genre_condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of weather and indicators in each genre's share, fitted together over the whole panel."""
    return ct.genre_condition_effects(pn.build_panel(panel_sources(spark, data_dir), sort=False))


def stream_popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected stream total and band of each country and day of the last year, by a model of the years before."""
    return fc.stream_popularity_forecast(_daily(spark, data_dir), _weather_daily(spark, data_dir), wdi_interpolated(spark, data_dir))


def panel_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources carry each country name."""
    return an.panel_country_coverage(
        _daily(spark, data_dir).select("region").distinct(),
        _weather_daily(spark, data_dir).select("country").distinct(),
        _normalized(spark, data_dir).select("country").distinct(),
    )


def artist_daily_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams credited to each artist per region and day."""
    return an.artist_daily_streams(_charts_artists(spark, data_dir))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct charted tracks per region and month."""
    return an.approx_distinct_tracks(_fmt(spark, data_dir))


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per region and year."""
    return an.approx_stream_quantiles(_daily(spark, data_dir))


def weather_export_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily country weather with both measures as two-decimal text."""
    daily = _weather_daily(spark, data_dir)
    return daily.select("country", "date", format_fixed("temperature_c").alias("temperature_c"),
                        format_fixed("precipitation_mm").alias("precipitation_mm"))


# Data quality.

def charts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw chart rows."""
    return qu.charts_dedup(read_table(spark, data_dir, "chart_entries"))


def chart_url_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart URLs whose fixed-offset and last-segment ids differ."""
    return qu.chart_url_mismatch(read_table(spark, data_dir, "chart_entries"))


def charts_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows failing a check, with the reason; clean and quarantined rows are stored."""
    work = new_work_dir(spark, "charts-validation")
    checked = qu.charts_validation(read_table(spark, data_dir, "chart_entries"))
    qu.split_checked(checked, os.path.join(work, "clean"), os.path.join(work, "quarantine"))
    return spark.read.parquet(os.path.join(work, "quarantine"))


def weather_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings failing a check, with the reason; clean and quarantined readings are stored."""
    work = new_work_dir(spark, "weather-validation")
    checked = qu.weather_validation(read_table(spark, data_dir, "weather_readings"),
                                    read_table(spark, data_dir, "weather_stations"))
    qu.split_checked(checked, os.path.join(work, "clean"), os.path.join(work, "quarantine"))
    out = spark.read.parquet(os.path.join(work, "quarantine"))
    return out.select("station_id", F.col("date").cast("timestamp").alias("date"), "reason")


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaboration clusters of artist names over the whole catalog."""
    return co.artist_collaboration_components(spark, read_table(spark, data_dir, "track_catalog"),
                                              new_work_dir(spark, "components"))


# Enrichment from stored service replies.

def enrich_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids of charted tracks from their latest usable replies."""
    return lk.enrich_track_artists(read_table(spark, data_dir, "chart_entries"),
                                   read_table(spark, data_dir, "track_lookups"))


def enrich_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of the artists of charted tracks from their latest usable replies."""
    return lk.enrich_artist_genres(enrich_track_artists(spark, data_dir), read_table(spark, data_dir, "artist_lookups"))


def pending_track_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted tracks still lacking a usable artist reply, with the reason."""
    keys = lk.charted_track_ids(read_table(spark, data_dir, "chart_entries"))
    return lk.pending_lookups(keys, read_table(spark, data_dir, "track_lookups"), "track_id",
                              lk.track_reply_artists)


def pending_artist_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists of charted tracks still lacking a usable genre reply, with the reason."""
    keys = enrich_track_artists(spark, data_dir).select("artist_id")
    return lk.pending_lookups(keys, read_table(spark, data_dir, "artist_lookups"), "artist_id",
                              lk.artist_reply_genres)


def track_artist_cache_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The per-track artist cache after merging every stored track reply; ``store`` keeps it between runs."""
    cache = lk.merge_into_cache(spark, read_table(spark, data_dir, "track_lookups"),
                                store or new_work_dir(spark, "track-cache"), "track_id")
    return cache.select("track_id", "artist_ids", F.col("fetched_at").cast("timestamp").alias("fetched_at"))


def artist_genre_cache_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The per-artist genre cache after merging every stored artist reply; ``store`` keeps it between runs."""
    cache = lk.merge_into_cache(spark, read_table(spark, data_dir, "artist_lookups"),
                                store or new_work_dir(spark, "artist-cache"), "artist_id")
    return cache.select("artist_id", "genres", F.col("fetched_at").cast("timestamp").alias("fetched_at"))


# Landing files.

def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and SHA-256 of every landing file."""
    return ig.file_digests(read_table(spark, data_dir, "landing_files"))


def manifest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recorded digest of each file name."""
    out = ig.manifest_latest(read_table(spark, data_dir, "load_manifest"))
    return out.select("file_name", "digest", F.col("recorded_at").cast("timestamp").alias("recorded_at"))


def landing_charts_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the chart rows of all new or changed landing files into one typed table; tell what became of each file.

    ``store`` is the folder that keeps the table between runs, by default a new one.
    """
    store = store or new_work_dir(spark, "landing-charts")
    return ig.loaded_totals(spark, ig.load_changed(spark, read_table(spark, data_dir, "landing_files"), store), store)


# Files, tables and named stages.

def charts_fmt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed chart rows written as headerless CSV and read back by position."""
    path = os.path.join(new_work_dir(spark, "charts-fmt-export"), "charts_fmt")
    fl.write_csv(_fmt(spark, data_dir), path, header=False)
    return fl.read_csv(spark, path, schema=CHARTS_FMT, header=False)


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel published as header CSV under its published names, then read back."""
    path = os.path.join(new_work_dir(spark, "panel-export"), "country_daily_panel")
    pn.publish_panel_csv(country_daily_panel(spark, data_dir), path)
    return pn.read_published_panel(spark, path)


def stage_tables_refresh(spark: SparkSession, data_dir: str, database: str = "default") -> DataFrame:
    """Run every stage, storing each result as a typed table of ``database`` that the later stages read.

    The tables stay for later runs, which replace them one by one. Returns one row per stage with the
    row count of its stored table.
    """
    root = new_work_dir(spark, "stage-tables")
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        stored[name] = fl.replace_table(df, f"{database}.{name}", os.path.join(root, name))
        return stored[name]

    src = panel_sources(spark, data_dir)
    fmt = store("charts_fmt", ch.charts_fmt(src.charts))
    daily = store("charts_daily_sum", ch.charts_daily_sum(fmt))
    stats = store("charts_yearly_stats", ch.charts_yearly_stats(daily))
    popularity = store("charts_daily_popularity", ch.popularity_from_stats(daily, stats))
    t_artist = store("api_track_to_artist", cat.api_track_to_artist(src.catalog, fmt))
    t_genre = store("api_track_to_genre", cat.api_track_to_genre(src.catalog, fmt))
    store("charts_artists", cat.charts_artists(fmt, t_artist))
    genres = store("charts_genres", cat.charts_genres(fmt, t_genre))
    daily_genres = store("charts_daily_genres", cat.charts_daily_genres(genres))
    shares = store("charts_genre_popularity", cat.charts_genre_popularity(daily_genres, daily))
    weather_daily = store("daily_country_weather", we.daily_country_weather(src.readings, src.stations))
    normalized = store("wdi_normalized", ind.wdi_normalized(src.indicators))
    wdi_daily = store("wdi_interpolated", ind.wdi_interpolated(normalized))
    chart_days = pn.join_chart_days(shares, daily.join(popularity, ["region", "date"]))
    store("country_daily_panel", pn.country_daily_panel(chart_days, weather_daily, wdi_daily))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# A user's question asked of the stored stages: mean weather, stream volume, income and number of charted genres per country.
STAGE_SQL_EXAMPLE = """
SELECT w.country, count(*) AS days, avg(w.temperature_c) AS mean_temperature_c,
       avg(d.streams) AS mean_daily_streams, max(i.gdp_per_capita_usd) AS gdp_per_capita_usd, max(g.genres) AS genres
FROM daily_country_weather w
JOIN charts_daily_sum d ON d.region = w.country AND d.date = w.date
JOIN wdi_normalized i ON i.country = w.country AND i.year = year(w.date)
JOIN (SELECT c.region, count(DISTINCT t.genre) AS genres FROM charts_fmt c JOIN api_track_to_genre t USING (track_id) GROUP BY c.region) g
  ON g.region = w.country
GROUP BY w.country
"""


def stage_sql_run(spark: SparkSession, data_dir: str, sql: str = STAGE_SQL_EXAMPLE,
                  name: str = "country_weather_streams") -> DataFrame:
    """Run a user's SQL over named stage tables and store the result under a new name."""
    root = new_work_dir(spark, "stage-sql")
    tables = {
        "charts_fmt": _fmt(spark, data_dir),
        "charts_daily_sum": _daily(spark, data_dir),
        "daily_country_weather": _weather_daily(spark, data_dir),
        "wdi_normalized": _normalized(spark, data_dir),
        "api_track_to_genre": cat.api_track_to_genre(read_table(spark, data_dir, "track_catalog"),
                                                     _fmt(spark, data_dir)),
    }
    return fl.sql_stage(spark, name, sql, tables, os.path.join(root, name))
