"""Declared schemas of the source tables and the service replies.

Sources are always read with these schemas, never with inferred types, so that
station ids such as ``000412`` stay text and a stray value cannot change a
column's type between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

CHART_ENTRIES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("artist", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("chart", T.StringType()),
    T.StructField("trend", T.StringType()),
    T.StructField("streams", T.LongType()),
])

TRACK_CATALOG = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("artist_genres", T.StringType()),
])

TRACK_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ARTIST_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WEATHER_READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("season", T.StringType()),
    T.StructField("avg_temp_c", T.DoubleType()),
    T.StructField("min_temp_c", T.DoubleType()),
    T.StructField("max_temp_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("snow_depth_mm", T.DoubleType()),
    T.StructField("avg_wind_speed_kmh", T.DoubleType()),
    T.StructField("avg_sea_level_pres_hpa", T.DoubleType()),
])

INDICATOR_VALUES = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
    ]
    + [T.StructField(f"y{year}", T.DoubleType()) for year in range(2016, 2023)]
)

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

LOAD_MANIFEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

SOURCES = {
    "chart_entries": CHART_ENTRIES,
    "track_catalog": TRACK_CATALOG,
    "track_lookups": TRACK_LOOKUPS,
    "artist_lookups": ARTIST_LOOKUPS,
    "weather_stations": WEATHER_STATIONS,
    "weather_readings": WEATHER_READINGS,
    "indicator_values": INDICATOR_VALUES,
    "landing_files": LANDING_FILES,
    "load_manifest": LOAD_MANIFEST,
}

# Replies of the music metadata service, as far as the stages read them.
TRACK_REPLY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("artists", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])

ARTIST_REPLY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

# Stored stage results with their declared types.
CHARTS_FMT = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("streams", T.LongType()),
])

DAILY_COUNTRY_WEATHER = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
])
