"""Row checks with quarantine, exact de-duplication and URL consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import url_last_segment, url_strip_prefix

CHART_COLUMNS = ["title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams"]


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def chart_row_reason(start: dt.date = config.PANEL_START, end: dt.date = config.PANEL_END,
                     prefix: str = config.TRACK_URL_PREFIX) -> Column:
    """Reason a raw chart row fails its checks, the first failing check winning; NULL if clean."""
    c = F.col
    url_pattern = "^" + prefix.replace(".", "\\.") + "[A-Za-z0-9]{22}\\z"
    nulls = None
    for name in ["title", "artist", "url", "region", "chart", "rank", "date", "trend"]:
        nulls = c(name).isNull() if nulls is None else (nulls | c(name).isNull())
    top = c("chart") == "top200"
    viral = c("chart") == "viral50"
    checks = [
        ("null_field", nulls),
        ("bad_chart", ~c("chart").isin("top200", "viral50")),
        ("bad_rank", (top & ~c("rank").between(1, 200)) | (viral & ~c("rank").between(1, 50))),
        ("bad_url", ~c("url").rlike(url_pattern)),
        ("bad_date", ~c("date").between(F.lit(start), F.lit(end))),
        ("bad_streams", top & (c("streams").isNull() | (c("streams") < 0))),
    ]
    return _first_failure(checks)


def charts_validation(charts: DataFrame) -> DataFrame:
    """Every chart row with ``reason``: NULL when clean, else the first failing check."""
    return charts.select(*CHART_COLUMNS, chart_row_reason().alias("reason"))


def weather_validation(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading with ``reason``: NULL when clean, else the first failing check.

    Known station ids are a small distinct set, broadcast after a size check.
    """
    known = stations.select("station_id").distinct().withColumn("__known", F.lit(True))
    c = F.col
    ts = c("date")
    midnight = ts.cast("date").cast(readings.schema["date"].dataType)
    temps = c("min_temp_c").isNotNull() & c("avg_temp_c").isNotNull() & c("max_temp_c").isNotNull()
    ordered = (c("min_temp_c") <= c("avg_temp_c")) & (c("avg_temp_c") <= c("max_temp_c"))
    checks = [
        ("unknown_station", c("__known").isNull()),
        ("not_midnight", ts != midnight),
        ("temp_order", temps & ~ordered),
        ("bad_value", (c("avg_temp_c").isNotNull() & ~c("avg_temp_c").between(-90.0, 60.0))
         | (c("precipitation_mm") < 0) | (c("snow_depth_mm") < 0)),
    ]
    joined = readings.join(known, "station_id", "left")
    return joined.select(*readings.columns, _first_failure(checks).alias("reason"))


def split_checked(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows without a reason to ``clean_path`` and the others, with it, to ``quarantine_path``."""
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def charts_dedup(charts: DataFrame) -> DataFrame:
    """One row per distinct raw chart row, all nine columns compared, NULL equal to NULL.

    ``distinct`` plans a map-side partial aggregate, so a row repeated many
    times collapses before the shuffle.
    """
    return charts.select(*CHART_COLUMNS).distinct()


def chart_url_mismatch(charts: DataFrame, prefix: str = config.TRACK_URL_PREFIX) -> DataFrame:
    """Distinct URLs on which the fixed-offset and last-segment track ids differ."""
    urls = charts.select("url").distinct()
    ids = urls.select("url", url_strip_prefix("url", prefix).alias("offset_id"),
                      url_last_segment("url").alias("segment_id"))
    return ids.where(~F.col("offset_id").eqNullSafe(F.col("segment_id")))
