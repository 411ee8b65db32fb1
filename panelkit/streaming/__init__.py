"""Structured Streaming versions of the incremental stages."""

from panelkit.streaming.stages import (
    read_stream,
    stream_chart_dedup_ingest,
    stream_charts_daily_sum,
    stream_country_weather,
    stream_late_chart_days,
    stream_lookup_cache_upsert,
)

__all__ = [
    "read_stream",
    "stream_chart_dedup_ingest",
    "stream_charts_daily_sum",
    "stream_country_weather",
    "stream_late_chart_days",
    "stream_lookup_cache_upsert",
]
