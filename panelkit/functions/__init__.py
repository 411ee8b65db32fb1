"""Column expressions: URL, hash, list-text, band, ratio and date helpers."""

from panelkit.functions.columns import (
    band_labels,
    calendar_month,
    format_fixed,
    list_column,
    md5_key,
    scaled_ratio,
    url_last_segment,
    url_strip_prefix,
)

__all__ = [
    "band_labels",
    "calendar_month",
    "format_fixed",
    "list_column",
    "md5_key",
    "scaled_ratio",
    "url_last_segment",
    "url_strip_prefix",
]
