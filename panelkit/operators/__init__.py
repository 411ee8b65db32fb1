"""Reusable DataFrame operators the stages are built from."""

from panelkit.operators.aggregates import group_stats, pivot_max, pivot_sum, sorted_set, top_k, zscore, zscore_band
from panelkit.operators.joins import resplit, unique_lookup, with_previous_period
from panelkit.operators.reshape import date_spine, days_of_year_in_range, interpolate_daily, unpivot_years

__all__ = [
    "date_spine",
    "days_of_year_in_range",
    "group_stats",
    "interpolate_daily",
    "pivot_max",
    "pivot_sum",
    "resplit",
    "sorted_set",
    "top_k",
    "unique_lookup",
    "unpivot_years",
    "with_previous_period",
    "zscore",
    "zscore_band",
]
