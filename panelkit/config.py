"""Default parameters of the daily country panel.

Every stage takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as dt

# The chart whose rows feed the stream stages, and the text that precedes the
# 22-character track id in every well-formed chart URL.
DEFAULT_CHART = "top200"
TRACK_URL_PREFIX = "https://open.tunecast.test/track/"

# The span the panel covers, both ends inclusive, and the indicator years read.
PANEL_START = dt.date(2017, 1, 1)
PANEL_END = dt.date(2021, 12, 31)
INDICATOR_FIRST_YEAR = 2016
INDICATOR_LAST_YEAR = 2021

# Raw indicator columns of the yearly table: one per year, y2016 to y2022.
INDICATOR_YEAR_COLUMNS = {f"y{year}": year for year in range(2016, 2023)}

# Indicator codes kept, in column order, with the column each becomes.
INDICATORS = {
    "SP.RUR.TOTL.ZS": "rural_population_percent",
    "SP.DYN.TFRT.IN": "fertility_rate",
    "NY.GDP.PCAP.CD": "gdp_per_capita_usd",
    "IT.CEL.SETS.P2": "mobile_subscriptions_per_100",
    "SM.POP.REFG": "refugee_population",
    "SP.POP.TOTL": "total_population",
}

# The five daily measures of the indicator blend, in output order.
INDICATOR_MEASURES = (
    "rural_population_percent",
    "fertility_rate",
    "gdp_per_capita_usd",
    "mobile_subscriptions_per_100",
    "refugee_population_promille",
)

# The twenty genres tracked by the panel, in column order; matching is exact.
GENRES = (
    "pop", "rap", "rock", "edm", "hip hop", "trap latino", "reggaeton", "electropop",
    "dance pop", "pop rap", "musica mexicana", "trap", "modern rock", "classic rock",
    "uk pop", "k-pop", "tropical house", "melodic rap", "canadian pop", "modern bollywood",
)

# z-score band edges: |z| up to INNER is AVERAGE, beyond OUTER is VERY LOW / VERY HIGH.
BAND_INNER = 0.5
BAND_OUTER = 1.5


def genre_column(genre: str) -> str:
    """Column name of a genre: spaces and hyphens become underscores."""
    return genre.replace(" ", "_").replace("-", "_")


GENRE_COLUMNS = tuple(genre_column(g) for g in GENRES)
