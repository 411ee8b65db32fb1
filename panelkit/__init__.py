"""Daily country panel of music charts, weather and development indicators, on Spark."""

__version__ = "0.1.0"
