"""Forecast of daily stream totals a day ahead, from past days, weather and indicators.

The model is linear in the logarithm of the totals. It is fitted on the days before a given one, over all
countries together, and judged on the days from then on, which it has not seen.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import band_labels

FORECAST_START = dt.date(2021, 1, 1)
FACTORS = ["one", "last_week", "week", "month", "year", "temperature_c", "precipitation_mm", "gdp_per_capita_usd"]


def past_days(daily: DataFrame) -> DataFrame:
    """Each region and day with what its earlier days tell: means of the logarithm over spans that end the day before.

    A span without a charted day takes the mean of the next longer one. Days without a charted day
    in the year before are left out. ``mean`` and ``dev`` are those of the totals over that year.
    """
    days = Window.partitionBy("region").orderBy(F.datediff("date", F.lit(dt.date(1970, 1, 1))))
    size = F.log1p(F.col("streams").cast("double"))
    year = days.rangeBetween(-365, -1)
    spans = {"last_week": (-7, -7), "week": (-7, -1), "month": (-28, -1), "year": (-365, -1)}
    out = daily.select("region", "date", "streams", *[F.avg(size).over(days.rangeBetween(*s)).alias(n) for n, s in spans.items()],
                       F.avg("streams").over(year).alias("mean"), F.stddev("streams").over(year).alias("dev")).where("year is not null")
    return out.withColumns({"last_week_streams": F.expm1("last_week"), "month": F.coalesce("month", "year"), "week": F.coalesce("week", "month", "year"),
                            "last_week": F.coalesce("last_week", "week", "month", "year")})


def least_squares(rows: DataFrame, factors: list[str], target: Column) -> list[float]:
    """Coefficients of the best linear fit, from products that Spark sums over all rows; zeros for an empty table.

    Factors that depend on others share their weight, and rows with a null in any take no part.
    """
    columns = [*[F.col(f) for f in factors], target]
    whole = rows.where(" and ".join(f"{f} is not null" for f in factors)).where(target.isNotNull())
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = whole.agg(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), x in zip(pairs, sums):
        products[i, j] = products[j, i] = x or 0.0
    scale = np.sqrt(np.maximum(np.diag(products)[:-1], 1e-300))
    return (np.linalg.lstsq(products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale, rcond=1e-10)[0] / scale).tolist()


def stream_popularity_forecast(daily: DataFrame, weather_daily: DataFrame, wdi_daily: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Expected total and band of every country and day from ``start`` on, beside what came and what the week before had.

    Bands compare a total with the year before it. Countries and days without weather or indicators are left out.
    """
    known = past_days(daily).withColumnRenamed("region", "country").join(weather_daily, ["country", "date"]).join(
        wdi_daily.select("country", "date", F.log1p("gdp_per_capita_usd").alias("gdp_per_capita_usd")), ["country", "date"]).withColumn("one", F.lit(1.0))
    fit = least_squares(known.where(F.col("date") < F.lit(start)), FACTORS, F.log1p(F.col("streams").cast("double")))
    expected = F.expm1(sum((F.col(f) * w for f, w in zip(FACTORS, fit)), F.lit(0.0)))

    def band(total: Column) -> Column:
        return band_labels(F.try_divide(total - F.col("mean"), F.col("dev")))

    later = known.where(F.col("date") >= F.lit(start)).withColumn("expected_streams", expected)
    return later.select("country", "date", "streams", "expected_streams", "last_week_streams", band(F.col("streams")).alias("popularity"), band(F.col("expected_streams")).alias("expected_popularity"))
