"""Reports over countries: lost days, spellings, traits of charted tracks, and what genres depend on."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators.joins import resplit
from panelkit.plans import lookups as lk

CONDITIONS = ["temperature_c", "precipitation_mm", *[f"wdi_{m}" for m in config.INDICATOR_MEASURES]]


def panel_lost_days(totals: DataFrame, weather_daily: DataFrame, wdi_daily: DataFrame) -> DataFrame:
    """Charted country-days that the panel doesn't have, and which of its sources lack them.

    ``totals`` has the streams of every charted region and day and whether any track has a listed genre.
    Names are compared exactly, as in the panel.
    """
    out = totals.select("region", "date", "streams", F.col("has_genre").alias("has_genres"))
    for name, source in (("has_weather", weather_daily), ("has_indicators", wdi_daily)):
        days = source.select(F.col("country").alias("region"), "date", F.lit(True).alias("__held")).distinct()
        out = out.join(days, ["region", "date"], "left").withColumn(name, F.col("__held").isNotNull()).drop("__held")
    return out.where("not (has_genres and has_weather and has_indicators)")


def country_name_crosswalk(charts: DataFrame, stations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every spelling of a country in the three sources with its code and the charted region it stands for.

    A name's code is the one on most of its rows, the smallest of several. A charted region stands for
    itself; any other name for the smallest region with the same code, never for one that merely looks alike.
    """
    regions = charts.select(F.col("region").alias("name")).distinct().withColumn("charted", F.lit(True))
    coded = stations.select(F.col("country").alias("name"), F.col("iso3").alias("code")).unionByName(
        indicators.select(F.col("country_name").alias("name"), F.col("country_code").alias("code")))
    counted = coded.where("name is not null").groupBy("name", "code").agg(F.count("code").alias("n"))
    codes = counted.groupBy("name").agg(F.min(F.when(F.col("code").isNotNull(), F.struct(-F.col("n"), "code")))["code"].alias("country_code"))
    names = codes.join(regions.where("name is not null"), "name", "full")
    homes = names.where("charted and country_code is not null").groupBy("country_code").agg(F.min("name").alias("home"))
    return names.join(homes, "country_code", "left").select("name", "country_code", F.when(F.col("charted"), F.col("name")).otherwise(F.col("home")).alias("region"))


def _field(body: Column, name: str, kinds: str, kind: str) -> Column:
    """A field of a JSON object where it has one of the JSON types ``kinds``, else NULL; text is never read as a number."""
    value = F.try_variant_get(F.try_parse_json(body), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^({kinds})"), F.try_variant_get(value, "$", kind))


def track_traits(track_log: DataFrame) -> DataFrame:
    """Popularity, duration and explicitness of each track in its latest usable reply."""
    order, body = F.struct("requested_at", "lookup_id"), F.col("body")
    latest = track_log.where(lk.usable(track_log)).groupBy("track_id").agg(F.max_by("body", order).alias("body"))
    number = "TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE"
    return latest.select("track_id", F.lit(True).alias("known"), _field(body, "popularity", number, "double").alias("popularity"),
                         _field(body, "duration_ms", number, "double").alias("duration_ms"), _field(body, "explicit", "BOOLEAN", "boolean").alias("explicit"))


def country_traits_panel(fmt: DataFrame, track_log: DataFrame, weather_daily: DataFrame, wdi_daily: DataFrame) -> DataFrame:
    """Weather, indicators and the mean traits of the tracks charted in a country on a day, each track counting once."""
    charted = fmt.select("region", "date", "track_id").distinct().join(resplit(track_traits(track_log), "track_id", "known"), "track_id", "left")
    traits = charted.groupBy(F.col("region").alias("country"), "date").agg(
        F.count("*").alias("tracks"), F.count("known").alias("known_tracks"), F.avg("popularity").alias("mean_popularity"),
        F.avg("duration_ms").alias("mean_duration_ms"), F.avg(F.col("explicit").cast("int")).alias("explicit_share"))
    wdi = wdi_daily.select("country", "date", *[F.col(m).alias(f"wdi_{m}") for m in config.INDICATOR_MEASURES])
    joined = weather_daily.join(wdi, ["country", "date"]).join(traits, ["country", "date"])
    return joined.select("country", "date", *CONDITIONS, "tracks", "known_tracks", "mean_popularity", "mean_duration_ms", "explicit_share")


def genre_condition_effects(panel: DataFrame) -> DataFrame:
    """How the share of each genre depends on all conditions together, by least squares over all countries and days.

    Rows without a finite share or condition are left out. Spark sums the products of the conditions and
    the share, first shifted and scaled to a like size, so that the sums stay exact enough; one small
    system of equations per genre remains. Where conditions depend on each other linearly, the
    smallest of the best fits is taken. Without any row the coefficients are NULL.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in CONDITIONS]
    usable = panel.where(reduce(and_, finite))
    center = usable.agg(*[F.avg(c) for c in CONDITIONS], *[F.stddev_pop(c) for c in CONDITIONS]).first()
    means = [x or 0.0 for x in center[: len(CONDITIONS)]]
    scales = [x if x and x > 1e-9 * abs(m) else 1.0 for x, m in zip(center[len(CONDITIONS) :], means)]  # a constant one stays near 0

    shares = F.explode(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(f"genre_{config.genre_column(g)}").alias("share")) for g in config.GENRES])).alias("s")
    rows = panel.select(shares, F.when(reduce(and_, finite), True).alias("whole"), *[((F.col(c) - m) / s).alias(f"x{i}") for i, (c, m, s) in enumerate(zip(CONDITIONS, means, scales), 1)])
    used = F.col("whole") & F.col("s.share").isNotNull() & ~F.isnan("s.share") & (F.abs("s.share") < float("inf"))
    factors = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, len(CONDITIONS) + 1)], F.col("s.share")]
    size = len(factors)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("s.genre").agg(F.count(F.when(used, 1)).alias("days"), F.array(*[F.sum(F.when(used, factors[i] * factors[j])) for i, j in pairs]).alias("sums"))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for days, products in zip(frame["days"], frame["sums"]):
                if not days:
                    found.append([None] * (len(CONDITIONS) + 1))
                    continue
                matrix = np.zeros((size, size))
                for (i, j), x in zip(pairs, products):
                    matrix[i, j] = matrix[j, i] = x / days
                slopes = np.linalg.lstsq(matrix[:-1, :-1], matrix[:-1, -1], rcond=1e-13)[0]
                slopes[1:] /= scales
                found.append([slopes[0] - slopes[1:] @ means, *slopes[1:]])
            yield pd.concat([frame[["genre", "days"]], pd.DataFrame(found, columns=["intercept", *CONDITIONS], index=frame.index, dtype="float64")], axis=1)

    return sums.mapInPandas(solve, "genre string, days bigint, intercept double, " + ", ".join(f"{c} double" for c in CONDITIONS))
