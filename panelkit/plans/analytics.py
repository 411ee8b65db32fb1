"""Reports over the stage results: rankings, yearly shares, cross-tabs, correlations, coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import calendar_month
from panelkit.operators.aggregates import top_k


def _ranked_totals(rows: DataFrame, key: str, k: int) -> DataFrame:
    totals = (
        rows.groupBy("region", F.year("date").alias("year"), key)
        .agg(F.sum("streams").cast("bigint").alias("total_streams"))
        .where(F.col("total_streams").isNotNull())
    )
    ranked = top_k(totals, ["region", "year"], [F.col("total_streams").desc(), F.col(key).asc()], k)
    return ranked.select("region", "year", F.col("position").cast("int").alias("position"), key, "total_streams")


def top_tracks_by_region_year(fmt: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-streamed tracks of each region and year, ties by track id.

    Totals are summed per (region, year, track) with map-side partial sums, so
    a hot track costs one row per task before the shuffle.
    """
    return _ranked_totals(fmt, "track_id", k)


def top_artists_by_region_year(chart_artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-streamed artists of each region and year, ties by artist id."""
    return _ranked_totals(chart_artists, "artist_id", k)


def genre_yearly_shares(totals: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Each listed genre's share of a region's yearly streams.

    ``totals`` is the per-day output of ``daily_genre_totals``; the year's total
    is the sum of its daily totals, and region-years without a positive total
    are left out. One row per region, year and listed genre.
    """
    cols = {g: config.genre_column(g) for g in genres}
    yearly = totals.groupBy("region", F.year("date").alias("year")).agg(
        F.sum("streams").cast("bigint").alias("__total"),
        *[F.sum(c).cast("bigint").alias(c) for c in cols.values()],
    ).where(F.col("__total") > 0)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(g).alias("genre"), F.col(c).alias("streams")) for g, c in cols.items()
    ])).alias("__g")
    return yearly.select("region", "year", "__total", stacked).select(
        "region", "year", F.col("__g.genre").alias("genre"),
        F.coalesce(F.try_divide(F.col("__g.streams").cast("double"), F.col("__total").cast("double")),
                   F.lit(0.0)).alias("share"),
    )


def popularity_weather_crosstab(panel: DataFrame, temperature_bands: DataFrame) -> DataFrame:
    """Panel days per country by stream band and temperature band; absent pairs have no row."""
    bands = temperature_bands.select("country", "date", "temperature_band")
    return panel.select("country", "date", "daily_popularity").join(bands, ["country", "date"]).groupBy(
        "country", "daily_popularity", "temperature_band"
    ).agg(F.count(F.lit(1)).alias("days"))


def genre_weather_correlation(panel: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Pearson correlation of daily temperature with each genre share, per country.

    Only days where both values exist count. The coefficient is NULL for fewer
    than two such days or when either series is constant (checked exactly with
    min and max, so rounding noise cannot fake a variance).
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(g).alias("genre"), F.col(f"genre_{config.genre_column(g)}").alias("share")) for g in genres
    ])).alias("__g")
    long = panel.select("country", "temperature_c", stacked).select(
        "country", F.col("__g.genre").alias("genre"), "temperature_c", F.col("__g.share").alias("share")
    )
    both = F.col("temperature_c").isNotNull() & F.col("share").isNotNull()
    x = F.when(both, F.col("temperature_c"))
    y = F.when(both, F.col("share"))
    agg = long.groupBy("country", "genre").agg(
        F.count(x).alias("n_days"),
        F.covar_pop(x, y).alias("__cov"), F.stddev_pop(x).alias("__sx"), F.stddev_pop(y).alias("__sy"),
        F.min(x).alias("__x0"), F.max(x).alias("__x1"), F.min(y).alias("__y0"), F.max(y).alias("__y1"),
    )
    varying = (F.col("n_days") >= 2) & (F.col("__x0") < F.col("__x1")) & (F.col("__y0") < F.col("__y1"))
    corr = F.when(varying, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")))
    return agg.select("country", "genre", "n_days", corr.alias("correlation"))


def panel_country_coverage(chart_regions: DataFrame, weather_countries: DataFrame,
                           indicator_countries: DataFrame) -> DataFrame:
    """Which sources carry each country name, compared exactly.

    Each input has a single name column. One union and one grouped aggregate:
    a flag per source, and ``in_all`` when all three carry the name.
    """
    def flagged(df: DataFrame, which: int) -> DataFrame:
        name = df.columns[0]
        return df.select(F.col(name).alias("name"), *[F.lit(i == which).alias(f"__s{i}") for i in range(3)])

    u = flagged(chart_regions, 0).unionByName(flagged(weather_countries, 1)).unionByName(
        flagged(indicator_countries, 2))
    out = u.groupBy("name").agg(
        F.max("__s0").alias("in_charts"), F.max("__s1").alias("in_weather"), F.max("__s2").alias("in_indicators")
    )
    return out.withColumn("in_all", F.col("in_charts") & F.col("in_weather") & F.col("in_indicators"))


def artist_daily_streams(chart_artists: DataFrame) -> DataFrame:
    """Streams credited to each artist per region and day, with the number of rows summed."""
    return chart_artists.groupBy("region", "date", "artist_id").agg(
        F.sum("streams").cast("bigint").alias("streams"), F.count(F.lit(1)).alias("entries")
    )


def approx_distinct_tracks(fmt: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tracks per region and month.

    Sketches merge map-side, so a region holding most rows costs one small
    sketch per task rather than one set of ids.
    """
    return fmt.groupBy("region", calendar_month("date").alias("month")).agg(
        F.approx_count_distinct("track_id", rsd).alias("approx_tracks")
    )


def approx_stream_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per region and year.

    ``percentile_approx`` keeps a bounded quantile summary per group, so its
    memory does not grow with the number of days; each result is one of the
    totals, within ``1 / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    agg = daily.groupBy("region", F.year("date").alias("year")).agg(
        F.count("streams").alias("n"), q.alias("__q")
    ).where(F.col("n") >= 1)
    return agg.select("region", "year", "n", F.col("__q")[0].cast("bigint").alias("p50"),
                      F.col("__q")[1].cast("bigint").alias("p90"))
