"""Catalog stages: artist and genre bridges, chart fan-outs and genre shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.columns import list_column, md5_key, scaled_ratio
from panelkit.operators.aggregates import pivot_sum, sorted_set
from panelkit.operators.joins import resplit


def charted_tracks(fmt: DataFrame) -> DataFrame:
    """Distinct track ids of chart rows; a hot track collapses in the map-side aggregate."""
    return fmt.select("track_id").distinct()


def _track_list(catalog: DataFrame, fmt: DataFrame | None, column: str, out: str) -> DataFrame:
    rows = catalog.select("track_id", column)
    if fmt is not None:
        rows = rows.join(charted_tracks(fmt), "track_id", "left_semi")
    greatest = rows.groupBy("track_id").agg(F.max(column).alias(column)).where(F.col(column).isNotNull())
    return greatest.select("track_id", F.explode(list_column(column)).alias(out))


def api_track_to_artist(catalog: DataFrame, fmt: DataFrame | None) -> DataFrame:
    """Artist names of every charted track: the greatest artists text per track, parsed.

    ``fmt`` limits the tracks to those charted; ``None`` keeps every catalog track.
    """
    return _track_list(catalog, fmt, "artists", "artist")


def api_track_to_genre(catalog: DataFrame, fmt: DataFrame | None) -> DataFrame:
    """Genre names of every charted track, from the greatest genre text chosen on its own."""
    return _track_list(catalog, fmt, "artist_genres", "genre")


def charts_artists(fmt: DataFrame, track_artist: DataFrame) -> DataFrame:
    """A row per chart row and artist of its track, with the full count and an MD5 artist id.

    The bridge is small next to the chart rows; adaptive execution broadcasts it
    when its measured size allows and otherwise splits skewed tracks.
    """
    bridge = track_artist.select("track_id", md5_key("artist").alias("artist_id"))
    return fmt.join(resplit(bridge, "track_id", "artist_id"), "track_id").select("region", "date", "artist_id", "streams")


def charts_genres(fmt: DataFrame, track_genre: DataFrame) -> DataFrame:
    """A row per chart row and genre of its track, each with the full stream count."""
    return fmt.join(resplit(track_genre, "track_id", "genre"), "track_id").select("region", "date", "genre", "streams")


def genre_mapping(genres: Sequence[str] = config.GENRES) -> dict[str, str]:
    return {g: config.genre_column(g) for g in genres}


def charts_daily_genres(chart_genres: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Streams per region and day in one zero-filled column per listed genre.

    Only exact matches of the listed genres count. The genre filter sits on the
    bridge side of the join, so Spark applies it before the fan-out.
    """
    return pivot_sum(chart_genres, ["region", "date"], "genre", genre_mapping(genres), "streams")


def genre_weights(track_genre: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Per track, how many times each listed genre appears in its genre list.

    One row per track with at least one listed genre, so joining it to chart
    rows never multiplies them; a genre listed twice weighs 2, as the fan-out
    would count it twice.
    """
    ones = track_genre.withColumn("__one", F.lit(1).cast("bigint"))
    return pivot_sum(ones, ["track_id"], "genre", genre_mapping(genres), "__one").withColumn(
        "__listed", F.lit(True)
    )


def panel_genre_weights(track_genre: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """How many times each charted track counts towards each listed genre it has, one row per track and genre."""
    return track_genre.where(F.col("genre").isin(list(genres))).groupBy("track_id", "genre").agg(F.count("*").alias("weight"))


def daily_genre_totals(fmt: DataFrame, weights: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Daily totals and per-genre streams of each region and day in one pass over the chart rows.

    Each chart row joins at most one weights row, and each genre column sums
    ``streams * weight``: the same totals as fanning rows out to genres and
    pivoting, without materialising the fan-out. ``streams`` is the day's total
    over all chart rows; ``has_genre`` tells whether any row had a listed genre.
    """
    cols = list(genre_mapping(genres).values())
    joined = fmt.join(resplit(weights, "track_id", "__listed"), "track_id", "left")
    return joined.groupBy("region", "date").agg(
        F.sum("streams").cast("bigint").alias("streams"),
        F.coalesce(F.max("__listed"), F.lit(False)).alias("has_genre"),
        *[F.coalesce(F.sum(F.col("streams") * F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


def shares_of_totals(totals: DataFrame, genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Genre shares of the days that have a listed genre, from ``daily_genre_totals``."""
    cols = list(genre_mapping(genres).values())
    return totals.where("has_genre").select("region", "date", *[scaled_ratio(c, "streams").alias(c) for c in cols])


def charts_genre_popularity(daily_genres: DataFrame, daily: DataFrame,
                            genres: Sequence[str] = config.GENRES) -> DataFrame:
    """Each genre total divided by all streams of that region and day.

    Both inputs are grouped on (region, date), so the join reuses their
    partitioning. Shares are NULL when the day's total is NULL or 0.
    """
    cols = list(genre_mapping(genres).values())
    totals = daily.select("region", "date", F.col("streams").alias("__total"))
    return daily_genres.join(totals, ["region", "date"]).select(
        "region", "date", *[scaled_ratio(c, "__total").alias(c) for c in cols]
    )


def track_artist_ids(catalog: DataFrame) -> DataFrame:
    """Sorted distinct MD5 artist ids of every catalog track, charted or not."""
    greatest = catalog.groupBy("track_id").agg(F.max("artists").alias("artists")).where(
        F.col("artists").isNotNull()
    )
    ids = F.transform(list_column("artists"), lambda a: F.md5(a))
    return greatest.select("track_id", F.array_sort(F.array_distinct(ids)).alias("artist_ids"))


def artist_genre_sets(catalog: DataFrame) -> DataFrame:
    """Per artist id, the union of genres of every catalog row naming the artist.

    Collaborators inherit each other's genres. Distinct text pairs come first,
    so repeated catalog rows cost one parse; an artist seen only with empty
    lists keeps an empty array.
    """
    pairs = catalog.where(F.col("artists").isNotNull()).select("artists", "artist_genres").distinct()
    per_artist = pairs.select(
        F.explode(list_column("artists")).alias("artist"),
        F.coalesce(list_column("artist_genres"), F.array().cast("array<string>")).alias("genres"),
    )
    elements = per_artist.select(md5_key("artist").alias("artist_id"), F.explode_outer("genres").alias("genre"))
    return elements.groupBy("artist_id").agg(sorted_set("genre").alias("genres"))


def charts_genres_by_artist(chart_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Genres reached through artists: a chart row counts once per artist per genre.

    Genre lists are joined whole and fanned out afterwards, so the join handles a row per artist, not per genre.
    """
    lists = artist_genres.where(F.size("genres") > 0).select("artist_id", "genres")
    joined = chart_artists.join(resplit(lists, "artist_id", "genres"), "artist_id")
    return joined.select("region", "date", F.explode("genres").alias("genre"), "streams")


def track_artist_documents(track_ids: DataFrame) -> DataFrame:
    """Each track's artist ids as the JSON document the metadata service serves."""
    doc = F.struct(
        F.col("track_id").alias("id"),
        F.transform("artist_ids", lambda a: F.struct(a.alias("id"))).alias("artists"),
    )
    return track_ids.select("track_id", F.to_json(doc).alias("document"))


def artist_genre_documents(genre_sets: DataFrame) -> DataFrame:
    """Each artist's genre set as the JSON document the metadata service serves."""
    doc = F.struct(F.col("artist_id").alias("id"), F.col("genres").alias("genres"))
    return genre_sets.select("artist_id", F.to_json(doc).alias("document"))
