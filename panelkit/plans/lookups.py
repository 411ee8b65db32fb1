"""Enrichment from stored replies of the music metadata service.

Replies are stored before they are parsed: a request log holds one row per
request (id, key, requested_at, status, body), and everything here is derived
from that log. A reply is usable when its status is 200 and its body parses as
a JSON object; failed, 404 and unparsable replies never replace a usable one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.columns import url_last_segment
from panelkit.schemas import ARTIST_REPLY, TRACK_REPLY
from panelkit.sources.state import PartTable, hashed_part


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object, not an array, scalar, broken text or one with a remainder."""
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))  # a remainder breaks the list or adds to it
    return (F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT") & alone.isNotNull()
            & F.try_variant_get(alone, "$[1]", "variant").isNull())


def usable(log: DataFrame) -> Column:
    return (F.col("status") == 200) & F.coalesce(is_json_object(F.col("body")), F.lit(False))


def _latest(log: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    order = F.struct("requested_at", "lookup_id")
    return log.groupBy(key).agg(F.max_by(F.struct(value.alias("v"), "requested_at", "lookup_id"), order).alias(name))


def charted_track_ids(charts: DataFrame) -> DataFrame:
    """Distinct track ids of chart rows of any chart, each the URL's last path segment."""
    return charts.select(url_last_segment("url").alias("track_id")).distinct()


def track_reply_artists(body: Column) -> Column:
    """Artist ids of a track reply, in reply order; empty when the list is absent."""
    arr = F.from_json(body, TRACK_REPLY)["artists"]
    return F.coalesce(F.transform(arr, lambda a: a["id"]), F.array().cast("array<string>"))


def artist_reply_genres(body: Column) -> Column:
    """Genres of an artist reply, in reply order; empty when the list is absent."""
    return F.coalesce(F.from_json(body, ARTIST_REPLY)["genres"], F.array().cast("array<string>"))


def latest_usable(log: DataFrame, key: str, parse) -> DataFrame:
    """Per key, the list of the latest usable reply (requested_at, then lookup_id) and its time."""
    ok = log.where(usable(log))
    latest = _latest(ok, key, parse(F.col("body")), "__r")
    return latest.select(key, F.col("__r.v").alias("items"), F.col("__r.requested_at").alias("fetched_at"),
                         F.col("__r.lookup_id").alias("lookup_id"))


def enrich_track_artists(charts: DataFrame, track_log: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_id) of charted tracks, from each track's latest usable reply."""
    latest = latest_usable(track_log, "track_id", track_reply_artists).join(
        charted_track_ids(charts), "track_id", "left_semi")
    return latest.select("track_id", F.explode("items").alias("artist_id")).distinct()


def enrich_artist_genres(track_artists: DataFrame, artist_log: DataFrame) -> DataFrame:
    """Distinct (artist_id, genre) of the given artists, from each artist's latest usable reply."""
    artists = track_artists.select("artist_id").distinct()
    latest = latest_usable(artist_log, "artist_id", artist_reply_genres).join(artists, "artist_id", "left_semi")
    return latest.select("artist_id", F.explode("items").alias("genre")).distinct()


def pending_lookups(keys: DataFrame, log: DataFrame, key: str, parse) -> DataFrame:
    """Keys without any usable reply holding a non-empty list, with the reason of their latest request.

    ``never_requested`` without a request, ``not_found`` for 404, ``empty`` for a
    usable reply with an empty list, ``failed`` for anything else.
    """
    good = log.where(usable(log) & (F.size(parse(F.col("body"))) > 0)).select(key).distinct()
    open_keys = keys.select(key).distinct().join(good, key, "left_anti")
    state = F.when(F.col("status") == 404, "not_found").when(
        usable(log) & (F.size(parse(F.col("body"))) == 0), "empty").otherwise("failed")
    latest = _latest(log.select(key, "requested_at", "lookup_id", "status", "body"), key, state, "__r").select(
        key, F.col("__r.v").alias("__reason"))
    return open_keys.join(latest, key, "left").select(
        key, F.coalesce("__reason", F.lit("never_requested")).alias("reason"))


CACHE_SCHEMA = {
    "track_id": T.StructType([
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_ids", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("lookup_id", T.LongType()),
    ]),
    "artist_id": T.StructType([
        T.StructField("artist_id", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("lookup_id", T.LongType()),
    ]),
}


def cache_rows(batch: DataFrame, key: str) -> DataFrame:
    """A batch of requests reduced to one cache row per key: its latest usable reply."""
    parse, items = (track_reply_artists, "artist_ids") if key == "track_id" else (artist_reply_genres, "genres")
    return latest_usable(batch, key, parse).select(key, F.col("items").alias(items), "fetched_at", "lookup_id")


def upsert_latest(cache: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Cache rows merged by key, the row with the greater (fetched_at, lookup_id) winning.

    Merging the same rows twice gives the same cache, so replays are harmless.
    """
    both = cache.unionByName(rows)
    order = F.struct("fetched_at", "lookup_id")
    cols = [c for c in both.columns if c != key]
    best = both.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("__b"))
    return best.select(key, *[F.col(f"__b.{c}").alias(c) for c in cols])


def reply_cache(spark: SparkSession, root: str, key: str) -> PartTable:
    """The stored cache of ``key``, in parts by the hash of the key."""
    return PartTable(spark, root, CACHE_SCHEMA[key], hashed_part(key))


def merge_into_cache(spark: SparkSession, batch: DataFrame, cache_root: str, key: str) -> DataFrame:
    """Merge a batch of requests into the stored cache of ``key``, of which only the parts it touches are rewritten; return the new cache."""
    cache = reply_cache(spark, cache_root, key)
    cache.merge(cache_rows(batch, key), lambda stored, rows: upsert_latest(stored, rows, key))
    return cache.read()
