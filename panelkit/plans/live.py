"""Requests to the music metadata service for keys that are still pending.

Spark deals the keys out to a few tasks, which share one rate limit: each of ``tasks`` tasks waits
``tasks / rate`` seconds between its requests. Every reply, failures included, is appended to the
stored request log before anything is parsed. Long runs go in slices of some minutes, each stored
before the next begins, so a lost executor costs one slice at most. Turn speculative execution off.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import lookups as lk
from panelkit.schemas import ARTIST_LOOKUPS, TRACK_LOOKUPS
from panelkit.sources.state import read_or_empty

# Takes a row of the requested keys and returns the service's status and reply. An OSError, which
# all errors of Python's network modules are, is logged as status 0 with its text.
Fetch = Callable[[dict], tuple[int, str | None]]

SLICE_SECONDS = 600


def request_keys(spark: SparkSession, keys: DataFrame, key: str, fetch: Fetch, log_path: str, first_id: int,
                 rate: float = 10.0, tasks: int = 4, slice_seconds: float = SLICE_SECONDS) -> DataFrame:
    """Ask the service once for every row of ``keys``; return the replies as rows of a request log.

    ``rate`` is the number of requests a second that all tasks may make together. The replies are stored
    below ``log_path`` and numbered from ``first_id``, later requests higher. ``fetch`` gets the
    whole row, so ``keys`` may carry what it needs beside the key.
    """
    run = uuid.uuid4().hex
    asked_path = os.path.join(os.path.dirname(log_path.rstrip("/")), f"asked-{os.path.basename(log_path.rstrip('/'))}", run)
    keys.dropDuplicates([key]).write.parquet(asked_path)  # fixed before the log they were found with grows
    asked = spark.read.parquet(asked_path)
    slices = max(1, -(-asked.count() // max(1, int(rate * slice_seconds))))
    schema = f"lookup_id long, {key} string, requested_at timestamp_ntz, status int, body string, run string"

    for number in range(slices):
        def task(batches: Iterator[pa.RecordBatch], number: int = number) -> Iterator[pa.RecordBatch]:
            place = TaskContext.get().partitionId()
            due, step = time.monotonic() + (place + 1) / rate, 0  # tasks take turns
            for batch in batches:
                for row in batch.to_pylist():
                    time.sleep(max(0.0, due - time.monotonic()))
                    due = max(due, time.monotonic()) + tasks / rate
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        status, body = fetch(row)
                    except OSError as e:
                        status, body = 0, str(e)
                    lookup_id = first_id + (number << 40) + step * tasks + place
                    step += 1
                    yield pa.RecordBatch.from_arrays([pa.array([lookup_id]), pa.array([row[key]], pa.string()), pa.array([now], pa.timestamp("us")),
                                                      pa.array([status], pa.int32()), pa.array([body], pa.string()), pa.array([run])],
                                                     names=["lookup_id", key, "requested_at", "status", "body", "run"])

        part = asked.where(F.pmod(F.xxhash64(key), F.lit(slices)) == number)
        part.repartition(tasks, key).mapInArrow(task, schema).write.mode("append").parquet(log_path)
    return spark.read.schema(schema).parquet(log_path).where(F.col("run") == run).drop("run")


def _next_id(log: DataFrame) -> int:
    return (log.agg(F.max("lookup_id")).first()[0] or 0) + 1


def whole_log(spark: SparkSession, log: DataFrame, store: str, key: str) -> DataFrame:
    """An earlier request log with the replies that live requests have added to the store."""
    schema = TRACK_LOOKUPS if key == "track_id" else ARTIST_LOOKUPS
    return log.unionByName(read_or_empty(spark, os.path.join(store, f"{key}-log"), schema))


def _look_up(spark: SparkSession, keys: DataFrame, log: DataFrame, key: str, fetch: Fetch, store: str, known: DataFrame | None, limits: dict) -> DataFrame:
    """Request the pending ones of ``keys``, merge the replies into the stored cache and return them parsed."""
    parse, items = (lk.track_reply_artists, "artist_ids") if key == "track_id" else (lk.artist_reply_genres, "genres")
    log = whole_log(spark, log, store, key)
    pending = lk.pending_lookups(keys.where(F.col(key).isNotNull()), log, key, parse).select(key)
    if known is not None:
        pending = pending.join(known, key, "left")
    replies = request_keys(spark, pending, key, fetch, os.path.join(store, f"{key}-log"), _next_id(log), **limits)
    lk.merge_into_cache(spark, replies, os.path.join(store, f"{key}-cache"), key)
    return replies.select(key, "status", F.when(lk.usable(replies), parse(F.col("body"))).alias(items))


def look_up_tracks(spark: SparkSession, charts: DataFrame, track_log: DataFrame, fetch: Fetch, store: str,
                   known: DataFrame | None = None, **limits) -> DataFrame:
    """Request the artists of charted tracks that have no usable reply yet: track_id, status and artist_ids.

    ``store`` keeps the request log and the cache between runs, so a later run requests only
    what is still pending. ``known`` (track_id and more) adds columns to the rows that ``fetch`` gets.
    """
    return _look_up(spark, lk.charted_track_ids(charts), track_log, "track_id", fetch, store, known, limits)


def look_up_artists(spark: SparkSession, charts: DataFrame, track_log: DataFrame, artist_log: DataFrame, fetch: Fetch, store: str,
                    known: DataFrame | None = None, **limits) -> DataFrame:
    """Request the genres of charted tracks' artists that have no usable reply yet: artist_id, status and genres.

    The artists come from the track log and the replies that ``look_up_tracks`` has put into the same ``store``.
    """
    artists = lk.enrich_track_artists(charts, whole_log(spark, track_log, store, "track_id")).select("artist_id")
    return _look_up(spark, artists, artist_log, "artist_id", fetch, store, known, limits)
