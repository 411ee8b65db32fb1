"""Incremental loading of landing files: digests, manifest, change detection, one typed table, audit.

A landing folder is seen as a DataFrame of (file_name, content), the shape
``read_landing_folder`` gives for a real folder. A store folder outlives the runs and holds

- ``targets``: the typed rows of all loaded files, a partition for each file name, which is replaced
  as a whole when the file has changed. A last row with a ``closing`` mark tells that the copy is complete;
- ``manifest``: (file_name, digest, recorded_at), appended once a file's rows are in place;
- ``audit``: a row for each file and run with its outcome and, where it failed, the reason.

All changed files of a run are parsed by one Spark job and written by another, and no file name
goes through the driver. A run that breaks off can be repeated.
"""

from __future__ import annotations

import csv
import io
import os
import sys
import time
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.schemas import CHART_ENTRIES, LOAD_MANIFEST
from panelkit.sources.state import read_or_empty

RECORDS = 20_000  # converted at a time
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("millis", T.LongType()),
])


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files of a folder as (file_name, modified_at, content) rows, via the binaryFile source.

    The binaryFile source loads each file as one value, up to 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def file_digests(landing: DataFrame) -> DataFrame:
    """Byte size and lower-case hex SHA-256 of every landing file's raw content."""
    return landing.select(
        "file_name",
        F.octet_length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("digest"),
    )


def manifest_latest(manifest: DataFrame) -> DataFrame:
    """The latest recorded (digest, recorded_at) of each file name; vanished files are kept."""
    latest = manifest.groupBy("file_name").agg(
        F.max_by(F.struct("digest", "recorded_at"), "recorded_at").alias("__m"))
    return latest.select("file_name", F.col("__m.digest").alias("digest"), F.col("__m.recorded_at").alias("recorded_at"))


def plan_changes(digests: DataFrame, latest: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """Action per landing file: ``skip``, ``update`` or ``load``.

    ``skip`` when the digest equals the recorded one and the target copy is
    present, ``update`` when the name is recorded with another digest, and
    ``load`` when the name is unrecorded or its copy is missing. ``present``
    lists the names whose copy exists; ``None`` means every copy exists.
    """
    rec = latest.select("file_name", F.col("digest").alias("__recorded"))
    joined = digests.join(rec, "file_name", "left")
    if present is not None:
        joined = joined.join(present.select("file_name", F.lit(True).alias("__present")), "file_name", "left")
        has_copy = F.coalesce(F.col("__present"), F.lit(False))
    else:
        has_copy = F.lit(True)
    action = (
        F.when(F.col("__recorded").isNull(), "load")
        .when(F.col("__recorded") != F.col("digest"), "update")
        .when(has_copy, "skip")
        .otherwise("load")
    )
    return joined.select("file_name", "digest", action.alias("action"), "size")


class Unreadable(Exception):
    """A landing file can't be loaded; the message is the reason."""


def _typed(values: tuple[str | None, ...], kind: T.DataType) -> pa.Array:
    """A column of CSV fields in its declared type; raises ValueError for a field of another form."""
    texts = pa.array(values, pa.string())
    patterns = {T.IntegerType(): "^[+-]?[0-9]+$", T.LongType(): "^[+-]?[0-9]+$", T.DateType(): "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}
    if kind in patterns and pc.all(pc.match_substring_regex(texts, patterns[kind])).as_py() is False:
        raise ValueError(kind)
    if kind in (T.IntegerType(), T.LongType()):
        texts = pc.replace_substring_regex(texts, "^[+]", "")
    return texts.cast({T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.DateType(): pa.date32(), T.DoubleType(): pa.float64()}.get(kind, pa.string()))


def _records(content: bytes, schema: T.StructType) -> Iterator[list[pa.Array]]:
    """The records of a CSV file as typed columns, some thousands at a time.

    Quotes are followed through the whole file, so a quoted field may hold line breaks. An unquoted
    empty field is NULL and a blank line is no record.
    """
    if not content:
        raise Unreadable("empty")
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8", "surrogateescape", newline="")  # bytes that aren't UTF-8 fail in their column
    records = filter(None, csv.reader(text, strict=True, quoting=csv.QUOTE_NOTNULL))
    try:
        header = next(records, None)
    except csv.Error:
        header = None
    if header != schema.fieldNames():
        raise Unreadable("bad_header")
    try:
        for some in batched(records, RECORDS):
            yield [_typed(values, f.dataType) for values, f in zip(zip(*some, strict=True), schema.fields, strict=True)]
    except (csv.Error, ValueError):  # Arrow's and Unicode's errors are ValueErrors as well
        raise Unreadable("bad_row") from None


def parse_files(landing: DataFrame, schema: T.StructType = CHART_ENTRIES) -> DataFrame:
    """The typed rows of CSV files held as content, and after those of each file a row that closes it.

    Columns: file_name, those of ``schema``, closing, reason and millis. ``closing`` is true on the last
    row only, which has the time spent and, for a file that can't be loaded, the reason: ``empty``,
    ``bad_header`` or ``bad_row``. Rows found before the bad one come out too; leave them out by it.
    """
    out = T.StructType([T.StructField("file_name", T.StringType()), *schema.fields, T.StructField("closing", T.BooleanType()),
                        T.StructField("reason", T.StringType()), T.StructField("millis", T.LongType())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content"), strict=True):
                started, reason, columns = time.perf_counter(), None, []
                try:
                    for columns in _records(content.as_py(), schema):
                        n = len(columns[0])
                        rest = [pa.repeat(False, n), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64())]
                        yield pa.RecordBatch.from_arrays([pa.repeat(name, n), *columns, *rest], names=out.names)
                except Unreadable as e:
                    reason = str(e)
                empty = [pa.nulls(1, a.type) for a in columns or [_typed((), f.dataType) for f in schema.fields]]
                millis = int((time.perf_counter() - started) * 1000)
                yield pa.RecordBatch.from_arrays([pa.repeat(name, 1), *empty, pa.array([True]), pa.array([reason], pa.string()), pa.array([millis])], names=out.names)

    return landing.select("file_name", "content").repartition("file_name").mapInArrow(task, out)


def _targets(store: str) -> str:
    return os.path.join(store, "targets")


def _target_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("closing", T.BooleanType()), T.StructField("file_name", T.StringType())])


def write_targets(rows: DataFrame, store: str) -> None:
    """Put the rows of whole files, each with its closing one, in the place of these files' earlier rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(_targets(store))


def read_loaded(spark: SparkSession, store: str, schema: T.StructType = CHART_ENTRIES) -> DataFrame:
    """The typed rows of all loaded files with their file name."""
    return read_or_empty(spark, _targets(store), _target_schema(schema)).where("not closing").drop("closing")


def load_changed(spark: SparkSession, landing: DataFrame, store: str, schema: T.StructType = CHART_ENTRIES,
                 run_id: str | None = None, empty_fails: bool = True) -> DataFrame:
    """Load new, changed and previously failed landing files into the store; return this run's audit rows.

    There is a row for each landing file. ``action`` is ``load``, ``update`` or ``skip`` and ``reason`` tells why a file failed.
    A file that fails stores none of its rows, keeps its earlier ones and is tried again by the
    next run. A second run over the same files changes nothing. Without ``empty_fails`` a file
    without content is loaded as one without rows.
    """
    run_id = run_id or uuid.uuid4().hex
    run, manifest = os.path.join(store, "runs", run_id), os.path.join(store, "manifest")
    present = read_or_empty(spark, _targets(store), _target_schema(schema)).where("closing").select("file_name").distinct()
    latest = manifest_latest(read_or_empty(spark, manifest, LOAD_MANIFEST))
    # Stored before the loads below change what it was computed from.
    plan_changes(file_digests(landing), latest, present).write.parquet(os.path.join(run, "plan"))
    plan = spark.read.parquet(os.path.join(run, "plan"))

    parse_files(landing.join(plan.where("action <> 'skip'"), "file_name", "left_semi"), schema).write.parquet(os.path.join(run, "rows"))
    rows = spark.read.parquet(os.path.join(run, "rows"))
    reason = F.col("reason") if empty_fails else F.when(F.col("reason") != "empty", F.col("reason"))
    closed = rows.where("closing").select("file_name", reason.alias("reason"), "millis")
    good = closed.where("reason is null").select("file_name")
    write_targets(rows.join(good, "file_name", "left_semi").select(*_target_schema(schema).names), store)

    stamp = plan.join(good, "file_name").select("file_name", "digest", F.current_timestamp().cast("timestamp_ntz").alias("recorded_at"))
    stamp.write.mode("append").parquet(manifest)
    audit = plan.join(closed, "file_name", "left").select(
        F.lit(run_id).alias("run_id"), "file_name", "digest", "action", "reason", "size", F.coalesce("millis", F.lit(0)).alias("millis"))
    audit.write.mode("append").parquet(os.path.join(store, "audit"))
    return read_audit(spark, store).where(F.col("run_id") == run_id)


def read_audit(spark: SparkSession, store: str) -> DataFrame:
    """What became of each landing file in every run."""
    return read_or_empty(spark, os.path.join(store, "audit"), AUDIT_SCHEMA)


def loaded_totals(spark: SparkSession, audit: DataFrame, store: str) -> DataFrame:
    """Per file of a run: its outcome, the reason if it failed, and the rows and streams now stored for it.

    ``outcome`` is ``loaded``, ``failed``, or ``unchanged`` for a file that was loaded before.
    """
    outcome = F.when(F.col("reason").isNotNull(), "failed").when(F.col("action") == "skip", "unchanged").otherwise("loaded")
    stored = read_loaded(spark, store).groupBy("file_name").agg(F.count("*").alias("rows"), F.sum("streams").alias("streams"))
    return audit.join(stored, "file_name", "left").select("file_name", outcome.alias("outcome"), "reason", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "streams")])


def seed_manifest(manifest: DataFrame, store: str) -> None:
    """Start a store's manifest from an existing record of loaded files."""
    manifest.select("file_name", "digest", "recorded_at").write.mode("append").parquet(os.path.join(store, "manifest"))
