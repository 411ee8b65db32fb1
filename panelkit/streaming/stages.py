"""Structured Streaming versions of the daily totals, country weather, de-duplication and caches.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Results are written by ``foreachBatch`` as
upserts into stored tables, of which only the parts a batch touches are rewritten:
replaying a batch after a restart writes the same rows again and changes nothing. Runs use the
``availableNow`` trigger, which processes what has arrived and stops. Where every arrival is
several files, ``files_per_batch`` keeps them together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.plans import charts as ch
from panelkit.plans import lookups as lk
from panelkit.plans import quality as qu
from panelkit.plans import weather as we
from panelkit.schemas import CHART_ENTRIES, TRACK_LOOKUPS, WEATHER_READINGS
from panelkit.sources.state import PartTable, path_exists


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder (and its sub-folders) as a stream, new files taken in arrival order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").option("recursiveFileLookup", "true").parquet(folder))


def daily_table(spark: SparkSession, root: str, schema: T.StructType) -> PartTable:
    """A stored table with a row per day and place, in parts by calendar month."""
    return PartTable(spark, root, schema, F.date_format("date", "yyyy-MM"))


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


DAILY_SUM_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("streams", T.LongType()),
])


def stream_charts_daily_sum(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Daily top200 totals maintained from chart rows arriving as files; late rows are counted.

    The running totals live in the streaming state (one row per region and
    day, bounded by the calendar, not by the rows); each batch emits the
    changed totals in ``update`` mode and upserts them by (region, date).
    """
    rows = ch.charts_fmt(read_stream(spark, source, CHART_ENTRIES, files_per_batch))
    totals = rows.groupBy("region", "date").agg(F.sum("streams").cast("bigint").alias("streams"))

    table = daily_table(spark, table_root, DAILY_SUM_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["region", "date"])

    _run(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return table.read()


WEATHER_STATE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("n_temp", T.LongType()),
])


def stream_country_weather(spark: SparkSession, source: str, stations: DataFrame, checkpoint: str,
                           table_root: str, start=config.PANEL_START, end=config.PANEL_END,
                           files_per_batch: int = 1) -> DataFrame:
    """Daily country weather maintained from readings arriving as files, joined to the static station list.

    Means are kept as streaming state per (country, day); a late reading
    updates its day. Days without a temperature reading are kept in the
    table but left out of the result, as in the batch stage.
    """
    readings = we.readings_in_range(read_stream(spark, source, WEATHER_READINGS, files_per_batch), start, end)
    dim = stations.where(F.col("country").isNotNull()).select("station_id", "country")
    daily = readings.join(dim, "station_id").groupBy("country", F.to_date("date").alias("date")).agg(
        F.avg("avg_temp_c").alias("temperature_c"), F.avg("precipitation_mm").alias("precipitation_mm"),
        F.count("avg_temp_c").alias("n_temp"),
    )

    table = daily_table(spark, table_root, WEATHER_STATE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["country", "date"])

    _run(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    out = table.read()
    return out.where(F.col("n_temp") > 0).select(
        "country", "date", "temperature_c", F.coalesce("precipitation_mm", F.lit(0.0)).alias("precipitation_mm"))


def ingested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The chart rows below ``folder``, where each batch has a sub-folder of its own."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CHART_ENTRIES)
    return spark.read.schema(CHART_ENTRIES).option("recursiveFileLookup", "true").parquet(folder)


def stream_chart_dedup_ingest(spark: SparkSession, source: str, checkpoint: str, folder: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Append each distinct chart row once to ``folder``, however repeats spread over batches.

    Each batch is compared with the stored rows of its days, so nothing is kept in memory between
    batches. A batch that comes again after a stop, even one that was stored in part, adds only
    what is missing. Let one stream write to a folder at a time.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        days = [r.date for r in batch.select("date").distinct().collect()]  # as many as the calendar has at most
        stored = ingested_rows(batch.sparkSession, folder).where(F.col("date").isin(days) | F.col("date").isNull())
        both = batch.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True)))
        new = both.groupBy(*qu.CHART_COLUMNS).agg(F.bool_or("stored").alias("stored")).where(~F.col("stored"))
        # A folder for each attempt: Spark would take what a broken-off write left in a shared one into the next.
        new.drop("stored").write.parquet(f"{folder}/{batch_id:08d}-{uuid.uuid4().hex[:8]}")

    rows = read_stream(spark, source, CHART_ENTRIES, files_per_batch).select(*qu.CHART_COLUMNS)
    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    return ingested_rows(spark, folder)


def stream_lookup_cache_upsert(spark: SparkSession, source: str, checkpoint: str, cache_root: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Merge track replies arriving as files into the per-track artist cache, batch by batch."""
    log = read_stream(spark, source, TRACK_LOOKUPS, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lk.merge_into_cache(spark, batch, cache_root, "track_id")

    _run(log.writeStream.foreachBatch(sink), checkpoint)
    return lk.reply_cache(spark, cache_root, "track_id").read().drop("lookup_id")


LATE_DAYS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("streams", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def stream_late_chart_days(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                           lateness: str = "3 days", files_per_batch: int = 1) -> DataFrame:
    """Daily top200 totals with a lateness bound: rows later than the bound are dropped.

    The chart day is the event time. A day stays open until the watermark
    (the latest day seen minus ``lateness``) passes it; its state is then
    freed and rows for it that arrive later are dropped. Each batch upserts
    the totals it changed, so open days are visible too.
    """
    rows = ch.charts_fmt(read_stream(spark, source, CHART_ENTRIES, files_per_batch))
    timed = rows.withColumn("day_start", F.col("date").cast("timestamp")).withWatermark("day_start", lateness)
    totals = timed.groupBy("day_start", "region").agg(
        F.sum("streams").cast("bigint").alias("streams"), F.count(F.lit(1)).alias("rows"))
    out = totals.select("region", F.to_date("day_start").alias("date"), "streams", "rows")

    table = daily_table(spark, table_root, LATE_DAYS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["region", "date"])

    _run(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return table.read()
