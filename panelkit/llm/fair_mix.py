"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
finish time is the share of its source's target that is served once it has gone
out. All queues together reach the total budget at time 1, so sorting by finish
time and cutting there mixes the sources evenly and gives each its target. A source
whose target exceeds its size starts over, up to MAX_COPIES times.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MAX_COPIES = 3
# A source's queue is cut into so many stretches, whose totals are summed up before the rows within
# each: no task sorts a whole source, and a stretch stays under a million rows up to billions a source.
STRETCHES = 4096


def word_count(text: str = "text"):
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def store_sizes(spark: SparkSession, docs: DataFrame, work_dir: str) -> DataFrame:
    """doc_id, source, text_hash (xxhash64 of the text) and size in words of each row.

    They are stored below ``work_dir``, since the queue reads them several times and texts should be read once.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count().alias("size"))
    path = os.path.join(work_dir, "sizes")
    sized.write.parquet(path)
    return spark.read.schema(sized.schema).parquet(path)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: its size and its target in words.

    The budget is the size of all sources. Each gets its weight's share of it, or
    ``max_copies`` times its own size where that is less; what such sources leave
    goes to the others by weight. With sources in order of size per weight, the
    first that stays below its limit fixes the share per unit of weight for all after it.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = max_copies * F.col("source_size").cast("double")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit")).withColumn("room", F.col("limit") / F.col("weight"))
    rows = rows.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def queue_documents(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """Rows of ``sized`` (doc_id, source, size and any others) with source_size, target, finish and copies.

    ``copies`` is how often the mix takes the document, which is when more than half
    of it fits into its source's target; ``finish`` is its first virtual finish time.
    The order within a source depends on ``seed`` and the rows alone, so reruns agree.
    Documents without words are never taken, repeated rows queue one by one, and a null
    source is a source of its own.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    rows = sized.withColumns({"__source": name, "__order": F.xxhash64(F.lit(seed), "doc_id", "size")}).withColumn("__stretch", F.pmod("__order", F.lit(STRETCHES)))
    stretches = rows.groupBy("__source", "__stretch").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    targets = source_targets(stretches.groupBy("__source").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")), weights, max_copies)
    queue = Window.partitionBy("__source").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("__source", "__stretch", F.coalesce(F.sum("words").over(queue), F.lit(0)).alias("__start"))
    starts = starts.join(targets.withColumn("__source", name).drop("source"), "__source")
    within = Window.partitionBy("__source", "__stretch").orderBy("__order", "doc_id", *sorted(set(sized.columns) - {"doc_id"})).rowsBetween(Window.unboundedPreceding, 0)
    served = F.col("__start") + F.sum("size").over(within)
    copies = F.floor((F.col("target") - F.col("__served") + F.col("size") / 2) / F.col("source_size")) + 1
    return (rows.join(starts, ["__source", "__stretch"]).withColumn("__served", served)
            .withColumn("copies", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_copies), copies))).otherwise(0).cast("int"))
            .withColumn("finish", F.when(F.col("target") > 0, F.col("__served") / F.col("target")))
            .select(*sized.columns, "source_size", "target", "finish", "copies"))


def mix(docs: DataFrame, queued: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, each as often as ``queued`` takes it.

    Rows are matched by doc_id and the hash of their text.
    """
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.col("finish") + k * F.col("source_size") / F.col("target"))
    taken = queued.where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max(F.struct("copies", "finish", "source_size", "target")).alias("q")).select("doc_id", "text_hash", "q.*")
    taken = taken.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.explode(times).alias("__time"))
    matched = docs.join(taken, docs["doc_id"].eqNullSafe(taken["__id"]) & (F.xxhash64(docs["text"]) == taken["__hash"]))
    return matched.orderBy("__time", "__id").select(*[docs[c] for c in docs.columns])
