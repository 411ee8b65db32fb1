"""Small helpers for job state kept as Parquet tables in a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when the path does not exist.

    Only a missing table counts as empty; an unreadable one raises.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


COMMITS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("batch", T.StringType()),
])


class PartTable:
    """A Parquet table that outlives runs, in parts that are replaced one by one.

    ``part`` is an expression over the table's columns that names the part of a row, in letters,
    digits and dashes. A merge writes the parts it touches to a new folder and then commits them with
    one small file, so readers see all of it or nothing, and what they have begun to read stays. Earlier
    versions of a part stay on disk until their folders are removed. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column) -> None:
        self.spark, self.root, self.schema = spark, root, schema
        self.part = F.coalesce(part, F.lit("none"))

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS)

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        commits = self._commits().where("part is not null")
        if parts is not None:
            commits = commits.where(F.col("part").isin(list(parts)))
        latest = commits.groupBy("part").agg(F.max_by("version", "number").alias("version")).where("version is not null").collect()  # a row for each part
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{r.version}/__part={r.part}" for r in latest])

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch: str | None = None) -> None:
        """Put ``combine(stored, rows)`` in the place of the parts that ``rows`` touch.

        ``stored`` has the present rows of these parts. A ``batch`` that was merged before changes nothing.
        """
        if batch is not None and not self._commits().where(F.col("batch") == batch).isEmpty():
            return
        number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
        version = f"{number:08d}-{uuid.uuid4().hex[:8]}"  # never that of a run that broke off
        incoming = f"{self.root}/incoming-{version}"
        rows.write.parquet(incoming)  # computed once, and apart from the table that it may be read from
        rows = self.spark.read.schema(rows.schema).parquet(incoming)
        touched = [r[0] for r in rows.select(self.part).distinct().collect()]
        merged = combine(self.read(touched), rows).select(*self.schema.names, self.part.alias("__part"))
        merged.hint("rebalance", "__part").write.partitionBy("__part").parquet(f"{self.root}/data/{version}")
        full = T.StructType([*self.schema.fields, T.StructField("__part", T.StringType())])
        written = {r[0] for r in self.spark.read.schema(full).parquet(f"{self.root}/data/{version}").select("__part").distinct().collect()}
        changes = [(number, p, version if p in written else None, batch) for p in touched] or [(number, None, None, batch)]
        self.spark.createDataFrame(changes, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        path, fs = _hadoop_path(self.spark, incoming)
        fs.delete(path, True)

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch: str | None = None) -> None:
        """Put ``rows`` in the place of the stored ones with the same keys; doing so again changes nothing."""
        self.merge(rows, lambda stored, new: stored.join(new.select(*keys), list(keys), "left_anti").unionByName(new), batch)


def hashed_part(key: str, parts: int = 16) -> Column:
    """Deals rows out to a fixed number of parts by the hash of their key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")
