"""CSV and Parquet files, catalog tables and named SQL stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard CSV quoting: fields with commas, quotes or line breaks are quoted
# and inner quotes doubled. Spark's default escape character is a backslash,
# which misreads doubled quotes, so the escape is set to the quote itself.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Of a CSV folder that is written here. A file whose fields may hold line breaks is read by one task.
ROWS_PER_FILE = 250_000


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             header: bool = True, columns: Sequence[str] | None = None, infer: bool = False,
             multiline: bool = False, timestamp_format: str | None = None) -> DataFrame:
    """Read CSV files or part-file folders.

    With ``schema`` the fields are taken by position into the declared types
    (the default for production reads: no inference pass, station ids stay
    text). With ``columns`` and no schema, headerless files get those names,
    all strings. With neither, names come from the header and every column
    is a string, unless ``infer`` asks for a sampling pass that guesses types.
    An empty field reads as NULL, a quoted empty one as empty text. ``multiline`` allows line breaks
    inside quoted fields, at the cost of reading each file in one task.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
    reader = reader.option("nullValue", "\0")  # stands for empty fields while Spark parses, apart from quoted ones
    if multiline:
        reader = reader.option("multiLine", "true")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.toDF(*columns) if columns else df


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              timestamp_format: str | None = None) -> None:
    """Write a result as a CSV folder with standard quoting; NULL becomes an empty field.

    Empty strings are written as a quoted ``""`` so that they stay distinct
    from NULL. Doubles are written in their shortest round-trip form. No file gets more than
    ROWS_PER_FILE rows, so that ``multiline`` reads are shared among tasks however large the result is.
    """
    w = df.write.mode(mode).options(**CSV_OPTIONS).option("header", str(header).lower())
    w = w.option("nullValue", "").option("emptyValue", '""').option("maxRecordsPerFile", ROWS_PER_FILE)
    if timestamp_format:
        w = w.option("timestampFormat", timestamp_format)
    w.csv(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read an earlier stage from Parquet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*([path] if isinstance(path, str) else list(path)))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a result as Parquet, optionally partitioned so later reads can prune."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType, header: bool = True,
                   timestamp_format: str | None = None, multiline: bool = False) -> DataFrame:
    """Convert CSV to Parquet unless the target exists; return the target's rows.

    ``ignore`` mode leaves an existing target untouched, so the conversion is
    safe to repeat.
    """
    read_csv(spark, src, schema=schema, header=header, timestamp_format=timestamp_format, multiline=multiline).write.mode(
        "ignore").parquet(dst)
    return spark.read.schema(schema).parquet(dst)


def load_table(spark: SparkSession, name: str, path: str, schema: T.StructType, header: bool = True,
               location: str | None = None, multiline: bool = False) -> DataFrame:
    """Drop, create and load a typed catalog table from a CSV file, leaving the file in place.

    ``location`` stores the table's files at a chosen path instead of the
    warehouse folder. Loading twice gives the same rows, not twice as many.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    w = read_csv(spark, path, schema=schema, header=header, multiline=multiline).write.mode("overwrite").format("parquet")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Store a result with its declared types at a new ``path`` and let the catalog table ``name`` stand for it.

    The name moves to the new files once they are complete, so readers see the old table or the new
    one, never half of either, and what they have begun to read stays. Earlier files remain. A table
    of that name whose files the catalog owns is not touched.
    """
    spark, schema = df.sparkSession, schema or df.schema
    df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a table whose files the catalog owns; choose another name or database")
        if [(f.name, f.dataType) for f in spark.table(name).schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def read_csv_by_name(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """CSV files whose columns are found by name, in whatever order they come.

    The names are those of the header, or ``columns`` for files without one. Every field is read as
    text, then cast to its type in ``schema``; columns that the schema doesn't name are left out.
    """
    found = read_csv(spark, path, header=columns is None, columns=columns, multiline=True)
    return found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def sql_stage(spark: SparkSession, name: str, sql: str, tables: Mapping[str, DataFrame] | None = None,
              path: str | None = None) -> DataFrame:
    """Run a user's SQL over named tables and publish the result under ``name``.

    ``tables`` are registered as temporary views first. With ``path`` the
    result is stored as Parquet and the view reads the stored copy, so later
    stages do not recompute it.
    """
    for view, df in (tables or {}).items():
        df.createOrReplaceTempView(view)
    result = spark.sql(sql)
    if path is not None:
        result.write.mode("overwrite").parquet(path)
        result = spark.read.parquet(path)
    result.createOrReplaceTempView(name)
    return result
