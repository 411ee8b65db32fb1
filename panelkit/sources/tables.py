"""Reading the source tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.schemas import SOURCES


def table_path(data_dir: str, name: str) -> str:
    """Path of a named source table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table by name with its declared schema."""
    if name not in SOURCES:
        raise KeyError(f"unknown source table {name!r}; known: {sorted(SOURCES)}")
    return spark.read.schema(SOURCES[name]).parquet(table_path(data_dir, name))
