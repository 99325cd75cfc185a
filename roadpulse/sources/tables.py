"""Reading the project's input tables with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import TABLE_SCHEMAS

def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table. Known tables are read with their declared
    schema so that a drifting file fails loudly instead of silently
    changing types; column pruning and filter pushdown still apply."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
