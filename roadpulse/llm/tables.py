"""Reading corpus tables and drawing bounded samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table (one file or a folder of parts) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def about(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About `rows` rows chosen by a hash of `key`, the same ones on every run.

    Meant for fitting models on the driver: the expected size doesn't depend
    on the table's. A table with fewer rows is returned whole.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1.0 else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
