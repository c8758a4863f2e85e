"""Reading working-set tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; listing the needed columns keeps the Parquet scan narrow."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
