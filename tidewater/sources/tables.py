"""Stored tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; selecting columns prunes the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
