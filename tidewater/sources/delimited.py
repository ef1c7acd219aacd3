"""Delimited files with or without a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   schema: str | None = None) -> DataFrame:
    """A delimited file with a header row; types inferred only without a schema.

    Inference costs an extra pass over the data, so production jobs should
    pass a schema.
    """
    reader = spark.read.options(sep=sep, header="true", escape='"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_headerless(spark: SparkSession, path: str, names: list[str] | None = None,
                    schema: str | None = None, sep: str = ",") -> DataFrame:
    """A delimited file without a header, columns named by position.

    Placeholder text such as ``?`` is kept as text so that it can be counted
    before it is turned into missing values.
    """
    reader = spark.read.options(sep=sep, header="false")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.toDF(*names) if names else df
