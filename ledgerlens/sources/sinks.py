"""Writing finished reports to a folder and reading them back with their types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a report to `path` as Parquet, CSV with a header, or JSON lines; replaces earlier content."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def read_report(spark: SparkSession, path: str, fmt: str, like: DataFrame) -> DataFrame:
    """Read a written report back with the column names and types of `like`."""
    reader = spark.read.format(fmt).schema(like.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
