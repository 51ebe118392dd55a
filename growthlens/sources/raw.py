"""Scans of the six raw inputs with declared schemas.

Inputs live in one folder as ``<name>.parquet`` (the default) or as headed CSV
files ``<name>.csv`` / folders.  Declaring the schema skips type inference and
lets Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens import schemas

RAW_TABLES = tuple(schemas.RAW)


def raw_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw input (``web_events``, ``shop_orders``, ...) with its declared schema."""
    schema = schemas.RAW[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(raw_path(data_dir, name, fmt))
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(raw_path(data_dir, name, fmt))
        )
    raise ValueError(f"unknown input format {fmt!r}")


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw inputs, keyed by name."""
    return {name: read_raw(spark, data_dir, name, fmt) for name in RAW_TABLES}
