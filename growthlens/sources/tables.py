"""Stored tables: catalog tables backed by files at a known location.

Each build of a table gets a new folder under ``<root>/<name>``, and the session
catalog's table ``name`` points to the latest complete one.  ``_builds`` beside
them holds a record of each build, for sessions whose catalog does not know the
table.  No build writes to or removes what another one made, so any number of
jobs may build a table at the same time, and the table always reads one complete
build.  The root defaults to the session's warehouse folder, which on a cluster
is shared storage.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"


_BUILDS = "name string, finished long, path string, columns array<string>"


def save_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store the rows of ``df`` as the new build of table ``name`` and return the stored rows.

    Every build has a folder of its own, and the table is switched to it once it
    is complete.  So a build that stops midway leaves the old table in place, and
    results that read an earlier build stay readable.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name, root)}/build-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return _finish_build(spark, name, path, df.schema, root)


def save_tables(df: DataFrame, by: str, tables: dict[str, list[str]], root: str | None = None) -> dict[str, DataFrame]:
    """Store the rows of ``df`` in several tables with a single write, and return each table's stored rows.

    Column ``by`` names the table of each row; ``tables`` lists the columns of
    every table.  A table that gets no rows is stored empty.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, next(iter(tables)), root)}/build-{uuid.uuid4().hex}"
    df.where(F.col(by).isin(*tables)).write.partitionBy(by).parquet(path)
    rows = df.drop(by).schema
    # Read from the folders' names alone.
    filled = {r[by] for r in spark.read.schema(f"{by} string").parquet(path).distinct().collect()}
    stored = {}
    for name, columns in tables.items():
        folder = f"{path}/{by}={name}"
        if name not in filled:
            spark.createDataFrame([], rows).write.parquet(folder)
        stored[name] = _finish_build(spark, name, folder, StructType([rows[c] for c in columns]), root)
    return stored


def _finish_build(spark: SparkSession, name: str, path: str, columns: StructType, root: str | None) -> DataFrame:
    """Record a build whose files are complete and make the table read its ``columns``."""
    record = spark.createDataFrame([(name, time.time_ns(), path, columns.fieldNames())], _BUILDS)
    record.coalesce(1).write.json(f"{table_location(spark, name, root)}/_builds/{uuid.uuid4().hex}")
    point_table(spark, name, path, columns.fieldNames())
    return spark.read.schema(columns).parquet(path)


def _in_catalog(spark: SparkSession, name: str) -> str:
    """The table's name with its database, so that it never means a view of the same name."""
    return f"{spark.catalog.currentDatabase()}.{name}"


#: Conditions that another job brings about by creating or replacing the same table in between.
_OVERTAKEN = ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND", "TABLE_ALREADY_EXISTS", "TABLE_NOT_FOUND")
_ATTEMPTS = 50


def point_table(spark: SparkSession, name: str, path: str, columns: list[str]) -> None:
    """Make the catalog table ``name`` read ``columns`` of the Parquet files at ``path``; no files are removed.

    A table with the same columns is switched in one step.  Only a change of
    columns needs a new table.
    """
    table = _in_catalog(spark, name)
    schema = spark.read.parquet(path).select(*[f"`{c}`" for c in columns]).schema
    for attempt in range(_ATTEMPTS):
        try:
            if not spark.catalog.tableExists(table):
                spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
            elif spark.table(table).schema == schema:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                spark.catalog.refreshTable(table)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
                continue
            return
        except AnalysisException as error:
            if error.getCondition() not in _OVERTAKEN or attempt == _ATTEMPTS - 1:
                raise
    raise RuntimeError(f"other jobs keep changing the columns of {table}")


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A stored table by catalog name, or its latest build when this session's catalog lacks it."""
    table = _in_catalog(spark, name)
    if spark.catalog.tableExists(table):
        return spark.table(table)
    builds = spark.read.schema(_BUILDS).json(f"{table_location(spark, name, root)}/_builds/*/*.json")
    latest = builds.orderBy(F.desc("finished")).first()
    rows = spark.read.parquet(latest["path"])
    return rows.select(*[f"`{c}`" for c in latest["columns"] or rows.columns])


def publish_files(spark: SparkSession, name: str, folders: list[str], schema: StructType) -> None:
    """Make the catalog view ``name`` read the Parquet files of several folders; it is replaced in one step."""
    columns = ", ".join(f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    if folders:
        # One pattern that lists the folders, so that all files are one scan.
        root = os.path.commonprefix(folders).rpartition("/")[0]
        listed = ",".join(folder[len(root) + 1 :] for folder in folders)
        files = f"{root}/{{{listed}}}" if len(folders) > 1 else folders[0]
        rows = f"SELECT {columns.format(*(f'`{f.name}`' for f in schema))} FROM parquet.`{files}`"
    else:
        rows = f"SELECT {columns.format(*['NULL'] * len(schema))} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {_in_catalog(spark, name)} AS {rows}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a relation queryable by name in this session without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
