"""Shared files: step tables between Spark jobs, and files that tasks write or read themselves.

Everything lies under the folder named by ``spark.checkpoint.dir``, which on a
cluster is storage that the driver and all executors share.  A step table cuts
a plan's lineage: an executor lost later costs a read, not a recomputation.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """The address of a folder that no other run uses."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet step table and return the table read back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, a list of documents that grows with the corpus, to be joined by a shuffle however short it is now."""
    return df.hint("merge")


def store_of(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of an address, for tasks that read or write files themselves."""
    return pyarrow.fs.FileSystem.from_uri(address)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
