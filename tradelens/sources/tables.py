"""Reading the input tables and writing processed layers.

Inputs are Parquet tables in one folder, ``<folder>/<name>.parquet``.
Processed layers go to shared storage: the folder named by the session
setting ``tradelens.storage.dir``, else the cluster's ``spark.checkpoint.dir``,
else, in local mode only, the SQL warehouse folder. Each input folder gets its own subfolder, so
runs over different inputs never mix their layers.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_state(spark: SparkSession, folder: str, name: str) -> str:
    """A name for the present files of a table; it changes when any file does. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder.rstrip('/')}/{name}.parquet")
    content = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, total = files.agg(F.count("*"), content).first()
    return f"{n}-{total}"


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("tradelens.storage.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir or tradelens.storage.dir to a folder that all executors share")
    return root.rstrip("/")


def input_tag(folder: str) -> str:
    """A short, stable name for an input folder: its base name plus a hash."""
    norm = os.path.normpath(folder)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "input"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"


def layer_path(spark: SparkSession, folder: str, layer: str) -> str:
    """Where the layer built from the tables in ``folder`` is stored."""
    return f"{storage_root(spark)}/tradelens/{input_tag(folder)}/{layer}"


def new_version(path: str) -> str:
    """A new folder below ``path``; names sort by time."""
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the layer at ``path`` and return the stored rows.

    Each version has its own folder and counts only once Spark has marked it
    complete, so a failed write leaves the layer as it was, and results read
    from earlier versions stay readable. Reading the written files back cuts the
    lineage: later steps and any recomputation after a lost executor start from
    storage. Old versions are left for the storage's own clean-up.
    """
    version = new_version(path)
    writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def work_path(spark: SparkSession, label: str) -> str:
    """A new folder on shared storage for intermediate files."""
    return f"{storage_root(spark)}/tradelens/work/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to a new folder on shared storage and read it back."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete version of the layer at ``path``."""
    context = spark.sparkContext
    pattern = context._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no complete layer at {path}")
    newest = max(status.getPath().getParent().toString() for status in found)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(newest)


def write_csv_layer(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV files, for interchange."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_csv_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("enforceSchema", False).csv(path))
