"""A stored table in monthly pieces that changes all at once.

Every write puts its months into a new folder and then adds one row to a log,
which names the folder and its months. Readers take each month from the last folder
that the log gives for it as a replacement, and from those added to it since. A job stopped before the log entry has changed
nothing, and one stopped after it has lost nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "number long, batch string, folder string, months array<string>, added boolean"


class MonthlyTable:
    """Rows of ``schema`` under ``path``; ``month`` is the column that names a row's month. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, month: str):
        self.spark, self.path, self.schema, self.month = spark, path.rstrip("/"), schema, month

    def log(self) -> list:
        """All entries so far, oldest first; one per write."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/log")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        return sorted(self.spark.read.schema(LOG).parquet(f"{self.path}/log").collect())

    def batches(self) -> set[str]:
        return {entry.batch for entry in self.log()}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current rows, of ``months`` only if given."""
        valid = {}
        for entry in self.log():
            for month in entry.months:
                valid[month] = [*valid.get(month, []), entry.folder] if entry.added else [entry.folder]
        paths = [f"{self.path}/{folder}/piece={month}" for month, folders in sorted(valid.items())
                 if months is None or month in months for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch: str) -> None:
        """Add ``rows`` to their months, without rewriting those, and note ``batch`` as done."""
        self.replace(rows, batch, True)

    def replace(self, rows: DataFrame, batch: str, added: bool = False) -> None:
        """Replace the months found in ``rows``, unless these are only ``added``, and note ``batch`` as done."""
        folder = f"data-{uuid.uuid4().hex}"
        rows.withColumn("piece", F.col(self.month)).write.partitionBy("piece").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
        self.note(batch, folder, [r[0] for r in written.select(self.month).distinct().collect()], added)

    def note(self, batch: str, folder: str = "", months: list[str] = (), added: bool = False) -> None:
        entry = self.spark.range(1).select(
            F.lit(len(self.log())).cast("long").alias("number"), F.lit(batch).alias("batch"), F.lit(folder).alias("folder"),
            F.array(*map(F.lit, months)).cast("array<string>").alias("months"), F.lit(added).alias("added"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
