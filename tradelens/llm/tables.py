"""Intermediate tables and size-checked joins shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.tables import storage_root

BROADCAST_ROWS = 1_000_000


def work_folder(spark, label: str) -> str:
    """A new folder on shared storage for one run's files."""
    return f"{storage_root(spark)}/tradelens-llm/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: whatever follows a lost executor starts from the
    written files, and the rows before it are computed only once.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, small: DataFrame, on, how: str = "left",
           most: int = BROADCAST_ROWS) -> DataFrame:
    """Join a table that is usually small: broadcast up to ``most`` rows, else shuffled.

    ``small`` is counted first, so pass a stored table.
    """
    return rows.join(F.broadcast(small) if small.count() <= most else small, on, how)


def is_held_out(doc_id, folds: int, fold: int):
    """Whether a document belongs to the fold kept out of learning: crc32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
