"""Statement e-mails ingested as they arrive, each file once.

Arriving mailbox files land as rows (path, modification_time, length,
content) in Parquet files of a landing folder. A Structured Streaming file
source picks up new landing files, the same decoding and extraction as the
batch job runs on each micro-batch, and the file sink appends the trades.
The checkpoint records which landing files were read and the sink's log
records which output files were committed, so a stopped job resumes
without losing or repeating rows, and a replayed batch is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.operators.statements import STATEMENT_TRADE_COLUMNS, statement_records, type_statement_records
from tradelens.sources.mailbox import mailbox_bodies

MAILBOX_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def statement_trades_of(messages: DataFrame) -> DataFrame:
    return type_statement_records(statement_records(mailbox_bodies(messages))).select(
        *STATEMENT_TRADE_COLUMNS)


def ingest_statement_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            files_per_batch: int = 1, schema: T.StructType = MAILBOX_SCHEMA) -> DataFrame:
    """Append the trades of newly landed mailbox files to ``table``; return the table.

    Runs until every file present now is processed (an available-now
    trigger); schedule it, or switch the trigger to a processing interval,
    to keep ingesting.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (statement_trades_of(stream).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(table))
    query.awaitTermination()
    return spark.read.parquet(table)
