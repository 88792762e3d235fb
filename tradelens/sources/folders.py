"""Plain folders of statement and export files, as users keep them on disk.

Spark's file readers pass over names that start with '_' or '.', in folders too,
but mail programs and brokers write such names. The folder tree is therefore
listed here, level by level and spread over executors. E-mails are then read as they are.
Exports go through Spark's CSV reader, which splits large files over many tasks, so
those with hidden names are first copied to visible ones on shared storage.

Tasks open files through pyarrow, so folders can be in any store that both know
(local disks that all executors share, HDFS, S3, GCS, ADLS).
"""

from __future__ import annotations

import csv
import io
import shutil
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.exports import export_fields, judged
from tradelens.sources.mailbox import decode_bodies
from tradelens.sources.tables import stored, work_path

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = "path string, address string, is_folder boolean, length long"
PEEKED = "path string, address string, length long, header array<string>, breaks boolean"


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as Spark would read it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full address, and the path there. Hadoop's names for stores are mapped to pyarrow's."""
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme) }:{rest}")


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root``, hidden ones too: ``path`` (relative to it), ``address`` and ``length``. No folder, no rows."""
    schema = pa.schema([("path", pa.string()), ("address", pa.string()), ("is_folder", pa.bool_()), ("length", pa.int64())])

    def children(batches):
        for batch in batches:
            for path, address in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = opened(address)
                yield as_batch([(f"{path}{info.base_name}", f"{address}/{info.base_name}", info.type == fs.FileType.Directory, info.size)
                                for info in store.get_file_info(fs.FileSelector(place, allow_not_found=True))], schema)

    level, found = spark.createDataFrame([("", full_address(spark, root))], "path string, address string"), None
    while not level.isEmpty():
        entries = stored(level.repartition(spark.sparkContext.defaultParallelism).mapInArrow(children, ENTRIES), "listing")
        files = entries.filter("NOT is_folder").drop("is_folder")
        found = files if found is None else found.unionByName(files)
        level = entries.filter("is_folder").select(F.concat("path", F.lit("/")).alias("path"), "address")
    return found


def with_visible_names(files: DataFrame) -> DataFrame:
    """``files`` with ``address`` changed to a copy's where Spark's readers would pass over the file."""
    folder = full_address(files.sparkSession, work_path(files.sparkSession, "visible"))
    schema = pa.schema([("path", pa.string()), ("address", pa.string()), ("length", pa.int64())])

    def copied(batches):
        for batch in batches:
            rows = []
            for path, address, length in zip(*(column.to_pylist() for column in batch.columns)):
                copy = f"{folder}/" + "/".join("v" + part for part in path.split("/"))
                (source, old), (target, new) = opened(address), opened(copy)
                target.create_dir(new.rpartition("/")[0], recursive=True)
                try:
                    with source.open_input_stream(old) as reader, target.open_output_stream(new) as writer:
                        shutil.copyfileobj(reader, writer, 1 << 20)
                except OSError:
                    copy = address  # not readable; whoever opens it next reports it
                rows.append((path, copy, length))
            yield as_batch(rows, schema)

    hidden = F.col("path").rlike("(^|/)[_.]")
    names = files.select("path", "address", "length")
    moved = names.filter(hidden).repartition(files.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        copied, "path string, address string, length long")
    return names.filter(~hidden).unionByName(stored(moved, "visible-names"))


def read_bodies(files: DataFrame) -> DataFrame:
    """The decoded body of each e-mail in ``files``: ``path``, ``content_type`` and ``body``. One message is held at a time."""
    decode = decode_bodies.func

    def bodies(batches):
        for batch in batches:
            for path, address in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = opened(address)
                with store.open_input_stream(place) as reader:
                    content = pa.array([reader.read()], pa.binary())
                for body in decode([content]):
                    yield pa.RecordBatch.from_arrays([pa.array([path]), *body.flatten()], ["path", "content_type", "body"])

    spread = files.select("path", "address").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(bodies, "path string, content_type string, body string")


def peek_exports(files: DataFrame) -> DataFrame:
    """Add each export's ``header`` and whether a quoted field ``breaks`` over lines. An unreadable file has a null header."""
    schema = pa.schema([("path", pa.string()), ("address", pa.string()), ("length", pa.int64()),
                        ("header", pa.list_(pa.string())), ("breaks", pa.bool_())])

    def peek(batches):
        for batch in batches:
            for path, address, length in zip(*(column.to_pylist() for column in batch.columns)):
                header, breaks = None, None
                try:
                    store, place = opened(address)
                    with io.TextIOWrapper(io.BufferedReader(store.open_input_stream(place)), "utf-8-sig", "replace", newline="") as text:
                        lines = csv.reader(text)
                        header = next(filter(None, lines), [])
                        breaks = lines.line_num > 1 or any(line.count('"') % 2 for line in text)
                except (OSError, csv.Error):
                    pass
                yield as_batch([(path, address, length, header, breaks)], schema)

    names = files.select("path", "address", "length")
    return names.repartition(files.sparkSession.sparkContext.defaultParallelism).mapInArrow(peek, PEEKED)


def export_lines(peeked: DataFrame) -> DataFrame:
    """The data rows of all readable exports: ``address``, ``row`` (array of fields) and ``too_wide``.

    Spark's CSV reader takes all files of one width together, whatever their headers say, and
    cuts large ones into pieces; only files with fields that span lines stay whole.
    """
    spark = peeked.sparkSession
    groups = peeked.filter(F.size("header") > 0).groupBy(F.size("header").alias("width"), "breaks").agg(F.collect_list("address").alias("files"))
    found = spark.createDataFrame([], "address string, row array<string>, too_wide boolean")
    for width, breaks, files in groups.collect():
        fields = [f"_{i}" for i in range(width)]
        lines = (spark.read.schema(", ".join(f"{name} string" for name in [*fields, "_line"])).option("header", True).option("escape", '"')
                 .option("columnNameOfCorruptRecord", "_line").option("columnPruning", False).option("multiLine", breaks).csv(files))
        # A line with more or fewer fields than the header is kept as text beside its fields.
        commas = F.regexp_count(F.regexp_replace("_line", '"[^"]*"', ""), F.lit(","))
        address = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        found = found.unionByName(lines.select(address.alias("address"), F.array(*fields).alias("row"),
                                               F.coalesce(commas >= width, F.lit(False)).alias("too_wide")))
    return found


def load_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The audit of the '.csv' files below ``folder`` and the data rows of the accepted ones, as for a table of exports."""
    files = folder_files(spark, folder)
    files = stored(peek_exports(with_visible_names(files.filter(files.path.endswith(".csv")))), "peeked-exports")
    lines = stored(export_lines(files), "export-lines")
    counts = lines.groupBy("address").agg(F.count("*").alias("rows"), F.max("too_wide").alias("too_wide"))
    unreadable = F.coalesce(F.size("header") <= 0, F.lit(True)) | F.coalesce("too_wide", F.lit(False))
    audit = stored(judged(files.join(counts, "address", "left"), unreadable, F.coalesce("rows", F.lit(0))), "export-audit")
    accepted = audit.filter("status = 'accepted'").select("path", "address", "header")
    return audit.select("path", "status", "reason", "data_rows"), export_fields(lines.join(accepted, "address"))
