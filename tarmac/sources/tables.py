"""Readers for the input tables, batch and streaming.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
parts).  Batch reads use the declared schema; streaming reads watch the
folder and pick up the table's files, so new parts dropped beside them are
read as new micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a table as a stream of parquet files.

    ``source_dir`` is the folder that receives the table's files.  By default
    only files named like the table (``<name>.parquet`` or ``<name>*``) are
    read, so one landing folder can hold several tables.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "pathGlobFilter", file_glob or f"{name}*"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_input_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table stored as ``<tables_dir>/<name>.parquet``.

    A folder is watched as a whole; a single file is picked out of its
    parent folder by name, so new files named ``<name>*`` arriving there are
    read as later micro-batches.  ``max_bytes_per_trigger`` spreads a folder's
    files over micro-batches of at most that size, or of one larger file.
    """
    path = table_path(tables_dir, name)
    if _is_file(spark, path):
        return stream_table(spark, tables_dir, name, max_files_per_trigger, file_glob=f"{name}*")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any filesystem Spark can read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def table_version(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Latest modification time (ms) of a table's files: changes whenever
    the table is rewritten, so cached results keyed by it go stale safely."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return -1
    it = fs.listFiles(path, True)
    newest = fs.getFileStatus(path).getModificationTime()
    while it.hasNext():
        newest = max(newest, it.next().getModificationTime())
    return int(newest)
