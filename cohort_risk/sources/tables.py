"""Reading the registry's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


#: Bytes of files that one micro-batch of a stream takes in.
BATCH_BYTES = 256 * 1024 ** 2


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream, in file order, with the table's own schema.

    A micro-batch takes in files up to ``BATCH_BYTES``, or ``max_files`` files if given: each
    batch has a fixed cost, which many small files should share.

    A table stored as a directory of files is streamed from that directory; a
    table stored as a single file is streamed from its folder, filtered to
    that file name.
    """
    static = spark.read.parquet(path)
    files = static.inputFiles()
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(static.schema).option(*limit)
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        parent, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
