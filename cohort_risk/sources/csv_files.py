"""Headed CSV files from many hospitals, each with its own columns in its own order.

The files lie in folders named ``file_id=N``. A file is read as a whole by one task, since
quoted fields may hold line breaks and every file has its own header; Spark spreads the files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk import presets
from cohort_risk.session import run_path
from cohort_risk.sources.uploads import is_decimal, is_missing, to_number

TEXTS = ("histologia", "grado", "diabetis", "hipertensio", "observaciones")
RECORDS_AT_ONCE = 10_000


def read_cells(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of all files as text: ``file_id``, ``record_no`` from 1, ``too_long`` for a
    record with more fields than its header, and the columns by their header names.

    Double quotes may enclose a field and are doubled inside it; backslashes are ordinary.
    A byte order mark and empty lines are ignored. Cells that a file lacks are null.
    """
    columns = list(columns)
    names = ["file_id", "record_no", "too_long", *columns]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                text = io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="")
                records = (r for r in csv.reader(text) if r)
                header = next(records, [])
                at = [header.index(c) if c in header else None for c in columns]
                for some in batched(enumerate(records, 1), RECORDS_AT_ONCE):
                    yield pd.DataFrame(
                        [(file_id, no, len(r) > len(header),
                          *[r[i] if i is not None and i < len(r) else None for i in at])
                         for no, r in some], columns=names)

    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("file_id").cast("long").alias("file_id"), "content"))
    cells = "".join(f", `{c}` string" for c in columns)
    return files.mapInPandas(read, f"file_id long, record_no long, too_long boolean{cells}")


def import_csv_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read CSV files into one typed patient table: measures as numbers, missing cells null.

    Records with too many fields, or with a measure that is no number, go to the part
    ``quarantined=true`` of the table written under ``out`` (by default a new folder), with
    file, record number and cells as read; the others are returned.
    """
    out = out or run_path(spark, "csv_import")
    cells = read_cells(spark, path, [*presets.UPLOAD_MEASURES, *TEXTS])
    bad = F.col("too_long")
    for c in presets.UPLOAD_MEASURES:
        bad = bad | (~is_missing(F.col(c)) & ~is_decimal(F.col(c)))
    cells.withColumn("quarantined", bad).write.partitionBy("quarantined").parquet(out)
    good = spark.read.schema(cells.schema.add("quarantined", "boolean")).parquet(out).filter(
        ~F.col("quarantined"))
    return good.select("file_id", "record_no",
                       *[to_number(F.col(c)).alias(c) for c in presets.UPLOAD_MEASURES],
                       *[F.when(~is_missing(F.col(c)), F.col(c)).alias(c) for c in TEXTS])
