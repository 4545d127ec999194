"""CSV files of many layouts, read from storage. Their content is made up for the tests."""

import os
import tempfile

from cohort_risk.plans import uploads
from cohort_risk.presets import UPLOAD_MEASURES
from cohort_risk.sources import csv_files
from cohort_risk.sources.tables import read_table

FILES = {
    1: "﻿edad,imc,observaciones\r\n70,21.5,\"a, \"\"b\"\"\r\nc\\\"\r\n\r\n71,NA,x,extra\r\n72\r\n",
    2: "observaciones,sala,edad\n  Ok ,9,12\n-,9,abc\n,9,\" -3e1 \"",
    3: "edad,imc\n",
    4: "",
    5: "\"grado\",\"edad\"\n\"n/a\",\"\"\n\"G1\",\"5\"\n",
}


def test_layouts_and_quarantine(spark):
    path, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for file_id, content in FILES.items():
        os.makedirs(f"{path}/file_id={file_id}")
        with open(f"{path}/file_id={file_id}/upload.csv", "w", encoding="utf-8", newline="") as f:
            f.write(content)
    rows = csv_files.import_csv_files(spark, path, f"{out}/table").collect()
    assert {(r.file_id, r.record_no, r.edad, r.imc, r.grado, r.observaciones) for r in rows} == {
        (1, 1, 70.0, 21.5, None, "a, \"b\"\r\nc\\"), (1, 3, 72.0, None, None, None),
        (2, 1, 12.0, None, None, "  Ok "), (2, 3, -30.0, None, None, None),
        (5, 1, None, None, None, None), (5, 2, 5.0, None, "G1", None)}
    bad = spark.read.parquet(f"{out}/table").filter("quarantined = 'true'").collect()
    assert {(r.file_id, r.record_no) for r in bad} == {(1, 2), (2, 2)}


def test_a_csv_copy_of_the_uploads_reads_as_the_table(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, sf001, "score_uploads").distinct()
    (lines.selectExpr("*", "batch_id AS file_id").write.partitionBy("file_id")
     .option("header", True).option("escape", "\"").mode("append").csv(path))
    cells = csv_files.read_cells(spark, path, ["batch_id", "line_no", *UPLOAD_MEASURES])
    assert not cells.filter("too_long").count()
    measures = csv_files.import_csv_files(spark, path).select(*UPLOAD_MEASURES)
    want = uploads.parse_upload(lines).select(*UPLOAD_MEASURES)
    assert measures.exceptAll(want).count() == 0 and want.exceptAll(measures).count() == 0
