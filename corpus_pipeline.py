"""From raw documents to packed training sequences.

Drops documents of poor quality, exact copies and near copies, mixes the sources to
their target weights, and packs what the mix takes into sequences. Every stage takes
the documents that the one before it left and is written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_risk.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from cohort_risk.llm.samples import only_rows
from cohort_risk.llm.words import utf8
from cohort_risk.session import run_path
from cohort_risk.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of good quality reaches the threshold."""
    chance = quality.scorer(spark, jobs.quality_weights(spark, sf_dir))
    return docs.filter(chance(utf8("text")) >= jobs.QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return only_rows(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return only_rows(docs, simhash.near_duplicates(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    root = run_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
