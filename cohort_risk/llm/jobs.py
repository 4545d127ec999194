"""The operators over a folder of tables, one function per job, each taking (spark, folder)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_risk.llm import (chat, collocations, exact_dedup, language, mixing, neighbours, packing,
                              personal, quality, resampling, simhash, token_tree, toxicity)
from cohort_risk.llm.samples import labelled_sample, share_held_out
from cohort_risk.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and what is left once personal data are masked."""
    docs = read_table(spark, folder, "documents")
    masked = docs.withColumn("edits", token_tree.masking_edits("text", personal.plain_spans, "[masked]"))
    return (token_tree.count_after_edits(masked, tokenizer_file("byte_bpe_50k.tiktoken"))
            .drop("tree"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def quality_weights(spark: SparkSession, folder: str) -> np.ndarray:
    """The quality model, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    learned = labels.filter(~share_held_out("doc_id", 5, 0))
    return quality.fit(labelled_sample(docs, learned, "quality", quality.MOST_EXAMPLES))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from four fifths of the labels."""
    return (quality.score(read_table(spark, folder, "documents"), quality_weights(spark, folder))
            .select("doc_id", share_held_out("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from three quarters of the marked ones."""
    docs = read_table(spark, folder, "documents")
    held_out = share_held_out("doc_id", 4, 2)
    sample = labelled_sample(docs, docs.filter(~held_out), "lang", language.MOST_EXAMPLES)
    return (language.identify(docs, language.fit(sample))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's training text, checked by digests of what reads back from it."""
    messages = conversations.withColumn("parts", chat.text_part("text"))
    turns, loss = F.col("turns"), F.col("loss")
    each = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chat.format_chats(messages)
            .withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("loss", chat.read_loss(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(each, "").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"),
                    "n_tokens_attached"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = share_held_out("doc_id", 3, 1)
    sample = labelled_sample(docs, labels.filter(~held_out), "toxic", toxicity.MOST_EXAMPLES)
    return (toxicity.score(docs, toxicity.fit(sample))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
                    "evidence"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with balanced sources takes."""
    return (mixing.mix(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens laid out in training sequences of 2048."""
    pieces = packing.pack(read_table(spark, folder, "documents"),
                          tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain spellings, and all spans."""
    docs = read_table(spark, folder, "documents")
    sample = labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("any")), "any",
                             personal.MOST_TEXTS)
    found = personal.find_personal(docs, personal.fit(sample)).withColumn(
        "plain", F.filter("spans", lambda s: s["is_plain"]))
    listed = lambda name: F.array_join(F.transform(
        name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("plain", lambda s: s["kind"])
    count = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return found.select(
        "doc_id", *[count(kind).cast("long").alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(listed("plain").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark, with the weights of all."""
    docs, target = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return (resampling.resample(docs, target)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
