"""Languages of a text, as a mixture.

Every word of a text has a likelihood under each language, from counts of its runs
of three letters in labelled documents. Expectation-maximisation finds the shares
of the languages that explain the words best. Sets of one, two and more languages
are tried in the order of those shares, and the set with the best likelihood less
a penalty for each language is the text's; its largest share names the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.words import WordTable, slices, sums_by_run, utf8
from cohort_risk.session import ensure_importable

MOST_EXAMPLES = 20_000
BUCKETS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"

_NO_LETTERS = regex.compile(r"[^\p{L}\n]+")


def runs_of_three(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-letter runs, edges included, and the word that each is in."""
    joined = b"\n".join(words).decode("utf-8", "replace").lower()
    edged = " " + _NO_LETTERS.sub(" ", joined).replace("\n", " \n ") + " "
    signs = np.frombuffer(edged.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    before, middle, after = signs[:-2], signs[1:-1], signs[2:]
    inside = (before != 10) & (middle != 10) & (after != 10) & (middle != 32)
    mixed = before * 0x9E3779B1 + middle * 0x85EBCA77 + after * 0xC2B2AE3D
    word = np.cumsum(signs == 10)[1:-1]
    return ((mixed >> 11) % BUCKETS)[inside], word[inside]


@dataclass
class Model:
    """Log-likelihood of each run of letters under each language."""

    languages: list[str]
    logs: np.ndarray  # (bucket, language)

    def table(self) -> WordTable:
        """Replaces each word by its likelihoods, one after the other, the best being 1."""
        n = len(self.languages)

        def likelihoods(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            buckets, word = runs_of_three(words)
            logs = np.stack([np.bincount(word, self.logs[buckets, i], len(words))
                             for i in range(n)], axis=1)
            has_letters = np.bincount(word, minlength=len(words)) > 0
            logs = logs[has_letters]
            best = logs.max(axis=1, keepdims=True)
            return np.exp(np.maximum(logs - best, -30)).ravel(), has_letters * n

        return WordTable(likelihoods, np.float64)


def fit(examples: DataFrame) -> Model:
    """Learn from ``text`` and ``label``, a language, of a bounded sample.

    Rows without a label or without letters teach nothing. Every language gets the
    same weight whatever its number of examples.
    """
    ensure_importable(examples.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, own in batch.groupby("label"):
                words = Counter(w for t in own["text"] for w in t.split())
                buckets, word = runs_of_three(list(words))
                times = np.array(list(words.values()), float)
                counts = np.bincount(buckets, times[word] if len(word) else None, BUCKETS)
                at = np.nonzero(counts)[0]
                yield pd.DataFrame({"label": language, "bucket": at, "n": counts[at]})

    rows = (examples.filter("label is not null")
            .select(utf8("text").alias("text"), F.col("label").cast("string").alias("label"))
            .mapInPandas(count, "label string, bucket int, n double")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["label"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[rows["bucket"].to_numpy(np.int64),
           rows["label"].map(languages.index).to_numpy(np.int64)] = rows["n"].to_numpy()
    seen = max(1, int((counts.sum(axis=1) > 0).sum()))
    return Model(languages, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * seen)))


def shares(likelihoods: np.ndarray, counts: np.ndarray, start: np.ndarray,
           rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text by expectation-maximisation, and their log-likelihood.

    Languages with share 0 in ``start`` stay out. Texts without words keep ``start``.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    mixed = start
    for _ in range(rounds):
        joint = likelihoods * mixed[text]
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        found = sums_by_run(joint, counts) / np.maximum(counts, 1)[:, None]
        mixed = np.where(counts[:, None] > 0, found, start)
    total = np.log(np.maximum((likelihoods * mixed[text]).sum(axis=1), 1e-300))
    return mixed, sums_by_run(total, counts)


def chosen_shares(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares over the set of languages with the best penalised likelihood.

    No set explains a text better than all languages together, so larger sets are
    tried only for texts where that likelihood outweighs the penalty.
    """
    n = likelihoods.shape[1]
    full, bound = shares(likelihoods, counts, np.full((len(counts), n), 1 / n))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    penalty = np.log(np.maximum(counts, 2))
    best = (rank == 0).astype(float)
    value = shares(likelihoods, counts, best, 0)[1]
    for size in range(2, n + 1):
        open_texts = np.nonzero(bound - (size - 1) * penalty > value)[0]
        if not len(open_texts):
            break
        own = np.repeat(np.isin(np.arange(len(counts)), open_texts), counts)
        start = np.where(rank[open_texts] < size, np.maximum(full[open_texts], 1e-6), 0)
        mixed, log = shares(likelihoods[own], counts[open_texts],
                            start / start.sum(axis=1, keepdims=True))
        log = log - (size - 1) * penalty[open_texts]
        better = log > value[open_texts]
        best[open_texts[better]] = mixed[better]
        value[open_texts[better]] = log[better]
    return best


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its share) and ``languages`` of every whole text.

    ``languages`` maps each language of the chosen set to its share. A text that is null
    or has no letter, and any text if the model knows no language, is ``und`` with score
    0. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    known = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = known.value.languages
        table, n = known.value.table(), len(names)
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for part in slices(texts):
                numbers, counts = table.expand(texts[part]) if n else (np.zeros(0), None)
                counts = counts // n if n else np.zeros(len(texts[part]), np.int64)
                if not counts.any():
                    rows += [(UNKNOWN, 0.0, {})] * len(counts)
                    continue
                best = chosen_shares(numbers.reshape(-1, n), counts)
                for own, words in zip(best, counts):
                    top = int(own.argmax())
                    rows.append((names[top], min(1.0, float(own[top])),
                                 {names[i]: float(own[i]) for i in np.nonzero(own > 1e-6)[0]})
                                if words else (UNKNOWN, 0.0, {}))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [r[0] for r in rows],
                                "score": [r[1] for r in rows], "languages": [r[2] for r in rows]})

    return (docs.select(F.col("doc_id").cast("string"), utf8("text").alias("text"))
            .mapInPandas(read, "doc_id string, lang_pred string, score double, "
                               "languages map<string, double>")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
