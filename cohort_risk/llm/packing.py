"""Packing documents into training sequences of a fixed length.

Every task reads its documents once and keeps a fixed number of windows open. A
document longer than a window first fills whole windows of its own; what remains
goes whole into the open window that it fits best. When none fits, the fullest
window is closed: if it still lacks more than ``max_gap`` tokens, the head of the
document tops it up. The windows left open at the end of the tasks are gathered
in groups of tasks, placed again largest first, and joined up, so that only one
sequence of a group may be short.

Memory of a task is its open windows and one Arrow batch; no task sees more than
the leftovers of ``TASKS_PER_MERGE`` tasks in the second step.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.llm.words import WordTable, end_to_end, slices, utf8
from cohort_risk.session import ensure_importable, run_path

END_ID = 1
OPEN_WINDOWS = 32
MAX_GAP = 16
TASKS_PER_MERGE = 64
#: Words whose ids a worker process remembers, at about 150 bytes each.
TOKENIZED_WORDS = 400_000
#: Parts of words whose ids it remembers besides, at about 170 bytes each. Frequent ones are
#: soon back when all are forgotten, and rare ones are hardly met again.
MOST_PIECES = 100_000
#: Stands between the ids of two words.
BETWEEN = 0xFFFFFFFF

#: ``doc_id`` goes through pandas as text, since a null would turn its column into doubles.
PIECE_SCHEMA = ("doc_id string, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


_TOKENIZERS: dict[str, WordTable] = {}


def split_pattern(definition: str) -> str | None:
    """The pattern of a tokenizer that encodes each of its matches in a text by itself."""
    steps = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return None
    first, last = steps
    alone = (first["behavior"] == "Removed" and first["invert"]
             and not last["use_regex"] and not last["add_prefix_space"])
    return first["pattern"].get("Regex") if alone else None


class Pieces(dict):
    """Token ids of what a tokenizer's split pattern matches, each encoded once.

    Words that differ in case or punctuation share pieces, and a piece goes straight to
    the tokenizer's merges. The ids are kept as bytes, which take less memory than numbers.
    """

    SPACE = np.uint32(BETWEEN).tobytes()

    def __init__(self, tokenizer, pattern: str) -> None:
        import regex
        from tokenizers import pre_tokenizers

        super().__init__({" ": self.SPACE})
        self.find, self.merge = regex.compile(f" |{pattern}").findall, tokenizer.model.tokenize
        self.normalized = tokenizer.normalizer.normalize_str
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        # Visible ASCII signs stand for their own bytes.
        spelt = piece if piece.isascii() and piece.isprintable() else (
            self.as_bytes.pre_tokenize_str(piece)[0][0])
        ids = self[piece] = array("I", [t.id for t in self.merge(spelt)]).tobytes()
        return ids

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of all words in one array, and how many each has.

        Gives nothing if a word has to go through the whole tokenizer.
        """
        if len(self) > MOST_PIECES:
            self.clear()
            self[" "] = self.SPACE
        text = " ".join(words)
        if len(text.split()) != len(words) or any(name in text for name in self.added):
            return None
        found = map(self.__getitem__, self.find(self.normalized(text)))
        ids = np.frombuffer(b"".join(found), np.uint32)
        ends = np.flatnonzero(ids == BETWEEN)
        return ids[ids != BETWEEN], np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1


def tokenizer_for(definition: str) -> WordTable:
    """Token ids of texts, each distinct word encoded once; one table per worker process.

    Only for tokenizers that drop white space, so that the ids of a text are those
    of its words in a row.
    """
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _TOKENIZERS:
        # Spark runs a task on every core, so threads of the tokenizer's own only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer, pattern = Tokenizer.from_str(definition), split_pattern(definition)
        pieces = Pieces(tokenizer, pattern) if pattern and tokenizer.normalizer else None

        def encoded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            texts = [w.decode("utf-8", "replace") for w in words]
            found = pieces.encode(texts) if pieces is not None else None
            return found or end_to_end([e.ids for e in tokenizer.encode_batch_fast(
                texts, add_special_tokens=False)])

        _TOKENIZERS[key] = WordTable(encoded, np.uint32, most=TOKENIZED_WORDS)
    return _TOKENIZERS[key]


class Packer:
    """A bounded set of open windows.

    A piece is (doc_id, start, ids, doc_tokens). ``add`` returns the windows that
    it closes, each a list of pieces.
    """

    def __init__(self, window: int, most_open: int | None, max_gap: int) -> None:
        self.window, self.most_open, self.max_gap = window, most_open, max_gap
        self.free: list[tuple[int, int]] = []  # (free tokens, window number), ascending
        self.held: dict[int, list] = {}
        self.made = 0

    def _put(self, number: int, free: int, pieces: list) -> list[list]:
        self.held.setdefault(number, []).extend(pieces)
        free -= sum(len(p[2]) for p in pieces)
        if free == 0:
            return [self.held.pop(number)]
        bisect.insort(self.free, (free, number))
        return []

    def add(self, pieces: list) -> list[list]:
        """Place pieces that stay together: a document's remainder, or a whole window."""
        size = sum(len(p[2]) for p in pieces)
        at = bisect.bisect_left(self.free, (size, -1))
        if at < len(self.free):
            free, number = self.free.pop(at)
            return self._put(number, free, pieces)
        closed = []
        if self.most_open is not None and len(self.free) >= self.most_open:
            free, number = self.free.pop(0)
            full = self.held.pop(number)
            if free > self.max_gap and len(pieces) == 1:
                doc, start, ids, total = pieces[0]
                full.append((doc, start, ids[:free], total))
                pieces = [(doc, start + free, ids[free:], total)]
            closed.append(full)
        self.made += 1
        return closed + self._put(self.made, self.window, pieces)

    def add_document(self, doc_id, ids: np.ndarray) -> list[list]:
        closed, whole = [], len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            closed.append([(doc_id, start, ids[start:start + self.window], len(ids))])
        if whole < len(ids):
            closed += self.add([(doc_id, whole, ids[whole:].copy(), len(ids))])
        return closed

    def leave(self) -> list[list]:
        """The windows still open, fullest first."""
        left = [self.held[number] for _, number in self.free]
        self.free, self.held = [], {}
        return left


def joined(windows: list[list], window: int) -> Iterator[list]:
    """Lay windows end to end and cut at every full length; the last may be short."""
    now: list = []
    room = window
    for doc, start, ids, total in (piece for w in windows for piece in w):
        while len(ids):
            now.append((doc, start, ids[:room], total))
            start, ids, room = start + len(now[-1][2]), ids[room:], room - len(now[-1][2])
            if room == 0:
                yield now
                now, room = [], window
    if now:
        yield now


def _rows(windows: list[tuple[int, list]]) -> pd.DataFrame:
    rows = []
    for number, pieces in windows:
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
            offset += len(ids)
    return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens",
                                       "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = END_ID,
         open_windows: int = OPEN_WINDOWS, max_gap: int = MAX_GAP) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every token of every document once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is
    the ids of its text and then ``end_id``, so a null or empty text is one token.
    Rows that repeat a ``doc_id`` are packed as documents of their own. An empty
    table gives no rows.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in its sequence). The first
    step writes its pieces once under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_for(definition.value)
        packer = Packer(window, open_windows, max_gap)
        task = TaskContext.get().partitionId()
        made = task << 32
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].tolist()
            for part in slices(texts):
                ids, counts = tokenizer.expand(texts[part])
                ends = np.cumsum(counts)
                closed = []
                for key, end, count in zip(keys[part], ends, counts):
                    closed += packer.add_document(key, np.append(ids[end - count:end],
                                                                 np.uint32(end_id)))
                yield _rows(list(enumerate(closed, made))).assign(task=task, is_open=False)
                made += len(closed)
        yield _rows(list(enumerate(packer.leave(), made))).assign(task=task, is_open=True)

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        group = int(left["task"].iloc[0]) // TASKS_PER_MERGE
        windows = [
            [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4"), r.doc_tokens)
             for r in own.itertuples()]
            for _, own in left.sort_values(["sequence_id", "offset"]).groupby("sequence_id")]
        windows.sort(key=lambda w: -sum(len(p[2]) for p in w))
        packer = Packer(window, None, max_gap)
        closed = [full for w in windows for full in packer.add(w)]
        rest = packer.leave()
        near = sum(window - sum(len(p[2]) for p in w) <= max_gap for w in rest)
        closed += rest[:near] + list(joined(rest[near:], window))
        return _rows(list(enumerate(closed, ((1 << 30) + group) << 32)))

    path = run_path(spark, "packing")
    (docs.select(F.col("doc_id").cast("string"), utf8("text").alias("text"))
     .mapInPandas(place, f"{PIECE_SCHEMA}, task int, is_open boolean")
     .write.partitionBy("is_open").parquet(path))
    placed = spark.read.schema(f"{PIECE_SCHEMA}, task int, is_open boolean").parquet(path)
    columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    left = placed.filter("is_open").select(*columns, "task")
    merged = (left.groupBy(F.floor(F.col("task") / TASKS_PER_MERGE).alias("tasks"))
              .applyInPandas(merge, PIECE_SCHEMA))
    return (placed.filter("not is_open").select(*columns).unionByName(merged)
            .withColumn("doc_id", F.col("doc_id").cast("long")))
