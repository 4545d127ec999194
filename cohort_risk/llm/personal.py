"""Personal data in texts: e-mail and IP addresses, card and telephone numbers.

Plain spellings follow fixed patterns, and what these match always stays. A semi-Markov
conditional random field finds other spellings, such as ``name [at] example.com`` or a
number without its country code. It reads the surroundings of every number and at-sign, scores
whole candidate spans by their features, and chooses boundaries and kinds together by
dynamic programming over spans of at most ``MOST_TOKENS`` tokens. What the patterns match
is a fixed part of every path.

The field learns from what the patterns match in a bounded sample of texts, written in
other ways as well, and from numbers that mean something else.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.session import ensure_importable

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
SPANS = "array<struct<kind: string, start: int, end: int, is_plain: boolean>>"

MOST_TEXTS = 20_000
MOST_WINDOWS = 1_500
MOST_TOKENS = 24
#: Characters around a number or at-sign that the field reads.
CONTEXT = 48
FEATURES = 1 << 14
EPOCHS = 6

# Possessive, so that a long run that fails is not tried again from each of its signs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[0-9](?:(?:[^\w\n]|_){0,3}[0-9]){6,}+")
_AT = re.compile(r"[\[({<] ?(?:at|AT|@) ?[\])}>]")
_MARK = re.compile(r"[\[({<] ?(?:at|AT|@|dot|DOT|\.) ?[\])}>]")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(doubled[int(d)])
               for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of what the patterns match, in order."""
    out, last = [], 0
    for sign in re.finditer("@", text):
        # Backwards from the sign, no further than to the last sign or match.
        at, host = sign.start(), _DOMAIN.match(text, sign.start())
        start = at - len(_BEFORE_AT.match(text[last:at][::-1]).group())
        last = sign.end()
        if host and start < at:
            out.append((start, host.end(), EMAIL))
            last = host.end()
    out += [(*m.span(), IP) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group()) if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((*m.span(), CARD))
    if "+" in text:
        out += [(*m.span(), PHONE) for m in _PHONE.finditer(text)
                if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def windows(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Parts of a text, apart from each other, that hold what the field must read."""
    marks = [m.span() for find in (_NUMBER, _MARK) for m in find.finditer(text)]
    out: list[tuple[int, int]] = []
    for start, end in sorted([*marks, *(s[:2] for s in plain)]):
        start, end = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def features(span: str, before: str, after: str) -> list[int]:
    """Places of the features of a whole span and its neighbours; ``before`` and ``after`` are tokens."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    n = len(digits)
    sides = _AT.split(span)
    has_at = len(sides) == 2
    shape = re.sub("[0-9]+", lambda m: str(min(9, len(m.group()))), re.sub("[A-Za-z]+", "a", span))
    named = [
        f"digits {min(n, 20)}", f"groups {min(len(groups), 6)} {min(n, 20) // 3}",
        f"at {len(sides)} {span[-1:].isalpha()} {'.' in sides[-1] or 'dot' in sides[-1]}",
        f"name {has_at and _NAME.sub('a', sides[0].strip())}",
        f"host {has_at and _NAME.sub('a', sides[-1].strip())[:20]}",
        f"card {12 <= n <= 19 and luhn(digits)} {has_at}",
        f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
        f"first {span[0] if not span[0].isalnum() else span[0].isdigit()}",
        f"last {span[-1] if not span[-1].isalnum() else span[-1].isdigit()}",
        f"shape {'at' if has_at else shape}",
        f"signs {''.join(sorted(set(re.sub('[A-Za-z0-9]', '', span))))}",
        f"letters {any(c.isalpha() for c in span)} {has_at}",
        f"before {before.lower() if not before.isdigit() else '0'}", f"joined {before.isalnum()}",
        f"after {after if not after.isalnum() else after.isdigit()}", "any",
    ]
    return [zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in named]


@dataclass
class Lattice:
    """Candidate spans ``(from, to)`` of a window, over the places where any begins or ends.

    ``offsets`` has these places in characters. ``free`` tells whether the text behind each
    may stay outside of all spans, ``fixed`` the kind of a span that every path must take,
    else -1. Span ``i`` has the feature ``at[j]`` if ``having[i, j]`` is above 0.
    """

    offsets: list[int]
    free: list[bool]
    spans: list[tuple[int, int]]
    fixed: list[int]
    at: np.ndarray
    having: np.ndarray

    @classmethod
    def of(cls, text: str, plain: list[tuple[int, int, int]]) -> Lattice:
        tokens = _TOKEN.findall(text)
        starts = np.cumsum([0, *map(len, tokens)]).tolist()
        place = {start: i for i, start in enumerate(starts)}
        free, spans, fixed = [True] * len(tokens), [], []
        for start, end, kind in plain:
            i, j = place[start], place[end]
            if all(free[i:j]):
                spans.append((i, j))
                fixed.append(kind)
                free[i:j] = [False] * (j - i)
        is_digit = [t[0] in "0123456789" for t in tokens]
        may_end = [d or t.isascii() and t.isalpha() for t, d in zip(tokens, is_digit)]
        digits = np.cumsum([0, *(len(t) if d else 0 for t, d in zip(tokens, is_digit))]).tolist()
        marked = {m.start() for m in _MARK.finditer(text)}
        marks = np.cumsum([0, *(start in marked for start in starts[:-1])]).tolist()
        for i, token in enumerate(tokens):
            if not (may_end[i] or token in "(+"):
                continue
            for j in range(i + 1, min(len(tokens), i + MOST_TOKENS) + 1):
                if not free[j - 1] or "\n" in tokens[j - 1]:
                    break
                numeric = is_digit[j - 1] and (is_digit[i] or not may_end[i])
                if may_end[j - 1] and (marks[j] > marks[i] or numeric and digits[j] - digits[i] > 6):
                    spans.append((i, j))
                    fixed.append(-1)
        about = np.array([features(text[starts[i]:starts[j]], tokens[i - 1] if i else "",
                                   tokens[j] if j < len(tokens) else "") for i, j in spans], np.int64)
        at, column = np.unique(about, return_inverse=True)
        having = np.zeros((len(spans), len(at)))
        np.add.at(having, (np.arange(len(spans))[:, None], column.reshape(about.shape)), 1)
        nodes = sorted({0, len(tokens), *(n for span in spans for n in span)})
        number = {n: i for i, n in enumerate(nodes)}
        return cls([starts[n] for n in nodes], [all(free[i:j]) for i, j in zip(nodes, nodes[1:])],
                   [(number[i], number[j]) for i, j in spans], fixed, at, having)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of every kind for each candidate."""
        out = self.having @ weights[:, self.at].T
        for i, kind in enumerate(self.fixed):
            if kind >= 0:
                out[i] = np.where(np.arange(len(KINDS)) == kind, 0, -np.inf)
        return out

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """``(start, end, kind)`` of the spans on the best path."""
        scores = self.scores(weights)
        kinds, tops = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        ending: dict[int, list] = {}
        for (i, j), kind, top in zip(self.spans, kinds, tops):
            ending.setdefault(j, []).append((i, kind, top))
        value, taken = [0.0], [None]
        for j, free in enumerate(self.free, 1):
            best, by = (value[-1], None) if free else (-math.inf, None)
            for i, kind, top in ending.get(j, ()):
                if value[i] + top > best:
                    best, by = value[i] + top, (i, kind)
            value.append(best)
            taken.append(by)
        out, j = [], len(value) - 1
        while j:
            i, kind = taken[j] or (j - 1, None)
            if kind is not None:
                out.append((self.offsets[i], self.offsets[j], kind))
            j = i
        return out[::-1]

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each candidate and kind over all paths."""
        total = np.logaddexp.reduce(scores, axis=1).tolist()
        steps = [(i, i + 1, 0.0) for i, free in enumerate(self.free) if free]
        steps += [(i, j, t) for (i, j), t in zip(self.spans, total)]
        forward, backward = ([-math.inf] * len(self.offsets) for _ in range(2))
        forward[0] = backward[-1] = 0.0
        for i, j, t in sorted(steps, key=lambda s: s[1]):
            forward[j] = _log_sum(forward[j], forward[i] + t)
        for i, j, t in sorted(steps, key=lambda s: -s[0]):
            backward[i] = _log_sum(backward[i], backward[j] + t)
        around = np.array([forward[i] + backward[j] - forward[-1] for i, j in self.spans])
        return np.exp(scores + around[:, None])


def _log_sum(a: float, b: float) -> float:
    low, high = min(a, b), max(a, b)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def respelt(span: str, kind: int, rng: np.random.Generator) -> tuple[str, bool]:
    """Another spelling of personal data, and whether it still is personal data."""
    pick = lambda *options: options[int(rng.integers(len(options)))]
    if kind == EMAIL:
        name, host = span.split("@")
        host = host.replace(".", pick(".", ".", "[dot]", " (dot) ", " dot "))
        return name + pick("[at]", "(at)", " [at] ", " (at) ", " {at} ") + host, True
    digits = _NOT_DIGIT.sub("", span)
    if kind == IP:
        parts = span.split(".")
        if wrong := bool(rng.integers(3) == 0):
            parts[int(rng.integers(4))] = str(rng.integers(256, 999))
        return pick("[.]", "(.)", "[dot]").join(parts), not wrong
    if kind == CARD:
        if wrong := bool(rng.integers(2)):
            digits = digits[:-1] + str((int(digits[-1]) + int(rng.integers(1, 10))) % 10)
        if wrong and rng.integers(2):
            return digits, False
        return pick(".", "/", " - ", "_").join(re.findall(".{1,4}", digits)), not wrong
    area, rest = digits[-10:-7], (digits[-7:-4], digits[-4:])
    return pick("(" + area + ") " + "-".join(rest), "-".join((area, *rest)), ".".join((area, *rest)),
                "00" + digits[:-10] + " " + " ".join((area, *rest)), "0" + area + "/" + "".join(rest)), True


def other_number(rng: np.random.Generator) -> str:
    """Numbers that are no personal data: dates, amounts, versions, keys."""
    n = lambda low, high: int(rng.integers(low, high))
    return (lambda: f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02} {n(0, 24):02}:{n(0, 60):02}",
            lambda: f"{n(1, 29):02}.{n(1, 13):02}.{n(1900, 2100)} {n(0, 24):02}:{n(0, 60):02}",
            lambda: f"{n(1, 999)},{n(0, 1000):03},{n(0, 1000):03}.{n(0, 100):02}",
            lambda: f"{n(1900, 2100)}-{n(1900, 2100)}", lambda: str(n(10**6, 10**18)),
            lambda: " ".join(str(n(0, 1000)) for _ in range(n(3, 9))),
            lambda: f"{n(0, 10)}.{n(0, 10**9)}, {n(0, 10)}.{n(0, 10**9)}",
            lambda: f"978-{n(0, 10)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 10)}")[n(0, 8)]()


def learn(found: list[tuple[str, int, int, int]], seed: int = 5) -> np.ndarray:
    """Weights by kind and feature, from ``(window, start, end, kind)``; kind -1 is no personal data.

    Every span is read three times in other spellings, and once replaced by another number.
    Steps follow the gradient of the likelihood of the right path, scaled for each weight.
    """
    rng, known = np.random.default_rng(seed), []
    for text, start, end, kind in found:
        spellings = [(text[start:end], False)] if kind < 0 else [
            *(respelt(text[start:end], kind, rng) for _ in range(3)), (other_number(rng), False)]
        for span, right in spellings:
            new = text[:start] + span + text[end:]
            lattice = Lattice.of(new, [])
            ends = [(lattice.offsets[i], lattice.offsets[j]) for i, j in lattice.spans]
            gold = np.zeros((len(ends), len(KINDS)))
            if right and (start, start + len(span)) in ends:
                gold[ends.index((start, start + len(span))), kind] = 1
            if ends and gold.any() == right:
                known.append((lattice, gold))
    weights = np.zeros((len(KINDS), FEATURES))
    steep = np.full(weights.shape, 1e-3)
    for _ in range(EPOCHS):
        for n in rng.permutation(len(known)):
            lattice, gold = known[n]
            slope = gold - lattice.chances(lattice.scores(weights))
            own = slope.T @ lattice.having
            steep[:, lattice.at] += own ** 2
            weights[:, lattice.at] += 0.3 * own / np.sqrt(steep[:, lattice.at])
    # Without examples, nothing is found beyond the patterns.
    return weights if known else weights - 1


def fit(texts: DataFrame) -> np.ndarray:
    """The field's weights, from at most ``MOST_WINDOWS`` windows of a bounded sample of ``text``."""
    ensure_importable(texts.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain = plain_spans(text)
                for start, end in windows(text, plain):
                    own = [s for s in plain if start <= s[0] < end]
                    # One span a window, so that the rest of it is known to be none.
                    a, b, kind = own[0] if own else (start, start, -1)
                    if len(own) < 2 and end - start < 8 * CONTEXT:
                        rows.append((text[start:end], a - start, b - start, kind))
            yield pd.DataFrame(rows, columns=["window", "start", "end", "kind"])

    found = (texts.select(F.col("text").cast("string").alias("text")).filter("text is not null")
             .mapInPandas(read, "window string, start int, end int, kind int")
             .orderBy(F.xxhash64("window", "start"), "window", "start").limit(MOST_WINDOWS))
    return learn([tuple(r) for r in found.collect()])


def all_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """``(start, end, kind, is_plain)`` of all personal data in a text, in order."""
    plain = plain_spans(text)
    out = {(*s, True) for s in plain}
    for start, end in windows(text, plain):
        own = [(a - start, b - start, k) for a, b, k in plain if start <= a < end]
        out |= {(a + start, b + start, k, (a, b, k) in own)
                for a, b, k in Lattice.of(text[start:end], own).best(weights)}
    return sorted(out, key=lambda s: (s[0], s[2], s[1]))


def find_personal(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans``, the personal data in every whole text.

    A span has ``kind``, ``start`` and ``end`` (in characters, the end not included) and
    ``is_plain``, whether a pattern matches it. A null text is empty and has no spans.
    Every row gets its own, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    model = spark.sparkContext.broadcast(weights)

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b, "is_plain": plain}
                           for a, b, k, plain in all_spans(text, model.value)] for text in texts])

    return docs.select("doc_id", found(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("spans"))
