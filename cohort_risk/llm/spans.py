"""Words of many texts as spans of one byte array, and checksums of all spans at once.

The CRC of a message is a sum (by exclusive or) of what each of its bytes gives, which
depends only on the byte and on how many bytes stand behind it, and of a constant for the
length. With both in tables, a checksum is one reduction over a span. Spans longer than
the table are folded block by block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes that the tables reach back; a power of two.
BLOCK = 64


class SpanCrc:
    """Checksums of byte spans, by default the usual CRC-32.

    ``polynomial`` is written with the lowest power in the highest bit. A ``seed`` gives
    the bytes other values first, so that other messages share a checksum.
    """

    def __init__(self, polynomial: int = 0xEDB88320, bits: int = 32, seed: int | None = None) -> None:
        self.dtype = np.dtype(f"u{bits // 8}")
        self.full = self.dtype.type(2**bits - 1)
        one = np.arange(256, dtype=self.dtype)
        for _ in range(8):
            one = np.where(one & 1, one >> 1 ^ self.dtype.type(polynomial), one >> 1)
        rows, started = [one], [self.full]
        for _ in range(BLOCK):
            rows.append(rows[-1] >> 8 ^ one[rows[-1] & 255])
            started.append(started[-1] >> 8 ^ one[started[-1] & 255])
        #: What a byte gives with so many bytes behind it, and the first state after so many bytes.
        self.given = np.stack(rows[:BLOCK])
        self.started = np.array(started, self.dtype)
        order = np.arange(256) if seed is None else np.random.default_rng(seed).permutation(256)
        self.flat = self.given[:, order].ravel()

    def _moved(self, states: np.ndarray) -> np.ndarray:
        """States after another block of zeros."""
        out = np.zeros_like(states)
        for i in range(self.dtype.itemsize):
            out ^= self.given[BLOCK - 1 - i][states >> self.dtype.type(8 * i) & 255]
        return out

    def of(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The checksum of each span of ``data``; no span may be empty."""
        if not len(starts):
            return np.zeros(0, self.dtype)
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1])
        last = np.repeat(ends - 1, lengths)
        last -= at
        behind = last & BLOCK - 1
        at += np.repeat(starts + lengths - ends, lengths)
        entry = behind << 8
        entry |= data[at]
        parts = self.flat[entry]
        if lengths.max() <= BLOCK:
            return np.bitwise_xor.reduceat(parts, ends - lengths) ^ self.started[lengths] ^ self.full
        first = behind == BLOCK - 1
        first[ends - lengths] = True
        parts = np.bitwise_xor.reduceat(parts, np.flatnonzero(first))
        blocks = -(-lengths // BLOCK)
        begin = np.cumsum(blocks) - blocks
        states = parts[begin] ^ self.started[(lengths - 1) % BLOCK + 1]
        going, done = np.flatnonzero(blocks > 1), 1
        while len(going):
            states[going] = self._moved(states[going]) ^ parts[begin[going] + done]
            done += 1
            going = going[blocks[going] > done]
        return states ^ self.full


def byte_classes(classes: dict[int, bytes]) -> np.ndarray:
    """A table of the class of every byte; those not named are of class 0."""
    table = np.zeros(256, np.uint8)
    for number, members in classes.items():
        table[list(members)] = number
    return table


#: Replaces A to Z by a to z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_spans(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    padded = np.zeros(len(in_word) + 2, np.int8)
    padded[1:-1] = in_word
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2] - edges[::2]


def joined_lines(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, a line feed behind each, and where each begins."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.cumsum(sizes) - sizes


def parts_of(texts: Sequence[bytes], breaks: np.ndarray, most: int) -> Iterator[list[bytes]]:
    """Lists of texts of about ``most`` bytes in all; longer texts are cut behind a break.

    ``breaks`` tells of each byte whether a text may be cut behind it.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        while len(text) > most:
            rest = np.frombuffer(text, np.uint8, offset=most)
            looked = (breaks[rest[at:at + most]] for at in range(0, len(rest), most))
            cut = next((most * n + int(found.argmax()) + 1 for n, found in enumerate(looked, 1)
                        if found.any()), None)
            if cut is None:
                break
            yield [text[:cut]]
            text = text[cut:]
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
