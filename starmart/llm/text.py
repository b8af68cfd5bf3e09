"""Texts as flat numpy arrays: words, shingles and their hashes without a Python step per word.

Tasks receive Arrow batches. ``slices`` cuts them into pieces of bounded text
so that the temporary arrays stay small however long the batch is; one text is
never cut. ``Words`` finds the words of such a piece and hashes each of them to
64 bits. Equal words always have equal hashes; with ten million distinct words
in one comparison, two different ones collide with a chance of about 1 in 10^5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that end a word: white space only, or every ASCII byte but digits and lower-case letters.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:48] = NOT_ALPHANUMERIC[58:97] = NOT_ALPHANUMERIC[123:128] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(1 << 10)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in pieces of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end as last entry). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def hashes(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string, where strings of these lengths (none is 0) lie one after another in ``data``."""
    global _POWERS
    if not len(length):
        return np.zeros(0, dtype=np.uint64)
    if len(_POWERS) < (longest := int(length.max())):
        _POWERS = powers(2 * longest)
    begins = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(begins, length)
    return mix(np.add.reduceat((data + np.uint64(1)) * _POWERS[place], begins) + length.astype(np.uint64))


class Words:
    """The words of several texts, in order.

    ``start`` and ``length`` place each word in ``data``; the words of text ``i``
    are those from ``first[i]`` to ``first[i + 1]``; ``hash`` identifies a word.
    """

    def __init__(self, column: pa.Array, ends_word: np.ndarray = WHITE_SPACE, lower: bool = True):
        data, self.texts = flat(column)
        self.data = _LOWER[data] if lower else data
        inside = ~ends_word[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        bounds = self.texts[:-1][self.texts[:-1] < len(data)]
        opens[bounds] = inside[bounds]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        ends = bounds[bounds > 0] - 1
        closes[ends] = inside[ends]
        self.start = np.flatnonzero(opens)
        self.length = np.flatnonzero(closes) + 1 - self.start
        self.first = np.searchsorted(self.start, self.texts)
        self.hash = hashes(self.data[inside], self.length)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts) - 1), self.counts())

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.start[i] + self.length[i]].tobytes()

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` words in a row, and where those of each text start.

        A text with fewer words has its whole sequence as its only shingle; one without words has none.
        """
        counts = self.counts()
        made = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(made)])
        out = np.zeros(first[-1], dtype=np.uint64)
        rows = np.full(max(0, len(self.hash) - k + 1), k, dtype=np.uint64)  # of all texts' words, one after another
        for j in range(k if len(rows) else 0):
            rows = mix(rows + self.hash[j : j + len(rows)])
        whole = np.repeat(counts >= k, made)
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], made)
        out[whole] = rows[at[whole]]
        short = np.flatnonzero((counts > 0) & (counts < k))
        size, rows = counts[short], counts[short].astype(np.uint64)
        for j in range(int(size.max()) if len(size) else 0):
            more = size > j
            rows[more] = mix(rows[more] + self.hash[self.first[short[more]] + j])
        out[first[short]] = rows
        return out, first


class Remembered:
    """Results of a costly function of a byte string, kept under the string's 64-bit hash.

    ``make`` turns a list of strings into a list of arrays. The results lie in one
    flat pool. Once more than ``limit`` strings are known, all are forgotten, so
    memory stays bounded whatever the number of distinct strings.
    """

    def __init__(self, make: Callable[[list[bytes]], list[np.ndarray]], dtype: type, limit: int = 1_000_000):
        self.make, self.dtype, self.limit = make, dtype, limit
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(1 << 16, dtype=self.dtype)
        self.used = 0

    def find(self, hashes: np.ndarray, string: Callable[[int], bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Start and length in ``pool`` of the result for each hash; ``string(i)`` gives the i-th string."""
        if len(self.keys) > self.limit:
            self._forget()
        unique, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, unique), max(0, len(self.keys) - 1))
        known = self.keys[at] == unique if len(self.keys) else np.zeros(len(unique), dtype=bool)
        if not known.all():
            new = np.flatnonzero(~known)
            made = self.make([string(i) for i in sample[new]])
            sizes = np.fromiter(map(len, made), dtype=np.int64, count=len(made))
            ends = self.used + np.cumsum(sizes)
            if ends[-1] > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(int(ends[-1]), dtype=self.dtype)])
            self.pool[self.used : ends[-1]] = np.concatenate(made)
            self.used = int(ends[-1])
            put = np.searchsorted(self.keys, unique[new])
            self.keys = np.insert(self.keys, put, unique[new])
            self.start = np.insert(self.start, put, ends - sizes)
            self.length = np.insert(self.length, put, sizes)
            at = np.searchsorted(self.keys, unique)
        return self.start[at][back], self.length[at][back]


def gather(pool: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The pieces ``pool[start : start + length]`` one after another."""
    before = np.cumsum(length) - length
    return pool[np.arange(int(length.sum())) + np.repeat(start - before, length)]


def binary_rows(data: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of ``data[first[i] : first[i + 1]]``."""
    data = np.ascontiguousarray(data)
    offsets = (first * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
