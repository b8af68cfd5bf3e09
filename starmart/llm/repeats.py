"""Remove byte strings that occur more than once, found by sorting suffixes.

Sorting all suffixes of a large corpus at once is out of reach, and needless: two
equal strings can only be found where their surroundings are equal too. Each window
of the wanted length is therefore filed under its anchor, the lowest hash of a
shorter string in it. Equal windows have equal anchors at the same place, so

- an anchor that occurs once rules out all of its windows,
- where all windows around an anchor read the same everywhere, all are repeats,
- and only where they differ are the texts around the anchor compared.

The comparison sorts suffixes in two stages. Those smaller than their successor are
sorted directly. The others follow by a scan over the buckets of first bytes, from
the lowest up: the suffix before a sorted one takes the next free place of its own
bucket. Repeats are then neighbours that have the whole length in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.text import flat, mix, powers, slices

REPEATED_BYTES = 200
ANCHOR_BYTES = 32
#: Bytes that are sorted together, about; strings around one anchor always are.
SORTED_BYTES = 1 << 18
SUFFIXES_AT_ONCE = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_powers = powers(1)
_inverse = powers(1)


def _sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each ``width`` values in a row, by doubling; ``join(a, b, distance)`` may count values twice."""
    size, out = 1, values
    while 2 * size <= width:
        out = join(out[:-size], out[size:], size)
        size *= 2
    rest = width - size
    return join(out[:-rest], out[rest:], rest) if rest else out


def anchors(data: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The windows of ``length`` bytes by anchor: text, first and last start, anchor hash and a hash of all their bytes.

    Starts are positions in ``data``; ``texts`` says where texts start, with the end last.
    """
    global _powers, _inverse
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return (none,) * 5
    gram = _sliding(data + np.uint64(1), ANCHOR_BYTES, lambda a, b, d: a + b * np.uint64(pow(_BASE, d, 1 << 64)))
    gram = mix(gram)
    place = np.uint64((1 << 31) - 1)
    lowest = _sliding(gram & ~place | np.arange(len(gram), dtype=np.uint64), length - ANCHOR_BYTES + 1, lambda a, b, _: np.minimum(a, b))
    at = (lowest & place).astype(np.int64)
    inside = np.zeros(len(at) + 1, dtype=np.int64)
    long = np.diff(texts) >= length
    np.add.at(inside, texts[:-1][long], 1)
    np.add.at(inside, texts[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.flatnonzero(np.diff(at) != 0) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change - 1, [len(at) - 1]])
    # A run of windows may reach beyond its text: windows across two texts do not count.
    text = np.searchsorted(texts, at[first], "right") - 1
    first = np.maximum(first, texts[text])
    last = np.minimum(last, texts[text + 1] - length)
    some = (first <= last) & inside[np.minimum(first, len(inside) - 1)]
    first, last, text = first[some], last[some], text[some]
    if len(_powers) <= len(data):
        _powers, _inverse = powers(len(data) + 1), powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * _powers[: len(data)], dtype=np.uint64)])
    anchor = at[first]
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    around = mix((total[last + length] - total[first]) * _inverse[first] + mix(shape))
    return text, first, last, gram[anchor].view(np.int64), around.view(np.int64)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes from 1 to 254, each string ended by a 0) in the order of their first ``depth`` bytes, or more."""
    n = len(text)
    following = np.append(text[1:], 0)
    # Whether a suffix is smaller than its successor follows from the next byte that differs.
    differs = np.where(text != following, np.arange(n), n - 1)
    decides = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = text[decides] < following[decides]
    direct = np.flatnonzero(smaller)
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    # Buckets of the first two bytes are sorted a few at a time, so that only some suffixes are copied at once.
    pair = text[direct].astype(np.uint16) << np.uint16(8) | padded[direct + 1]
    in_pairs = np.argsort(pair, kind="stable")
    direct, pair = direct[in_pairs], pair[in_pairs]
    ends = np.append(np.flatnonzero(np.diff(pair)) + 1, len(direct))
    windows, start = np.lib.stride_tricks.sliding_window_view(padded, depth), 0
    while start < len(direct):
        fits = np.searchsorted(ends, start + SUFFIXES_AT_ONCE, "right") - 1
        end = int(ends[max(fits, np.searchsorted(ends, start, "right"))])
        strings = np.ascontiguousarray(windows[direct[start:end]]).view(f"S{depth}").ravel()
        direct[start:end] = direct[start:end][np.argsort(strings, kind="stable")]
        start = end
    bucket = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[0].append(np.array([n - 1]))
    order = []
    for c in range(256):
        waiting = [*induced[c], None]
        while waiting:
            wave = waiting.pop(0)
            if wave is None:
                wave = direct[bucket[c] : bucket[c + 1]]
            order.append(wave)
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            own = text[before]
            if (own == c).any():
                waiting.insert(len(waiting) - 1, before[own == c])  # ahead of those sorted directly
            for other in np.unique(own[own > c]):
                induced[other].append(before[own == other])
    return np.concatenate(order)


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, where in it bytes start that occur again in any of the strings, over ``length`` bytes."""
    sizes = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", dtype=np.uint8) + np.uint8(1)
    first = np.cumsum(sizes) - sizes
    order = sort_suffixes(text, length)
    room = np.repeat(first + sizes - 1, sizes) - np.arange(len(text))
    order = order[room[order] >= length]
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for start in range(0, len(same), SUFFIXES_AT_ONCE):
        for at in range(0, length, 8):  # the common prefix of neighbours, some bytes at a time
            on = start + np.flatnonzero(same[start : start + SUFFIXES_AT_ONCE])
            step = min(at, length - 8) + np.arange(8)
            same[on] = (text[order[on][:, None] + step] == text[order[on + 1][:, None] + step]).all(axis=1)
    again = np.zeros(len(text), dtype=bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    return [np.flatnonzero(again[a : a + n]) for a, n in zip(first.tolist(), sizes.tolist(), strict=True)]


def _file_windows(length: int):
    def run(batches):
        for batch in slices(batches):
            data, texts = flat(batch.column("text"))
            text, first, last, anchor, around = anchors(data, texts, length)
            base = texts[text]
            doc = batch.column("doc_id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([doc, *map(pa.array, (first - base, last - base, anchor, around))], names=["doc_id", "first", "last", "anchor", "around"])

    return run


def _cut_out(length: int):
    """The text around each of a document's places: anchor, around and bytes."""

    def run(batches):
        for batch in batches:
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                data = text.encode()
                yield pa.RecordBatch.from_pylist([{"anchor": p["anchor"], "around": p["around"], "bytes": data[p["first"] : p["last"] + length]} for p in places], schema=layout)

    layout = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("bytes", pa.binary())])
    return run


def _sort_around(length: int):
    """The runs of repeated starts in each text around an anchor; the rows of an anchor come together."""

    def found(rows):
        for (_, around, anchor), starts in zip(rows, repeated_starts([r[0] for r in rows], length), strict=True):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist(), strict=True):
                    yield {"anchor": anchor, "around": around, "from": a, "to": b}

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for anchor, around, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORTED_BYTES and anchor != rows[-1][2]:
                    yield pa.RecordBatch.from_pylist(list(found(rows)), schema=layout)
                    rows, size = [], 0
                rows.append((data, around, anchor))
                size += len(data)
        if rows:
            yield pa.RecordBatch.from_pylist(list(found(rows)), schema=layout)

    layout = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])
    return run


def repeated_ranges(documents: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """doc_id, from and to: starts, from the first to the last, of ``length``-byte strings that also start elsewhere."""
    windows = stored(documents.mapInArrow(_file_windows(length), "doc_id long, first long, last long, anchor long, around long"), "windows")
    counts = windows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
    again = stored(windows.join(counts.where("n > 1").select("anchor", "mixed"), "anchor"), "repeated_anchors")
    same = again.where("not mixed").select("doc_id", F.col("first").alias("from"), F.col("last").alias("to"))

    mixed = again.where("mixed")
    place = F.min(F.struct("doc_id", "first", "last")).alias("place")
    kinds = stored(mixed.groupBy("anchor", "around").agg(F.count("*").alias("n"), place), "anchor_surroundings")
    by_text = kinds.select("place.*", "anchor", "around").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "around", "first", "last")).alias("places"))
    around = documents.join(by_text, "doc_id").select("text", "places").mapInArrow(_cut_out(length), "anchor long, around long, bytes binary")
    sorted_ = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_around(length), "anchor long, around long, from long, to long")
    whole = kinds.where("n > 1").select("anchor", "around", F.lit(0).cast("long").alias("from"), F.lit(None).cast("long").alias("to"))
    partly = mixed.join(whole.union(sorted_), ["anchor", "around"])
    return same.union(partly.select("doc_id", F.col("first") + F.col("from"), F.coalesce(F.col("first") + F.col("to"), "last")))


def remove_repeats(documents: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes).

    Every byte covered by a ``length``-byte string that also starts anywhere else, in the same text or another,
    is removed; strings are judged on the input. A null text is empty. There is a row for each row of the input:
    ids may be null or repeated, with the same text or another one.
    """
    documents = documents.select("doc_id", "text")
    if documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _remove(documents, length)
    # Rows that their id does not tell apart are numbered first.
    numbered = stored(documents.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    cut = _remove(numbered.select(F.col("row").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "row")
    return numbered.select("row", "doc_id").join(cut, "row").drop("row")


def _remove(documents: DataFrame, length: int) -> DataFrame:
    """``remove_repeats`` for ids that are unique and not null."""
    ranges = repeated_ranges(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))

    def cut(batches):
        for batch in slices(batches):
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                cover = np.zeros(len(data) + 1, dtype=np.int64)
                for r in found or ():
                    cover[r["from"]] += 1
                    cover[r["to"] + length] -= 1
                gone = np.cumsum(cover)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=layout)

    layout = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return documents.join(ranges, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(documents: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """``remove_repeats`` with SHA-256 of the remaining bytes in their place."""
    return remove_repeats(documents, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
