"""Byte-level BPE: texts to token ids and back, without a regular expression.

A text is first split into short strings (a word with the blank before it, a
number, punctuation, white space, an English contraction), and pairs of bytes are
merged inside each. What a character does to the split depends on its class, the
characters after it and the string that is open before it. That makes each
character a function from one state to the next. Such functions can be composed in
any grouping, so numpy composes them for many blocks of text at once, finds the
state in which each block starts, and then marks where strings begin.

Merging is remembered per distinct string. Token offsets are kept beside the ids,
so that decoding puts every token straight to its place.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import Remembered, binary_rows, flat, gather, hashes, slices

RANKS = "byte_bpe_multi_50k.tiktoken"

# What a character is to the split. A blank or other white space before a non-space
# ends its run; an apostrophe can open a contraction of one or two letters.
_LETTER, _NUMBER, _OTHER, _SPACE, _LAST_BLANK, _LAST_SPACE, _SHORT, _LONG, _NOTHING = range(9)
# What is open before a character. _ONE and _TWO: a contraction that lacks so many letters.
_CLOSED, _WORD, _DIGITS, _SIGNS, _SPACES, _BLANK, _ONE, _TWO = range(8)
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BLOCK = 256
_SHORT_STRING = 256
_UNKNOWN = 1 << 40

_classes: np.ndarray | None = None
_known: dict[tuple[int, bytes], Remembered] = {}


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state and whether a string begins, by character kind (again, offset by 9, for the first of a text) and state."""
    to = np.zeros((18, 8), dtype=np.uint8)
    begins = np.ones((18, 8), dtype=bool)
    for kind, own in ((_LETTER, _WORD), (_NUMBER, _DIGITS), (_OTHER, _SIGNS), (_SPACE, _SPACES)):
        to[kind] = own
        begins[kind, own] = False
        if kind != _SPACE:
            begins[kind, _BLANK] = False
    to[_LETTER, _ONE], to[_LETTER, _TWO] = _CLOSED, _ONE
    begins[_LETTER, [_ONE, _TWO]] = False
    to[_LAST_BLANK], to[_LAST_SPACE] = _BLANK, _CLOSED
    to[_SHORT], to[_LONG] = _ONE, _TWO
    for kind in (_SHORT, _LONG):
        to[kind, [_SIGNS, _BLANK]] = _SIGNS
        begins[kind, [_SIGNS, _BLANK]] = False
    to[_NOTHING] = np.arange(8)
    to[9:] = to[:9, :1]
    return to, begins


_TO, _BEGINS = _automaton()


def _character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    global _classes
    if _classes is None:
        first = {"L": _LETTER, "N": _NUMBER}
        _classes = np.fromiter((first.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x110000)), dtype=np.uint8)
        _classes[_WHITE_SPACE] = _SPACE
    return _classes


def _kinds(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The kind of each character, given where texts start."""
    kinds = _character_classes()[points]
    following = np.append(kinds[1:], _SPACE)
    following[first[first > 0] - 1] = _SPACE  # the end of a text ends no run of white space early
    last = (kinds == _SPACE) & (following != _SPACE)
    ends = np.zeros(len(points) + 2, dtype=bool)
    ends[first] = ends[len(points) :] = True
    quotes = np.flatnonzero(points == ord("'"))
    padded = np.append(points, [0, 0])
    a = np.where(ends[quotes + 1], 0, padded[quotes + 1])
    b = np.where((a == 0) | ends[np.minimum(quotes + 2, len(points))], 0, padded[np.minimum(quotes + 2, len(points))])
    kinds[last] = np.where(points[last] == 32, _LAST_BLANK, _LAST_SPACE)
    kinds[quotes[np.isin(a, [*map(ord, "stmd")])]] = _SHORT
    pairs = a.astype(np.int64) << 32 | b
    kinds[quotes[np.isin(pairs, [ord(x) << 32 | ord(y) for x, y in ("re", "ve", "ll")])]] = _LONG
    kinds[first] += 9
    return kinds


def string_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where strings begin in the code points of several non-empty texts that start at ``first``."""
    n = len(points)
    kinds = _kinds(points, first)
    blocks = np.append(kinds, np.full(-n % _BLOCK, _NOTHING, dtype=np.uint8)).reshape(-1, _BLOCK).T.astype(np.intp)
    flat_to = _TO.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks.shape[1], 1))
    for row in blocks:
        whole = flat_to[row[:, None] * 8 + whole]
    step = 1
    while step < len(whole):  # composes each block's function with those of all before it
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.append(np.uint8(_CLOSED), whole[:-1, _CLOSED])
    before = np.empty(blocks.shape, dtype=np.uint8)
    for j, row in enumerate(blocks):
        before[j] = state
        state = flat_to[row * 8 + state]
    return np.flatnonzero(_BEGINS[kinds, before.T.ravel()[:n]])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also the merge order."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_pairs(string: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one string: its lowest-ranked pair of neighbours is joined, the first of equals, until none is known."""
    if string in ranks:
        return [ranks[string]]
    return _merge_by_list(string, ranks) if len(string) <= _SHORT_STRING else _merge_by_heap(string, ranks)


def _merge_by_list(string: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Searches all pairs for each merge: the quickest way for a few bytes."""
    parts = [string[i : i + 1] for i in range(len(string))]
    pairs = [ranks.get(string[i : i + 2], _UNKNOWN) for i in range(len(string) - 1)]
    while pairs and (lowest := min(pairs)) < _UNKNOWN:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _UNKNOWN)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _UNKNOWN)
    return [ranks[x] for x in parts]


def _merge_by_heap(string: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps pairs in a heap, so that time stays near proportional to the length."""
    n = len(string)
    end = list(range(1, n + 1)) + [n]
    before = list(range(-1, n))
    heap: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n:
            middle = end[i]
            rank = ranks.get(string[i : end[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, middle, end[middle]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, middle, stop = heapq.heappop(heap)
        if end[i] != middle or end[middle] != stop:
            continue
        end[i], end[middle] = stop, -1
        before[stop] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < n:
        out.append(ranks[string[i : end[i]]])
        i = end[i]
    return out


def remembered_merges(ranks: dict[bytes, int], before: bytes = b"") -> Remembered:
    """``merge_pairs`` of ``before`` and a string, remembered by this Python process under the string's hash."""
    key = hash(frozenset(ranks.items())), before
    if key not in _known:
        _known[key] = Remembered(lambda strings: [np.array(merge_pairs(before + s, ranks), dtype=np.uint32) for s in strings], np.uint32)
    return _known[key]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token ids of each text: doc_id, ids and starts.

    Both are binary: little-endian unsigned 32-bit ids, and the byte of the text at
    which each token starts. A null or empty text has no token. Other columns are dropped.
    """
    ranks = read_ranks(ranks_file or default_ranks())

    def run(batches):
        known, token_sizes = remembered_merges(ranks), _token_sizes(ranks)
        for part in slices(batches):
            column = pc.fill_null(part.column("text").cast(pa.large_string()), "")
            data, texts = flat(column)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
            if not len(points):
                empty = binary_rows(np.zeros(0, dtype="<u4"), np.zeros(part.num_rows + 1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), empty, empty], names=["doc_id", "ids", "starts"])
                continue
            byte = np.flatnonzero((data & 0xC0) != 0x80)
            begins = np.searchsorted(byte, texts[:-1][np.diff(texts) > 0])
            start = byte[string_starts(points, begins)]
            length = np.diff(start, append=len(data))
            at, many = known.find(hashes(data, length), lambda i: data[start[i] : start[i] + length[i]].tobytes())
            ids = gather(known.pool, at, many).astype("<u4")
            first = np.concatenate([[0], np.cumsum(many)])[np.searchsorted(start, texts)]
            sizes = token_sizes[ids]
            starts = np.cumsum(sizes) - sizes - np.repeat(texts[:-1], np.diff(first))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary_rows(ids, first), binary_rows(starts.astype("<u4"), first)], names=["doc_id", "ids", "starts"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, starts binary")


def _token_sizes(ranks: dict[bytes, int]) -> np.ndarray:
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return sizes


def decode(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The bytes of each text that ``encode`` has encoded: doc_id, ids and text_bytes."""
    ranks = read_ranks(ranks_file or default_ranks())

    def run(batches):
        sizes = _token_sizes(ranks)
        tokens = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)
        places = np.cumsum(sizes) - sizes
        for part in slices(batches, "ids"):
            raw, rows = flat(part.column("ids"))
            ids = np.frombuffer(raw.tobytes(), dtype="<u4")
            starts = np.frombuffer(flat(part.column("starts"))[0].tobytes(), dtype="<u4").astype(np.int64)
            length = sizes[ids]
            ends = np.concatenate([[0], np.cumsum(length)])[rows // 4]
            starts = starts + np.repeat(ends[:-1], np.diff(rows // 4))
            data = tokens[np.arange(ends[-1]) + np.repeat(places[ids] - starts, length)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), binary_rows(data, ends)], names=["doc_id", "ids", "text_bytes"])

    return encoded.mapInArrow(run, "doc_id long, ids binary, text_bytes binary")


def round_trip_digests(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 of its ids and of the bytes decoded from them."""
    decoded = decode(encode(documents, ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
