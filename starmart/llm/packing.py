"""Pack tokenised documents into as few fixed-size training sequences as possible.

Bin packing needs only how many pieces there are of each length, and there are
at most ``capacity`` lengths. So tasks tokenise the documents and count lengths,
the driver plans on that small histogram, and tasks then look up each piece's
place in the plan. The plan stays small because it speaks of runs of equal
pieces, not of single ones.

The planner first applies Martello and Toth's dominance reduction: a set holding
the longest piece is fixed for good if it is provably at least as good as any
other set with that piece. What remains is packed best fit, longest first.
"""

from __future__ import annotations

import bisect
import os
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.text import Remembered, Words, gather, slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECES}, sequence_id long, offset long"
_tokenizers: dict[str, Remembered] = {}


class Placement(NamedTuple):
    """``count`` pieces of one length, from rank ``rank`` on, put ``each`` to a sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Sequences for ``counts[length]`` pieces of each length; none is longer than ``capacity``."""
    left = {k: n for k, n in counts.items() if n}
    lengths = sorted(left)
    ranks = dict.fromkeys(lengths, 0)
    plan: list[Placement] = []
    sequences = 0

    def put(length: int, n: int, first: int, each: int, offset: int) -> None:
        plan.append(Placement(length, ranks[length], n, first, each, offset))
        ranks[length] += n
        left[length] -= n
        if not left[length]:
            lengths.pop(bisect.bisect_left(lengths, length))

    def fix(longest: int, partner: int | None) -> None:
        """As many equal sequences of these pieces as there are."""
        nonlocal sequences
        n = left[longest]
        if partner == longest:
            n //= 2
            put(longest, 2 * n, sequences, 2, 0)
        else:
            n = min(n, left[partner]) if partner else n
            put(longest, n, sequences, 1, 0)
            if partner:
                put(partner, n, sequences, 1, longest)
        sequences += n

    # Two pieces that fill a sequence: whatever else could join the longer one fits in the shorter one's place.
    for length in [x for x in lengths if 2 * x >= capacity]:
        rest = capacity - length
        if not rest:
            fix(length, None)
        elif left.get(rest) and left[length] >= (2 if rest == length else 1):
            fix(length, rest)
    # The longest piece can take no other, or only one: then the longest that fits is the best company.
    while lengths:
        longest, smallest = lengths[-1], lengths[0]
        if longest + smallest > capacity or sum(left.values()) == 1:
            fix(longest, None)
            continue
        second = smallest if left[smallest] > 1 + (smallest == longest) else next((x for x in lengths[1:] if x != longest or left[x] > 1), None)
        if second is not None and longest + smallest + second <= capacity:
            break
        partner = lengths[bisect.bisect_right(lengths, capacity - longest) - 1]
        if partner == longest and left[longest] == 1:
            partner = lengths[-2]
        fix(longest, partner)

    # Best fit on the rest. ``room`` lists the free lengths of open sequences, ``open_`` their runs.
    room: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}

    def keep(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in open_:
                bisect.insort(room, free)
            open_.setdefault(free, []).append((first, n))

    for length in reversed(list(lengths)):
        while n := left[length]:
            at = bisect.bisect_left(room, length)
            if at == len(room):
                new = -(-n // (capacity // length))
                keep(capacity, sequences, new)
                sequences += new
                at = len(room) - 1
            free = room[at]
            first, many = open_[free].pop()
            if not open_[free]:
                del open_[free]
                room.pop(at)
            each = free // length
            full = min(many, n // each)
            if full:
                put(length, full * each, first, each, capacity - free)
                keep(free - each * length, first, full)
            else:
                put(length, n, first, n, capacity - free)
                keep(free - n * length, first, 1)
                full = 1
            keep(free, first + full, many - full)
    return plan


def _token_ids(tokenizer: str) -> Remembered:
    """The ids of white-space separated strings; no token and no normalisation reaches across white space."""
    if tokenizer not in _tokenizers:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        model = Tokenizer.from_str(tokenizer)
        model.encode_special_tokens = True

        def encode(strings: list[bytes]) -> list[np.ndarray]:
            found = model.encode_batch_fast([s.decode() for s in strings], add_special_tokens=False)
            return [np.array(x.ids, dtype=np.uint32) for x in found]

        _tokenizers[tokenizer] = Remembered(encode, np.uint32)
    return _tokenizers[tokenizer]


def token_pieces(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's tokens and an end mark, cut every ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    A null or empty text is the end mark alone. Rows that repeat a doc_id are documents of their own.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()

    def cut(batches):
        known = _token_ids(tokenizer)
        for part in slices(batches):
            words = Words(part.column("text"), lower=False)
            start, length = known.find(words.hash, words.word)
            ids = gather(known.pool, start, length)
            ends = np.concatenate([[0], np.cumsum(length)])[words.first]
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, at in enumerate(range(0, len(own), capacity)):
                    some = own[at : at + capacity]
                    rows.append((doc, piece, at, len(some), zlib.crc32(some)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None) -> DataFrame:
    """Place every piece of every document: the columns of ``token_pieces``, sequence_id and offset.

    ``documents`` needs doc_id and text; other columns are ignored. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, capacity, tokenizer_file), "token_pieces")
    plan = plan_sequences({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    # Rank the pieces of one length: within a bucket by sorting, and between buckets by their sizes.
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank"))

    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, 6)

    def place(batches):
        lengths, ranks, _, sequence, each, offset = table.T
        runs = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.zeros(len(rank), dtype=np.int64)
            for x in np.unique(length):
                own = length == x
                a, b = runs[x], runs[x + 1]
                at[own] = a + np.searchsorted(ranks[a:b], rank[own], "right") - 1
            step = rank - ranks[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + step // each[at]), pa.array(offset[at] + step % each[at] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, _PLACED)
