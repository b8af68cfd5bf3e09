"""Near-duplicate documents by a size-aware Jaccard join of their word n-grams.

Two sets that are alike enough share most of their elements. A small set has few
subsets of the size that a partner must share, so all of them are listed, and
partners meet at an equal subset. For a large set that list would explode. It is
cut by a hash into more parts than a partner can differ in, so partners meet at an
equal part; those who meet are then compared through inverted lists, which
give all overlaps of a set in one scan. The boundary lies where listing subsets
starts to cost more than scanning lists.

Strangers meet, too, where a part is small or a line is common. So each set has a
sketch, one bit per place that tells whether an odd number of its elements fall there.
The bits in which two sketches differ are never more than the elements in which the
sets differ, so most strangers are told apart by them and no partners are. Those who
are not told apart are tied, and the components of these ties are closed worlds in
which all links lie. Large worlds are compared in blocks. Results are links to the
first document of a group, so their number grows with the documents and not with pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, labels
from starmart.llm.packed import PACKED, dealt, pack, unpack
from starmart.llm.packed import buckets as in_buckets
from starmart.llm.tables import stored
from starmart.llm.text import SLICE_BYTES, Words, binary_rows, mix, slices

#: The sizes that share one way of cutting into parts span this ratio.
LEVEL_RATIO = 1.3
#: N-grams of a world, about, beyond which it is compared in blocks.
BLOCK_GRAMS = 400_000


class Similarity:
    """The least Jaccard similarity in percent, and what follows from it for sets of given sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        self.small = max(n for n in range(1, 200) if self.subsets(n) <= n + self.parts(self.level(n)))

    def holds(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)

    def may_hold(self, differ: int, a: int, b: int) -> bool:
        """Whether sets of these sizes that differ in at least so many elements can be partners."""
        return (100 + self.percent) * differ <= (100 - self.percent) * (a + b)

    def missing(self, n: int) -> int:
        """The most elements of a set of size ``n`` that a partner can lack."""
        return n * (100 - self.percent) // 100

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, j) for j in range(self.missing(n) + 1))

    def level(self, n: int) -> int:
        return int(math.log(n) / math.log(LEVEL_RATIO) + 1e-9)

    def starts(self, level: int) -> int:
        """The smallest size of a level."""
        n = math.floor(LEVEL_RATIO**level)
        while self.level(n) < level:
            n += 1
        return n

    def parts(self, level: int) -> int:
        """One more than the elements in which two partners of this level can differ, and a few that may be empty."""
        differ = 2 * (self.starts(level + 1) - 1) * (100 - self.percent) // (100 + self.percent)
        return differ + 1 + self.empty(differ + 1)

    @staticmethod
    def empty(parts: int) -> int:
        return parts // 12

    def levels(self, n: int) -> list[int]:
        """The level of a size, and the next one if a larger partner can lie there."""
        own = self.level(n)
        return [own, own + 1] if 100 * n >= self.percent * self.starts(own + 1) else [own]


def gram_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, and where each set starts."""
    grams, first = words.shingles(k)
    sets = [np.unique(grams[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def _subset_keys(grams: np.ndarray, like: Similarity) -> np.ndarray:
    """A hash of every subset that a partner may share and that is at most as large as a small set."""
    n, each = len(grams), mix(grams)
    whole = each.sum(dtype=np.uint64)
    keys = []
    for j in range(max(0, n - like.small), like.missing(n) + 1):
        left_out = np.array(list(combinations(range(n), j)), dtype=np.int64).reshape(math.comb(n, j), j)
        keys.append(mix(whole - each[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(n - j)))
    return np.concatenate(keys)


def _part_keys(grams: np.ndarray, owner: np.ndarray, parts: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each part of the sets, and its owner. Sets lie in a row; ``parts`` and ``level`` are per owner.

    Partners have more equal parts than may be empty. Empty ones have no key, since they would tie strangers. A set
    with too many is cut again by another hash, until it has few enough; of two partners, the one that
    needs fewer cuts then shares a part that is not empty with the other.
    """
    keys, owners, allowed = [], [], parts // 13
    for attempt in range(1, 1000):
        spread = mix(grams + np.uint64(attempt))
        place = np.concatenate([[0], np.cumsum(parts)])
        part = place[owner] + (spread % parts[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ordered = part[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        sums = np.add.reduceat(mix(spread[order]), starts)
        at = ordered[starts]
        own = owner[order[starts]]
        keys.append(mix(sums + mix((at - place[own]).astype(np.uint64) + (level[own].astype(np.uint64) << np.uint64(40)))))
        owners.append(own)
        lacking = np.bincount(own, minlength=len(parts)) < parts - allowed
        again = lacking[owner]
        if not again.any():
            break
        grams, owner = grams[again], owner[again]
        parts = np.where(lacking, parts, 0)
    else:
        raise RuntimeError("a set could not be cut into parts of which few enough are empty")
    return np.concatenate(keys), np.concatenate(owners)


def _sketches(grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each set, which places an odd number of its elements fall on. There are at least as many places as elements, a power of two."""
    places = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(places)])
    spread = (mix(grams ^ np.uint64(0xA0761D6478BD642F)) & np.uint64(0x7FFFFFFF)).astype(np.int64)
    at = np.repeat(first[:-1], sizes) + (spread & np.repeat(places - 1, sizes))
    odd = (np.bincount(at, minlength=first[-1]) & 1).astype(np.uint8)
    return binary_rows(np.packbits(odd, bitorder="little"), first // 8)


def _meeting_points(k: int, like: Similarity):
    """doc_id, n_shingles, set_hash, sketch and keys (64-bit integers, binary) of each document."""

    def run(batches):
        for batch in slices(batches):
            grams, first = gram_sets(Words(batch.column("text")), k)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            some = np.flatnonzero(sizes)
            set_hash = np.zeros(len(sizes), dtype=np.uint64)
            if len(some):
                set_hash[some] = np.add.reduceat(mix(grams), first[some])
            keys, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
            for i in np.flatnonzero((sizes > 0) & (sizes * like.percent <= 100 * like.small)):
                keys.append(_subset_keys(grams[first[i] : first[i + 1]], like))
                owners.append(np.full(len(keys[-1]), i))
            levels = [like.levels(int(n)) if n > like.small else [] for n in sizes]
            for which in range(2):
                level = np.array([x[which] if len(x) > which else -1 for x in levels])
                on = (level >= 0)[owner]
                if on.any():
                    parts = np.array([like.parts(x) if x >= 0 else 0 for x in level.tolist()])
                    made = _part_keys(grams[on], owner[on], parts, level)
                    keys.append(made[0])
                    owners.append(made[1])
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(owners, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))])
            values = binary_rows(keys[order], ends)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(set_hash.view(np.int64)), _sketches(grams, sizes), values], names=["doc_id", "n_shingles", "set_hash", "sketch", "keys"])

    return run


_POINT = (6, 8)  # bytes of the key (the bucket has some more bits of it) and of the document


def _dealt_points(buckets: int):
    """The meeting points of each document, dealt out by their keys. Of equal sets in a batch only the first one has any."""

    def run(batches):
        for batch in batches:
            _, new = np.unique(np.stack([batch.column(c).to_numpy() for c in ("n_shingles", "set_hash")]), axis=1, return_index=True)
            for some in slices([batch.take(pa.array(np.sort(new)))], "keys", 4 * SLICE_BYTES):
                keys = [np.frombuffer(k, dtype=np.uint64) for k in some.column("keys").to_pylist()]
                doc = np.repeat(some.column("doc_id").to_numpy(), [len(k) for k in keys])
                key = np.concatenate([*keys, np.zeros(0, dtype=np.uint64)])
                yield pack(((key & np.uint64(0xFFFF)) % np.uint64(buckets)).astype(np.int32), list(zip((key >> np.uint64(16), doc), _POINT, strict=True)))

    return run


def _meetings(batches):
    """The documents at each meeting point that has several. The same documents meet at many points, which have one name then."""
    for rows in in_buckets(batches):
        key, doc = unpack(rows, _POINT)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        new = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[: len(key)]
        key, doc = key[new], doc[new]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        size = np.diff(np.append(starts, len(key)))
        name = mix(np.add.reduceat(mix(doc.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)), starts) + size.astype(np.uint64))
        used = np.zeros(len(starts), dtype=bool)
        used[np.unique(name, return_index=True)[1]] = True
        of = np.repeat(used & (size > 1), size)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, size)[of].view(np.int64)), pa.array(doc[of])], names=["meeting", "doc_id"])


def _differ(a: int, b: int, places: int, others: int) -> int:
    """In how many places two sketches differ, at least. The longer one is folded to the length of the other."""
    while places > others:
        places //= 2
        a = (a >> places) ^ (a & ((1 << places) - 1))
    while others > places:
        others //= 2
        b = (b >> others) ^ (b & ((1 << others) - 1))
    return (a ^ b).bit_count()


def _near(like: Similarity):
    """Ties between documents that meet and that their sketches do not tell apart.

    Those tied already are not compared with each other, so a group of near copies takes about one comparison for each.
    """

    def ties(rows: list[tuple]) -> list[tuple[int, int]]:
        out, left = [], rows
        while left:
            reached, left = [left[0]], left[1:]
            while reached and left:
                doc, n, places, sketch = reached.pop()
                others = []
                for row in left:
                    if like.may_hold(abs(n - row[1]), n, row[1]) and like.may_hold(_differ(sketch, row[3], places, row[2]), n, row[1]):
                        out.append((row[0], doc))
                        reached.append(row)
                    else:
                        others.append(row)
                left = others
        return out

    def run(batches):
        meeting, rows = None, []
        for batch in batches:
            found = []
            for now, doc, n, sketch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != meeting:
                    found += ties(rows)
                    meeting, rows = now, []
                rows.append((doc, n, 8 * len(sketch), int.from_bytes(sketch, "little")))
            yield _pairs(found)
        yield _pairs(ties(rows))

    return run


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(2)], names=["a", "b"])


def scan_lists(grams: np.ndarray, first: np.ndarray, like: Similarity) -> np.ndarray:
    """The first set connected to each set by links, all of which are found through inverted lists."""
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    _, token = np.unique(grams, return_inverse=True)
    often = np.bincount(token)
    order = np.argsort(token, kind="stable")
    lists = owner[order]
    begin = np.cumsum(often) - often
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for i in range(n):
        own = token[first[i] : first[i + 1]]
        own = own[often[own] > 1]
        length = often[own]
        if not len(own):
            continue
        at = np.arange(int(length.sum())) + np.repeat(begin[own] - (np.cumsum(length) - length), length)
        shared = np.bincount(lists[at], minlength=n)
        found = np.flatnonzero(like.holds(shared[: i + 1], sizes[: i + 1], sizes[i]))
        left.append(found)
        right.append(np.full(len(found), i))
    return labels(n, np.concatenate(left), np.concatenate(right))


def _compare_worlds(k: int, like: Similarity):
    """Links within each run of rows with one world and block, as doc_id and the first document connected to it."""

    def links(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        sets = [gram_sets(Words(pa.array([texts[i]], pa.large_string())), k)[0] for i in order]
        first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        root = scan_lists(np.concatenate(sets), first, like)
        own = np.array(ids, dtype=np.int64)[order]
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], names=["a", "b"])

    def run(batches):
        key, ids, texts = None, [], []
        for batch in batches:
            for *now, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key:
                    if len(ids) > 1:
                        yield links(ids, texts)
                    key, ids, texts = now, [], []
                ids.append(doc)
                texts.append(text)
        if len(ids) > 1:
            yield links(ids, texts)

    return run


def join_near_duplicates(documents: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Two documents link if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Words are separated by white space, and A-Z count as a-z. A document with fewer words is one
    shingle; one without words, or with a null text, has none and links with nothing, and neither does one
    with a null id. Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    like = Similarity(percent)
    documents = documents.select("doc_id", "text")
    sets = stored(documents.mapInArrow(_meeting_points(shingle_words, like), "doc_id long, n_shingles long, set_hash long, sketch binary, keys binary"), "gram_sets")
    some = sets.where("n_shingles > 0 and doc_id is not null")

    # Equal sets are links already, and one of them stands for all.
    firsts = some.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first"))
    known = stored(some.select("doc_id", "n_shingles", "set_hash", "sketch").join(firsts, ["n_shingles", "set_hash"]).drop("set_hash"), "sketches")
    equal = known.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    groups = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = some.select("doc_id", "n_shingles", "set_hash", "keys").mapInArrow(_dealt_points(16 * groups), PACKED)
    meetings = dealt(points, groups).mapInArrow(_meetings, "meeting long, doc_id long").distinct()
    met = meetings.join(known, "doc_id").select("meeting", F.col("first").alias("doc_id"), "n_shingles", "sketch")
    ties = met.repartition("meeting").sortWithinPartitions("meeting", "doc_id").mapInArrow(_near(like), "a long, b long")
    worlds = connected_components(ties)

    members = stored(worlds.join(known, F.col("id") == F.col("doc_id")).select("doc_id", "component", "n_shingles"), "worlds")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / BLOCK_GRAMS).cast("int").alias("blocks")).where("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = members.join(sizes, "component").select("doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = blocks.select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    world = ["component", "i", "j"]
    rows = documents.join(blocks.hint("merge"), "doc_id").select(*world, "doc_id", "text").repartition(*world).sortWithinPartitions(*world)
    links = rows.mapInArrow(_compare_worlds(shingle_words, like), "a long, b long")

    found = connected_components(links.union(equal))
    result = sets.join(found, F.col("doc_id") == F.col("id"), "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
