"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length whose cosine is high are close together, and no axis can
hold them further apart than that distance. So the vectors are sorted by the grid
cells in which they lie on a few leading principal axes, with cells as wide as the
distance, and the sorted sequence is cut into blocks. Two blocks whose ranges on
an axis are too far apart are never joined; the others are halved and compared
again, until small intervals remain whose cosines are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, labels
from starmart.llm.tables import stored

LEAST_COSINE = 0.95
AXES = 4
#: Vectors that the principal axes are fitted on, about. Any axes give the same links; good ones skip more.
AXES_SAMPLE = 20_000
BLOCK_ROWS = 8192
_INTERVAL = 512


def _rows(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix of unit vectors."""
    x = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _axes(vectors: DataFrame, rows: int) -> np.ndarray:
    share = F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) < int(min(1.0, AXES_SAMPLE / max(rows, 1)) * (1 << 20))
    sample = vectors.where(share).select("embedding").toArrow().column("embedding").combine_chunks()
    if not len(sample):
        return np.eye(vectors.select(F.size("embedding")).first()[0])[:, :AXES]
    x = _rows(sample)
    return np.linalg.svd(np.cov(x.T, bias=True).reshape(x.shape[1], -1))[0][:, :AXES]


def _too_far(a: np.ndarray, b: np.ndarray, distance: float) -> bool:
    return bool((np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)) > distance).any())


def join_blocks(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, least: float, same: bool):
    """Yield index pairs (i, j) with a cosine of at least ``least``, one interval pair at a time.

    ``px`` and ``py`` are the places on the leading axes. With ``same``, both are one block and i < j.
    """
    distance = np.sqrt(2 - 2 * least) + 1e-9
    waiting = [(0, len(x), 0, len(y))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and d <= a + 1 or _too_far(px[a:b], py[c:d], distance):
            continue
        if max(b - a, d - c) <= _INTERVAL:
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= least)
            i, j = i + a, j + c
            yield (i[i < j], j[i < j]) if same else (i, j)
        elif b - a >= d - c:
            middle = (a + b) // 2
            waiting += [(a, middle, c, d), (middle, b, c, d)]
        else:
            middle = (c + d) // 2
            waiting += [(a, b, c, middle), (a, b, middle, d)]


def _links(vectors: DataFrame, rows: int, least: float) -> DataFrame:
    """rep, links and root: in each pair of blocks, how many vectors a vector links with, and the smallest it is connected to.

    ``vectors`` has rep, copies and embedding, all of one dimension.
    """
    axes = _axes(vectors, rows)
    width = np.sqrt(2 - 2 * least)

    def cells(batches):
        for batch in batches:
            if batch.num_rows:
                at = np.floor(_rows(batch.column("embedding")) @ axes / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, at.T)], names=[*batch.schema.names, *names])

    names = [f"c{i}" for i in range(axes.shape[1])]
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(cells, f"rep long, copies long, embedding {kind}, " + ", ".join(f"{c} int" for c in names))
    ordered = placed.repartitionByRange(-(-rows // BLOCK_ROWS), *names, "rep").sortWithinPartitions(*names, "rep")

    def blocks(batches):
        table = pa.Table.from_batches(batches)
        for k, at in enumerate(range(0, table.num_rows, 2 * BLOCK_ROWS)):
            part = table.slice(at, 2 * BLOCK_ROWS).combine_chunks()
            x = _rows(part.column("embedding").combine_chunks())
            p = x @ axes
            low, high = np.floor(p.min(axis=0) / width), np.floor(p.max(axis=0) / width)
            number = TaskContext.get().partitionId() * 1_000_000 + k
            data = [part.column(c).to_numpy().astype("<i8").tobytes() for c in ("rep", "copies")]
            yield pa.RecordBatch.from_pylist([{"block": number, "low": low.tolist(), "high": high.tolist(), "reps": data[0], "copies": data[1], "x": x.tobytes()}], schema=layout)

    layout = pa.schema([("block", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("reps", pa.binary()), ("copies", pa.binary()), ("x", pa.binary())])
    table = stored(ordered.mapInArrow(blocks, "block long, low array<double>, high array<double>, reps binary, copies binary, x binary"), "vector_blocks")

    # Blocks can hold links only if their cells touch on every axis; the first axis is the join key.
    boxes = table.select("block", "low", "high")
    cell = lambda wider: F.explode(F.sequence(F.col("low")[0].cast("int") - wider, F.col("high")[0].cast("int") + wider)).alias("cell")
    a = boxes.select(F.col("block").alias("a"), F.col("low").alias("al"), F.col("high").alias("ah"), cell(0))
    b = boxes.select(F.col("block").alias("b"), F.col("low").alias("bl"), F.col("high").alias("bh"), cell(1))
    touch = F.forall(F.arrays_zip("al", "ah", "bl", "bh"), lambda z: (z["al"] <= z["bh"] + 1) & (z["bl"] <= z["ah"] + 1))
    pairs = a.join(b, "cell").where((F.col("a") <= F.col("b")) & touch).select("a", "b").distinct()
    side = lambda s: table.select(F.col("block").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("reps", "copies", "x")])
    work = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                same = row["a"] == row["b"]
                reps, copies = (np.frombuffer(row[f"a_{k}"] + (b"" if same else row[f"b_{k}"]), dtype="<i8") for k in ("reps", "copies"))
                x, y = (np.frombuffer(row[f"{s}_x"]).reshape(-1, len(axes)) for s in "ab")
                n, shift = len(reps), 0 if same else len(x)
                links, found = np.zeros(n, dtype=np.int64), [np.zeros((2, 0), dtype=np.int64)]
                for left, right in join_blocks(x, y, x @ axes, y @ axes, least, same):
                    right = right + shift
                    np.add.at(links, left, copies[right])
                    np.add.at(links, right, copies[left])
                    found.append(np.stack([left, right]))
                    if sum(f.shape[1] for f in found) > 4 * n + 1_000_000:  # a label for each vector says the same
                        found = [np.stack([np.arange(n), labels(n, *np.concatenate(found, axis=1))])]
                order = np.argsort(reps)  # so that the smallest index has the smallest id
                rank = np.argsort(order)
                root = order[labels(n, *rank[np.concatenate(found, axis=1)])][rank]
                on = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(reps[on]), pa.array(links[on]), pa.array(reps[root[on]])], names=["rep", "links", "root"])

    return work.mapInArrow(compare, "rep long, links long, root long")


def link_near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors within the cosine), component_id and kept.

    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` says whether it is the vector's own.
    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing; so do
    vectors of different dimensions. Equal vectors are compared once and counted as often as they occur.
    """
    fine = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    vectors = vectors.select("vec_id", "embedding")
    classes = stored(vectors.where(fine).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).select("rep", "copies", "embedding"), "vector_classes")
    sizes = classes.groupBy(F.size("embedding").alias("d")).count().collect()
    found = None
    for r in sizes:
        some = _links(classes.where(F.size("embedding") == r.d), r["count"], least)
        found = some if found is None else found.union(some)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector_links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "rep")
    known = classes.join(links, "rep", "left").join(component, "rep", "left")
    known = known.select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "rep").alias("c"))
    joined = vectors.join(known, "embedding", "left")
    component_id = F.coalesce("c", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept"))
