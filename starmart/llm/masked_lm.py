"""Score documents by how well each word follows from the words on both sides.

A small network sees the two words before and the two after a gap and gives a
probability to every group of word classes and to every class of a group. It is trained with numpy on the cluster: each task
improves a copy on windows from its own documents, the copies are averaged, and
the average starts the next round. A word's probability is that of its class times
its share of the class, counted over all documents. A document's pseudo-likelihood is the sum of the
log probabilities of its words, each predicted with the word itself masked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.text import Words, binary_rows, flat, slices

#: The most frequent words have a class each; other words share classes by their hash. Class 0 lies beyond a text's ends.
FREQUENT = 191
SHARED = 64
CLASSES = 1 + FREQUENT + SHARED
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
#: Each round trains on every third word, other ones each time, so that all words are used.
ROUNDS = 3
#: The shares of so many words are given to every task; those of rarer words are joined.
KNOWN = 1 << 16
STEP = 0.12
_BATCH = 2048
#: A class is predicted in two steps: its group, then its place among the group's classes.
GROUPS = 16
_SHAPES = ((len(SIDES), CLASSES, HIDDEN), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, GROUPS), (GROUPS, GROUPS))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word, given by its hash, occurs in all documents: word and n."""

    def count(batches):
        for batch in slices(batches):
            word, n = np.unique(Words(batch.column("text")).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _classes(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Each word's class, as one byte."""
    own = 1 + FREQUENT + (words.hash % np.uint64(SHARED)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words.hash), len(frequent) - 1)
        own = np.where(frequent[at] == words.hash, 1 + at, own)
    return own.astype(np.uint8)


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' classes with two of class 0 around each text, where the words lie in that sequence, and each text's first word."""
    own, first = flat(column)
    place = np.arange(len(own)) + 2 * (np.repeat(np.arange(len(column)), np.diff(first)) + 1)
    out = np.zeros(len(own) + 2 * len(column) + 4, dtype=np.uint8)
    out[place] = own
    return out, place, first


def _in_order(place: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The places, sorted by the class that stands there."""
    return place[np.argsort(classes[place], kind="stable")]


def _start() -> list[np.ndarray]:
    random = np.random.default_rng(7)
    return [(random.standard_normal(s) * 0.1 if len(s) > 1 else np.zeros(s)).astype(np.float32) for s in _SHAPES]


def _softmax(score: np.ndarray) -> np.ndarray:
    share = np.exp(score - score.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


def _parts(target: np.ndarray) -> list[slice]:
    """Where the targets of each group of classes lie; the targets are in order."""
    ends = np.searchsorted(target, GROUPS * np.arange(GROUPS + 1)).tolist()
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def _predict(model: list[np.ndarray], around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden layer, the probabilities of all groups of classes, and those of the classes in the target's group."""
    sides, groups, group_bias, members, member_bias = model
    hidden = np.tanh(sum(sides[i][around[:, i]] for i in range(len(SIDES))))
    inside = np.concatenate([hidden[part] @ members[g] + member_bias[g] for g, part in enumerate(_parts(target))])
    return hidden, _softmax(hidden @ groups + group_bias), _softmax(inside)


def log_probabilities(model: list[np.ndarray], around: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log probability of each target class, given the classes around its gap; the targets are in order."""
    _, group, member = _predict(model, around, target)
    row = np.arange(len(target))
    return np.log(group[row, target // GROUPS]) + np.log(member[row, target % GROUPS])


def _improve(model: list[np.ndarray], squares: list[np.ndarray], around: np.ndarray, target: np.ndarray) -> None:
    """One step down the gradient, with steps scaled by each weight's past gradients; the targets are in order."""
    row, n, parts = np.arange(len(target)), len(target), _parts(target)
    hidden, group, member = _predict(model, around, target)
    group[row, target // GROUPS] -= 1
    member[row, target % GROUPS] -= 1
    group, member = group / n, member / n
    back = group @ model[1].T + np.concatenate([member[part] @ model[3][g].T for g, part in enumerate(parts)])
    back *= 1 - hidden**2
    # Each side's gradient is summed per class; one sort brings the equal ones of all sides together.
    place = (around.T + CLASSES * np.arange(len(SIDES), dtype=np.uint16)[:, None]).ravel()
    order = np.argsort(place, kind="stable")
    first = np.flatnonzero(np.diff(place[order].astype(np.int64), prepend=-1))
    sides = np.zeros_like(model[0])
    sides.reshape(-1, HIDDEN)[place[order[first]]] = np.add.reduceat(back[order % n], first)
    members = np.stack([hidden[part].T @ member[part] for part in parts])
    gradients = (sides, hidden.T @ group, group.sum(axis=0), members, np.stack([member[part].sum(axis=0) for part in parts]))
    for weights, past, gradient in zip(model, squares, gradients, strict=True):
        past += gradient**2
        weights -= STEP * gradient / (np.sqrt(past) + 1e-6)


def _pack(model: list[np.ndarray]) -> bytes:
    return np.concatenate([w.ravel() for w in model]).astype(np.float32).tobytes()


def _unpack(data: bytes) -> list[np.ndarray]:
    flat, out = np.frombuffer(data, dtype=np.float32).copy(), []
    for shape in _SHAPES:
        size = int(np.prod(shape))
        out.append(flat[:size].reshape(shape))
        flat = flat[size:]
    return out


def train(classified: DataFrame) -> list[np.ndarray]:
    """Learn from every word of the column ``classes``; without any, the network stays as it starts."""
    model = _start()
    spark = classified.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for turn in range(ROUNDS):
        before = _pack(model)

        def learn(batches, before=before, turn=turn):
            own, seen = _unpack(before), 0
            squares = [np.full_like(w, 1e-4) for w in own]
            for batch in slices(batches, "classes"):
                classes, place, _ = _sequence(batch.column("classes"))
                place = np.random.default_rng(turn).permutation(place[turn::ROUNDS])
                for at in range(0, len(place), _BATCH):
                    gap = _in_order(place[at : at + _BATCH], classes)
                    _improve(own, squares, classes[gap[:, None] + SIDES], classes[gap])
                    seen += len(gap)
            if seen:
                yield pa.RecordBatch.from_pylist([{"n": seen, "weights": _pack(own)}])

        def average(batches):
            total, n = 0, 0
            for batch in batches:
                for row in batch.to_pylist():
                    total = total + np.frombuffer(row["weights"], dtype=np.float32).astype(np.float64) * row["n"]
                    n += row["n"]
            if n:
                yield pa.RecordBatch.from_pylist([{"n": n, "weights": (total / n).astype(np.float32).tobytes()}])

        kind = "n long, weights binary"
        copies = classified.select("classes").mapInArrow(learn, kind)
        # Averages of averages: the driver gets a few copies, however many tasks there were.
        few = copies.repartition(groups).mapInArrow(average, kind).repartition(max(1, round(groups**0.5))).mapInArrow(average, kind).collect()
        if few:
            n = sum(r.n for r in few)
            model = _unpack((sum(np.frombuffer(r.weights, dtype=np.float32).astype(np.float64) * r.n for r in few) / n).astype(np.float32).tobytes())
    return model


def score_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, log_likelihood (summed over all words) and mean_log_likelihood.

    The network is trained on the documents themselves. A document without words, or with a null text, has
    a sum of 0 and no mean. Rows that repeat a doc_id are scored one by one. Other columns are ignored.
    """
    counts = stored(word_counts(documents), "word_counts")
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).collect()
    word, n = np.array([r.word for r in top], dtype=np.int64).view(np.uint64), np.array([r.n for r in top], dtype=np.int64)
    frequent = np.sort(word[:FREQUENT])
    shared = F.pmod("word", F.lit(SHARED))
    sizes = np.zeros(SHARED, dtype=np.int64)
    for r in counts.groupBy(shared.alias("shared")).agg(F.sum("n").alias("n")).collect():
        sizes[r.shared] = r.n
    np.subtract.at(sizes, (word[:FREQUENT] % np.uint64(SHARED)).astype(np.int64), n[:FREQUENT])
    share = np.zeros(len(word))
    share[FREQUENT:] = np.log(n[FREQUENT:] / sizes[(word[FREQUENT:] % np.uint64(SHARED)).astype(np.int64)])
    order = np.argsort(word)
    known, share = word[order], share[order]

    def classify(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"))
            rare, log = np.zeros(len(words.hash), dtype=bool), np.zeros(len(words.hash))
            if len(words.hash):
                at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                rare = known[at] != words.hash
                log = np.where(rare, 0, share[at])
            total = np.diff(np.concatenate([[0.0], np.cumsum(log)])[words.first])
            first = np.concatenate([[0], np.cumsum(rare)])[words.first]
            others = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.hash[rare].view(np.int64)))
            classes = binary_rows(_classes(words, frequent), words.first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), classes, pa.array(total), others], names=["doc_id", "classes", "shares", "others"])

    # One byte per word, so that neither training nor scoring reads the texts again.
    classified = documents.select("doc_id", "text").mapInArrow(classify, "doc_id long, classes binary, shares double, others array<long>")
    classified = stored(classified.withColumn("row", F.monotonically_increasing_id()), "word_classes")
    model = train(classified)

    def run(batches):
        for batch in slices(batches, "classes"):
            classes, place, first = _sequence(batch.column("classes"))
            log = np.zeros(len(classes))
            for at in range(0, len(place), 4096):
                gap = _in_order(place[at : at + 4096], classes)
                log[gap] = log_probabilities(model, classes[gap[:, None] + SIDES], classes[gap])
            total = np.diff(np.concatenate([[0.0], np.cumsum(log[place])])[first]) + batch.column("shares").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(np.diff(first)), pa.array(total)], names=["row", "doc_id", "n_words", "known"])

    scored = classified.select("row", "doc_id", "classes", "shares").mapInArrow(run, "row long, doc_id long, n_words long, known double")
    size = F.element_at(F.array(*[F.lit(int(x)) for x in sizes]), (shared + 1).cast("int"))
    rest = classified.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.log(F.col("n") / size)).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
