"""Language identification from piece probabilities, summed over all ways to split a word.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum, over all its segmentations into pieces, of the
product of their probabilities; a forward pass over the word computes it without
listing them. Words are scored once and remembered, and a text's score is the sum
over its words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.bytebpe import default_ranks, read_ranks, remembered_merges
from starmart.llm.text import NOT_ALPHANUMERIC, Remembered, Words, hashes, mix, powers, slices

UNDETERMINED = "und"
#: Labelled texts per language that the probabilities are learned from, about.
TEXTS_PER_LANGUAGE = 4000
#: Longer words, such as texts without blanks, are scored one by one, this many bytes times languages at once.
LONG_WORD = 512
_AT_ONCE = 1 << 17
_NOT_LETTERS = NOT_ALPHANUMERIC.copy()
_NOT_LETTERS[48:58] = True
_scorers: dict[int, Remembered] = {}


class LanguageModel(NamedTuple):
    """``log_probability[piece, language]`` over the vocabulary in ``pieces``."""

    languages: list[str]
    pieces: dict[bytes, int]
    probability: np.ndarray


def labelled(documents: DataFrame) -> DataFrame:
    """Documents whose language is given and whose id is not held out."""
    return documents.where(F.col("lang").isNotNull() & ~F.coalesce(held_out(), F.lit(False)))


def held_out():
    """True for the quarter of ids kept for testing, told by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(examples: DataFrame, ranks_file: str | None = None, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from the columns text and lang of ``examples``.

    About ``texts_per_language`` texts of each language are read, picked by a hash of the text; rarer
    languages are read whole. Pieces are counted as the vocabulary's own merges split each word.
    """
    sizes = {r.lang: r["count"] for r in examples.where("text is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    ranks = read_ranks(ranks_file or default_ranks())
    if not languages:
        return LanguageModel([], ranks, np.zeros((len(ranks), 0)))
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, texts_per_language / sizes[k])))])
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches):
        known = remembered_merges(ranks, b" ")
        totals = np.zeros((len(languages), max(ranks.values()) + 1), dtype=np.int64)
        index = {k: i for i, k in enumerate(languages)}
        for batch in slices(batches):
            words = Words(batch.column("text"), _NOT_LETTERS)
            at, length = known.find(words.hash, words.word)
            lang = np.array([index[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)[words.owner()]
            for k in np.unique(lang):
                start, many = at[lang == k], length[lang == k]
                before = np.cumsum(many) - many
                ids = known.pool[np.arange(int(many.sum())) + np.repeat(start - before, many)]
                totals[k] += np.bincount(ids, minlength=totals.shape[1])
        lang, piece = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(totals[lang, piece])], names=["lang", "piece", "n"])

    counted = examples.select("text", "lang").where(part).mapInArrow(count, "lang long, piece long, n long")
    counts = np.zeros((max(ranks.values()) + 1, len(languages)))
    for r in counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.piece, r.lang] = r.n
    counts += 0.5
    return LanguageModel(languages, ranks, counts / counts.sum(axis=0))


def word_scores(model: LanguageModel):
    """A function from words to their log probabilities in each language, over all segmentations."""
    names = np.array(sorted(model.pieces, key=model.pieces.get), dtype=object)
    # Words hold no separators but the blank before them, so other pieces cannot occur.
    names = names[[not _NOT_LETTERS[np.frombuffer(x[x[:1] == b" " :], dtype=np.uint8)].any() for x in names]]
    sizes = np.fromiter(map(len, names), dtype=np.int64)
    longest = int(sizes.max())
    ids = np.fromiter((model.pieces[x] for x in names), dtype=np.int64)
    keys = hashes(np.frombuffer(b"".join(names), dtype=np.uint8), sizes)
    order = np.argsort(keys)
    keys, probability = keys[order], np.vstack([model.probability[ids[order]], np.zeros(len(model.languages))])
    power = powers(2)

    def piece(value: np.ndarray, size: int) -> np.ndarray:
        """The probabilities of the pieces with these polynomials and this size; unknown ones have 0."""
        key = mix(value + np.uint64(size))
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return probability[np.where(keys[at] == key, at, len(keys))]

    def score_long(word: bytes) -> np.ndarray:
        """The same sum for one long word: its pieces are looked up for many places at once, then summed along it."""
        n = len(model.languages)
        data = np.concatenate([np.zeros(longest, dtype=np.uint64), np.frombuffer(word, dtype=np.uint8) + np.uint64(1)])
        prefix, scale = np.zeros((longest, n)), np.zeros(n)
        prefix[-1] = 1
        step = max(1, _AT_ONCE // n)
        for start in range(longest, len(data), step):
            end = np.arange(start, min(start + step, len(data)))
            ending = np.zeros((len(end), longest, n))
            value = np.zeros(len(end), dtype=np.uint64)
            for size in range(1, longest + 1):
                value = value * power[1] + data[end + 1 - size]
                ending[:, longest - size] = piece(value, size)
            room = np.concatenate([prefix, np.zeros((len(end), n))])
            for i in range(len(end)):
                room[i + longest] = np.einsum("sl,sl->l", room[i : i + longest], ending[i])
                if i % 8 == 7:
                    recent = room[i + 1 : i + 1 + longest]
                    most = recent.max(axis=0)
                    recent /= most
                    scale += np.log(most)
            prefix = room[-longest:]
        return np.log(prefix[-1]) + scale

    def score(words: list[bytes]) -> list[np.ndarray]:
        out = [score_long(w) if len(w) > LONG_WORD else None for w in words]
        short = [i for i, x in enumerate(out) if x is None]
        for i, x in zip(short, score_short([words[i] for i in short]) if short else [], strict=True):
            out[i] = x
        return out

    def score_short(words: list[bytes]) -> list[np.ndarray]:
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-length, kind="stable")
        data = np.frombuffer(b"".join(words) + bytes(longest), dtype=np.uint8) + np.uint64(1)
        begin = (np.cumsum(length) - length)[order]
        length = length[order]
        # The probabilities of the last few prefixes, as fractions of a scale that is kept apart: products get very small.
        recent = np.zeros((longest + 1, len(words), len(model.languages)))
        recent[0] = 1
        scale = np.zeros(recent.shape[1:])
        out = np.zeros(recent.shape[1:])
        for end in range(1, int(length[0]) + 1):
            on = int(np.searchsorted(-length, -end, "right"))  # words at least this long
            total = np.zeros((on, len(model.languages)))
            value = np.zeros(on, dtype=np.uint64)
            for size in range(1, min(end, longest) + 1):
                # The bytes of the piece that ends here, as a polynomial with its first byte lowest.
                value = value * power[1] + data[begin[:on] + end - size]
                total += recent[(end - size) % len(recent), :on] * piece(value, size)
            recent[end % len(recent), :on] = total
            if end % 8 == 0:
                most = recent[:, :on].max(axis=0)
                recent[:, :on] /= most
                scale[:on] += np.log(most)
            ended = int(np.searchsorted(-length, -end, "left"))
            out[ended:on] = np.log(recent[end % len(recent), ended:on]) + scale[ended:on]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return list(out[back])

    return score


def identify(documents: DataFrame, model: LanguageModel, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The most probable language of each text: the ``carried`` columns, lang_pred, score and has_letter.

    Only the text decides. ``score`` is the share of that language in the summed probabilities. A null
    text, one without a letter, and any text when no language was learned, get ``und`` and 0.
    """
    key = hash((tuple(model.languages), model.probability.tobytes()))

    def run(batches):
        if model.languages and key not in _scorers:
            _scorers.clear()
            score = word_scores(model)
            _scorers[key] = Remembered(lambda words: score([b" " + w for w in words]), np.float64, limit=2_000_000)
        known, n = _scorers.get(key), len(model.languages)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in slices(batches):
            words = Words(batch.column("text"), _NOT_LETTERS)
            # Without a language there is one column, which stands for "und".
            sums = np.zeros((batch.num_rows, max(1, n)))
            if n and len(words.start):
                at, _ = known.find(words.hash, words.word)
                scores = known.pool[at[:, None] + np.arange(n)]
                some = np.flatnonzero(words.counts())
                sums[some] = np.add.reduceat(scores, words.first[:-1][some])
            share = np.exp(sums - sums.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            certain = share[np.arange(len(best)), best]
            none = ~_has_letter(batch.column("text"), words)
            best[none], certain[none] = n, 0
            certain = certain if n else np.zeros(len(best))
            own = [batch.column(i) for i in range(len(carried))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(certain), pa.array(~none)], names=[*carried, "lang_pred", "score", "has_letter"])

    kind = StructType([*documents.select(*carried).schema, *StructType.fromDDL("lang_pred string, score double, has_letter boolean")])
    return documents.select(*carried, *({"text"} - set(carried))).mapInArrow(run, kind)


def _has_letter(column: pa.Array, words: Words) -> np.ndarray:
    """Whether each text has a letter; those with an ASCII letter are known at once."""
    plain = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    found = np.diff(plain[words.texts]) > 0
    for i in np.flatnonzero(~found & (words.counts() > 0)):
        found[i] = any(map(str.isalpha, column[i].as_py()))
    return found


def with_language(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The documents whose text has a letter, whether or not they have an id, with their language as ``lang_pred``.

    Other columns may have any name; one called ``lang_pred`` is replaced.
    """
    carried = {c: f"carried_{i}" for i, c in enumerate(documents.columns) if c != "text"}
    found = identify(documents.withColumnsRenamed(carried), train(labelled(documents), ranks_file), [carried.get(c, c) for c in documents.columns])
    own = [F.col(carried.get(c, c)).alias(c) for c in documents.columns if c != "lang_pred"]
    return found.where("has_letter").select(*own, "lang_pred")


def predict_languages(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Learn from the labelled, not held-out documents and predict all: doc_id, held_out, lang_pred and score.

    A null text and one without a letter get ``und`` and 0. Number signs such as a half or a raised two are no letters.
    """
    predicted = identify(documents, train(labelled(documents), ranks_file))
    return predicted.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
