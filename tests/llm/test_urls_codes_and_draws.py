"""URL verdicts, vector codes and importance resampling against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import resampling, urls, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- URLs


@pytest.fixture(scope="module")
def addresses():
    draw = random.Random(3)
    hosts = ["Blog.example.org", "news.example.com", "a.example.net", "example.org", "notexample.org", "org"]
    paths = ["/en/1", "/en/{}", "/es/{}", "/fr/{}?q=/de/", "/de/{}#x", ""]
    made = [f"https://{draw.choice(hosts)}{draw.choice(paths).format(draw.randrange(99))}" for _ in range(300)]
    return [*made, None, "", "no address", "://", "ftp://KÉ.com/fr/Ä?x://y.org/", "http://a.org?b=/c/", "x://" + "long/" * 5000, made[0], made[0]]


def split(url):
    rest = (url or "").partition("://")[2]
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups()
    return host.translate(LOWER), path


def rule_of(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


class Markov:
    """The model by its definition: each context mixed with the next shorter one."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for t in texts:
            for i, c in enumerate(t):
                for k in range(min(i, urls.CONTEXT) + 1):
                    self.after[t[i - k : i]][c] += 1

    def p(self, context, c):
        shorter = self.p(context[1:], c) if context else 1 / 41
        seen = self.after.get(context)
        return (seen[c] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter


def symbols(host, path):
    return "//" + re.sub("[^a-z0-9/.-]", "_", (host + path).lower()) + " "


def test_urls_follow_rules_and_the_two_models(spark, addresses):
    df = spark.createDataFrame([(i % 200, u, "x") for i, u in enumerate(addresses)], "page_id long, url string, gram string")
    got = urls.judge_urls(df).collect()
    parts = [split(u) for u in addresses]
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in got) == Counter((i % 200, *p, rule_of(*p)[0]) for i, p in enumerate(parts))
    assert all(r.verdict == rule_of(r.host, r.path)[1] for r in got if r.rule)

    # Which examples train the models is told by the same hash as in the operator.
    rows = spark.createDataFrame([(symbols(*p), rule_of(*p)[1]) for p in parts], "s string, verdict string")
    trained = rows.where(f"verdict is not null and pmod(xxhash64(s), {urls.HELD_OUT}) <> 0").collect()
    allowed, blocked = (Markov([r.s for r in trained if r.verdict == v]) for v in (urls.ALLOW, urls.BLOCK))
    known = allowed.after[""].keys() | blocked.after[""].keys()
    for r in random.Random(1).sample([r for r in got if len(r.path) < 100], 60):
        s = symbols(r.host, r.path)
        if set(s) <= known:
            around = [(s[max(0, i - urls.CONTEXT) : i], c) for i, c in enumerate(s)]
            want = sum(math.log(allowed.p(a, c) / blocked.p(a, c)) for a, c in around) / len(s)
            assert r.score == pytest.approx(want, abs=1e-9)
    least = min(r.score for r in got if r.verdict == urls.ALLOW and not r.rule)
    assert all((r.verdict == urls.ALLOW) == (r.score >= least) for r in got if not r.rule)


def test_learned_verdicts_are_right_on_other_hosts(spark):
    draw = random.Random(5)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(8))
    good, bad = [f"/{word('aeiou')}/{word('lmnr')}" for _ in range(400)], [f"/{word('xzqk')}/{word('0123')}" for _ in range(400)]
    rules = (urls.Rule(urls.ALLOW, "good.org", "/"), urls.Rule(urls.BLOCK, "bad.org", "/"))
    rows = [(f"http://{'good.org' if i % 2 else 'unknown.net'}{p}", "allow") for i, p in enumerate(good)]
    rows += [(f"http://{'bad.org' if i % 2 else 'unknown.net'}{p}", "block") for i, p in enumerate(bad)]
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)], "page_id long, url string")
    got = urls.judge_urls(df, rules).where("rule is null").collect()
    assert len(got) == 400 and sum(r.verdict == rows[r.page_id][1] for r in got) >= 392


def test_no_examples_and_no_pages(spark):
    df = spark.createDataFrame([(1, "http://a.net/x"), (None, None)], "page_id long, url string")
    assert {(r.page_id, r.rule, r.verdict, r.score) for r in urls.judge_urls(df).collect()} == {(1, None, "allow", 0.0), (None, None, "allow", 0.0)}
    assert urls.judge_urls(df.limit(0)).collect() == []


# --- vector codes


def lloyd(rows):
    """The codebooks and codes by plain loops over all parts."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.array([[math.floor(4096 * v) for v in r[1]] for r in rows]).reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()
    distances = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(-1)
    for _ in range(6):
        for p in range(8):
            own = distances(p).argmin(1)
            for e in set(own.tolist()):
                books[p, e] = [sum(c) // len(c) for c in x[own == e, p].T.tolist()]
    codes, errors = np.stack([distances(p).argmin(1) for p in range(8)], 1), sum(distances(p).min(1) for p in range(8)).tolist()
    total = Counter()
    for r, e in zip(rows, errors, strict=True):
        total[r[2]] += e
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel().tolist()).encode()).hexdigest()
    return Counter((r[0], bytes(c.tolist()).hex(), e, total[r[2]], digest) for r, c, e in zip(rows, codes, errors, strict=True))


def test_codes_match_plain_loops(spark):
    draw = random.Random(2)
    centres = [[draw.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i, [c + draw.gauss(0, 0.1) for c in draw.choice(centres)], draw.choice([None, 0, 1])) for i in range(400)]
    rows += [(1000 + i, centres[0], 2) for i in range(200)]  # one vector in a third of all rows
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 15, 1), (2002, [math.nan] * 16, 1), (2003, [math.inf] * 16, None), (2004, [0.0] * 16, None), rows[50]]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, entry string")
    before = len(spark.catalog.listTables())
    assert Counter(map(tuple, vector_codes.compress_vectors(df).collect())) == lloyd(rows)
    assert len(spark.catalog.listTables()) == before


def test_few_short_and_large_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = [(7, [0.25] * 8, None), (3, [1.0, -2.0], 1), (5, [], 1)]
    got = {r.vec_id: r for r in vector_codes.compress_vectors(spark.createDataFrame(few, schema)).collect()}
    padded = [(i, v + [0.0] * (8 - len(v)), label) for i, v, label in few]
    assert Counter(map(tuple, got.values())) == lloyd(padded)
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1)], schema)).collect() == []
    with pytest.raises(Exception, match="less than 8192"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e6] * 8, 1)], schema)).collect()


# --- importance resampling


def features(text, longest):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(w), [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_the_definition(spark, longest):
    draw = random.Random(8)
    vocabulary = ["Alpha", "beta", "日本語", "x1", "ÄÖ", "gamma-ray", "y" * 70]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "... -"), (303, "beta " * 30_000), (304, "z" * 100_000), docs[7]]
    target = ["alpha beta"] * 5 + [None, "delta ÄÖ"]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    own, other = (Counter(bucket(f) for t in texts for f in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    n, m = own.total(), other.total()
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * (n + 10_000) / ((own[b] + 1) * (m + 10_000))))
    rows = []
    for doc, text in docs:
        count, found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, count])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(able[: 10 * len(able) // 100]):
        r[4] = i + 1
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    got = resampling.draw_like(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows))


def test_checksums_of_all_lengths():
    data = np.frombuffer(random.Random(1).randbytes(5000), dtype=np.uint8)
    length = np.array([*range(1, 90), *range(1, 90)])
    start = np.cumsum(length) % 4000
    assert resampling.checksums(data, start, length).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(start, length, strict=True)]


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_like(none, none).collect() == []
    odd = spark.createDataFrame([(None, "a " * 25), (None, None)], "doc_id long, text string")
    assert sorted((r.n_features, r.rank) for r in resampling.draw_like(odd, none, percent=50).collect()) == [(0, None), (25, None)]
