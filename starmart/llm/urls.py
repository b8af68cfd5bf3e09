"""Allow or block URLs by rules, and by a character language model where no rule fits.

The URLs that rules decide are the examples of two Markov models, one of allowed
and one of blocked URLs. A character's probability depends on up to ``CONTEXT``
characters before it: each longer context is mixed with the next shorter one, by
how many different characters have followed it. So a context counts as far as it
is known.

With this mixture, the logarithm of the two models' ratio is a sum over all short
strings in a URL, each with a fixed weight. Scoring is therefore one join with the
table of weights and one sum. That table has a row for each string of up to
``CONTEXT + 1`` characters of a small alphabet at most (2.6 million), however many
URLs there are.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

CONTEXT = 3
#: Each other character counts as an underscore. A blank ends the URL.
_KEPT = string.ascii_lowercase + string.digits + "/.-"
_ALPHABET = len(_KEPT) + 2
#: One of so many examples sets the threshold instead of training the models.
HELD_OUT = 4
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with small letters for A-Z, and the path without query and fragment; both are empty without ``://``."""
    begins = F.locate("://", url)
    rest = F.when(begins > 0, F.substring(url, begins + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _longest_rule(rules: Sequence[Rule]) -> Column:
    """The rule that decides a URL: the longest of those that fit; of equally long ones, one that blocks."""
    host, path = F.col("host"), F.col("path")
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == BLOCK, r)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _strings(symbols: Column, longest: int) -> Column:
    """Every string of 1 to ``longest`` characters in a row, repeats included."""
    return F.flatten(F.array(*[F.regexp_extract_all(symbols, F.lit(f"(?=(.{{{k}}}))"), F.lit(1)) for k in range(1, longest + 1)]))


def _weights(examples: DataFrame) -> DataFrame:
    """Each known string's part in the logarithm of the ratio between the models of ``allowed`` and other examples.

    Characters without an example count for neither.
    """
    good, bad = F.count_if("allowed"), F.count_if(~F.col("allowed"))
    counts = examples.select("allowed", F.explode(_strings(F.col("symbols"), CONTEXT + 1)).alias("gram"))
    counts = stored(counts.groupBy("gram").agg(good.alias("n0"), bad.alias("n1")), "url_strings")

    before = F.substring("gram", F.lit(1), F.length("gram") - 1)
    after = counts.groupBy(before.alias("context")).agg(*[f(c).alias(f"{name}{c[1]}") for c in ("n0", "n1") for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
    # The share that a context leaves to the next shorter one; all of it where the context is unknown.
    left = [F.when(F.col(f"all{i}") > 0, F.col(f"kinds{i}") / (F.col(f"all{i}") + F.col(f"kinds{i}"))).otherwise(1.0).alias(f"left{i}") for i in (0, 1)]
    after = stored(after.select("context", "all0", "all1", *left), "url_contexts")

    known, levels = None, []
    for k in range(1, CONTEXT + 2):
        rows = counts.where(F.length("gram") == k).withColumn("context", before).join(after, "context")
        if known is None:
            rows = rows.withColumns({"short0": F.lit(1 / _ALPHABET), "short1": F.lit(1 / _ALPHABET)})
        else:
            shorter = known.select(F.col("gram").alias("ending"), F.col("p0").alias("short0"), F.col("p1").alias("short1"))
            rows = rows.join(shorter, F.substring("gram", F.lit(2), F.lit(k - 1)) == F.col("ending"))
        p = [F.when(F.col(f"all{i}") > 0, F.col(f"n{i}") / F.col(f"all{i}") * (1 - F.col(f"left{i}"))).otherwise(0.0) + F.col(f"left{i}") * F.col(f"short{i}") for i in (0, 1)]
        gain = F.log(F.col("p0") / F.col("p1"))
        if known is not None:  # the rest is what its context and the shorter string add
            gain = gain - F.log(F.col("left0") / F.col("left1")) - F.log(F.col("short0") / F.col("short1"))
        known = rows.withColumns({"p0": p[0], "p1": p[1]}).select("gram", "p0", "p1", gain.alias("gain"))
        known = stored(known, "url_model")
        levels.append(known)
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    passed = after.select("context", F.log(F.col("left0") / F.col("left1")).alias("passed"))
    both = every.join(passed, F.col("gram") == F.col("context"), "left")
    return both.select("gram", (F.col("gain") + F.coalesce("passed", F.lit(0.0))).alias("weight"))


def _threshold(judged: DataFrame) -> float:
    """The score from which held-out examples are allowed, such that the shares of both kinds judged rightly are greatest together.

    0 without examples of both kinds. Scores are counted by thousandths, so the running sums go over a few thousand rows.
    """
    step = F.floor(F.col("score") * 1000)
    steps = judged.groupBy(step.alias("step")).agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
    below, all_steps = Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    wrong = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(all_steps)
    right = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(all_steps)
    gap = F.col("step") - F.coalesce(F.lag("step").over(Window.partitionBy(F.lit(0)).orderBy("step")), F.col("step"))
    best = steps.select("step", (right - wrong).alias("value"), gap.alias("gap")).where("value is not null").orderBy(F.desc("value"), "step").first()
    # Half-way between the examples on both sides.
    return (best["step"] - (best["gap"] - 1) / 2) / 1000 if best and best["value"] > 0 else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule (host and path of the rule that decides, else null), verdict and score.

    ``verdict`` is the rule's or, without one, the models': allow from the threshold on. ``score`` is the logarithm of
    the ratio between the models of allowed and of blocked URLs per character, above 0 where the URL is more like the
    allowed ones; it is 0 if rules decide no URL. A null URL or one without ``://`` has neither host nor path and is
    judged by the models alone, as an empty address. Repeated rows and ids are judged one by one. Other columns are
    not read. ``rules`` are parameters, a few hundred at most.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    plain = F.regexp_replace(F.lower(F.concat("host", "path")), f"[^{_KEPT}]", "_")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", _longest_rule(rules)).select("page_id", "host", "path", "found.rule", "found.verdict", F.concat(F.lit("//"), plain, F.lit(" ")).alias("symbols"))
    held = F.pmod(F.xxhash64("symbols"), F.lit(HELD_OUT)) == 0
    allowed = (F.col("verdict") == ALLOW).alias("allowed")
    weights = _weights(rows.where(F.col("rule").isNotNull() & ~held).select("symbols", allowed))

    # A row's number depends on its place in the files only, so a repeated task numbers it alike.
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    own = ["row", "page_id", "host", "path", "rule", "verdict"]
    strings = _strings(F.col("symbols"), CONTEXT + 1)
    grams = numbered.select(*own, F.length("symbols").alias("size"), held.alias("held"), F.explode(strings).alias("gram"))
    summed = grams.join(F.broadcast(weights), "gram", "left").groupBy(*own, "size", "held").agg(F.sum("weight").alias("total"))
    scored = stored(summed.select(*own, "held", (F.coalesce("total", F.lit(0.0)) / F.col("size")).alias("score")), "url_scores")

    least = _threshold(scored.where("rule is not null and held").select(allowed, "score"))
    judged = F.when(F.col("score") >= least, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
