"""Find licence statements in documents by diagonal voting.

Every three words in a row of a document are joined to the places where the same
words stand in licence templates. A statement that follows a template gives many
such matches at one distance between the two positions, its diagonal. Matches are
counted per diagonal. A diagonal with a vote for every place of the template is an
exact statement. Words added or left out shift the diagonal a little, so
neighbouring ones are merged. The span that they cover is then verified: each place
of the template counts once, and only where the text has it after the places before
it. Of overlapping findings, such as those of related licences, the longest stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases of which every exact place is counted, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Longer statements that licences ask authors to place in their works; they may be quoted with small changes.
STATEMENTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "is licensed under the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "is licensed under the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "is licensed under the gnu affero general public license": "agpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "everyone is permitted to copy and distribute verbatim or modified copies of this license document": "gnu-text",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}
GRAM_WORDS = 3
#: The share of a statement's places that must be found, and how far apart diagonals of one finding may lie.
LEAST_SHARE = 0.6
NEIGHBOURS = 3
#: Statements that start so few words apart compete for the same text.
OVERLAP = 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased words. Two capitals outside ASCII whose small letter is an ASCII one are kept apart from it."""
    text = F.replace(F.replace(text, F.lit("\u212a"), F.lit("\u00f8")), F.lit("\u0130"), F.lit("\u00f8"))
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def _is_empty(word: Column) -> Column:
    return (word == "").cast("long")


def _grams(df: DataFrame, keep: list[str], position: str) -> DataFrame:
    """A row for every few words in a row of the column ``words``: ``keep``, the first word's position, and the words as w0, w1, ..."""
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(0))).alias(f"w{i}") for i in range(GRAM_WORDS)]
    rows = df.select(*keep, "words", F.posexplode(F.arrays_zip(*shifted)).alias("at", "gram"))
    return rows.select(*keep, (F.col("at") - _is_empty(F.col("words")[0])).alias(position), *[F.col("gram")[f"w{i}"].alias(f"w{i}") for i in range(GRAM_WORDS)])


def _in_order(near: Column) -> Column:
    """How many places of a template the text has one after another, given the places found on a few diagonals."""
    places = F.flatten(F.transform(near, lambda d: F.transform(d["found"], lambda p: F.struct(p.alias("place"), (p + d["diagonal"]).alias("position")))))
    none = F.struct(F.lit(-1).alias("place"), F.lit(-1).cast("long").alias("position"), F.lit(0).alias("n"))

    def follow(last, x):
        later = (x["place"] > last["place"]) & (x["position"] > last["position"])
        return F.when(later, F.struct(x["place"].cast("int").alias("place"), x["position"].cast("long").alias("position"), (last["n"] + 1).alias("n"))).otherwise(last)

    return F.aggregate(F.array_sort(places), none, follow, lambda last: last["n"])


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, statements: dict[str, str] | None = None) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the smallest and largest
    of their first words, counted from 0. ``labels`` adds those of the statements. ``score`` is the largest share
    found of a phrase or statement. Own ``phrases`` and ``statements`` map texts in lower case, words parted by
    one blank, to labels; they are sent to every task. A null text counts as empty. Rows with the same id and text get the same
    result; rows with the same id and different texts are judged apart.
    """
    phrases, statements = phrases or PHRASES, statements or STATEMENTS
    spark = documents.sparkSession
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *statements.items()])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    templates = templates.withColumn("words", F.split("text", " ")).withColumn("places", F.size("words") - GRAM_WORDS + 1)
    grams = [f"w{i}" for i in range(GRAM_WORDS)]
    known = _grams(templates, ["template", "label", "exact", "places"], "place").withColumn("gram_hash", F.xxhash64(*grams))
    known = known.select("gram_hash", "template", "label", "exact", "places", "place", *[F.col(w).alias(f"t{w}") for w in grams])

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    found = _grams(texts, ["doc_id", "text_hash"], "position").withColumn("gram_hash", F.xxhash64(*grams))
    # The templates are a constant table of a few hundred rows.
    votes = found.join(F.broadcast(known), "gram_hash").where(" and ".join(f"{w} = t{w}" for w in grams))

    document = ["doc_id", "text_hash"]
    template = [*document, "template", "label", "exact", "places"]
    diagonals = votes.groupBy(*template, (F.col("position") - F.col("place")).alias("diagonal"))
    diagonals = diagonals.agg(F.collect_set("place").alias("found")).withColumn("votes", F.size("found"))
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = (F.col("exact") | apart.isNull() | (apart > NEIGHBOURS)).cast("int")
    merged = diagonals.withColumn("starts", starts).withColumn("finding", F.sum("starts").over(along))
    # Repeated words can chain many diagonals: those beside the one with most votes make the finding.
    best = F.first("diagonal").over(Window.partitionBy(*document, "template", "finding").orderBy(F.desc("votes"), "diagonal"))
    merged = merged.withColumn("start", best).where(F.abs(F.col("diagonal") - F.col("start")) <= NEIGHBOURS)
    merged = merged.groupBy(*template, "finding", "start").agg(F.collect_list(F.struct("diagonal", "found")).alias("near"))
    exact, least = F.col("exact"), F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)
    verified = merged.withColumn("n", _in_order(F.col("near"))).withColumn("share", F.col("n") / F.col("places")).where(F.col("share") >= least)
    overlapping = Window.partitionBy(*document, "exact").orderBy("start").rangeBetween(-OVERLAP, OVERLAP)
    verified = verified.withColumn("most", F.max("n").over(overlapping)).where(exact | (F.col("n") == F.col("most")))

    base = F.when(F.col("exact"), F.col("start"))
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    results = verified.groupBy(*document).agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    results = results.withColumnsRenamed({c: f"found_{c}" for c in document})
    empty = _is_empty(F.col("words")[0]) + _is_empty(F.element_at("words", -1))
    counted = texts.select(*document, F.greatest(F.size("words") - empty, F.lit(0)).cast("long").alias("n_words"))
    both = counted.join(results, F.col("doc_id").eqNullSafe(F.col("found_doc_id")) & F.col("text_hash").eqNullSafe(F.col("found_text_hash")), "left")
    return both.select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
