"""Licence scanning by diagonal voting.

Every run of k words of a document is joined by hash to the positions where the same run
stands in a licence template. A match votes for the diagonal "document position minus template
position". A passage copied from a template collects all its votes on one diagonal; words put
in or left out shift it to a neighbouring one, so nearby diagonals are merged before a span is
judged by the share of its template that it covers. Where notices of several licences match the
same words, the one covered best counts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.grams import gram_hashes, word_array

#: Licence names whose words must stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening or characteristic sentences of well-known licences and notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Released under the MIT License": "mit",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
}

PHRASE_GRAM = 2
NOTICE_GRAM = 4
#: Diagonals at most this many words apart belong to one passage.
MAX_SHIFT = 3
#: A passage is a licence if it covers this share of a template's k-grams.
MIN_COVERAGE = 0.6

END_OF_TEXT = 0


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per k-gram position of each template: a few hundred rows."""
    rows = [(i, text, label, k) for i, (text, label, k) in enumerate([*((t, x, PHRASE_GRAM) for t, x in phrases.items()), *((t, x, NOTICE_GRAM) for t, x in notices.items())])]
    words = spark.createDataFrame(rows, "template int, template_text string, label string, k int").withColumn("template_words", word_array(F.col("template_text")))
    grams = F.when(F.col("k") == PHRASE_GRAM, gram_hashes("template_words", PHRASE_GRAM)).otherwise(gram_hashes("template_words", NOTICE_GRAM))
    listed = words.select("template", "label", "k", grams.alias("grams"))
    return listed.select("template", "label", "k", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences named or quoted in each text, one row per input row.

    Returns ``id``, ``n_words``, ``n_base`` (places where a phrase's words stand together),
    ``first_word`` and ``last_word`` (their smallest and largest start, null without any),
    ``base_labels``, ``labels`` (those of notices too), ``score`` (best template coverage, 0
    without a label) and ``spans`` (label, first word, coverage of each passage found). Null and
    empty texts have no words and no labels; repeated rows are judged one by one.
    """
    if any(len(re.findall(r"[a-z0-9]+", p.lower())) < PHRASE_GRAM for p in phrases):
        raise ValueError(f"phrases need at least {PHRASE_GRAM} words")
    spark = docs.sparkSession
    templates = template_grams(spark, phrases, notices)
    # one row of its own per text, so that texts without any match stay in the result
    end_mark = spark.range(1).select(F.lit(0).alias("k"), F.lit(END_OF_TEXT).cast("bigint").alias("gram"))
    templates = templates.unionByName(end_mark, allowMissingColumns=True)

    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), word_array(F.col(text_column)).alias("words"))
    hashed = worded.select(
        "row", "id", F.size("words").alias("n_words"),
        F.concat(gram_hashes("words", PHRASE_GRAM), F.array(F.lit(END_OF_TEXT).cast("bigint")), gram_hashes("words", NOTICE_GRAM)).alias("grams"),
    )
    # the outer form keeps Spark from deriving a filter that would hash every text twice
    exploded = hashed.select("row", "id", "n_words", F.posexplode_outer("grams").alias("place", "gram"))
    # phrase k-grams come first, then the end mark, then the notices' k-grams
    n_phrase = F.greatest(F.col("n_words") - (PHRASE_GRAM - 1), F.lit(0))
    at_phrase, at_end = F.col("place") < n_phrase, F.col("place") == n_phrase
    position = F.when(at_phrase, F.col("place")).otherwise(F.col("place") - n_phrase - 1)
    kind = F.when(at_phrase, PHRASE_GRAM).when(at_end, 0).otherwise(NOTICE_GRAM)
    hits = exploded.join(F.broadcast(templates), "gram").where(F.col("k") == kind)
    votes = hits.groupBy("row", "id", "n_words", "template", "label", "k", "n_grams", (position - F.col("at")).alias("diagonal")).agg(F.count_distinct("at").alias("votes"))

    # neighbouring diagonals of a template form one passage; phrases must match on a single one
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    grouped = votes.withColumn("new", F.when((F.col("k") == NOTICE_GRAM) & (apart <= MAX_SHIFT), 0).otherwise(1)).withColumn("passage", F.sum("new").over(order))
    spans = (
        grouped.groupBy("row", "id", "n_words", "template", "label", "k", "n_grams", "passage")
        .agg(F.min("diagonal").alias("first_word"), F.sum("votes").alias("votes"))
        .withColumn("coverage", F.least(F.lit(1.0), F.try_divide("votes", "n_grams")))
    )
    base = (F.col("k") == PHRASE_GRAM) & (F.col("votes") == F.col("n_grams"))
    # notices share sentences, so of those that overlap only the best match is the licence meant
    quoted = (F.col("k") == NOTICE_GRAM) & (F.col("coverage") >= MIN_COVERAGE)
    spans = spans.withColumn("quoted", quoted)
    by_place = Window.partitionBy("row", "quoted").orderBy("first_word", "template", "passage")
    reached = F.max(F.col("first_word") + F.col("n_grams") + (NOTICE_GRAM - 1)).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("first_word") >= reached, F.lit(True)).cast("int")).withColumn("quote", F.sum("apart").over(by_place))
    best = F.max("coverage").over(Window.partitionBy("row", "quoted", "quote"))
    spans = spans.withColumn("quoted", F.col("quoted") & (F.col("coverage") == best))
    found = base | F.col("quoted")
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("row", "id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(found, F.struct("first_word", "label", "coverage")))).alias("spans"),
    ).drop("row").withColumn("n_words", F.col("n_words").cast("bigint"))
