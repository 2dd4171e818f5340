"""Scan for licenses: short names word for word, longer notices also where they were edited.

Each run of consecutive words of a document is hashed and joined with the places of equal runs in
the templates. A match lies on a diagonal: its place in the document less its place in the
template. A copied notice has many matches on one diagonal; words put in or left out move the rest
of it to a neighbouring one. Matches are therefore gathered by diagonal, and diagonals next to
each other are merged. A span is reported if matching runs cover enough of its template's words.
Every match is compared word by word, so equal hashes alone never count.

Names are matched by pairs of words and must be complete; notices by runs of four.

Only matches and one row per document are shuffled, never texts or hashes without a match. Null,
empty and wordless texts hold no license. Repeated rows get the same findings, each its own row.
Only the key and the text are read, so no other column can clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table

#: Names of licenses, by label.
NAMES = {"mit": "MIT License", "apache": "Apache License", "gpl": "General Public License"}
#: Notices that grant a license, by label. The Creative Commons ones are put together from their parts.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"cc-{kind}", f"Licensed under CC {kind} {version}")
      for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("3.0", "4.0")),
]
#: Words in a run, for names and for notices.
NAME_RUN, NOTICE_RUN = 2, 4
#: Words put in or left out between two matches that still belong to one notice.
SHIFT = 4
#: Share of a notice's words that matching runs must cover.
COVERED = 0.8


def _words(text: Column) -> Column:
    """Runs of digits, letters and all non-ASCII characters, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column, pairs: Column) -> Column:
    """The hashes of all pairs of words, then those of all runs of four; the last ones are shorter."""
    return F.concat(pairs, F.transform(pairs, lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.lit(NOTICE_RUN))))


def _with_runs(texts: DataFrame) -> DataFrame:
    """Add ``runs``, the hashes of the text's ``words``."""
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    return texts.withColumn("pairs", pairs).withColumn("runs", _runs(F.col("words"), F.col("pairs"))).drop("pairs")


def _templates(spark: SparkSession, names: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per run of each template: its hash, words and place, and the template's label and length."""
    texts = [(label, text, NAME_RUN) for label, text in names.items()] + [(label, text, NOTICE_RUN) for label, text in notices]
    rows = [F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(run).alias("run"))
            for n, (label, text, run) in enumerate(texts)]
    split = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("text")))
    length = F.size("words")
    first = F.when(F.col("run") == NAME_RUN, 0).otherwise(length)
    return (_with_runs(split).select("template", "label", "run", "words", length.alias("length"), F.posexplode_outer("runs").alias("k", "hash"))
            .withColumn("place", F.col("k") - first).where("place BETWEEN 0 AND length - run")
            .select("template", "label", "run", "length", "place", "hash", F.slice("words", F.col("place") + 1, F.col("run")).alias("same")))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", names: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document: its ``key``, ``n_words``, and ``spans`` by place, each with its ``label``, the first
    word (``start``), the word after the last (``end``), the share of the template it covers (``score``) and
    whether it is a ``name``."""
    templates = _templates(docs.sparkSession, NAMES if names is None else names, NOTICES if notices is None else notices)
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text"), _words(F.col(text)).alias("words"))
    # A first entry without a hash stands for the document itself.
    runs = _with_runs(texts).withColumn("runs", F.concat(F.array(F.lit(None).cast("long")), "runs"))
    # The outer form keeps Spark from filtering on the number of runs, which would hash each word's neighbours again and again.
    runs = runs.select("key", "text", "words", F.size("words").alias("n_words"), F.posexplode_outer("runs").alias("k", "of"))
    at = F.col("k") - 1 - F.when(F.col("run") == NAME_RUN, 0).otherwise(F.col("n_words"))
    matches = (runs.join(templates, F.col("of") == F.col("hash"), "left").withColumn("at", at)
               .where("k = 0 OR (at >= 0 AND slice(words, greatest(at, 0) + 1, run) = same)")
               .select("key", "text", "n_words", "template", "label", "run", "length", "place", "at")
               .repartition("key", "text"))

    document, template = ["key", "text", "n_words"], ["template", "label", "run", "length"]
    diagonals = matches.groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("rows"), F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("last"))
    along = Window.partitionBy(*document, *template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("run") == NAME_RUN, 0).otherwise(SHIFT)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("group", F.sum("apart").over(along))
              .groupBy(*document, *template, "group").agg(
                  F.first("rows").alias("rows"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
                  F.min("start").alias("start"), (F.max("last") + F.col("run")).alias("end")))
    steps = F.transform("places", lambda p, i: F.least(F.col("run"), F.coalesce(F.get("places", i + 1) - p, F.col("run"))))
    score = F.aggregate(steps, F.lit(0), lambda total, step: total + step) / F.col("length")
    name = F.col("run") == NAME_RUN
    span = F.struct("start", "end", "label", score.alias("score"), name.alias("name"))
    found = merged.withColumn("span", F.when(score >= F.when(name, 1.0).otherwise(COVERED), span))
    return (found.groupBy(*document).agg(F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
                                         F.array_sort(F.collect_list("span")).alias("spans"))
            .select(F.col("key").alias(key), "n_words", "spans", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of license names in every document, and the labels of all licenses found."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    names = F.filter("spans", lambda s: s["name"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(names, lambda s: s["start"])).cast("long").alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
