"""Find license notices in documents with MinHash bands over text windows.

A window is as long as a notice. Its MinHash values agree with those of the
notice as often as their word shingles overlap; windows that agree in any band
are checked by the share of the notice's shingles they hold. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.rows import small_side, text_hash
from cohortlens.llm.text import let, shingle_hashes, split_words
from cohortlens.session import new_run_dir, stage_writer

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# One MinHash value per band: a window that holds 80% of a notice and starts up to a quarter of its
# length early still shares over half of all shingles, and is missed with a chance below 2 ** -24.
BANDS = 24

# Usual notices by which a text names its license: (license, notice).
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def notices_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    return spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)],
                                 "notice_id int, license string, notice string")


def _hashes(text: Column) -> Column:
    words = F.transform(split_words(text, SEPARATORS), F.lower)
    return let(words, lambda w: shingle_hashes(w, SHINGLE_WORDS))


def _bands(shingles: Column) -> Column:
    """The MinHash value of every band, with the band's number and the shingle that has the value."""
    def band(k: int) -> Column:
        least = F.array_min(F.transform(shingles, lambda h: F.struct(F.xxhash64(F.lit(k), h).alias("value"), h.alias("mark"))))
        return let(least, lambda x: F.struct(F.lit(k).alias("band"), x["value"].alias("value"), x["mark"].alias("mark")))

    return F.array(*[band(k) for k in range(BANDS)])


def _families(shingles: dict[int, set[int]]) -> dict[int, int]:
    """Notices that share half of their shingles, as wordings of one text do, get the same number."""
    families: dict[int, int] = {}
    for own, mine in sorted(shingles.items()):
        alike = (families[other] for other in families if 2 * len(mine & shingles[other]) >= min(len(mine), len(shingles[other])))
        families[own] = next(alike, own)
    return families


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """License notices in each document, compared by runs of five words without case or punctuation.

    ``notices`` has notice_id, license and notice; it is a list kept by hand, whose MinHash values
    become part of the query. Returns one row per document and license found: ``id_col``, text_hash, license,
    notice_id, first_word (where the notice starts, the first of equals) and containment (share of the notice's shingles
    in it, at least ``min_containment``). Where a passage matches notices with similar wording, such as those of GPL
    and AGPL, only the best match counts. Notices under five words are ignored. NULL, empty and short texts and
    empty tables give no rows; repeated rows are reported once.
    """
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "licenses"))
    notices = notices_table(spark) if notices is None else notices
    known = stage(notices.select("notice_id", "license", F.array_distinct(_hashes(F.col("notice"))).alias("of_notice"))
                  .filter(F.size("of_notice") > 0).select("*", _bands(F.col("of_notice")).alias("bands")), "notices")
    rows = known.select("notice_id", "of_notice", "bands").collect()
    if not rows:
        return docs.select(F.col(id_col), text_hash(F.col(text_col)).alias("text_hash")).limit(0).crossJoin(
            known.select("license", "notice_id", F.lit(0).alias("first_word"), F.lit(0.0).alias("containment")).limit(0))

    # A window agrees with a notice in a band only if it holds the shingle with the notice's smallest value there.
    # Looking these marks up finds all windows that agree in any band, so no other window is built.
    marks: dict[int, set[int]] = {}
    for row in rows:
        marks.setdefault(len(row["of_notice"]), set()).update(band["mark"] for band in row["bands"])

    def any_of(values: set[int]) -> Column:
        return F.array(*[F.lit(h) for h in sorted(values)])

    every = any_of(set().union(*marks.values()))
    hashed = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                         _hashes(F.coalesce(F.col(text_col), F.lit(""))).alias("h"))
    hashed = stage(hashed.filter(F.arrays_overlap("h", every)).distinct(), "texts")
    places = F.filter(F.transform("h", lambda h, i: F.struct(i.alias("at"), h.alias("mark"))),
                      lambda p: F.array_contains(every, p["mark"]))

    def of_size(at: Column, size: int) -> Column:
        """(first, size) of the windows that hold the place, for one length of a notice."""
        step = max(1, size // 4)
        length = size + step - 1
        low = F.greatest(F.lit(0), F.ceil((at - length + 1) / step).cast("int"))
        return F.transform(F.sequence(low, F.floor(at / step).cast("int")), lambda k: F.struct(
            (k * step).alias("first"), F.lit(length).alias("size")))

    def around(found: Column, size: int) -> Column:
        own = F.filter(found, lambda p: F.array_contains(any_of(marks[size]), p["mark"]))
        return F.transform(own, lambda p: of_size(p["at"], size))

    def windows(found: Column) -> Column:
        return F.array_distinct(F.flatten(F.concat(*[around(found, size) for size in sorted(marks)])))

    cut = hashed.select("id", "text_hash", "h", F.explode(let(places, windows)).alias("w")).select(
        "id", "text_hash", F.col("w.first").alias("first_word"), F.slice(
            "h", F.col("w.first") + 1, F.col("w.size")).alias("of_window"))
    banded = cut.select("*", F.explode(_bands(F.col("of_window"))).alias("b")).select("*", "b.band", "b.value").drop("b")
    families = _families({row["notice_id"]: set(row["of_notice"]) for row in rows})
    wanted = stage(known.join(F.broadcast(spark.createDataFrame(list(families.items()), "notice_id int, family int")), "notice_id")
                   .select("*", F.explode("bands").alias("b")).select("*", "b.band", "b.value").drop("b", "bands"), "bands")
    share = F.size(F.array_intersect("of_notice", "of_window")) / F.size("of_notice")
    shared = F.filter(F.transform("of_window", lambda h, i: F.when(F.array_contains("of_notice", h), i)), lambda i: i.isNotNull())
    matched = banded.join(small_side(wanted), ["band", "value"]).select(
        "*", share.alias("containment")).filter(F.col("containment") >= min_containment).select(
        "id", "text_hash", "license", "notice_id", "family", "containment", (F.col("first_word") + F.array_min(shared)).alias("first_word"),
        (F.col("first_word") + F.array_max(shared)).alias("last_word")).distinct()

    # Overlapping matches of one family are readings of the same passage.
    in_order = Window.partitionBy("id", "text_hash", "family").orderBy("first_word", "last_word", "notice_id")
    earlier = F.max("last_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = matched.withColumn("opens", F.coalesce(F.col("first_word") > earlier, F.lit(True)).cast("int")).withColumn(
        "passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    top = F.max("containment").over(Window.partitionBy("id", "text_hash", "family", "passage"))
    best = passages.withColumn("top", top).filter(F.col("containment") == F.col("top")).groupBy("id", "text_hash", "license").agg(
        F.max(F.struct("containment", (-F.col("first_word")).alias("place"), (-F.col("notice_id")).alias("notice"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "text_hash", "license", (-F.col("best.notice")).alias("notice_id"),
                       (-F.col("best.place")).alias("first_word"), "best.containment")
