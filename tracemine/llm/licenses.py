"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

Lines that belong to one sentence are put together first, without comment marks, so notices
wrapped over several lines of a source file are read whole.  A logistic regression over word
pairs and triples then tells licence families and ordinary text apart.  It is trained on notices
built from the families' names, identifiers and opening sentences.  How sure it is that a text is
a notice at all is calibrated on sentences and paragraphs held out from training.
A family is reported if the text is likelier a notice than not, and if one of the family's
templates is found in it.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.llm.fingerprints import bound
from tracemine.llm.tables import smallest_hashes, stored

ORDINARY = "none"
#: Share of a template's word pairs and triples that a confirmed notice holds.
TEMPLATE_SHARE = 0.8
#: Documents whose paragraphs are used as ordinary text in training, at most (those with the smallest hashes).
TRAINING_DOCUMENTS = 500
#: One in so many training texts is held out to calibrate the classifier.
HELD_OUT = 5
#: Lengths of lines that may have been wrapped in the middle of a sentence, before a capital letter.
WRAPPED = (40, 120)

#: Names that notices use for each family of licences.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License, version 2",
            "the GNU General Public License", "the GNU GPL", "GPL version 3", "GPLv3"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "LGPL version 3"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL version 3"],
    "BSD": ["the BSD License", "the 3-Clause BSD License", "the 2-Clause BSD License", "the New BSD License"],
    "MPL": ["the Mozilla Public License, version 2.0", "the Mozilla Public License", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC 3.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "CC BY-NC-SA 3.0",
                    "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "EPL": ["the Eclipse Public License 2.0", "the Eclipse Public License v1.0", "the Eclipse Public License", "EPL 2.0"],
    "ISC": ["the ISC License", "the ISC licence"],
    "Unlicense": ["the Unlicense", "The Unlicense license"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License"],
    "Zlib": ["the zlib License", "the zlib/libpng License"],
    "CDDL": ["the Common Development and Distribution License", "CDDL 1.0"],
    "EUPL": ["the European Union Public Licence", "EUPL 1.2"],
    "OFL": ["the SIL Open Font License, Version 1.1", "the SIL Open Font License"],
    "Artistic": ["the Artistic License 2.0", "the Artistic License"],
}

#: Identifiers of the families in machine-readable headers.
IDENTIFIERS = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "MPL": ["MPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], "CC0": ["CC0-1.0"], "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"], "CC-BY-ND": ["CC-BY-ND-4.0"], "CC-BY-NC-SA": ["CC-BY-NC-SA-4.0"],
    "EPL": ["EPL-1.0", "EPL-2.0"], "ISC": ["ISC"], "Unlicense": ["Unlicense"], "BSL-1.0": ["BSL-1.0"], "Zlib": ["Zlib"],
    "CDDL": ["CDDL-1.0"], "EUPL": ["EUPL-1.2"], "OFL": ["OFL-1.1"], "Artistic": ["Artistic-2.0"],
}

#: Sentences that notices put the names into.
FRAMES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under the terms of {}.",
          "This software is released under {}.", "Available under {}."]

#: First words of the licences' own texts and usual file headers.
OPENINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "Apache-2.0": ["You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"],
    "Zlib": ["In no event will the authors be held liable for any damages arising from the use of this software"],
    "CDDL": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
}

#: What the same sentences hold in text that isn't about licences.
OTHER_OBJECTS = ["a new name", "the old management", "pressure from the public", "the terms of the contract", "court order",
                 "the general rules", "a public programme", "version 2 of the plan", "the film's first title", "the apache helicopter"]


def word_groups(text: Column) -> Column:
    """Hashes of pairs and triples of neighbouring words; dots inside numbers stay."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.'-]+"), lambda w: w != "")

    def groups(w: Column) -> Column:
        pairs = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
        triples = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.concat(pairs, triples)

    # marks at the end of a word aren't part of it
    return bound(F.transform(words, lambda w: F.rtrim(w, F.lit(".'-"))), groups)


def sentences(text: Column) -> Column:
    """A text's lines, those of one sentence together: structs of the first line's number and the lines.

    Comment marks at both ends of a line are left out; a line of nothing else counts as blank.
    A line goes on with the next one unless it ends a sentence or one of them is blank.  Before a
    capital letter it only does if it is as long as wrapped lines are.
    """
    lines = F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"^[\s/*#;%!<>|-]+|[\s*/#>|-]+$", ""))

    def grouped(lines: Column) -> Column:
        def begins(line: Column, i: Column) -> Column:
            last = F.get(lines, i - 1)
            joined = ((last != "") & (line != "") & ~last.rlike(r"[.!?:][\"')\]]*$")
                      & (line.rlike(r"^[\p{Ll}\p{N}(\"']") | F.length(last).between(*WRAPPED)))
            return F.when((i == 0) | ~joined, i)

        first = F.filter(F.transform(lines, begins), lambda i: i.isNotNull())
        return bound(first, lambda first: F.transform(first, lambda i, n: F.struct(
            i.alias("start"), F.slice(lines, i + 1, F.coalesce(F.get(first, n + 1), F.size(lines)) - i).alias("lines"))))

    return bound(lines, grouped)


def templates(spark: SparkSession) -> list[tuple[str, str, list[int]]]:
    """Names, identifiers and openings of each family, with their word groups."""
    headers = {f: [f"SPDX-License-Identifier: {i}" for i in ids] for f, ids in IDENTIFIERS.items()}
    rows = [(f, t.removeprefix("the ")) for table in (NAMES, headers, OPENINGS) for f, texts in table.items() for t in texts]
    rows = spark.createDataFrame([r for r in rows if " " in r[1]] + [("Unlicense", "the Unlicense")], "family string, template string")
    return [tuple(r) for r in rows.select("*", F.array_distinct(word_groups(F.col("template")))).collect()]


class Classifier(NamedTuple):
    """Classes (ordinary text first), their intercepts, their weights by word group, and the
    slope and intercept that turn the odds of a notice into calibrated ones."""
    classes: list[str]
    base: list[float]
    weights: dict[int, list[float]]
    slope: float
    shift: float


def _notice_odds(ordinary: Column) -> Column:
    """Logarithm of the odds against ordinary text, from its probability."""
    return F.log((1 - ordinary + 1e-9) / (ordinary + 1e-9))


def _examples(docs: DataFrame) -> DataFrame:
    """Training texts as ``family``, ``groups`` and ``held`` (out for calibration)."""
    spark = docs.sparkSession
    framed = [(f, frame.format(n)) for (f, names), frame in product(NAMES.items(), FRAMES) for n in names]
    framed += [(ORDINARY, frame.format(o)) for frame, o in product(FRAMES, OTHER_OBJECTS)]
    made = [(*row, n % HELD_OUT == 0) for n, row in enumerate(framed)]
    # texts that stand for themselves are all learnt, as often as a name in its sentences
    fixed = [(f, t) for f, texts in OPENINGS.items() for t in texts]
    fixed += [(f, f"SPDX-License-Identifier: {i}") for f, ids in IDENTIFIERS.items() for i in ids]
    made += [(*row, False) for row in fixed for _ in FRAMES]
    made = spark.createDataFrame(made, "family string, notice string, held boolean").select("family", word_groups(F.col("notice")).alias("groups"), "held")
    known = sorted({g for _, _, groups in templates(spark) for g in groups})
    usual = (smallest_hashes(docs.select("text").where("trim(text) <> ''"), ["text"], TRAINING_DOCUMENTS)
             .select(F.explode(sentences(F.col("text"))).alias("part"))
             .select(F.lit(ORDINARY).alias("family"), word_groups(F.array_join("part.lines", " ")).alias("groups"))
             .where((F.size("groups") > 0) & ~F.arrays_overlap("groups", F.lit(known)))
             .select("*", (F.pmod(F.xxhash64("groups"), F.lit(HELD_OUT)) == 0).alias("held")))
    return made.union(usual)


def train(docs: DataFrame) -> Classifier:
    """Fit the classifier and calibrate it.

    Ordinary text is learnt from paragraphs of the corpus that hold no template, and from
    notice-like sentences about other things.  In both steps it gets half of all weight, and
    each family the same share of the other half.
    """
    rows = stored(_examples(docs))
    classes = [ORDINARY, *NAMES]
    label = F.array_position(F.lit(classes), F.col("family")).cast("double") - 1
    vectorizer = CountVectorizer(inputCol="names", outputCol="features", binary=True, minDF=2.0, vocabSize=1 << 14)
    rows = rows.withColumn("names", F.col("groups").cast("array<string>"))
    vectorizer = vectorizer.fit(rows.where((F.col("family") != ORDINARY) & ~F.col("held")))

    def part(held: bool) -> DataFrame:
        chosen = rows.where(F.col("held") == held)
        sizes = {r[0]: r[1] for r in chosen.groupBy("family").count().collect()}
        share = {f: (50.0 * len(NAMES) if f == ORDINARY else 50.0) / n for f, n in sizes.items()}
        weight = F.element_at(F.create_map(*[F.lit(x) for item in share.items() for x in item]), F.col("family"))
        return vectorizer.transform(chosen).select("features", label.alias("label"), weight.alias("weight"))

    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, maxIter=60).fit(part(held=False))
    weights = dict(zip(map(int, vectorizer.vocabulary), model.coefficientMatrix.toArray().T.tolist()))
    odds = model.transform(part(held=True)).select(
        _notice_odds(vector_to_array("probability")[0]).alias("odds"), F.signum("label").alias("label"), "weight")
    fitted = LogisticRegression(weightCol="weight", regParam=0.01).fit(VectorAssembler(inputCols=["odds"], outputCol="features").transform(odds))
    return Classifier(classes, model.interceptVector.toArray().tolist(), weights, float(fitted.coefficients[0]), fitted.intercept)


def _held_from(lines: Column, template: Column) -> Column:
    """The last line from which on the lines hold all word groups of the template that they hold."""
    following = F.transform(lines, lambda x, i: F.struct(i.alias("at"), F.concat_ws(" ", x, F.get(lines, i + 1)).alias("text")))

    def add(found: Column, line: Column) -> Column:
        return bound(F.array_union(found["groups"], F.array_intersect(template, word_groups(line["text"]))), lambda groups: F.struct(
            groups.alias("groups"), F.when(F.size(groups) > F.size(found["groups"]), line["at"]).otherwise(found["at"]).alias("at")))

    nothing = F.struct(F.array().cast("array<bigint>").alias("groups"), F.lit(0).alias("at"))
    return F.aggregate(F.reverse(following), nothing, add, lambda found: found["at"])


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in whole texts.

    Returns one row per sentence or line with a notice: ``doc_id``, ``paragraph`` (number of the
    line it begins on, from 0), ``family``, ``probability``, ``template``, ``template_share`` (of
    the template's word groups that the notice holds) and ``notice`` (its lines, joined).  Null
    and empty texts have none.  Repeated rows are reported as often as they occur, and rows
    without a doc_id under null.  An empty table gives no rows.
    """
    model = train(docs)
    learnt = list(model.weights)
    vocabulary = F.lit(learnt)
    parts = (docs.select("doc_id", F.explode(sentences(F.col("text"))).alias("part"))
             .withColumn("found", F.array_distinct(F.filter(word_groups(F.array_join("part.lines", " ")), lambda g: g.isin(learnt))))
             .where(F.size("found") > 0))
    columns = [F.lit([w[i] for w in model.weights.values()]) for i in range(len(model.classes))]

    def classified(at: Column) -> Column:
        def power(start: float, column: Column) -> Column:
            return F.exp(F.aggregate(at, F.lit(start), lambda s, i: s + F.get(column, i)))

        def best(p: Column) -> Column:
            families = F.slice(p, 2, len(NAMES))
            total = F.aggregate(families, F.lit(0.0), lambda s, x: s + x)
            notice = 1 / (1 + F.exp(-(model.slope * _notice_odds(p[0] / (p[0] + total)) + model.shift)))
            return F.struct(F.element_at(F.lit(model.classes[1:]), F.array_position(families, F.array_max(families)).cast("int")).alias("family"),
                            notice.alias("notice"), (notice * F.array_max(families) / total).alias("probability"))

        return bound(F.array(*map(power, model.base, columns)), best)

    at = F.transform("found", lambda g: F.array_position(vocabulary, g).cast("int") - 1)
    known = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("template"), F.lit(g).alias("groups"))
                      for f, t, g in templates(docs.sparkSession)])

    def closest(family: Column, groups: Column) -> Column:
        """The template that is held best, and of those the longest."""
        return F.array_max(F.transform(F.filter(known, lambda t: t["family"] == family), lambda t: F.struct(
            (F.size(F.array_intersect(t["groups"], groups)) / F.size(t["groups"])).alias("share"),
            F.size(t["groups"]).alias("size"), t["template"].alias("template"), t["groups"].alias("groups"))))

    # an explode keeps the optimizer from working out the same values again for each use
    ranked = parts.select("doc_id", "part", F.explode(F.array(bound(at, classified))).alias("class")).where("class.notice >= 0.5")
    confirmed = (ranked.withColumn("best", F.explode(F.array(bound(word_groups(F.array_join("part.lines", " ")),
                                                                   lambda g: closest(F.col("class.family"), g)))))
                 .where(F.col("best.share") >= TEMPLATE_SHARE)
                 .withColumn("first", F.explode(F.array(_held_from(F.col("part.lines"), F.col("best.groups"))))))
    return confirmed.select(
        "doc_id", (F.col("part.start") + F.col("first")).alias("paragraph"), "class.family", "class.probability", "best.template",
        F.col("best.share").alias("template_share"),
        F.array_join(F.slice("part.lines", F.col("first") + 1, F.size("part.lines")), " ").alias("notice"))
