"""Licence notices among ordinary lines; all texts are made up."""

from tracemine.llm.licenses import find_notices
from tracemine.llm import queries


def test_notices(table):
    docs = table(["First line.\nReleased under the MIT License.\nLast line.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
                  "Copyright 2020 A. Person. All of this is licensed under the Apache License, Version 2.0 (see the file).",
                  "He was released under pressure.\nThe film was released under a new name.\nMIT is a university.", None, "",
                  "This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License applies.",
                  (None, "Released under the MIT License."), "words " * 20_000])
    got = sorted((r.doc_id is None, r.doc_id or 0, r.paragraph, r.family) for r in find_notices(docs).collect())
    assert got == [(False, 0, 1, "MIT"), (False, 1, 0, "CC-BY-NC"), (False, 2, 0, "CC-BY"), (False, 3, 0, "Apache-2.0"),
                   (False, 7, 0, "GPL"), (False, 8, 0, "LGPL"), (True, 0, 0, "MIT")]
    assert find_notices(table([])).count() == 0


def test_sample_table(spark, sf001):
    found = {(r.doc_id, r.paragraph) for r in queries.license_notices(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert found == {(d.doc_id, n) for d in docs for n, line in enumerate((d.text or "").split("\n")) if "icensed under" in line or "MIT License" in line}


#: Headers as they stand in source files, wrapped at different widths and behind different comment marks.
HEADERS = {
    "MIT": """/*
 * Copyright (c) 2020 A. Person
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, subject to the following conditions:
 */""",
    "BSD": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.""",
    "GPL": """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by the
// Free Software Foundation, either version 3 of the License, or
// (at your option) any later version.""",
    "LGPL": """-- This library is free software; you can redistribute it and/or
-- modify it under the terms of the GNU Lesser General Public
-- License as published by the Free Software Foundation.""",
    "Apache-2.0": """;; This file and all others in its folder are licensed under the Apache
;; License, Version 2.0 (the "License");
;; you may not use this file except in compliance with the License.""",
    "EPL": """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at the address below""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice appears in all copies.""",
    "Unlicense": "# This is free and unencumbered software released into the\n# public domain.",
    "MPL": "<!-- This Source Code Form is subject to the terms of the Mozilla Public\n   - License, v. 2.0. -->",
    "AGPL": "// SPDX-License-Identifier: AGPL-3.0-or-later",
}


def test_wrapped_headers(table):
    before = "import os\n\nThe licence of this house was given to the public in 1920.\n\n"
    after = "\n\ndef main():\n    return copy(files)  # software of the general public"
    docs = table([before + header + after for header in HEADERS.values()] + [before + after])
    rows = find_notices(docs).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).add(r.family)
    assert found == {i: {family} for i, family in enumerate(HEADERS)}
    first = {r.doc_id: r.paragraph for r in sorted(rows, key=lambda r: -r.paragraph)}
    assert first == {i: 4 + 3 * (family == "MIT") for i, family in enumerate(HEADERS)}


def test_unlicensed_texts_that_sound_alike(table):
    docs = table(["Permission to enter the hall is hereby granted to any person with a ticket.", "The general public met the new license office.",
                  "The program is free of charge and open to the public.", "Apache tribes lived under the terms of the treaty.",
                  "This software is provided by the school.", "The boost in software sales was general."])
    assert find_notices(docs).collect() == []
