"""Finding the licence of every file: its own notice, or that of the nearest licence file above it."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.sources.checkpoints import saved

# Customary notices, and passages that tell the full licence texts apart, by SPDX licence identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under MIT.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'
    ],
    "BSD-2-Clause": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "
        'AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES',
        "Licensed under the BSD 2-Clause License.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "Licensed under the BSD 3-Clause License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity',
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); '
        "you may not use this file except in compliance with the License."
    ],
    "Artistic-1.0": ['The "Artistic License" Preamble The intent of this document is to state the conditions under which a Package may be copied'],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002 Copyright (C) 2000,2001,2002 Free Software Foundation, Inc."],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, 2008 Free Software Foundation, Inc."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "Creative Commons Legal Code CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Name, version and date of the GNU licences, whose notices differ in nothing else.
GNU = {
    "GPL-1.0": ("General", "1", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": ("General", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007 Copyright (C) 2007"),
}
for _licence, (_name, _version, _date) in GNU.items():
    NOTICES[_licence] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"GNU {_name} Public License as published by the Free Software Foundation, version {_version} of the License.",
        f"GNU {_name} Public License as published by the Free Software Foundation; either version {_version} of the License, "
        "or (at your option) any later version.",
        f"GNU {_name} Public License Version {_version}, {_date} Free Software Foundation, Inc.",
    ]
for _licence, _notices in NOTICES.items():
    _forms = [_licence, f"{_licence}-only", f"{_licence}-or-later"] if _licence in GNU else [_licence]
    _notices.extend(f"SPDX-License-Identifier: {form}" for form in _forms)
MIN_SIMILARITY = 0.7
WINDOWS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.15, 1.3)  # lengths of the compared passages, as parts of a notice's length
MIN_TERMS = 4  # of a notice that a passage must have, or all of a shorter one; a lone "mit", German for "with", is no notice
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
# Terms that make another licence of a notice: versions, and the variants of the Creative Commons licences and MIT-0.
VARIANT = re.compile(r"v?[0-9]+(?:\.[0-9]+)+|0|n[cd]|sa|noncommercial|noderiv(?:ative)?s|sharealike")
DECLARATION = r"SPDX-License-Identifier:\s*\S"


class NoticeMatcher:
    """TF-IDF cosine similarity of passages to the notices; the idf comes from the notices themselves."""

    def __init__(self, notices: dict[str, list[str]]):
        texts = [(licence, TERM.findall(text.lower())) for licence, all_ in notices.items() for text in all_]
        uses = Counter(term for _, terms in texts for term in set(terms))
        self.licences = [licence for licence, _ in texts]
        self.terms = {term: at for at, term in enumerate(uses)}
        self.weights = np.array([math.log((len(texts) + 1) / n) for n in uses.values()])
        self.unknown = math.log(len(texts) + 1) ** 2  # squared weight of a term that no notice has
        self.matrix = np.zeros((len(texts), len(uses)))
        for row, (_, terms) in enumerate(texts):
            for term, times in Counter(terms).items():
                self.matrix[row, self.terms[term]] = times * self.weights[self.terms[term]]
        self.matrix /= np.linalg.norm(self.matrix, axis=1, keepdims=True)
        self.least = [min(MIN_TERMS, len(set(terms))) for _, terms in texts]
        self.lengths = [len(terms) for _, terms in texts]
        self.squares = np.append(self.weights**2, self.unknown)
        self.variants = [{term for term in terms if VARIANT.fullmatch(term)} for _, terms in texts]

    def similarity(self, row: int, window: np.ndarray) -> float:
        """Similarity of a window of term numbers, -1 for unknown terms, to one notice."""
        at, times = np.unique(window[window >= 0], return_counts=True)
        if np.count_nonzero(self.matrix[row, at]) < self.least[row]:
            return 0.0
        own = (times**2 * self.squares[at]).sum() + (len(window) - times.sum()) * self.unknown
        return float(self.matrix[row, at] @ (times * self.weights[at]) / math.sqrt(own))

    def scan(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose notice is most like any passage of the text, from the minimum similarity on.

        Passages are all windows of about the notice's length, across lines and
        paragraphs. Only those are compared in full whose similarity could be
        the highest: counting every term as if it came once in the window gives
        an upper bound, from running totals.
        """
        terms = TERM.findall((text or "").lower())
        present = [self.terms[t] for t in set(terms) if t in self.terms]
        possible = np.flatnonzero((self.matrix[:, present] ** 2).sum(axis=1) >= MIN_SIMILARITY**2)
        if not len(possible):
            return None, 0.0
        numbers = np.array([self.terms.get(t, -1) for t in terms])
        norms = np.append(0.0, self.squares[numbers].cumsum())
        telling = [(at, term) for at, term in enumerate(terms) if VARIANT.fullmatch(term)]
        best, licence = MIN_SIMILARITY - 1e-9, None
        for row in sorted(possible, key=lambda row: -self.lengths[row]):
            reach = 3 if self.variants[row] else 0  # a notice with a version may be cut off before it
            others = np.array([at for at, term in telling if term not in self.variants[row]], np.int64)
            products = np.append(0.0, np.append(self.matrix[row] * self.weights, 0.0)[numbers].cumsum())
            for size in sorted({min(len(terms), math.ceil(self.lengths[row] * part)) for part in WINDOWS}):
                bounds = (products[size:] - products[:-size]) / np.sqrt(norms[size:] - norms[:-size])
                starts = np.flatnonzero(bounds > best + 1e-9)
                # a version or variant that the notice lacks, in the window or soon after it, names another licence
                starts = starts[np.searchsorted(others, starts) == np.searchsorted(others, starts + size + reach, "right")]
                for start in starts[np.argsort(-bounds[starts], kind="stable")]:
                    if bounds[start] <= best + 1e-9:
                        break
                    similarity = self.similarity(row, numbers[start : start + size])
                    if similarity > best + 1e-9:
                        best, licence = similarity, self.licences[row]
        return (licence, min(best, 1.0)) if licence else (None, 0.0)


def notices_in(text: str, notices: dict[str, list[str]]) -> Column:
    """Column of ``licence`` and ``similarity`` for the texts in column ``text``; null where no notice is found."""

    @pandas_udf("licence string, similarity double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        matcher = NoticeMatcher(notices)
        return pd.DataFrame([matcher.scan(t) for t in texts], columns=["licence", "similarity"])

    return scan(F.col(text))


def file_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, carried: tuple[str, ...] = ()) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``licence_file`` of every row of ``files`` (``path``, ``text``), beside the ``carried`` columns.

    A notice in the file itself counts first; ``licence_file`` is then the
    file's own path. Otherwise the file takes over the licence of the licence
    file (LICENSE, COPYING ...) in its own or the nearest directory above; of
    several in one directory, the most similar, then the first by path. A file
    with an SPDX identifier that no notice has takes over none. Files
    without either, and those without a path or text, have null there. An
    empty table gives an empty result.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    declared = F.coalesce(F.col("text").rlike(DECLARATION), F.lit(False)).alias("_declared")
    scanned = files.select("path", *[F.col(c).alias(f"_carried_{c}") for c in carried], declared, notices_in("text", notices).alias("found"))
    scanned = saved(scanned.select("*", folder.alias("folder"), "found.licence", "found.similarity").drop("found"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    best = F.min(F.struct((-F.col("similarity")).alias("order"), F.col("path").alias("licence_file"), "licence", "similarity"))
    granted = scanned.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder").agg(best.alias("granted"))
    # Each directory looks upwards once, however many files it has.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")))
    folders = scanned.where("licence IS NULL AND NOT _declared AND folder IS NOT NULL").select("folder").distinct()
    steps = folders.select("folder", F.explode(above).alias("step")).select("folder", "step.depth", "step.above")
    nearest = steps.join(granted.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max_by("granted", "depth").alias("granted"))
    inherited = F.when(~F.col("_declared"), F.col("granted")).alias("granted")
    joined = scanned.join(nearest, "folder", "left").select(*scanned.columns, inherited)
    own = F.col("licence").isNotNull()
    return joined.select(
        *[F.col(f"_carried_{c}").alias(c) for c in carried],
        "path",
        F.coalesce("licence", "granted.licence").alias("licence"),
        F.when(own, F.col("similarity")).otherwise(F.col("granted.similarity")).alias("similarity"),
        F.when(own, F.col("path")).otherwise(F.col("granted.licence_file")).alias("licence_file"),
    )
