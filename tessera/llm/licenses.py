"""License labels for the files of a source tree.

Passages of every file, as long as a license notice and across line ends, are
compared with the notice by the cosine of their sparse TF-IDF vectors.  SPDX lines
name their license themselves.  A file without a notice of its own takes the
license of the nearest directory at or above it that has a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import settle
from tessera.session import ship_package

_FREE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
         "as published by the Free Software Foundation, ")
_ONLY, _LATER = "version {} of the License.", "either version {} of the License, or (at your option) any later version."
_GNU = [("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
        ("LGPL-2.0", "library", "Library General Public License", "2"), ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "library", "Lesser General Public License", "3"), ("AGPL-3.0", "program", "Affero General Public License", "3")]

#: Short notices, file headers and titles by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0-only", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    *((f"{name}-only", (_FREE + _ONLY).format(work, title, version)) for name, work, title, version in _GNU),
    *((f"{name}-or-later", (_FREE + _LATER).format(work, title, version)) for name, work, title, version in _GNU),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Licenses whose text is another's with a clause more.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
#: Least cosine of a passage with a notice.
LEAST = 0.8
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
#: Terms are words; version numbers and hyphenated words stay whole.
_TERM = re.compile(r"[a-z0-9]+(?:[.-]+[a-z0-9]+)*")
#: A tag line and its license expression.
SPDX_TAG = "spdx-license-identifier"
_SPDX = re.compile(SPDX_TAG + r":[ \t]*(\(*[a-z0-9][a-z0-9.+:-]*\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[a-z0-9][a-z0-9.+:-]*\)*)*)", re.I)
#: Terms of a text compared at once, and pairs of terms when repeats are counted.
CHUNK, PAIRS = 1 << 14, 1 << 22


class NoticeVectors:
    """TF-IDF vectors of notices.  A term's inverse frequency is taken over the
    notices; terms in none of them weigh most, so other text dilutes a match."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        counts = [Counter(_TERM.findall(text.lower())) for _, text in notices]
        self.sizes = [c.total() for c in counts]
        self.seen = Counter(t for c in counts for t in c)
        self.number = {t: k for k, t in enumerate(sorted(self.seen))}
        self.idf = np.array([math.log((1 + len(notices)) / (1 + n)) + 1 for n in [*(self.seen[t] for t in self.number), 0]])
        self.shares = np.zeros((len(self.idf), len(notices)))
        for k, c in enumerate(counts):
            for t, n in c.items():
                self.shares[self.number[t], k] = n * self.idf[self.number[t]]
        self.shares /= np.sqrt((self.shares ** 2).sum(0))

    def telling(self, least: float) -> list[str]:
        """Terms of which every text with a cosine of ``least`` has at least one:
        for each notice its longest terms, until the others weigh too little."""
        chosen = set()
        for vector in self.shares.T:
            left = 1.0
            for term in sorted((t for t, k in self.number.items() if vector[k]), key=lambda t: (-len(t), t)):
                if left < least * least:
                    break
                chosen.add(term)
                left -= vector[self.number[term]] ** 2
        return sorted(t for t in chosen if not any(o in t for o in chosen - {t}))

    def closest(self, text: str, least: float) -> tuple[str, float] | None:
        """The license that the text names in an SPDX line or that a passage of it is
        closest to, and the cosine; ties go to the one that sorts first.  Where the text also
        holds the clause that another license adds to it, it is that other one."""
        found = [(-1.0, tag[1].rstrip("-.:")) for tag in _SPDX.finditer(text)]
        others: dict[str, int] = {}
        terms = np.array([self.number[t] if t in self.number else len(self.number) + others.setdefault(t, len(others))
                          for t in _TERM.findall(text.lower())], np.int64)
        for at in range(0, len(terms), CHUNK):
            part = terms[at:at + CHUNK + max(self.sizes) - 1]
            known = np.minimum(part, len(self.number))
            idf = self.idf[known]
            squares = np.append(0, np.cumsum(idf ** 2))
            dots = np.concatenate([np.zeros((1, len(self.sizes))), np.cumsum(self.shares[known] * idf[:, None], 0)])
            for k, size in enumerate(self.sizes):
                size = min(size, len(terms))
                if size > len(part):
                    continue
                dot = dots[size:, k] - dots[:-size, k]
                # repeated terms only make a passage's vector longer than this
                near = np.flatnonzero(dot >= (least - 1e-9) * np.sqrt(squares[size:] - squares[:-size]))
                step = max(1, PAIRS // size ** 2)
                for first in (near[i:i + step] for i in range(0, len(near), step)):
                    places = first[:, None] + np.arange(size)
                    times = (part[places][:, :, None] == part[places][:, None, :]).sum(2)
                    cosine = dot[first] / np.sqrt((idf[places] ** 2 * times).sum(1))
                    # one word over and over is no notice, however much it weighs
                    held = ((self.shares[known[places], k] > 0) / times).sum(1)
                    cosine = cosine[held > np.count_nonzero(self.shares[:, k]) / 2]
                    found.append((-min(1.0, round(float(cosine.max(initial=0)), 9)), self.names[k]))
        far, name = min(found, default=(0.0, ""))
        far, name = min((hit for hit in found if hit[1] == EXTENDED.get(name) and -hit[0] >= least), default=(far, name))
        return (name, -far) if found and -far >= least else None


def notice_matches(files: DataFrame, key: str, text: str, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST) -> DataFrame:
    """The notice that each file is closest to by any passage of its text: ``key``,
    ``license`` and ``cosine``.

    Files with no cosine of ``least`` are left out; ties go to the license that
    sorts first.  Rows of one ``key`` count as one file."""
    ship_package(files.sparkSession)
    vectors = NoticeVectors(notices)
    telling = [*vectors.telling(least), SPDX_TAG]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lower = batch["content"].str.lower()
            held = batch[np.array([any(t in body for t in telling) for body in lower], bool)]
            found = [(file, *hit) for file, body in zip(held["file"], held["content"]) if (hit := vectors.closest(body, least))]
            yield pd.DataFrame(found, columns=["file", "license", "cosine"])

    kind = files.schema[key].dataType.simpleString()
    return (files.filter(F.col(text).isNotNull()).select(F.col(key).alias("file"), F.col(text).alias("content"))
            .mapInPandas(match, f"file {kind}, license string, cosine double")
            .groupBy("file").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
            .select(F.col("file").alias(key), "best.license", (-F.col("best.far")).alias("cosine")))


def label_files(files: DataFrame, path: str, text: str, notices: list[tuple[str, str]] = NOTICES,
                least: float = LEAST) -> DataFrame:
    """Add ``license``, ``cosine`` and ``license_dir`` to every row of ``files``.

    A file with a notice of its own has its ``cosine`` and a null ``license_dir``.
    Another has the license of the nearest license file, and the directory that
    holds it (empty for the root).  Where neither exists, and for null paths
    without a notice, all three are null.  Columns of these names are replaced."""
    kept = [c for c in files.columns if c.lower() not in ("license", "cosine", "license_dir")]
    named = F.substring_index(F.col(path), "/", -1)
    above = F.regexp_extract(F.col(path), r"(?s)^(.*)/", 1)
    keyed = files.select(F.struct(*kept).alias("row"), F.xxhash64(path, text).alias("file"), above.alias("dir"),
                         F.coalesce(named.rlike(LICENSE_FILE), F.lit(False)).alias("is_license"), F.col(text).alias("text"))
    own = settle(notice_matches(keyed, "file", "text", notices, least), "notices")

    grants = (keyed.filter("is_license").select("file", "dir").join(own, "file").groupBy("dir")
              .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
              .select(F.col("dir").alias("license_dir"), F.col("best.license").alias("given")))
    steps = F.split("dir", "/")
    upwards = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (keyed.select("dir").filter("dir is not null").distinct().select("dir", F.explode(F.array_distinct(upwards)).alias("license_dir"))
               .join(grants, "license_dir").groupBy("dir")
               .agg(F.max(F.struct(F.length("license_dir"), "license_dir", "given")).alias("found"))
               .select("dir", "found.license_dir", "found.given"))
    return (keyed.drop("text").join(own, "file", "left").join(nearest, "dir", "left")
            .select("row.*", F.coalesce("license", "given").alias("license"), "cosine",
                    F.when(F.col("license").isNull(), F.col("license_dir")).alias("license_dir")))
