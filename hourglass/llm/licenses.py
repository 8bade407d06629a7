"""Licences of files: from their own notice, else from the nearest directory above.

A notice is compared with licence templates by the cosine of their TF-IDF vectors; the
versions and variants that both name decide between licences of similar wording.
Licence files (``LICENSE``, ``COPYING`` and the like) speak for their directory and
everything below it, until a deeper directory has a licence file of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, small_batches, written
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

SIMILARITY = 0.6

# Licence files as a whole where they are short; else their title and opening words, and
# the header they ask source files to carry.  By SPDX identifier.
_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_ENDORSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "MIT": (
        "Released under the MIT License",
        "The MIT License (MIT)",
        _GRANT,
        _GRANT + """ (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    "ISC": (
        "Licensed under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "Simplified BSD License", f"{_BSD} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "New BSD License", f"{_BSD} {_ENDORSE} {_BSD_DISCLAIMER}"),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "Released into the public domain under CC0 1.0 Universal",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal",
    ),
}
for _v in ("1.0", "2.0"):
    TEMPLATES[f"EPL-{_v}"] = (
        f"Eclipse Public License - v {_v}",
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{_v}",
    )
for _id, _name, _versions in (
    ("GPL", "General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", "Library General Public License", {"2.0": "June 1991"}),
    ("LGPL", "Lesser General Public License", {"2.1": "February 1999", "3.0": "29 June 2007"}),
    ("AGPL", "Affero General Public License", {"3.0": "19 November 2007"}),
):
    for _v, _date in _versions.items():
        _short = _v.removesuffix(".0")
        TEMPLATES[f"{_id}-{_v}"] = (
            f"GNU {_name} Version {_short}",
            f"GNU {_name} Version {_short}, {_date}",
            f"Licensed under the {_id} v{_short}",
            f"This work is licensed under the GNU {_name}, version {_short}",
            f"it under the terms of the GNU {_name} as published by the Free Software Foundation, version {_short}",
            "This program " + _GNU_HEADER.format(name=_name, version=_short),
        )
for _id, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_id}-{_v}"] = (
            f"Licensed under CC {_id} {_v}",
            f"Creative Commons {_name} {_v} International License",
        )
TEMPLATES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in TEMPLATES.items()}
LICENSE_FILES = r"(?i)^(un)?(licen[sc]e|copying|notice|copyright)([._-].*)?$"

_CUES = re.compile(
    r"(?i)licen[sc]e|copying|permission (?:is hereby|to use)|redistribut|creative commons|public domain|\b[al]?gpl|\bcc0|\bcc[ -]by"
)
_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_PARTS = re.compile(r"(?<=[.;])\s+(?=[A-Z])")
_COMMENT = re.compile(r"(?m)^[ \t]*(?:/?\*+/?|//+|#+|--+|;+|%+|<!--)?[ \t]*")
_BLANK = re.compile(r"\n{2,}")

# Words that tell licences of the same family apart, each with the variant it stands for.
_VARIANTS = {
    "lesser": "lesser", "library": "lesser", "lgpl": "lesser", "affero": "affero", "agpl": "affero",
    "sharealike": "sa", "share-alike": "sa", "sa": "sa", "noncommercial": "nc", "non-commercial": "nc", "nc": "nc",
    "noderivatives": "nd", "noderivs": "nd", "no-derivatives": "nd", "nd": "nd", "endorse": "3 clauses",
    "2-clause": "2 clauses", "simplified": "2 clauses", "3-clause": "3 clauses", "new bsd": "3 clauses",
}
_VARIANT = re.compile(r"(?<![a-z0-9])(?:" + "|".join(sorted(_VARIANTS, key=len, reverse=True)) + r")(?![a-z0-9])")
_VERSION = re.compile(
    r"(?:(?<![a-z])v|version|licen[sc]e|apache|gpl|bsl|mpl|epl|cc0|by|sa|nc|nd|attribution|alike|commercial|derivatives|derivs)"
    r"[\s,.-]*v?([0-9](?:\.[0-9])?)(?![0-9.]*[0-9])(?!-clause)"
)


def traits(text: str) -> frozenset[str]:
    """The versions and variants of licences that ``text`` names."""
    low = text.lower()
    versions = {v.removesuffix(".0") for v in _VERSION.findall(low)}
    return frozenset(versions | {_VARIANTS[v] for v in _VARIANT.findall(low)})


class Templates:
    """TF-IDF vectors of the templates, as an index from terms to weights."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        texts = [(name, Counter(_TERM.findall(t.lower()))) for name, all_of in templates.items() for t in all_of]
        uses = Counter(term for _, counts in texts for term in counts)
        self.idf = {term: 1 + math.log(len(texts) / n) for term, n in uses.items()}
        self.rare = 1 + math.log(len(texts) + 1)
        self.names = [name for name, _ in texts]
        self.traits = [traits(t) for all_of in templates.values() for t in all_of]
        self.index: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for k, (_, counts) in enumerate(texts):
            vector, length = self._vector(counts)
            for term, weight in vector.items():
                self.index[term].append((k, weight / length))

    def _vector(self, counts: Counter) -> tuple[dict[str, float], float]:
        vector = {t: n * self.idf.get(t, self.rare) for t, n in counts.items()}
        return vector, math.sqrt(sum(w * w for w in vector.values())) or 1.0

    def best(self, text: str) -> tuple[float, str]:
        """The highest cosine with a template of the same versions and variants, and its licence."""
        vector, length = self._vector(Counter(_TERM.findall(text.lower())))
        cosines: dict[int, float] = defaultdict(float)
        for term, weight in vector.items():
            for k, other in self.index.get(term, ()):
                cosines[k] += weight * other / length
        if max(cosines.values(), default=0) < SIMILARITY:
            return 0.0, ""
        named = traits(text)
        return max(((c, self.names[k]) for k, c in cosines.items() if self.traits[k] == named), default=(0.0, ""))


def passages(text: str) -> Iterator[str]:
    """What may be a notice: blocks between blank lines, their lines and sentences, and
    the whole text, each without comment signs; only those that speak of a licence."""
    bare = _COMMENT.sub("", text)
    yield bare
    for block in _BLANK.split(bare):
        if _CUES.search(block):
            yield block
            for cut in (block.split("\n"), _PARTS.split(block)):
                if len(cut) > 1:
                    yield from (part for part in cut if _CUES.search(part))


def notice(text: str, templates: Templates, least: float = SIMILARITY) -> tuple[str | None, float | None]:
    """The licence that the most similar passage of ``text`` names, if any; of equals the first."""
    best = (0.0, "")
    if _CUES.search(text):
        best = max(map(templates.best, passages(text)), key=lambda found: found[0])
    return (best[1], min(best[0], 1.0)) if best[0] >= least else (None, None)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = Templates(TEMPLATES)
    for batch in small_batches(batches, "text"):
        found = [notice(t, templates) if t else (None, None) for t in column(batch, "text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                column(batch, "file_id"),
                column(batch, "path"),
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
            ],
            ["file_id", "path", "own_license", "similarity"],
        )


def file_licenses(files: DataFrame) -> DataFrame:
    """``file_id, path, own_license, similarity, license, licensed_by`` for every row.

    ``files`` has ``file_id``, ``path`` (parts between slashes) and ``text``.
    ``licensed_by`` is the path itself for a notice of its own, else the directory whose
    licence it inherits.  Files without either, and those with a null path or text and
    nothing to inherit, have a null ``license``.  Of several licence files in a directory
    the most similar one counts, of equals the first by name.  Repeated rows get a result
    each; other columns are ignored.
    """
    scanned = written(
        spread(files.select("file_id", "path", "text")).mapInArrow(
            _scan, "file_id long, path string, own_license string, similarity double"
        ),
        "licenses",
        "notices",
    )
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    named = scanned.withColumn("folder", folder)
    declared = (
        named.where(F.col("own_license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILES))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("s"), F.col("own_license").alias("name"))).alias("best"))
        .select("above", F.col("best.name").alias("inherited"))
    )
    # Each folder asks for itself and all folders above it; the longest path with a licence wins.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    resolved = (
        named.where("own_license IS NULL AND folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", F.explode(above).alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("n"), "above", "inherited")).alias("nearest"))
    )
    own = F.col("own_license").isNotNull()
    return named.join(resolved, "folder", "left").select(
        "file_id",
        "path",
        "own_license",
        "similarity",
        F.coalesce("own_license", "nearest.inherited").alias("license"),
        F.when(own, F.col("path")).otherwise(F.col("nearest.above")).alias("licensed_by"),
    )


def url_path(url: Column) -> Column:
    """Host and path of a URL, without scheme, query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")


def page_text(html: Column) -> Column:
    """The text of a page: elements part lines, tags and comments are gone."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", "\n")
    return F.regexp_replace(bare, r"\n\s*", "\n")


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence every web page may be used under, from its text or its site."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").cast("long").alias("file_id"), url_path(F.col("url")).alias("path"),
        page_text(F.col("html")).alias("text"),
    )
    return file_licenses(pages).withColumnRenamed("file_id", "page_id")
