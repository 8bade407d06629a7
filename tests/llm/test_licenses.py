"""Licences: headings and headers of each version, and inheritance against brute force.

All file names and texts but the licences' own wordings are made up for the tests.
"""

import random

import pytest

from hourglass.llm.licenses import TEMPLATES, Templates, file_licenses, notice

SCHEMA = "file_id long, path string, text string, license string, folder string"
GPL_2_HEADER = """
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

import os
"""


@pytest.mark.parametrize("text, name", [
    ("GNU GENERAL PUBLIC LICENSE", None),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "GPL-2.0"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007", "AGPL-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999", "LGPL-2.1"),
    (GPL_2_HEADER, "GPL-2.0"),
    ("This program is free software; you can redistribute it and/or modify", None),
    ("BSD 2-Clause License", "BSD-2-Clause"),
    ("BSD 3-Clause License", "BSD-3-Clause"),
    ("CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"),
    ("Eclipse Public License - v 2.0", "EPL-2.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("// SPDX-License-Identifier: ISC", "ISC"),
    ("// SPDX-License-Identifier: Unheard-Of", None),
    ("MIT License\n\nCopyright (c) 2020 Nobody", "MIT"),
    ("Renew your driving license at the library.", None),
])
def test_versions_and_variants_decide(text, name):
    assert notice(text, Templates(TEMPLATES))[0] == name


def test_every_template_names_its_own_license():
    index = Templates(TEMPLATES)
    assert [(n, index.best(t)[1]) for n, texts in TEMPLATES.items() for t in texts if index.best(t)[1] != n] == []


def test_inheritance_matches_brute_force(spark):
    rng = random.Random(4)
    notices = ["Released under the MIT License.", "BSD 2-Clause License", "Licensed under CC BY 4.0", "no terms", None, ""]
    rows = []
    for k in range(300):
        folder = "/".join(rng.choice("ab") for _ in range(rng.randrange(5)))
        is_license = rng.random() < 0.1
        name = "LICENSE" if is_license else f"file{k}.py"
        rows.append((k, f"{folder}/{name}".lstrip("/"), rng.choice(notices) if is_license else None, "x", "y"))
    rows = [r for k, r in enumerate(rows) if r[1] not in {q[1] for q in rows[:k]}]
    rows += rows[:20] + [(900, None, None, None, None), (901, "a/b/long.py", "word " * 300_000, "x", "y")]
    index = Templates(TEMPLATES)
    own = {path: notice(text, index)[0] for _, path, text, *_ in rows if path and text}

    def expected(path):
        if path is None or own.get(path):
            return own.get(path)
        parts = path.split("/")[:-1]
        above = ["/".join([*parts[:n], "LICENSE"]) for n in range(len(parts), -1, -1)]
        return next((own[p] for p in above if own.get(p)), None)

    found = file_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.file_id, r.license or "") for r in found) == sorted((r[0], expected(r[1]) or "") for r in rows)
    assert file_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
