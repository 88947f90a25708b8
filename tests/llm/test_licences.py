"""Tests for licence detection and inheritance on a synthetic file tree with fictional copyright holders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    generate_text,
    collect_sorted_records,
    stored,
    table,
    write_corpus,
)
from windrow.llm import queries
from windrow.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES, LICENCE_TEXTS
from windrow.llm.licences import (
    UNRECOGNISED,
    TemplateIndex,
    detect_licences,
    inherit_licences,
    read_templates,
)
from windrow.runtime import BROADCAST_BYTES_KEY

INDEX = TemplateIndex(TEMPLATES)
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def match_licence(text: str) -> str | None:
    match = INDEX.best_notice(text, False, 0.6)
    return match and match[0]


def dense_match(passage: str) -> tuple[str, float]:
    """Return the closest template and its cosine similarity, using a dense TF-IDF matrix independent of the index."""

    def count_terms(text: str) -> Counter:
        words = re.findall(
            r"[a-z0-9]+(?:\.\d+)?", text.lower().replace("licence", "license")
        )
        words = [word for word in words if word not in ("a", "the")]
        return Counter([*words, *map("+".join, pairwise(words))])

    names = [name for name, _ in TEMPLATES]
    counts = pd.DataFrame(
        [*(count_terms(text) for _, text in TEMPLATES), count_terms(passage)]
    )
    doc_freq = counts[:-1].notna().groupby(np.array(names)).any().sum().clip(lower=1)
    weights = (
        ((1 + np.log(counts)) * np.log(1 + len(set(names)) / doc_freq))
        .fillna(0)
        .to_numpy()
    )
    *templates, query = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    return names[(templates @ query).argmax()], pytest.approx((templates @ query).max())


def test_sparse_cosine_similarity_matches_dense():
    passage = "This library may be used under the GNU Lesser General Public Licence, version 2.1 or later"
    assert (
        INDEX.closest(passage)[:2] == dense_match(passage)
        and dense_match(passage)[0] == "LGPL-2.1"
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_full_licence_files_are_identified_or_marked_unrecognised(spark, tmp_path):
    known = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1",
    }
    known |= {"LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    older = {
        "GPL-1": "GPL-1.0",
        "LGPL-2": "LGPL-2.0",
        "MPL-1.1": "MPL-1.1",
        "GFDL-1.3": "GFDL-1.3",
    }
    texts = {
        name: (SYSTEM_LICENCES_DIR / file).read_text()
        for file, name in (known | older).items()
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    files_df = table(
        spark,
        "name string, path string, text string",
        [(n, "COPYING", t[:-90]) for n, t in texts.items()],
    )

    default_matches = {
        row.name: row.own_licence for row in detect_licences(files_df).collect()
    }
    assert default_matches == {name: name for name in known.values()} | dict.fromkeys(
        older.values(), UNRECOGNISED
    )
    for row in detect_licences(
        files_df, [*TEMPLATES, *read_templates(spark, str(tmp_path))]
    ).collect():
        assert row.own_licence == row.name and row.own_similarity > 0.95


@pytest.mark.parametrize("licence", LICENCE_TEXTS)
def test_identifies_licence_in_rewrapped_comment(licence):
    words = LICENCE_TEXTS[licence].split()
    comment = "".join(
        f" * {' '.join(words[i : i + 9])}\n" for i in range(0, len(words), 9)
    )
    header = (
        f"/* Copyright (c) 2019 Example Ltd. All rights reserved.\n *\n{comment} */"
    )
    assert (
        match_licence(f"{header}\nint main(void);\n{generate_text(0, 900)}") == licence
    )


@pytest.mark.parametrize(
    ("notice", "licence"),
    [
        ("This code is released under the MIT licence.", "MIT"),
        ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("Photos licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Text is available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("© 2021 Example Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "Copyright 2021 Example Ltd, licensed under the Apache License 2.0",
            "Apache-2.0",
        ),
        ("A driving licence is needed, and permission from the owner.", None),
        ("After studying at MIT they got a license to practise law.", None),
        ("Licensed under the Example Corporation Evaluation License.", None),
    ],
)
def test_detects_short_notice_at_end_of_long_text(notice, licence):
    assert match_licence(f"{generate_text(0, 3000)}\n{notice}") == licence


@pytest.mark.parametrize("broadcast", [1 << 24, 0])
def test_files_inherit_licence_from_nearest_directory(spark, configure, broadcast):
    configure(BROADCAST_BYTES_KEY, broadcast)
    cases = [
        ("one", "LICENSE", LICENCE_TEXTS["MIT"], "MIT", "LICENSE"),
        ("one", "main.c", "int x;", "MIT", "LICENSE"),
        (
            "one",
            "lib/COPYING.txt",
            LICENCE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        (
            "one",
            "lib/LICENSE-notes",
            "See the other file.",
            UNRECOGNISED,
            "lib/LICENSE-notes",
        ),
        ("one", "./lib//deep/er/a.c", None, "GPL-2.0", "lib/COPYING.txt"),
        ("one", "lib/own.c", "// SPDX-License-Identifier: ISC", "ISC", "lib/own.c"),
        ("one", "library/license.py", "import os", "MIT", "LICENSE"),
        ("one", "vendor/Licence.md", None, UNRECOGNISED, "vendor/Licence.md"),
        ("one", "vendor/b.c", "", UNRECOGNISED, "vendor/Licence.md"),
        ("one", None, "int y;", None, None),
        ("two", "lib/a.c", "int z;", None, None),
        ("two", "dual/LICENSE-B", "MIT License", "MIT", "dual/LICENSE-B"),
        ("two", "dual/LICENSE-A", "MIT License", "MIT", "dual/LICENSE-A"),
        *(("two", f"dual/{i}.c", "int z;", "MIT", "dual/LICENSE-A") for i in range(50)),
        (None, "LICENSE", LICENCE_TEXTS["ISC"], "ISC", "LICENSE"),
        (None, "c.c", "int z;", None, None),
    ]
    files_df = table(
        spark,
        "repository string, path string, text string",
        [case[:3] for case in cases],
    )
    actual = inherit_licences(detect_licences(files_df)).collect()
    assert len(actual) == len(cases)
    assert {
        (row.repository, row.path, row.text, row.licence, row.licence_path)
        for row in actual
    } == set(cases)
    assert all(
        row.inherited == (row.licence_path not in (None, row.path)) for row in actual
    )


def test_report_matches_dense_similarity_and_ancestor_lookup(spark, medium_dir):
    docs = stored(medium_dir, "documents")
    expected = []
    match_cache = {}
    licences_by_dir = {}
    for doc in docs:
        doc["path"] = PurePosixPath(*str(doc["doc_id"] // 10), str(doc["doc_id"]))
        for line in re.findall(
            "(?im)^.*(?:licensed? |license\\.|rights reserved).*$", doc["text"]
        ):
            doc["own"] = *match_cache.setdefault(
                line, match_cache.get(line) or dense_match(line)
            ), str(doc["path"])
            licences_by_dir.setdefault((doc["source"], doc["path"].parent), []).append(
                doc["own"]
            )
    for doc in docs:
        ancestor_licences = (
            licences_by_dir[doc["source"], parent]
            for parent in doc["path"].parents
            if (doc["source"], parent) in licences_by_dir
        )
        expected.append(
            [doc["own"]]
            if "own" in doc
            else next(ancestor_licences, [(None, None, None)])
        )
    actual = collect_sorted_records(queries.licence_scan(spark, medium_dir))
    assert any(row["inherited"] for row in actual)
    for row, candidates in zip(actual, expected, strict=True):
        assert (row["licence"], row["similarity"], row["licence_path"]) in candidates


def test_report_is_empty_for_empty_corpus(spark, tmp_path):
    assert queries.licence_scan(spark, write_corpus(tmp_path, [])).collect() == []
