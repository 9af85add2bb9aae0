"""Test license detection against brute-force cosine similarity, and license inheritance from directories."""

import math
import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts
from ticketlake.llm import licenses
from ticketlake.llm.license_templates import TEMPLATES
from ticketlake.session import create_local_df

TEMPLATE_BY_LICENSE = dict(reversed(TEMPLATES))
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def scan(spark, files):
    files_df = create_local_df(
        spark,
        [(n, *file) for n, file in enumerate(files)],
        "n int, path string, text string",
    )
    return sorted(
        collect_dicts(licenses.scan_licenses(with_conflicting_columns(files_df))),
        key=lambda row: row["n"],
    )


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(text, 70), "# ")


def reference_best_match(words, templates, index):
    weights = {
        term: (1 + math.log(count)) * index.idf.get(term, index.unknown_idf)
        for term, count in Counter(words).items()
    }
    norm = math.hypot(*weights.values())
    scores = [(0,)]
    for (template_id, name), vector in templates:
        if 2 * len(shared_terms := weights.keys() & vector.keys()) >= len(vector):
            cosine = sum(weights[term] * vector[term] for term in shared_terms) / norm
            scores.append((round(cosine, 9), len(vector), name, template_id))
    return max(scores)


def compute_best_cosines(passages, index):
    """Yield each passage's full-text score and the score of the match selected across the passage and its windows."""
    vectors = defaultdict(dict)
    window_lengths_by_term = defaultdict(set)
    competing_templates = index.rivals()
    for term, template_id, name, _, weight in index.postings:
        vectors[template_id, name][term] = weight
        window_lengths_by_term[term].add(index.lengths[template_id])
    templates_by_length = {
        n: [item for item in vectors.items() if index.lengths[item[0][0]] == n]
        for n in set(index.lengths)
    }

    def match_window(words, length):
        match = reference_best_match(words, templates_by_length[length], index)
        return (
            match
            if match[0] >= licenses.MATCH_THRESHOLD
            and match == reference_best_match(words, vectors.items(), index)
            else (0,)
        )

    for passage in passages:
        words = [word for word in passage.split() if word not in licenses.STOP_WORDS]
        passage_match = reference_best_match(words, vectors.items(), index)
        window_matches = [
            match_window(words[start : start + n], n)
            for start, word in enumerate(words)
            for n in window_lengths_by_term[word]
        ]
        candidates = {
            match
            for match in (passage_match, *window_matches)
            if match[0] >= licenses.MATCH_THRESHOLD
        }
        best_matches = [
            (num_terms, score)
            for score, num_terms, _, template_id in candidates
            if not any(
                other_score > score and other_id in competing_templates[template_id]
                for other_score, _, _, other_id in candidates
            )
        ]
        yield passage_match[0], max(best_matches, default=(0, 0))[1]


def test_detects_notices_in_surrounding_text(spark):
    mit_header = "This source code is licensed under the MIT license found in the\nLICENSE file in the root directory."
    asf_header = (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
        "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
        'licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    )
    # The copyright holders and the text around the notices are synthetic.
    cases = {
        mit_header: "MIT",
        f"Copyright 2024 Acme Corp\nAll rights reserved.\n\n{mit_header}": "MIT",
        "Copyright 2024 Acme Corp, all rights reserved": "LicenseRef-All-Rights-Reserved",
        format_as_comment(asf_header): "Apache-2.0",
        format_as_comment(
            TEMPLATE_BY_LICENSE["BSD-3-Clause"].replace(
                "the copyright holder", "Acme Corp"
            )
        ): "BSD-3-Clause",
        **{
            f"{random_text(9, n)} {template.rstrip('.')} {random_text(9, -n)}": name
            for n, (name, template) in enumerate(TEMPLATES)
        },
        **{template: name for name, template in TEMPLATES},
    }
    rows = scan(spark, [(None, text) for text in cases])
    assert dict(zip(cases, (row["license"] for row in rows), strict=True)) == cases


def test_detects_notices_at_any_position(spark):
    cases = {
        f"{random_text(50_000, 0)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{random_text(20, 0)}. {MIT} {random_text(20, 1)}": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: LGPL-2.1\nint main() {}": "LGPL-2.1",
        f"# Copyright 2026 Someone\n#\n{format_as_comment(TEMPLATE_BY_LICENSE['Apache-2.0'])}\n\nimport os": "Apache-2.0",
        f"{format_as_comment(TEMPLATE_BY_LICENSE['GPL-2.0'].replace('This program', 'Frobnicator'))}\n\n{random_text(90, 2)}": "GPL-2.0",
        f"Copyright Someone.\nAll rights reserved.\n\n{textwrap.fill(TEMPLATE_BY_LICENSE['MIT'])}": "MIT",
        re.sub(
            r"([:.]) ", r"\1\n\n", TEMPLATE_BY_LICENSE["BSD-3-Clause"]
        ): "BSD-3-Clause",
        re.sub(
            r"([:.]) ", r"\1\n\n", TEMPLATE_BY_LICENSE["BSD-2-Clause"]
        ): "BSD-2-Clause",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "They studied at MIT and lost a driving license under the bridge.": None,
        "Kommst du? Mit. Oder ohne.": None,
        "MIT License": "MIT",
        "The general public may use this software.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    rows = scan(spark, [(f"file-{n}", text) for n, text in enumerate(cases)])
    assert [row["license"] for row in rows] == list(cases.values())
    assert conflicting_columns_preserved(rows)


def test_passage_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    index = licenses.TemplateIndex()
    passages = []
    for seed in range(300):
        words = re.findall(
            r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)?", rng.choice(TEMPLATES)[1].lower()
        )
        sampled_words = [
            word for word in words * rng.randint(1, 3) if rng.random() < 0.9
        ]
        passages.append(
            " ".join(
                [*sampled_words, random_text(rng.randint(0, len(words) // 2), seed)]
            )
        )
    passage_scores, expected = zip(*compute_best_cosines(passages, index), strict=True)
    assert 50 < sum(score >= licenses.MATCH_THRESHOLD for score in passage_scores) < 250
    scores = [
        row["license_score"] or 0
        for row in scan(spark, [(None, passage) for passage in passages])
    ]
    assert scores == pytest.approx(
        [score * (score >= licenses.MATCH_THRESHOLD) for score in expected]
    )


def test_files_inherit_from_nearest_directory_with_recognised_license_file(spark):
    cases = [
        ("app/LICENSE.md", MIT, ("MIT", "file", "app/LICENSE.md")),
        ("app/src/deep/main.py", "pass", ("MIT", "directory", "app")),
        ("/app//./src/null.py", None, ("MIT", "directory", "app")),
        ("app/src/own.py", APACHE, ("Apache-2.0", "file", "app/src/own.py")),
        ("app/src/own.py", "same path, no notice", ("MIT", "directory", "app")),
        ("app/docs/COPYING", "unreadable", ("MIT", "directory", "app")),
        ("app/vendor/LICENSE-MIT", MIT, ("MIT", "file", "app/vendor/LICENSE-MIT")),
        (
            "app/vendor/LICENSE-APACHE",
            APACHE,
            ("Apache-2.0", "file", "app/vendor/LICENSE-APACHE"),
        ),
        *[("app/vendor/x/lib.c", "", ("Apache-2.0 AND MIT", "directory", "app/vendor"))]
        * 2,
        ("application/main.py", "pass", (None, None, None)),
        ("", "pass", (None, None, None)),
        (None, "pass", (None, None, None)),
    ]
    rows = scan(spark, [(path, text) for path, text, _ in cases])
    assert [
        (row["license"], row["license_origin"], row["license_path"]) for row in rows
    ] == [row[2] for row in cases]


def test_root_license_applies_to_all_files_with_a_path(spark):
    rows = scan(spark, [("LICENSE", MIT), ("a/b/c", ""), ("d", ""), (None, "")])
    assert [row["license"] for row in rows] == ["MIT", "MIT", "MIT", None]
    assert scan(spark, []) == []
