import random

import pyarrow.parquet as pq
import pytest
from bateia.llm.license_notices import build_standard_notices
from bateia.llm.licenses import TemplateIndex, compute_min_bands, find_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LICENSE_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def shingles(text: str) -> set[tuple]:
    words = text.lower().replace(".", "").split()
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize(("similarity", "rows"), [(0.2, 1), (0.2, 2), (0.5, 3)])
def test_band_count_is_minimal_for_target_recall(similarity, rows):
    bands = compute_min_bands(similarity, rows, 0.999)
    miss_probability = 1 - similarity**rows
    assert miss_probability**bands <= 0.001 < miss_probability ** (bands - 1)


def test_identifies_every_standard_notice_at_any_offset():
    notices = build_standard_notices()
    texts = [
        f"{generate_text(n, n % 40)} {template} {generate_text(n + 1, n % 7)}"
        for n, (_, template) in enumerate(notices)
    ]
    results = TemplateIndex(notices, 0.8, 0.999, 1).search(texts)
    assert [
        [(notice.license, notice.containment) for notice in matches]
        for matches in results
    ] == [[(name, 1)] for name, _ in notices]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_search_matches_brute_force_containment(rows_per_band):
    rng = random.Random(4)
    templates = [
        (f"made-up {num_words}", generate_text(num_words, num_words))
        for num_words in (3, 4, 7, 12, 19, 40, 150)
    ]
    texts = []
    for n in range(280):
        words = templates[n % 7][1].split()
        mutated_words = [f"other{n}" if rng.random() < 0.06 else word for word in words]
        texts.append(
            f"{generate_text(n + 1000, n)} {' '.join(mutated_words)} {generate_text(n + 2000, 30)}"
        )
    containments = [
        {
            name: len(shingles(t) & shingles(text)) / len(shingles(t))
            for name, t in templates
        }
        for text in texts
    ]
    expected = [
        [(name, score) for name, score in scores.items() if score >= 0.8]
        for scores in containments
    ]
    results = TemplateIndex(templates, 0.8, 0.999, rows_per_band).search(texts)
    assert [
        [(notice.license, notice.containment) for notice in matches]
        for matches in results
    ] == expected
    assert 100 < sum(map(bool, expected)) < 250


def test_spans_use_code_point_offsets_and_include_repeated_notices(spark):
    text = f"😀 ALL rights\nreserved! {generate_text(1, 60_000)} (CC BY-NC-SA 4.0) all rights reserved"
    rows = find_licenses(
        documents(
            spark,
            [*make_edge_case_rows(), (1, text), (2, "all rights"), (3, "reserved")],
        )
    ).collect()
    assert [
        (n.license, row.text[n.start : n.end]) for row in rows for n in row.licenses
    ] == [
        ("All-Rights-Reserved", "ALL rights\nreserved"),
        ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
        ("All-Rights-Reserved", "all rights reserved"),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        find_licenses(documents(spark, []), [("blank", "?!")])


def test_distinguishes_license_versions_and_variants():
    gnu_notice = (
        "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
        "the Free Software Foundation; either version {}, or (at your option) any later version."
    )
    apache_notice = 'Licensed under the Apache License, Version {} (the "License"); you may not use this file except in '
    cases = {
        **{gnu_notice.format("", version): [f"GPL-{version}.0"] for version in "123"},
        gnu_notice.format("", "4"): ["GPL"],
        gnu_notice.format("", "2.5"): ["GPL"],
        gnu_notice.format("Lesser ", "2.1 of the License"): ["LGPL-2.1"],
        gnu_notice.format("Library ", "2"): ["LGPL-2.0"],
        gnu_notice.format("Affero ", "3"): ["AGPL-3.0"],
        apache_notice.format("1.1")
        + "compliance with the License. You may obtain a copy of the License at": [
            "Apache-1.1"
        ],
        "CC BY-SA 3.0, or CC BY-SA, or https://creativecommons.org/licenses/by/2.5/": [
            "CC-BY-SA-3.0",
            "CC-BY-2.5",
        ],
        "License: MIT": ["MIT"],
        "GPLv3 and LGPLv2.1+": ["GPL-3.0", "LGPL-2.1"],
        "GNU Free Documentation License\n Version 1.3, 3 November 2008": ["GFDL-1.3"],
        "bound by section 3 of the GNU GPL.\n\n  2. Conveying Modified Versions.": [],
        "The MIT poet took artistic license with Apache 2.0, and cc by mail.": [],
    }
    results = TemplateIndex(build_standard_notices(), 0.8, 0.999, 1).search(list(cases))
    assert [[notice.license for notice in matches] for matches in results] == list(
        cases.values()
    )
