import re

import pytest

from tallyhouse.llm.license_texts import COMMON_LICENSES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.minhash import Banding
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    mutate_words,
    table,
    with_conflicting_columns,
)

LICENSE_TEXTS = [
    (name, text) for name, texts in COMMON_LICENSES.items() for text in texts
]
MIT_GRANT = max(COMMON_LICENSES["MIT"], key=len)


def shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def brute_force_licenses(text):
    matched, text_shingles = set(), shingles(text)
    for name, license_text in LICENSE_TEXTS:
        template = shingles(license_text)
        windows = (
            text_shingles[start : start + len(template)]
            for start in range(len(text_shingles))
        )
        if any(
            len(set(template) & set(window)) >= 0.8 * len(set(template))
            for window in windows
        ):
            matched.add(name)
    return sorted(matched)


def test_license_scan_matches_brute_force_at_varying_offsets(spark):
    texts = [
        f"{generate_text(offset, offset)}\n{license_text.upper()} {generate_text(-offset, offset % 3)}"
        for _, license_text in LICENSE_TEXTS
        for offset in (0, 1, 2, 3, 17, 46)
    ]
    texts += [
        f"{generate_text(n, n)} {mutate_words(MIT_GRANT, n % 9, n)}" for n in range(60)
    ]
    texts += [
        generate_text(n, 200) + " under the license of all rights" for n in range(10)
    ]
    results = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.licenses for row in results] == [
        brute_force_licenses(text) for text in texts
    ]
    assert any(0.8 <= match.containment < 1 for row in results for match in row.matches)


def test_distinguishes_common_license_headers(spark):
    format_header = (
        " * you can redistribute it and/or modify it under the terms of the GNU{}\n"
        " * General Public License as published by the Free Software Foundation, either version 3"
    ).format
    expected = {
        format_header(""): ["GPL"],
        format_header(" Lesser"): ["LGPL"],
        format_header(" Affero"): ["AGPL"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "# SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "<!-- SPDX-License-Identifier: MIT -->": ["MIT"],
        "# SPDX-License-Identifier: Zlib": [],
    }
    results = sorted(scan_licenses(documents(spark, expected)).collect())
    assert [row.licenses for row in results] == list(expected.values())


def test_match_offsets_use_code_points_at_end_of_long_text(spark):
    text = f"é😀 {generate_text(1, 300_000)}. Licensed under CC BY-NC 4.0."
    (match,) = scan_licenses(documents(spark, [text])).first().matches
    assert (match.license, text[match.start : match.end]) == (
        "CC-BY-NC-4.0",
        "CC BY-NC 4.0",
    )


def test_ignores_license_text_scattered_within_or_across_documents(spark):
    words = MIT_GRANT.split()
    scattered = f" {generate_text(0, 150)} ".join(
        " ".join(words[i : i + 12]) for i in range(0, 50, 10)
    )
    result_df = scan_licenses(documents(spark, [scattered, "all rights", "reserved"]))
    assert [row.licenses for row in result_df.collect()] == [[], [], []]


def test_edge_cases_return_one_row_per_input_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    results = scan_licenses(
        with_conflicting_columns(table(spark, rows), "matches licenses")
    ).collect()
    assert sorted(len(row.licenses) for row in results) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert scan_licenses(documents(spark, [None])).first().licenses == []
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_with_fewer_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than"):
        scan_licenses(documents(spark, []), {"Short": ["too short"]})


@pytest.mark.parametrize("similarity", [0.05, 0.2, 0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_collision_probability(similarity):
    assert (
        Banding.for_similarity(similarity, 1e-5, 64).collision_chance(similarity)
        >= 1 - 1e-5
    )
