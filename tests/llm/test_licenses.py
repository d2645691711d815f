import itertools
import random

import numpy as np
import pytest

from cabinetry.llm import licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

SAMPLE_NOTICES = {
    "Apache-2.0": "apache license version 2 0",
    "CC-BY-NC-4.0": "cc by nc 4 0",
    "GPL-3.0": "gnu general public license version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "under the mit license",
}


def plain_words(text):
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def collect_license_matches(spark, texts, *options):
    scanned = licenses.scan_licenses(documents(spark, texts), *options).orderBy(
        "doc_id"
    )
    return [row.license_matches for row in scanned.collect()]


def test_report_lists_licenses_in_sample(spark, sample):
    expected = []
    for doc in sample["documents"]:
        text = " ".join(plain_words(doc.text))
        expected.append(
            (doc.doc_id, ",".join(k for k, v in SAMPLE_NOTICES.items() if v in text))
        )
    assert len({names for _, names in expected}) > len(SAMPLE_NOTICES)
    assert_rows_equal(
        licenses.license_report(spark, sample.dir).select("doc_id", "licenses"),
        expected,
    )


def test_each_notice_matches_only_its_own_license_at_any_offset(spark):
    commented = [
        text.upper().replace(" ", "\n * ", 3) for _, text in licenses.LICENSE_NOTICES
    ]
    texts = [
        f"é {generate_prose(i, 37 * i)} {text} {generate_prose(i, i % 3)}"
        for i, text in enumerate(commented)
    ]
    for (name, notice), text, matches in zip(
        licenses.LICENSE_NOTICES, texts, collect_license_matches(spark, texts)
    ):
        assert [(match.license, match.containment) for match in matches] == [
            (name, 1.0)
        ]
        assert plain_words(text[matches[0].start : matches[0].end]) == plain_words(
            notice
        )


def test_edited_template_containment_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [
        (f"made-up-{n}", generate_prose(n, n))
        for n in (3, 4, 7, 9, 12, 17, 20, 33, 60, 150)
    ]
    texts = [
        f"{generate_prose(1000 + i, rng.randrange(50))} {edited(text, n_edits, i)} {generate_prose(i + 200, 9)}"
        for i, (_, text) in enumerate(templates * 30)
        for n_edits in [rng.randint(0, 1 + len(text) // 70)]
    ]

    def compute_containment(template, text):
        template_shingles, text_shingles = (
            list(zip(w, w[1:], w[2:])) for w in map(plain_words, (template, text))
        )
        window_size = int(np.ceil(licenses.MAX_SPAN_RATIO * len(template_shingles)))
        max_overlap = max(
            len(set(template_shingles) & set(text_shingles[i : i + window_size]))
            for i in range(len(text_shingles))
        )
        return max_overlap / len(set(template_shingles))

    actual = collect_license_matches(spark, texts, templates)
    for text, (name, template), matches in zip(texts, templates * 30, actual):
        containment = compute_containment(template, text)
        assert [match[2:] for match in matches] == (
            [(name, containment)] if containment >= 0.8 else []
        )


def expected_license_matches(templates, text):
    """Score every span against every template and greedily select the best non-overlapping matches."""
    words, candidates = plain_words(text), []
    text_shingles = list(zip(words, words[1:], words[2:]))
    for template_index, (name, template) in enumerate(templates):
        words = plain_words(template)
        template_shingles = set(zip(words, words[1:], words[2:]))
        for first, last in itertools.combinations_with_replacement(
            range(len(text_shingles)), 2
        ):
            overlap = len(
                template_shingles.intersection(text_shingles[first : last + 1])
            )
            if (
                last - first < 1.5 * (len(words) - 2)
                and overlap / len(template_shingles) >= 0.8
            ):
                sort_key = (
                    len(template_shingles) - 2 * overlap,
                    last - first,
                    template_index,
                    first,
                )
                candidates.append((*sort_key, name, overlap / len(template_shingles)))
    covered_positions, matches = set(), []
    for _, span, _, first, name, containment in sorted(candidates):
        if covered_positions.isdisjoint(range(first, first + span + 1)):
            covered_positions.update(range(first, first + span + 1))
            matches.append((first, span + 3, name, containment))
    return sorted(matches)


def test_multiple_edited_notices_in_any_order_match_brute_force(spark):
    rng = random.Random(0)
    short_text = generate_prose(1, 20)
    templates = [
        ("short", short_text),
        ("long", f"{short_text} {generate_prose(2, 18)}"),
        ("tiny", generate_prose(3, 4)),
    ]
    templates.append(("equal to tiny", templates[2][1]))
    texts = [
        " ".join(
            f"{edited(text, rng.random() < 0.4, rng.randrange(99))} {generate_prose(i, rng.randrange(3))}"
            for _, text in rng.choices(templates, k=5)
        )
        for i in range(40)
    ]

    for text, matches in zip(texts, collect_license_matches(spark, texts, templates)):
        actual = [
            (len(plain_words(text[:start])), len(plain_words(text[start:end])), *rest)
            for start, end, *rest in matches
        ]
        assert actual == expected_license_matches(templates, text)


def test_handles_adjacent_notices_headers_spdx_tags_and_versions(spark):
    notices = dict(licenses.LICENSE_NOTICES[::-1])
    cases = {
        f"{notices['BSD-3-Clause']} {notices['BSD-2-Clause']}": [
            "BSD-3-Clause",
            "BSD-2-Clause",
        ],
        f"{notices['BSD-2-Clause']} {notices['BSD-3-Clause']}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "Apache License\n   Version 2.0, January 2004": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL-3.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        notices["GPL-2.0-or-later"].replace("version 2", "version 1"): [
            "GPL-1.0-or-later"
        ],
        notices["GPL-2.0-or-later"].replace("version 2", "version 7"): [],
        "the Mozilla Public License, v. 2.1": [],
        f"{generate_prose(1, 600_000)} "
        + "under the MIT License " * 3000: ["MIT"] * 3000,
    }
    actual = [
        [match.license for match in matches]
        for matches in collect_license_matches(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_cli_accepts_custom_templates_table(spark, tmp_path):
    documents(spark, ["all rights reserved, for our eyes only"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    templates = [("Internal", "For our eyes only."), ("Nothing", None)]
    spark.createDataFrame(templates, "license string, text string").write.parquet(
        f"{tmp_path}/t"
    )

    licenses.main([str(tmp_path), f"{tmp_path}/out", "--templates", f"{tmp_path}/t"])
    assert spark.read.parquet(f"{tmp_path}/out").first().spans == "Internal:21:38"


@pytest.mark.parametrize("piece_size, shared", [(1, 1), (4, 3), (16, 10)])
def test_lsh_miss_rate_is_bounded_at_minimum_similarity(piece_size, shared):
    rng = np.random.default_rng(0)
    n_bands = licenses.compute_num_bands(piece_size, shared)
    collision_counts = []
    for _ in range(5000):
        shingles = rng.integers(0, 2**64, 3 * piece_size - shared, np.uint64)
        parts = (shingles[:piece_size], shingles[piece_size - shared :])
        piece_keys, window_keys = (
            licenses.compute_band_keys(part, n_bands) for part in parts
        )
        collision_counts.append((piece_keys == window_keys).sum())

    # At the target miss rate of 1 in 10,000, about 1 run in 70 would have more than two misses.
    assert collision_counts.count(0) <= 2
    assert (
        1 - np.mean(collision_counts) / n_bands
    ) ** n_bands < 1.2 * licenses.MISS_PROBABILITY


def test_handles_edge_case_rows_and_empty_inputs(spark):
    repeated_notice = "All rights reserved. All rights reserved."
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "All rights",
            "reserved",
            (None, repeated_notice),
            (None, repeated_notice),
        ],
    )
    scanned = licenses.scan_licenses(add_conflicting_columns(docs, "license_matches"))
    actual = [row.license_matches for row in scanned.collect()]
    expected_matches = [
        (start, start + 19, "LicenseRef-All-Rights-Reserved", 1.0) for start in (0, 21)
    ]
    assert actual == [[]] * (len(EDGE_CASE_TEXTS) + 2) + [expected_matches] * 2
    assert collect_license_matches(spark, []) == []
    assert (
        collect_license_matches(spark, [repeated_notice], [])
        == collect_license_matches(spark, [repeated_notice], [("x", None)])
        == [[]]
    )
