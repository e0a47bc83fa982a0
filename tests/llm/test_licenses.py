import random
import re
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewright.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    GNU_NOTICE,
    MIT_GRANT,
    TEMPLATES,
    Template,
)
from ratewright.llm.licenses import MIN_COVERAGE, LicenseScanner, scan_licenses
from ratewright.llm.patience import align, longest_increasing_subsequence
from ratewright.llm.queries import document_licenses
from tests.llm.support import make_docs_df, replace_random_words, random_words

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)
# License notices that appear in the sample documents.
SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-Proprietary": "All rights reserved",
    "MIT": "Released under the MIT License",
}
# Full license texts installed by Debian-based distributions, keyed by file name.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_word in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_word == right_word
                else max(prev_lengths[i + 1], lengths[-1])
            )
    return lengths[-1]


def detect_licenses(text):
    return [match[0] for match in SCANNER.scan(pa.array([text]))[0]]


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_is_optimal(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(8)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_aligns_gaps_between_anchors():
    assert align("A-x-B-x-C", "A+x+B+x+C") == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_template_matches_only_its_own_license(template):
    assert [
        match[:2]
        for match in SCANNER.scan(
            pa.array([f"Some of the text. {template.text} And more."])
        )[0]
    ] == [(template.license, 1.0)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_every_occurrence_of_repeated_template(template):
    assert [
        match[:2] for match in SCANNER.scan(pa.array([f"{template.text}\n" * 3]))[0]
    ] == [(template.license, 1.0)] * 3


def test_edits_reduce_coverage_until_below_threshold():
    rng, words = random.Random(1), MIT_GRANT.split()
    ((name, coverage, _, _),) = SCANNER.scan(
        pa.array([" * ".join(replace_random_words(rng, words, 5)).upper()])
    )[0]
    assert name == "MIT" and 0.85 < coverage < 0.95
    assert detect_licenses(" ".join(replace_random_words(rng, words, 30))) == []
    assert detect_licenses(" ".join(rng.sample(words, len(words)))) == []


@pytest.mark.parametrize("seed", range(20))
def test_coverage_matches_optimal_alignment(seed):
    rng = random.Random(seed)
    template = re.findall(r"\w+", MIT_GRANT.lower())
    words = list(template)
    for index in sorted(rng.sample(range(3, len(words) - 3, 4), 8), reverse=True):
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    ((_, coverage, _, _),) = SCANNER.scan(
        pa.array([" ".join(random_words(rng, 30) + words + random_words(rng, 30))])
    )[0]
    assert coverage == longest_common_subsequence(words, template) / len(template)


@pytest.mark.parametrize("file_name", SYSTEM_LICENSES)
def test_full_text_matches_only_its_own_license(file_name):
    if not (SYSTEM_LICENSE_DIR / file_name).exists():
        pytest.skip("this system has no copy of the text")
    text = (SYSTEM_LICENSE_DIR / file_name).read_text()
    padding = " ".join(random_words(random.Random(3), 500))
    commented = "\n".join(
        f" * {line}" for line in text.replace("Inc.", "Incorporated").splitlines()
    )
    for variant in (text, f"{padding} {commented} {padding}"):
        assert set(detect_licenses(variant)) == {SYSTEM_LICENSES[file_name]}


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0"]),
        ("We talked about the GNU General Public License, version 3, over lunch.", []),
        ("It is compatible with the Apache License, Version 2.0.", []),
        (GNU_NOTICE.format(name="Imaginary General Public License", version=2), []),
        (f"Copyright 1999. All rights reserved. {BSD_TWO_CLAUSES}", ["BSD-2-Clause"]),
    ],
)
def test_detects_spdx_tags_and_avoids_false_positives(text, names):
    assert detect_licenses(text) == names


def test_ties_are_broken_alphabetically_by_license_name():
    scanner = LicenseScanner(
        [Template(name, "", "free for all") for name in "BA"], MIN_COVERAGE
    )
    assert scanner.scan(pa.array(["Free for all!"])) == [[("A", 1.0, 0, 12)]]


def test_allows_name_substitution_but_requires_keywords():
    assert detect_licenses(
        f"{BSD_TWO_CLAUSES} 3. {BSD_THIRD_CLAUSE.replace('the copyright holder', 'Acme')}"
    ) == ["BSD-3-Clause"]
    assert detect_licenses("Licensed under the Apache License, Version 1.0") == []
    assert detect_licenses("Released under the Acme License") == []


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    body = "😀 " + " ".join(random_words(random.Random(2), 200_000)) + "\n"
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved."),
        (3, "none"),
        (3, "none"),
        (4, body + SAMPLE_NOTICES["MIT"]),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.matches)))
        for row in scan_licenses(make_docs_df(spark, rows, "matches")).collect()
    ]
    mit_match = ("MIT", 1.0, len(body), len(rows[-1][1]))
    assert actual == [
        (1, []),
        (2, []),
        (None, [("LicenseRef-Proprietary", 1.0, 0, 19)]),
        (3, []),
        (3, []),
        (4, [mit_match]),
    ]
    assert scan_licenses(make_docs_df(spark, [])).isEmpty()


def test_document_licenses_detects_notices_in_sample_data(
    spark, sample_dir, sample_texts
):
    expected = {
        doc_id: ",".join(
            name for name, notice in SAMPLE_NOTICES.items() if notice in text
        )
        for doc_id, text in sample_texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in document_licenses(spark, sample_dir).collect()
    } == expected
