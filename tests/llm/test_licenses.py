"""Example- and property-based tests for patience alignment, plus license scan tests on synthetic documents."""

from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pulsefold.llm import queries
from pulsefold.llm.license_templates import STANDARD_TEMPLATES
from pulsefold.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from pulsefold.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_ids, generate_text


def ascends(pairs) -> bool:
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(permutation):
    pairs = list(enumerate(permutation))
    lis = longest_increasing_subsequence(pairs)
    assert (
        ascends(lis)
        and set(lis) <= set(pairs)
        and not any(map(ascends, combinations(pairs, len(lis) + 1)))
    )


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=15), st.text("abcdef", max_size=15))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert ascends(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert patience_alignment(text, text) == [(i, i) for i in range(len(text))]


def test_aligns_repeated_words_between_anchors():
    text = "end so the old cat x the y dog".split()
    template = "the cat the dog end".split()
    assert patience_alignment(text, template) == [(2, 0), (4, 1), (6, 2), (8, 3)]


def test_distinguishes_similar_license_templates(spark):
    texts = [
        f"{generate_text(i, 60)}\n{template.text}\n{generate_text(100 + i, 60)}"
        for i, template in enumerate(STANDARD_TEMPLATES)
    ]
    rows = scan_licenses(documents(spark, with_ids(texts))).orderBy("doc_id").collect()
    for row, template in zip(rows, STANDARD_TEMPLATES, strict=True):
        (match,) = row.matches
        assert (row.license, row.coverage) == (template.license, 1.0)
        assert row.text[match.start : match.end] == template.text.rstrip(".")


def test_handles_edited_repeated_and_fragmented_notices(spark):
    license_text = STANDARD_TEMPLATES[0].text
    edited = (
        license_text.upper()
        .replace('"SOFTWARE"', "“Work”")
        .replace("ANY PERSON", "anyone at all")
    )
    edited = edited.replace(", ", ",\n * ")
    expected = {
        f"{generate_text(1, 50_000)} {edited}": ["MIT"],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        "Released under the MIT License. Licensed under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        f"all {generate_text(2, 20)} rights {generate_text(3, 20)} reserved": [],
        "Released under the Zlib License.": [],
        " ".join(reversed(license_text.split())): [],
        license_text[: len(license_text) // 2]: [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, [*with_ids(expected), *((None, text) for text in expected)])
    rows = scan_licenses(
        docs.withColumns({"matches": lit(1), "License": lit(2)})
    ).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert [match.license for match in row.matches] == expected[row.text]
        assert (row.license, row.coverage) == (
            row.matches[0][:2] if row.matches else (None, 0.0)
        )
    assert all(0.9 < row.coverage < 1 for row in rows if row.license == "MIT")
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_is_consistent_with_substring_search(spark, medium_dir):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    scanned = queries.license_scan(spark, medium_dir)
    rows = scanned.join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert any(row.matches for row in rows)
    for row in rows:
        full_matches = {match.license for match in row.matches if match.coverage == 1}
        substring_matches = {
            name for name, phrase in phrases.items() if phrase in row.text
        }
        assert (
            full_matches
            <= substring_matches
            <= {match.license for match in row.matches}
        )
