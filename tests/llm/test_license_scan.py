from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loadcurve.llm.license_scan import scan_licenses
from loadcurve.llm.license_templates import FAMILY_NAMES, NOTICES, OTHER_NAMES, Template
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    plain_words,
    count_row_occurrences,
    sliding_windows,
)


def test_license_names_match_consecutive_words_at_any_position(spark):
    templates = [*FAMILY_NAMES, *OTHER_NAMES, Template("one word", "copyleft")]
    texts = [
        "CC BY cc-by, cc cc by by; CC BY-NC",
        "GNU General Public, License",
        "gnu general public x general public license",
        "GNU Lesser General Public License",
        "MİT License, mit licensed, submit license, mit\u00a0license",
        "copyleft",
        *(
            "x " * offset + "gnu general public license mit license"
            for offset in range(2042, 2050)
        ),
        "apache license " * 3000,
    ]
    documents = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, "cc by"),
        *edge_case_documents(),
    ]
    expected = Counter()
    for doc_id, text in documents:
        words, matches = plain_words(text), []
        for index, (label, template_text, _) in enumerate(templates):
            pattern = tuple(plain_words(template_text))
            starts = [
                i
                for i, ngram in enumerate(sliding_windows(words, len(pattern)))
                if ngram == pattern
            ]
            matches += [
                (start, start + len(pattern), index, label, 1.0) for start in starts
            ]
        expected[doc_id, len(words), tuple(sorted(matches))] += 1
    assert (
        count_row_occurrences(
            scan_licenses(create_documents_df(spark, documents), templates)
        )
        == expected
    )


def test_notice_matches_only_within_edit_distance_threshold(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = plain_words(notice.text)
    n_words = len(plain_words(notice.text))
    # Deliberately corrupted copies of the notice.
    variants = [
        words,
        [*words[:8], "two", "more", *words[8:]],
        [*words[:10], *words[11:20], "other", *words[21:]],
        words[:-3],
        words[: n_words // 2],
        words[n_words // 2 :] + words[: n_words // 2],
        words + words,
    ]
    docs_df = create_documents_df(
        spark, enumerate(" ".join(["say", *variant]) for variant in variants)
    )
    actual = {
        row.doc_id: [
            (m.start, m.end, round((1 - m.similarity) * n_words)) for m in row.matches
        ]
        for row in scan_licenses(docs_df, [notice]).collect()
    }
    assert actual == {
        0: [(1, 1 + n_words, 0)],
        1: [(1, 3 + n_words, 2)],
        2: [(1, n_words, 2)],
        3: [(1, n_words - 2, 3)],
        4: [],
        5: [],
        6: [(1, 1 + n_words, 0), (1 + n_words, 1 + 2 * n_words, 0)],
    }


def find_closest_span(words, pattern):
    """Return (edit distance, start, end) of the earliest, shortest span closest to ``pattern``."""
    row = [(0, end) for end in range(len(words) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [(i, 0)]
        for j, word in enumerate(words):
            transitions = (
                (prev_row[j], word != pattern_word),
                (prev_row[j + 1], 1),
                (row[j], 1),
            )
            row.append(
                min((distance + cost, start) for (distance, start), cost in transitions)
            )
    return min((*best, end) for end, best in enumerate(row))


def test_fuzzy_notice_matches_agree_with_reference_edit_distance_search(spark):
    rng = random.Random(30)
    documents = []
    expected = {}
    for doc_id in range(1000):
        pattern = plain_words(NOTICES[doc_id % len(NOTICES)].text)
        # A deliberately corrupted copy: each edit inserts, deletes or substitutes a word.
        words, noise_words = list(pattern), [*pattern, "other", "words"] + ["x"] * 20
        for _ in range(rng.randint(0, len(pattern) // 4 + 2)):
            pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[pos : pos + n_deleted] = rng.choices(noise_words, k=n_inserted)
        prefix, suffix = (
            rng.choices(noise_words, k=rng.randrange(12)) for _ in range(2)
        )
        distance, *span = find_closest_span(prefix + words + suffix, pattern)
        documents.append((doc_id, " ".join(prefix + words + suffix)))
        expected[doc_id] = [(*span, 1 - distance / len(pattern))] * (
            4 * distance <= len(pattern)
        )
    actual = {
        doc_id: [
            (m.start, m.end, m.similarity) for m in matches if m.template == doc_id % 6
        ]
        for doc_id, _, matches in scan_licenses(
            create_documents_df(spark, documents), NOTICES
        ).collect()
    }
    assert actual == expected


def test_license_restrictions_and_spdx_tags_get_specific_labels(spark):
    cases = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by cc-by-nc cc-by-nc-nd",
        "Attribution-ShareAlike 4.0": "cc-by-sa",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "BSD 3-Clause License": "bsd",
        "CC0 1.0 Universal": "cc0",
        NOTICES[2].text: "gpl",
    }
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(cases))).collect())
    assert [" ".join(sorted({m.label for m in row.matches})) for row in rows] == [
        *cases.values()
    ]


def test_rejects_template_that_could_match_without_a_shared_ngram(spark):
    with pytest.raises(ValueError, match="whole gram"):
        scan_licenses(
            create_documents_df(spark, []), [Template("vague", "a b c d", 0.5)]
        )


def test_scan_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr("loadcurve.llm.license_scan.settle", lambda df: df)
    plan = (
        scan_licenses(create_documents_df(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plan.toString()
    )


def test_empty_corpus(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
