import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_texts import FAMILY_NAMES, NOTICES, LicenseTemplate
from tallyhouse.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read,
)
from tests.support import assert_same_rows, collect_rows

NOTICE_WORDS = {notice.label: re.findall(r"\w+", notice.text) for notice in NOTICES}


def reference_license_names(rows) -> list[tuple]:
    results = []
    for doc_id, text, *_ in rows:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        labels_by_offset = {
            offset: family.label
            for family in FAMILY_NAMES
            for phrase in [family.text.split()]
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        offset_range = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        results.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_range,
                ",".join(sorted({*labels_by_offset.values()})),
            )
        )
    return results


def find_notices(spark, *word_lists: list[str]) -> list[list[tuple]]:
    docs = documents(spark, enumerate(map(" ".join, word_lists)))
    return [
        [
            (m["label"], m["first_word"], m["last_word"], round(m["similarity"], 2))
            for m in matches
        ]
        for _, _, matches in collect_rows(
            scan_licenses(docs, NOTICES).orderBy("doc_id")
        )
    ]


def test_finds_all_license_names_in_corpus(spark, sample_dir):
    scanned = queries.license_scan(spark, sample_dir)
    expected = reference_license_names(read(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(scanned.drop("labels", "score"), expected)
    results = set(collect_rows(scanned.select("base_labels", "labels", "score")))
    assert {
        ("", "", 0.0),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("gpl", "gpl,gpl-3.0", 1.0),
    } <= results


def test_license_scan_handles_edge_cases(spark, tmp_path):
    extra_rows = [
        (20, "CC-BY cc_by\ncc\tBY cc", "a"),
        (
            21,
            "MIT License, MİT license, submit license, MIT licenses, GNU General Public",
            "a",
        ),
        (22, "gnu general public x general public license", "a"),
        (23, generate_text(30_000, 1) + " (MIT License)", "a"),
        (24, "Apache License", "a"),
        (24, "Apache License", "a"),
        (24, "the MIT license", "a"),
        (None, "cc by " * 5000, None),
    ]
    make_edge_case_documents(spark, *extra_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned = queries.license_scan(spark, str(tmp_path))
    assert_same_rows(
        scanned.drop("labels", "score"),
        reference_license_names(EDGE_CASE_ROWS + extra_rows),
    )
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_finds_notices_across_adjacent_alignment_diagonals(spark):
    mit = NOTICE_WORDS["mit"]
    filler = generate_text(100, 2).split()
    reworded = [
        *mit[:10],
        "really",
        "and",
        "truly",
        *mit[10:25],
        *mit[27:35],
        "alter",
        *mit[36:],
    ]
    n_words = len(mit)
    assert find_notices(spark, filler + mit + filler, filler + reworded, mit + mit) == [
        [("mit", 100, 99 + n_words, 1.0)],
        [("mit", 100, 100 + n_words, round(1 - 6 / (n_words + 1), 2))],
        [("mit", 0, n_words - 1, 1.0), ("mit", n_words, 2 * n_words - 1, 1.0)],
    ]


def test_fragments_and_scrambled_notices_fail_verification(spark):
    mit = NOTICE_WORDS["mit"]
    swapped = [
        word for i in range(0, 48, 10) for word in mit[i + 5 : i + 10] + mit[i : i + 5]
    ]
    assert find_notices(spark, mit[:20], swapped, mit[:6] * 300) == [[], [], []]


def test_notice_matches_only_most_similar_template(spark):
    actual = find_notices(
        spark, *(NOTICE_WORDS[label] for label in ("gpl", "lgpl", "agpl"))
    )
    assert [[match[0] for match in matches] for matches in actual] == [
        ["gpl"],
        ["lgpl"],
        ["agpl"],
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("empty", "...")])
