import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents, read
from tests.support import assert_same_rows, make_dataframe, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, links) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in links:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def brute_force_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints, (pair for pair in pairs if distance(*pair) <= max_distance)
    )


def brute_force_simhash(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    groups = brute_force_groups([fingerprint for _, fingerprint in doc_fingerprints], 2)
    rows_with_id = sorted(row for row in doc_fingerprints if row[0] is not None)
    min_id_by_group = {
        groups[fingerprint]: doc_id for doc_id, fingerprint in reversed(rows_with_id)
    }
    return [
        (doc_id, f"{f:016x}", min_id_by_group.get(groups[f]))
        for doc_id, f in doc_fingerprints
    ]


def test_corpus_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_simhash(read(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    near_duplicate = (40, EDGE_CASE_ROWS[6][1].upper() + " more", "z")
    docs_df = make_edge_case_documents(
        spark, near_duplicate, EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[11]
    )
    rows = [*EDGE_CASE_ROWS, near_duplicate, EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[11]]
    assert_same_rows(near_duplicate_groups(docs_df), brute_force_simhash(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 6, 7, 10, 11, 12, 13)]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), expected)


def test_empty_input_produces_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "max_distance, segment_bits, max_cell_size",
    [(2, 2, 64), (2, 2, 3), (2, 8, 1000), (0, 2, 1), (1, 4, 2), (3, 4, 20)],
)
def test_bucketing_preserves_connected_components(
    spark, max_distance, segment_bits, max_cell_size
):
    rng = random.Random(5)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [fingerprints[5] ^ rng.getrandbits(13) for _ in range(200)]
    fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]
    fingerprints_df = make_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    links = collect_rows(
        link_fingerprints(fingerprints_df, max_distance, segment_bits, max_cell_size)
    )
    assert all(0 < distance(*link) <= max_distance for link in links)
    assert reference_components(fingerprints, links) == brute_force_groups(
        fingerprints, max_distance
    )
